"""Profiles of the delivered data that report without gating: header drift,
references that find no parent, batch sizes, column statistics, snapshot
changes between runs, resent encounters, encounters outside their week and
batch sizes that stray from their history.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.contracts import CONTRACTS, Contract
from gatehouse.functions import (is_blank, is_missing, is_null_token, parse_instant,
                                 utc_date)
from gatehouse.operators.checks import BatchChecks
from gatehouse.operators.staging import without_bad_lines
from gatehouse.session import shared_dir


def schema_drift(checks: BatchChecks) -> DataFrame:
    """(run_id, dataset, column_name, change) for every declared column a
    delivered header lacks ('missing') and every undeclared one it carries
    ('unexpected')."""
    s = checks.schema()
    missing = s.select("run_id", "dataset", F.explode("missing_columns").alias("column_name"),
                       F.lit("missing").alias("change"))
    extra = s.select("run_id", "dataset", F.explode("unexpected_columns").alias("column_name"),
                     F.lit("unexpected").alias("change"))
    return missing.unionByName(extra)


# Declared references between delivered datasets:
# (link name, child dataset, child column, parent dataset, may the child be NULL)
REFERENCES = (
    ("encounters.patient", "encounters", "patient", "patients", False),
    ("encounters.organization", "encounters", "organization", "organizations", False),
    ("encounters.provider", "encounters", "provider", "providers", False),
    ("encounters.payer", "encounters", "payer", "payers", True),
    ("conditions.encounter", "conditions", "encounter", "encounters", False),
    ("conditions.patient", "conditions", "patient", "patients", False),
)


def referential_profile(raws: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per run and link, child rows and those whose value matches no parent
    id delivered in the same run.

    Child rows are first counted per (run, value): a value referenced by a
    large share of rows (a busy clinic) becomes one row per task before the
    shuffle, and the join to the parent ids then pairs single rows.
    """
    parts = []
    for link, child, col, parent, nullable in references:
        child_df = without_bad_lines(raws[child])
        parent_df = without_bad_lines(raws[parent])
        counts = (child_df.groupBy("run_id", F.col(col).alias("value"))
                  .agg(F.count(F.lit(1)).alias("n")))
        parent_ids = (parent_df.filter(F.col("id").isNotNull())
                      .select("run_id", F.col("id").alias("value"), F.lit(True).alias("_found"))
                      .distinct())
        parent_runs = parent_df.select("run_id").distinct()
        joined = (counts.join(parent_runs, "run_id", "left_semi")
                  .join(parent_ids, ["run_id", "value"], "left"))
        orphan = F.col("_found").isNull() & (F.col("value").isNotNull() | F.lit(not nullable))
        parts.append(joined.groupBy("run_id").agg(
            F.lit(link).alias("link"), F.sum("n").cast("bigint").alias("child_rows"),
            F.sum(F.when(orphan, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("orphans")))
    return reduce(DataFrame.unionByName, parts).select("run_id", "link", "child_rows", "orphans")


def row_count_profile(checks: BatchChecks) -> DataFrame:
    sizes = checks.row_count()
    return sizes.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("runs"), F.min("row_count").alias("min_rows_seen"),
        F.max("row_count").alias("max_rows_seen"), F.sum("row_count").cast("bigint").alias("total_rows"),
        (F.sum("row_count") / F.count(F.lit(1))).cast("double").alias("mean_rows"),
        F.count_if(~F.col("passed")).alias("runs_out_of_bounds"))


def raw_column_profile(tables: Mapping[str, DataFrame], relative_sd: float = 0.01) -> DataFrame:
    """Per (table, string column): rows, NULLs, null tokens, blanks, longest
    value (characters) and a HyperLogLog++ distinct estimate.

    Every table is unpivoted to (table, column, value) and one aggregate
    groups by (table, column): each group carries a single sketch, and the
    partial aggregate in every task folds its rows before the shuffle.
    """
    parts = []
    for table, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                    for c in cols]))
        parts.append(df.select(F.lit(table).alias("table_name"), cells.alias("_cell"))
                     .select("table_name", "_cell.column_name", "_cell.value"))
    cells = reduce(DataFrame.unionByName, parts)
    value = F.col("value")
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(is_null_token(value)).alias("null_tokens"),
        F.count_if(is_blank(value)).alias("blanks"),
        F.coalesce(F.max(F.length(value)), F.lit(0)).cast("int").alias("max_length"),
        F.approx_count_distinct(value, relative_sd).cast("bigint").alias("distinct_estimate"))


def content_fingerprint(columns) -> F.Column:
    """md5 of a row's values; NULL and '' stay distinct."""
    return F.md5(F.to_json(F.array(*[F.col(c) for c in columns])))


def snapshot_changes(raws: Mapping[str, DataFrame],
                     contracts: Mapping[str, Contract] = CONTRACTS) -> DataFrame:
    """Ids that appeared, vanished, changed or stayed between each snapshot
    delivery and the previous run that delivered the same dataset."""
    parts = []
    for name, contract in contracts.items():
        if not contract.snapshot or name not in raws:
            continue
        df = raws[name].filter(F.col("id").isNotNull())
        sig = (df.select("run_id", "id", content_fingerprint(contract.columns).alias("fp"))
               .groupBy("run_id", "id").agg(F.sort_array(F.collect_set("fp")).alias("sig")))
        runs = raws[name].select("run_id").distinct()
        order = Window.partitionBy(F.lit(name)).orderBy("run_id")
        chain = runs.select("run_id", F.lag("run_id").over(order).alias("previous_run")) \
                    .filter(F.col("previous_run").isNotNull())
        current = sig.join(F.broadcast(chain), "run_id")
        previous = (sig.withColumnRenamed("run_id", "previous_run").withColumnRenamed("sig", "prev_sig")
                    .join(F.broadcast(chain), "previous_run"))
        both = current.join(previous, ["run_id", "previous_run", "id"], "full")
        parts.append(both.groupBy("run_id", "previous_run").agg(
            F.lit(name).alias("dataset"),
            F.count_if(F.col("prev_sig").isNull()).alias("new_ids"),
            F.count_if(F.col("sig").isNull()).alias("dropped_ids"),
            F.count_if(F.col("sig").isNotNull() & F.col("prev_sig").isNotNull()
                       & (F.col("sig") != F.col("prev_sig"))).alias("changed_ids"),
            F.count_if(F.col("sig") == F.col("prev_sig")).alias("unchanged_ids")))
    return reduce(DataFrame.unionByName, parts).select(
        "dataset", "run_id", "previous_run", "new_ids", "dropped_ids", "changed_ids", "unchanged_ids")


def encounter_resends(raw_encounters: DataFrame,
                      columns=CONTRACTS["encounters"].columns) -> DataFrame:
    rows = without_bad_lines(raw_encounters).filter(F.col("id").isNotNull())
    out = rows.groupBy("id").agg(
        F.sort_array(F.collect_set("run_id")).alias("runs"),
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct(content_fingerprint(columns)).alias("variants"),
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    return out.filter(F.size("runs") >= 2)


def late_encounters(raw_encounters: DataFrame) -> DataFrame:
    """Per run: encounters dated inside the delivered week (the seven days
    starting on the run date), before it, after it, or undatable."""
    rows = without_bad_lines(raw_encounters)
    day = utc_date(parse_instant("start"))
    week = F.col("run_id").try_cast("date")
    late = day < week
    future = day >= F.date_add(week, 7)
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day.isNotNull() & ~late & ~future).alias("in_week_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(future).alias("future_rows"),
        F.count_if(day.isNull()).alias("unparsed_rows"))


def batch_size_anomalies(audit: DataFrame, checks: BatchChecks, threshold: float = 3.0) -> DataFrame:
    """Score each expected batch's size against the mean and sample standard
    deviation of the valid sizes its dataset had in past runs."""
    history = (audit.dropDuplicates(["seq"])
               .filter((F.col("stage") == "PRE_VALIDATION") & (F.col("status") == "VALID")
                       & F.col("row_count").isNotNull())
               .groupBy("dataset").agg(F.avg("row_count").alias("mean"),
                                       F.stddev_samp("row_count").alias("stddev")))
    sizes = checks.row_count().select("run_id", "dataset", F.col("row_count").alias("batch_rows"))
    scored = sizes.join(history, "dataset", "left")
    z = F.when((F.col("stddev") > 0),
               (F.col("batch_rows") - F.col("mean")) / F.col("stddev"))
    return scored.select("run_id", "dataset", "batch_rows", F.col("mean").cast("double"),
                         F.col("stddev").cast("double"), z.cast("double").alias("z"),
                         F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomalous"))


def propose_contract(tables: Mapping[str, DataFrame], share: float = 0.9, most_values: int = 20) -> DataFrame:
    """A contract for datasets that have none yet, from what was delivered so far.

    Per column: whether it is mandatory and unique (both in at least ``share`` of
    the runs), the values it is limited to, and the unique columns of other
    datasets that hold its values. A list of values needs 1 to ``most_values`` that
    came in several runs and fill that share of the rows.

    All columns are unpivoted and counted by value once. What follows works on
    these counts, so a value that fills a third of a table is one row by then.
    """
    columns = [(name, c) for name, df in tables.items() for c in df.columns if c not in ("run_id", "bad_line")]
    parts = []
    for name, df in tables.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(F.col(f"`{c}`")), F.col(f"`{c}`")).alias("value"))
                                    for table, c in columns if table == name]))
        parts.append(without_bad_lines(df).select("run_id", F.lit(name).alias("dataset"), cells.alias("cell"))
                     .select("run_id", "dataset", "cell.column_name", "cell.value"))
    column = ["dataset", "column_name"]
    spark = parts[0].sparkSession
    shared_dir(spark)
    counted = (reduce(DataFrame.unionByName, parts).groupBy(*column, "value", "run_id")
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())

    has_value = F.col("value").isNotNull()
    runs = counted.groupBy(*column, "run_id").agg(
        F.bool_and(has_value).alias("full"), F.bool_and(has_value & (F.col("n") == 1)).alias("unique"))
    rules = runs.groupBy(*column).agg((F.count_if("full") / F.count(F.lit(1)) >= share).alias("mandatory"),
                                      (F.count_if("unique") / F.count(F.lit(1)) >= share).alias("is_unique"))
    values = (counted.filter(has_value).groupBy(*column, "value")
              .agg(F.sum("n").alias("n"), (F.count(F.lit(1)) > 1).alias("returns")))
    totals = values.groupBy(*column).agg(F.sum("n").alias("filled"), F.count_if("returns").alias("returning"),
                                         F.sum(F.when(F.col("returns"), F.col("n"))).alias("covered"))
    # One row per column from here on.
    judged = (spark.createDataFrame(columns, "dataset string, column_name string")
              .join(rules, column, "left").join(totals, column, "left")
              .fillna(False, ["mandatory", "is_unique"]).checkpoint())

    listed = judged.filter(~F.col("is_unique") & F.col("returning").between(1, most_values)
                           & (F.col("covered") / F.col("filled") >= share)).select(*column)
    allowed = (values.filter("returns").join(F.broadcast(listed), column)
               .groupBy(*column).agg(F.sort_array(F.collect_list("value")).alias("allowed_values")))
    unique = judged.filter("is_unique").select(*column)
    keys = values.join(F.broadcast(unique), column).select(
        "value", F.col("dataset").alias("parent"), F.concat_ws(".", *column).alias("key"))
    found = (values.join(keys, "value").filter("dataset != parent").groupBy(*column, "key").agg(F.sum("n").alias("found"))
             .join(judged.select(*column, "filled"), column).filter(F.col("found") / F.col("filled") >= share)
             .groupBy(*column).agg(F.sort_array(F.collect_list("key")).alias("refers_to")))
    return (judged.join(allowed, column, "left").join(found, column, "left")
            .select(*column, "mandatory", "is_unique", "allowed_values",
                    F.coalesce("refers_to", F.array().cast("array<string>")).alias("refers_to")))
