"""Rules on the published model: the second gate and the declared tests.

Every rule is a count over the model plus a pass/fail flag. Rules that
compare a child column with a parent key first count the child rows per
value, so a key referenced by a large share of the fact (a busy clinic, a
common payer) travels as one row per task, and the lookup joins one row per
key on each side.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.contracts import ENCOUNTER_CLASSES
from gatehouse.operators.staging import without_bad_lines

# Identifying patient columns that must never be published.
PHI_COLUMNS = ("SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST", "MIDDLE",
               "LAST", "SUFFIX", "MAIDEN", "INCOME")


def _unmatched_rows(child: DataFrame, column: str, parent: DataFrame, key: str,
                    null_is_missing: bool) -> DataFrame:
    """Count of child rows whose value matches no parent key (one row)."""
    per_value = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(key).alias("_v")).filter(F.col("_v").isNotNull()).distinct() \
                 .withColumn("_found", F.lit(True))
    joined = per_value.join(keys, "_v", "left")
    missing = F.col("_found").isNull() & (F.col("_v").isNotNull() | F.lit(null_is_missing))
    return joined.agg(F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0))
                      .cast("bigint").alias("missing"))


def orphan_rows(fct: DataFrame, dim_patients: DataFrame, null_is_orphan: bool = False) -> DataFrame:
    """Fact rows whose patient key is not in the patient dimension."""
    cond = fct.join(dim_patients.select("patient_key").filter(F.col("patient_key").isNotNull()),
                    "patient_key", "left_anti")
    if not null_is_orphan:
        cond = cond.filter(F.col("patient_key").isNotNull())
    return cond.select("encounter_id", "patient_key", "_run_id")


def no_orphan_keys(fct: DataFrame, dim_patients: DataFrame) -> DataFrame:
    m = _unmatched_rows(fct, "patient_key", dim_patients, "patient_key", True)
    return m.select(F.col("missing").alias("orphans"), (F.col("missing") == 0).alias("passed"))


def no_phi_columns(spark: SparkSession, stored: Mapping[str, Sequence[str]],
                   names: Sequence[str] = PHI_COLUMNS) -> DataFrame:
    """Identifying columns among those that each published table stores."""
    wanted = {n.upper() for n in names}
    rows = [(t, c) for t, columns in stored.items() for c in columns if c.upper() in wanted]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def row_count_bounds(fct: DataFrame, min_rows: int = 0, max_rows: int | None = None) -> DataFrame:
    n = F.count(F.lit(1))
    ok = n >= min_rows
    if max_rows is not None:
        ok = ok & (n <= max_rows)
    return fct.agg(n.alias("fact_rows"), ok.alias("passed"))


def no_duplicate_natural_keys(dim_patients: DataFrame, key: str = "patient_key") -> DataFrame:
    dup = duplicate_values(dim_patients, key)
    return dup.select(F.col("duplicate_values").alias("duplicate_keys"),
                      (F.col("duplicate_values") == 0).alias("passed"))


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values that occur on more than one row (one row)."""
    per_value = (df.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("_n")))
    return per_value.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_values"))


def freshness(fct: DataFrame, run_id: str) -> DataFrame:
    n = fct.filter(F.col("_run_id") == F.lit(run_id)).agg(F.count(F.lit(1)).alias("run_rows"))
    return n.select(F.lit(run_id).alias("run_id"), "run_rows", (F.col("run_rows") > 0).alias("passed"))


def reconciliation(fct: DataFrame, raw_encounters: DataFrame, raw_run_column: str = "run_id") -> DataFrame:
    published = fct.groupBy(F.col("_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("fact_rows"))
    delivered = (without_bad_lines(raw_encounters)
                 .groupBy(F.col(raw_run_column).alias("run_id")).agg(F.count(F.lit(1)).alias("raw_rows")))
    both = published.join(delivered, "run_id", "full")
    f = F.coalesce("fact_rows", F.lit(0)).cast("bigint")
    r = F.coalesce("raw_rows", F.lit(0)).cast("bigint")
    return both.select("run_id", f.alias("fact_rows"), r.alias("raw_rows"), (f == r).alias("passed"))


def metric_rules() -> dict[str, Column]:
    """Whether a fact row breaks each of the money and time rules."""
    rules = {
        "negative_base": F.col("base_encounter_cost") < 0,
        "negative_claim": F.col("total_claim_cost") < 0,
        "negative_coverage": F.col("payer_coverage") < 0,
        "coverage_above_claim": F.col("payer_coverage") > F.col("total_claim_cost"),
        "stop_before_start": F.col("stop_ts") < F.col("start_ts"),
    }
    return {name: F.coalesce(broken, F.lit(False)) for name, broken in rules.items()}


def metric_validity(fct: DataFrame, run_id: str | None = None) -> DataFrame:
    rows = fct if run_id is None else fct.filter(F.col("_run_id") == F.lit(run_id))
    broken = metric_rules()
    any_rule = reduce(lambda a, b: a | b, broken.values())
    out = rows.agg(*[F.count_if(v).alias(k) for k, v in broken.items()],
                   F.count_if(any_rule).alias("any_rule"))
    return out.select("*", (F.col("any_rule") == 0).alias("passed"))


def unknown_class(allowed: Sequence[str] = ENCOUNTER_CLASSES) -> Column:
    return F.col("encounter_class").isNotNull() & ~F.col("encounter_class").isin(*allowed)


def categorical_conformance(fct: DataFrame, allowed=ENCOUNTER_CLASSES) -> DataFrame:
    return fct.agg(F.count_if(unknown_class(allowed)).alias("bad_rows")).select(
        "bad_rows", (F.col("bad_rows") == 0).alias("passed"))


def failing_appointments(fct: DataFrame, dim_patients: DataFrame, raw_patients: DataFrame) -> DataFrame:
    """Every fact row that makes the second gate fail, with the rules it breaks.

    For a row without a published patient, patient_runs lists the runs that
    delivered the patient, so that the one to load or repair can be found.
    """
    known = (dim_patients.select(F.col("patient_key").alias("_known")).filter(F.col("_known").isNotNull()).distinct())
    rules = {"no_orphan_keys": F.col("_known").isNull(), **metric_rules(), "categorical_conformance": unknown_class()}
    names = F.array_sort(F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])))
    rows = (fct.join(known, F.col("patient_key") == F.col("_known"), "left")
            .select("*", names.alias("broken_rules")).filter(F.size("broken_rules") > 0)
            .withColumn("_missing", F.when(F.col("_known").isNull(), F.col("patient_key"))))
    delivered = (raw_patients.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("_missing"))
                 .agg(F.sort_array(F.collect_set("run_id")).alias("_runs")))
    return rows.join(delivered, "_missing", "left").select(
        F.col("_run_id").alias("run_id"), "encounter_id", "clinic_key", "patient_key", "broken_rules",
        F.coalesce("_runs", F.array().cast("array<string>")).alias("patient_runs"))


# Declared tests of the published model.
UNIQUE_KEYS = (("fct_appointments", "encounter_id"), ("dim_patients", "patient_key"),
               ("dim_providers", "provider_key"), ("dim_clinics", "clinic_key"),
               ("dim_payers", "payer_key"))
NOT_NULL_COLUMNS = (("fct_appointments", "encounter_id"), ("fct_appointments", "patient_key"),
                    ("dim_patients", "patient_key"), ("dim_providers", "provider_key"),
                    ("dim_clinics", "clinic_key"), ("dim_payers", "payer_key"),
                    ("conditions_detail", "encounter_id"), ("conditions_detail", "patient_key"))
RELATIONSHIPS = (("fct_appointments", "patient_key", "dim_patients", "patient_key"),
                 ("fct_appointments", "provider_key", "dim_providers", "provider_key"),
                 ("fct_appointments", "clinic_key", "dim_clinics", "clinic_key"),
                 ("fct_appointments", "payer_key", "dim_payers", "payer_key"),
                 ("conditions_detail", "encounter_id", "fct_appointments", "encounter_id"))


def test_unique(model: Mapping[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    parts = [duplicate_values(model[t], c).select(F.lit(t).alias("table_name"),
                                                  F.lit(c).alias("column_name"), "duplicate_values")
             for t, c in keys]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("*", (F.col("duplicate_values") == 0).alias("passed"))


def test_not_null(model: Mapping[str, DataFrame], columns=NOT_NULL_COLUMNS) -> DataFrame:
    # Columns of the same table are counted in one pass over that table.
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        stats = model[t].agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        parts.append(stats.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").cast("bigint").alias("null_rows")) for i, c in enumerate(cols)]))))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("*", (F.col("null_rows") == 0).alias("passed"))


def test_relationships(model: Mapping[str, DataFrame], refs=RELATIONSHIPS) -> DataFrame:
    parts = [_unmatched_rows(model[ct], cc, model[pt], pc, False).select(
        F.lit(f"{ct}.{cc}").alias("child"), F.lit(f"{pt}.{pc}").alias("parent"),
        F.col("missing").alias("missing_rows")) for ct, cc, pt, pc in refs]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("*", (F.col("missing_rows") == 0).alias("passed"))


POST_RULES = ("no_orphan_keys", "no_phi_columns", "row_count_bounds",
              "no_duplicate_natural_keys", "freshness", "reconciliation",
              "metric_validity", "categorical_conformance")


def post_load_gate(model: Mapping[str, DataFrame], raw_encounters: DataFrame, run_id: str,
                   raw_run_column: str = "_run_id") -> DataFrame:
    """The eight model rules for one run plus the overall decision row
    ('post_validate': passed when all pass; observed = number failed)."""
    fct = model["fct_appointments"]
    spark = fct.sparkSession
    phi = no_phi_columns(spark, {t: df.columns for t, df in model.items()}).agg(F.count(F.lit(1)).alias("n"))
    recon = reconciliation(fct.filter(F.col("_run_id") == F.lit(run_id)),
                           raw_encounters.filter(F.col(raw_run_column) == F.lit(run_id)),
                           raw_run_column)
    recon_row = recon.agg(F.coalesce(F.sum(F.col("fact_rows") - F.col("raw_rows")), F.lit(0))
                          .cast("bigint").alias("d"))
    rules = [
        no_orphan_keys(fct, model["dim_patients"]).select(
            F.lit("no_orphan_keys").alias("rule"), "passed", F.col("orphans").alias("observed")),
        phi.select(F.lit("no_phi_columns").alias("rule"), (F.col("n") == 0).alias("passed"),
                   F.col("n").alias("observed")),
        row_count_bounds(fct).select(F.lit("row_count_bounds").alias("rule"), "passed",
                                     F.col("fact_rows").alias("observed")),
        no_duplicate_natural_keys(model["dim_patients"]).select(
            F.lit("no_duplicate_natural_keys").alias("rule"), "passed",
            F.col("duplicate_keys").alias("observed")),
        freshness(fct, run_id).select(F.lit("freshness").alias("rule"), "passed",
                                      F.col("run_rows").alias("observed")),
        recon_row.select(F.lit("reconciliation").alias("rule"), (F.col("d") == 0).alias("passed"),
                         F.col("d").alias("observed")),
        metric_validity(fct).select(F.lit("metric_validity").alias("rule"), "passed",
                                    F.col("any_rule").alias("observed")),
        categorical_conformance(fct).select(F.lit("categorical_conformance").alias("rule"), "passed",
                                            F.col("bad_rows").alias("observed")),
    ]
    eight = reduce(DataFrame.unionByName,
                   [r.select("rule", "passed", F.col("observed").cast("bigint")) for r in rules])
    overall = eight.agg(F.lit("post_validate").alias("rule"), F.bool_and("passed").alias("passed"),
                        F.count_if(~F.col("passed")).cast("bigint").alias("observed"))
    return eight.unionByName(overall)
