"""What the gate kept out: the offending rows of rejected batches, and the
appointments that reports lack because of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions import week_start
from gatehouse.functions.bitmaps import mark_possible
from gatehouse.operators.checks import BatchChecks, counter_columns, key_parts


def rejected_rows(checks: BatchChecks) -> DataFrame:
    """Every delivered row that breaks a rule: run_id, dataset, row_values and broken_rules.

    row_values holds the file's columns as delivered. Of a batch with lines that
    could not be split, only those lines are listed, as their whole text. Rules
    about a whole file (its header, its size) list no rows.
    """
    delivered = checks.delivered().select("run_id", "dataset").distinct()
    parts = []
    for name, contract in checks.contracts.items():
        # Lists of runs are short, whatever their estimated size, and rows need no shuffle to be held against them.
        runs = F.broadcast(delivered.filter(F.col("dataset") == name).select("run_id"))
        raw = checks.raws[name].join(runs, "run_id", "left_semi")
        values = F.array(*[F.col(c) for c in contract.columns]).alias("row_values")
        if "bad_line" in raw.columns:
            ragged = raw.filter(F.col("bad_line").isNotNull())
            parts.append(ragged.select("run_id", F.lit(name).alias("dataset"), F.array("bad_line").alias("row_values"),
                                       F.array(F.lit("parseability")).alias("broken_rules")))
            raw = raw.join(F.broadcast(ragged.select("run_id").distinct()), "run_id", "left_anti")
        marks = [F.when(flag == 1, F.lit(f"{family}:{subject}" if family in ("mandatory_fields", "allowed_values") else family))
                 for family, subject, flag in counter_columns(raw, contract) if family not in ("row_count_sanity", "parseability")]
        # Keys are counted by their hash first. Only rows that break another rule or whose hash
        # may repeat go on, and only these are shuffled whole to compare the keys themselves.
        raw = raw.withColumn("_key", key_parts(contract)).withColumn("_hash", F.xxhash64("run_id", "_key"))
        often = raw.groupBy("_hash").count().filter("count > 1").select("_hash")
        raw = (mark_possible(raw, often, "_hash", "_maybe").withColumn("_marks", F.array_compact(F.array(*marks)))
               .filter(F.col("_maybe") | (F.size("_marks") > 0)))
        repeated = (raw.filter("_maybe").groupBy("run_id", "_key").count().filter("count > 1")
                    .select("run_id", "_key", F.lit("duplicates").alias("_repeated")))
        rules = F.array_sort(F.array_compact(F.array_append("_marks", F.col("_repeated"))))
        parts.append(raw.join(repeated, ["run_id", "_key"], "left")
                     .select("run_id", F.lit(name).alias("dataset"), values, rules.alias("broken_rules"))
                     .filter(F.size("broken_rules") > 0))
    return reduce(DataFrame.unionByName, parts)


def withheld_appointments(fct: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per week, how many delivered appointments are published, how many are withheld, and the runs to repair.

    An appointment is published if any run that delivered it for the week has a
    valid encounters batch. ``verdicts`` are the gate's, after the cascade.
    """
    valid = verdicts.filter("dataset = 'encounters' AND status = 'VALID'").select(F.col("run_id").alias("_run_id"), F.lit(True).alias("valid"))
    # Null weeks are kept apart by a date that isn't a Monday.
    no_week = F.lit("0001-01-02").cast("date")
    seen = (fct.filter(F.col("encounter_id").isNotNull())
            .select(F.coalesce(week_start(F.to_date("start_ts")), no_week).alias("week"), "encounter_id", "_run_id")
            .join(valid, "_run_id", "left").groupBy("week", "encounter_id")
            .agg(F.coalesce(F.bool_or("valid"), F.lit(False)).alias("published"), F.collect_set("_run_id").alias("runs")))
    weeks = seen.groupBy("week").agg(F.count(F.lit(1)).alias("delivered"), F.count_if("published").alias("published"))
    runs = (seen.filter("NOT published").select("week", F.explode("runs").alias("run")).distinct()
            .groupBy("week").agg(F.sort_array(F.collect_list("run")).alias("runs")))
    return weeks.join(runs, "week", "left").select(
        F.when(F.col("week") != no_week, F.col("week")).alias("appointment_week"), "delivered", "published",
        (F.col("delivered") - F.col("published")).alias("withheld"),
        F.coalesce("runs", F.array().cast("array<string>")).alias("withheld_runs"),
        (F.col("published") / F.col("delivered")).alias("published_share"))
