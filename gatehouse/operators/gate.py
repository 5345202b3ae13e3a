"""The pre-load gate: family results, batch verdicts and the dependency
cascade.

A batch is accepted or rejected whole. A missing file is rejected with
``file_missing``; a batch with unparseable lines is rejected on parseability
alone; otherwise every family is evaluated and any failure rejects it. A
valid dataset is then skipped when anything it depends on, directly or
transitively, was rejected. Verdicts are per (run, dataset): small, so the
cascade joins them to the broadcast dependency closure.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.contracts import CONTRACTS, Contract, transitive_dependencies
from gatehouse.operators.checks import BatchChecks

def empty_list():
    return F.array().cast("array<string>")


def validate_contract(checks: BatchChecks) -> DataFrame:
    """One row per delivered batch and family. Families with several rule
    instances pass when all pass and sum their violations; families that do
    not apply pass with 0. A batch that fails parseability has only that row."""
    fams = (checks.rule_results().filter("has_file")
            .groupBy("run_id", "dataset", "family", "family_order")
            .agg(F.bool_and("passed").alias("passed"),
                 F.sum("violations").cast("bigint").alias("violations")))
    # A batch's families are eight rows, so this window is tiny.
    batch = Window.partitionBy("run_id", "dataset")
    parse_failed = F.max(((F.col("family") == "parseability") & ~F.col("passed")).cast("int")).over(batch)
    return (fams.withColumn("_parse_failed", parse_failed)
            .filter((F.col("_parse_failed") == 0) | (F.col("family") == "parseability"))
            .select("run_id", "dataset", F.col("family").alias("check_name"), "passed", "violations",
                    "family_order"))


def batch_verdict(checks: BatchChecks) -> DataFrame:
    """VALID or REJECTED per expected delivery, before the cascade: one
    aggregate over the rule results of every batch."""
    r = checks.rule_results()
    failed = F.when(~F.col("passed"), F.struct("family_order", "family"))
    per = r.groupBy("run_id", "dataset").agg(
        F.max("has_file").alias("_has_file"),
        F.max((F.col("family") == "parseability") & ~F.col("passed")).alias("_parse_failed"),
        F.transform(F.array_sort(F.collect_set(failed)), lambda x: x["family"]).alias("_failed"),
        F.max("row_count").alias("_rows"))
    has_file, parse_failed = F.col("_has_file"), F.col("_parse_failed")
    return per.select(
        "run_id", "dataset",
        F.when(~has_file | (F.size("_failed") > 0), "REJECTED").otherwise("VALID").alias("status"),
        F.when(~has_file | parse_failed, F.lit(0)).otherwise(F.coalesce(F.col("_rows"), F.lit(0)))
         .cast("bigint").alias("row_count"),
        F.when(~has_file, F.array(F.lit("file_missing")))
         .when(parse_failed, F.array(F.lit("parseability")))
         .otherwise(F.col("_failed")).alias("failed_checks"))


def dependency_closure(spark: SparkSession,
                       contracts: Mapping[str, Contract] = CONTRACTS) -> DataFrame:
    """(dataset, depends_on) for every direct or indirect dependency."""
    rows = [(d, dep) for d, deps in transitive_dependencies(contracts).items() for dep in sorted(deps)]
    return F.broadcast(spark.createDataFrame(rows, "dataset string, depends_on string"))


def cascade_skip(verdicts: DataFrame, contracts: Mapping[str, Contract] = CONTRACTS) -> DataFrame:
    """Mark datasets SKIPPED whose dependencies were rejected, per run.

    Keeps every input column; replaces ``status`` and adds ``blocked_by``
    (the sorted rejected dependencies of a skipped row, else empty).
    Applying it twice changes nothing.
    """
    closure = dependency_closure(verdicts.sparkSession, contracts)
    rejected = (verdicts.filter(F.col("status") == "REJECTED")
                .select("run_id", F.col("dataset").alias("depends_on")))
    blockers = (verdicts.select("run_id", "dataset").join(closure, "dataset")
                .join(rejected, ["run_id", "depends_on"])
                .groupBy("run_id", "dataset")
                .agg(F.sort_array(F.collect_set("depends_on")).alias("_blockers")))
    out = verdicts.join(blockers, ["run_id", "dataset"], "left")
    blocked = (F.col("status") != "REJECTED") & F.col("_blockers").isNotNull()
    return out.select(
        *[F.when(blocked, F.lit("SKIPPED")).otherwise(F.col("status")).alias("status")
          if c == "status" else F.col(c) for c in verdicts.columns if c != "blocked_by"],
        F.when(blocked, F.col("_blockers")).otherwise(empty_list()).alias("blocked_by"))


def pre_load_gate(checks: BatchChecks) -> DataFrame:
    """Final verdicts: (run_id, dataset, status, row_count, failed_checks)."""
    cascaded = cascade_skip(batch_verdict(checks), checks.contracts)
    return cascaded.select(
        "run_id", "dataset", "status", "row_count",
        F.when(F.col("status") == "SKIPPED", empty_list()).otherwise(F.col("failed_checks"))
         .alias("failed_checks"))


def released_batches(manifest: DataFrame, contracts: Mapping[str, Contract] = CONTRACTS) -> DataFrame:
    """When each skipped batch could be loaded after all.

    ``manifest`` holds the stored verdicts of all runs (``pre_status`` before the cascade). One row per
    SKIPPED batch: run_id, dataset, blocked_by, released_by and loaded_rows (its row count once released,
    else 0). A batch is released by the first later run by which every dataset that blocked it had a
    VALID batch; a batch that was skipped itself releases nothing.
    """
    later = Window.partitionBy("dataset").orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    valid = F.min(F.when(F.col("status") == "VALID", F.col("run_id"))).over(later)
    next_valid = manifest.select("run_id", F.col("dataset").alias("blocker"), valid.alias("next"))
    skipped = (cascade_skip(manifest.withColumn("status", F.col("pre_status")), contracts)
               .filter("status = 'SKIPPED'").select("run_id", "dataset", "blocked_by", "row_count"))
    release = (skipped.select("run_id", "dataset", F.explode("blocked_by").alias("blocker"))
               .join(next_valid, ["run_id", "blocker"]).groupBy("run_id", "dataset")
               .agg(F.when(F.count("next") == F.count("*"), F.max("next")).alias("released_by")))
    return skipped.join(release, ["run_id", "dataset"]).select(
        "run_id", "dataset", "blocked_by", "released_by",
        F.when(F.col("released_by").isNotNull(), F.col("row_count")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"))
