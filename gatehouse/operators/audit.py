"""Analytics over the audit trail.

The trail is append-only: one row per stage event, numbered by ``seq`` in
write order. Appends can be replayed, leaving identical rows with the same
``seq``; most questions therefore count one row per ``seq``. A rerun of a run
writes new rows with new numbers and supersedes the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("run_id", "dataset", "stage", "status", "row_count",
                 "failed_checks", "quarantine_path", "notified_slack",
                 "notified_email", "recorded_at", "seq")

AUDIT_SCHEMA = ("run_id string, dataset string, stage string, status string, "
                "row_count bigint, failed_checks array<string>, "
                "quarantine_path string, notified_slack boolean, "
                "notified_email boolean, recorded_at timestamp_ntz, seq bigint")


def one_per_seq(audit: DataFrame) -> DataFrame:
    """Drop replayed copies: rows with equal ``seq`` are identical. Planned
    as an aggregate, so copies are folded map-side before the shuffle."""
    return audit.dropDuplicates(["seq"])


def read_run_audit(audit: DataFrame, run_id: str) -> DataFrame:
    """All rows of one run in write order (replays included)."""
    return (audit.filter(F.col("run_id") == F.lit(run_id))
            .select(*AUDIT_COLUMNS).orderBy("seq"))


def rejected_or_skipped(audit: DataFrame) -> DataFrame:
    return (audit.filter(F.col("status").isin("REJECTED", "SKIPPED"))
            .select("run_id", "dataset", "status", "stage", "recorded_at", "seq")
            .orderBy(F.desc("recorded_at"), F.desc("seq")))


def sla_on_time_rate(audit: DataFrame, last_n_runs: int | None = None) -> DataFrame:
    sensing = audit.filter(F.col("stage") == "SENSING")
    if last_n_runs:
        recent = (sensing.select("run_id").distinct()
                  .orderBy(F.desc("run_id")).limit(last_n_runs))
        sensing = sensing.join(recent, "run_id", "left_semi")
    return sensing.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("checks"),
        F.avg(F.when(F.col("status") == "ON_TIME", 1.0).otherwise(0.0)).alias("pct_on_time"))


def _event(stage: str, status: str):
    return (F.col("stage") == stage) & (F.col("status") == status)


def delivery_health(audit: DataFrame) -> DataFrame:
    """Per dataset: runs seen, SLA misses, gate rejections and skips, and
    successful loads; a rejection counts once, at the gate."""
    rows = one_per_seq(audit).filter(F.col("dataset").isNotNull())
    return rows.groupBy("dataset").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count_if(_event("SENSING", "SLA_MISSED")).alias("sla_misses"),
        F.count_if(_event("PRE_VALIDATION", "REJECTED")).alias("rejections"),
        F.count_if(_event("PRE_VALIDATION", "SKIPPED")).alias("skips"),
        F.count_if(_event("LOAD", "SUCCESS")).alias("load_successes"))


def check_failure_frequency(audit: DataFrame) -> DataFrame:
    rejected = one_per_seq(audit).filter(_event("PRE_VALIDATION", "REJECTED"))
    names = rejected.select("dataset", "run_id", F.explode("failed_checks").alias("check_name"))
    return names.groupBy("dataset", "check_name").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("run_id").alias("runs"),
        F.max("run_id").alias("last_run"))


def with_attempts(audit: DataFrame, first_dataset: str = "organizations") -> DataFrame:
    """Number each run's rows by attempt. An attempt starts at a SENSING row
    of the first dataset; rows are taken once per ``seq`` in ``seq`` order.

    The window is partitioned by run, and a run's audit rows are bounded by
    its stages times datasets times attempts.
    """
    rows = one_per_seq(audit)
    marker = ((F.col("stage") == "SENSING") & (F.col("dataset") == first_dataset)).cast("int")
    w = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("attempt", F.greatest(F.sum(marker).over(w), F.lit(1)).cast("int"))


def _attempt_outcomes(audit: DataFrame) -> DataFrame:
    run_level_post = (F.col("stage") == "POST_VALIDATION") & F.col("dataset").isNull()
    return with_attempts(audit).groupBy("run_id", "attempt").agg(
        F.min("seq").alias("first_seq"),
        F.max(F.when(run_level_post, F.struct("seq", "status"))).alias("_post"))


def rerun_history(audit: DataFrame) -> DataFrame:
    per_attempt = _attempt_outcomes(audit).select(
        "run_id", "attempt", "first_seq", F.col("_post.status").alias("post_status"))
    runs = per_attempt.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.struct("attempt", "post_status", "first_seq")).alias("_first"),
        F.max(F.struct("attempt", "post_status", "first_seq")).alias("_last"))
    return runs.filter(F.col("attempts") >= 2).select(
        "run_id", "attempts", F.col("_first.post_status").alias("first_post_status"),
        F.col("_last.post_status").alias("last_post_status"),
        F.col("_first.first_seq").alias("first_seq"), F.col("_last.first_seq").alias("last_seq"))


def interrupted_runs(audit: DataFrame) -> DataFrame:
    """Attempts that broke off before the second gate, and whether a later attempt of the run reached it.

    An attempt that tried to load every dataset it had looked for, and loaded
    none, had nothing left to check and counts as finished.
    """
    at = lambda stage: F.col("stage") == stage
    datasets = lambda stage: F.collect_set(F.when(at(stage), F.col("dataset")))
    attempts = with_attempts(audit).groupBy("run_id", "attempt").agg(
        F.max(F.struct("seq", "stage")).alias("_last"),
        F.bool_or(at("POST_VALIDATION")).alias("_judged"),
        (F.size(F.array_except(datasets("SENSING"), datasets("LOAD"))) == 0).alias("_all_tried"),
        F.bool_or(_event("LOAD", "SUCCESS")).alias("_loaded"))
    later = Window.partitionBy("run_id").orderBy("attempt").rowsBetween(1, Window.unboundedFollowing)
    return (attempts.withColumn("recovered", F.coalesce(F.bool_or("_judged").over(later), F.lit(False)))
            .filter(~F.col("_judged") & ~(F.col("_all_tried") & ~F.col("_loaded")))
            .select("run_id", "attempt", F.col("_last.stage").alias("last_stage"),
                    F.col("_last.seq").alias("last_seq"), "recovered"))


def interruption_alerts(interrupted: DataFrame) -> DataFrame:
    """One TASK_ERROR alert per interrupted attempt, numbered like the attempt's last event."""
    return alert_outbox(interrupted.select(
        F.col("last_seq").alias("seq"), "run_id", F.lit(None).cast("string").alias("dataset"),
        F.lit("TASK").alias("stage"), F.lit("ERROR").alias("status"),
        F.array().cast("array<string>").alias("failed_checks"), F.lit(None).cast("string").alias("quarantine_path")))


def stage_timeline(audit: DataFrame) -> DataFrame:
    return with_attempts(audit).groupBy("run_id", "attempt", "stage").agg(
        F.min("recorded_at").alias("first_at"), F.max("recorded_at").alias("last_at"),
        F.countDistinct("seq").alias("events"))


def run_summary(audit: DataFrame) -> DataFrame:
    """Per run: datasets whose latest gate verdict is a rejection, the latest
    run-level second-gate status, and the trust flags. SLA misses and skips
    do not count against a run."""
    gate = (audit.filter((F.col("stage") == "PRE_VALIDATION") & F.col("dataset").isNotNull())
            .groupBy("run_id", "dataset").agg(F.max(F.struct("seq", "status")).alias("_last")))
    rejected = (gate.filter(F.col("_last.status").isin("REJECTED", "FAILED"))
                .groupBy("run_id").agg(F.sort_array(F.collect_list("dataset")).alias("_rejected")))
    post = (audit.filter((F.col("stage") == "POST_VALIDATION") & F.col("dataset").isNull())
            .groupBy("run_id").agg(F.max(F.struct("seq", "status")).alias("_post")))
    runs = audit.select("run_id").distinct()
    out = runs.join(rejected, "run_id", "left").join(post, "run_id", "left")
    rejected_list = F.coalesce(F.col("_rejected"), F.array().cast("array<string>"))
    post_status = F.col("_post.status")
    overall_ok = (F.size(rejected_list) == 0) & (post_status.isNull() | (post_status == "SUCCESS"))
    return out.select("run_id", rejected_list.alias("rejected_datasets"),
                      post_status.alias("post_status"), overall_ok.alias("overall_ok"),
                      (overall_ok & F.coalesce(post_status == "SUCCESS", F.lit(False))).alias("trusted"))


def alert_outbox(audit: DataFrame) -> DataFrame:
    """One alert per alerting audit event, with subject and body text."""
    event = (F.when(_event("SENSING", "SLA_MISSED"), "SLA_MISSED")
             .when(_event("PRE_VALIDATION", "REJECTED"), "PRE_VALIDATION_FAILED")
             .when(_event("POST_VALIDATION", "FAILED"), "POST_VALIDATION_FAILED")
             .when(_event("POST_VALIDATION", "SUCCESS"), "RUN_SUCCESS")
             .when(_event("TASK", "ERROR"), "TASK_ERROR"))
    rows = one_per_seq(audit).withColumn("event", event).filter(F.col("event").isNotNull())
    checks = F.coalesce(F.col("failed_checks"), F.array().cast("array<string>"))
    scope = F.coalesce(F.col("dataset"), F.lit("run"))
    subject = F.format_string("[%s] run %s: %s", F.col("event"), F.col("run_id"), scope)
    body = F.concat_ws(
        "\n",
        F.format_string("Event: %s", F.col("event")),
        F.format_string("Run: %s", F.col("run_id")),
        F.format_string("Dataset: %s", scope),
        F.format_string("Stage: %s, status: %s", F.col("stage"), F.col("status")),
        F.when(F.size(checks) > 0,
               F.concat(F.lit("Failed checks: "), F.array_join(checks, ", "))),
        F.when(F.col("quarantine_path").isNotNull(),
               F.concat(F.lit("Quarantined at: "), F.col("quarantine_path"))))
    return rows.select("seq", "run_id", "event", "dataset", checks.alias("failed_checks"),
                       subject.alias("subject"), body.alias("body"))
