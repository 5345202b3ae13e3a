"""Continuously maintained views over arriving audit events and drop-folder
entries, and continuous processing of due deliveries.

All three are Structured Streaming queries over a file source (a folder, or
a glob of its files, that new files are added to). Each micro-batch is
handled by ``foreachBatch`` and leaves its contribution in a sink folder
keyed by the batch id; a batch replayed after a failure overwrites its own
contribution, so a restart from the checkpoint neither loses nor doubles
anything. The current result is a small batch query over those
contributions, which compact_stores() merges into few files.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.audit import AUDIT_SCHEMA
from gatehouse.operators.delivery import DROP_ROOT, discover_files
from gatehouse.streaming.parts import read_parts

FILES_SCHEMA = ("path string, file_name string, is_dir boolean, size_bytes bigint, "
                "modified_at timestamp, header_line string")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- audit health ----------------------------------------------------------------
HEALTH_DELTA_SCHEMA = ("dataset string, sla_misses bigint, rejections bigint, skips bigint, "
                       "load_successes bigint")
RUNS_SCHEMA = "dataset string, run_id string"
HEALTH_STORES = {"counts": HEALTH_DELTA_SCHEMA, "runs": RUNS_SCHEMA}


def stream_audit_health(spark: SparkSession, source: str, sink: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Keep per-dataset delivery health current as audit events arrive.

    Replayed copies of an event (same ``seq``) are dropped by the stream's
    de-duplication state; each micro-batch then adds its counts and the
    (dataset, run) pairs it saw. Returns the query (finished when
    ``available_now``); read the result with :func:`audit_health_view`.
    """
    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source).dropDuplicates(["seq"]).filter(F.col("dataset").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        def ev(stage: str, status: str):
            return (F.col("stage") == stage) & (F.col("status") == status)
        counts = batch.groupBy("dataset").agg(
            F.count_if(ev("SENSING", "SLA_MISSED")).alias("sla_misses"),
            F.count_if(ev("PRE_VALIDATION", "REJECTED")).alias("rejections"),
            F.count_if(ev("PRE_VALIDATION", "SKIPPED")).alias("skips"),
            F.count_if(ev("LOAD", "SUCCESS")).alias("load_successes"))
        counts.write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}")
        batch.select("dataset", "run_id").distinct().write.mode("overwrite") \
             .parquet(f"{sink}/runs/batch={batch_id}")

    return _run(events, handle, f"{sink}/_checkpoint", available_now)


def audit_health_view(spark: SparkSession, sink: str) -> DataFrame:
    counts = read_parts(spark, f"{sink}/counts", HEALTH_DELTA_SCHEMA).groupBy("dataset").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("sla_misses", "rejections", "skips", "load_successes")])
    runs = (read_parts(spark, f"{sink}/runs", RUNS_SCHEMA).groupBy("dataset")
            .agg(F.countDistinct("run_id").alias("runs")))
    return runs.join(counts, "dataset", "full").select(
        "dataset", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("sla_misses", "rejections", "skips", "load_successes")])


# -- delivery monitor --------------------------------------------------------------
CANDIDATE_SCHEMA = "run_id string, dataset string, path string, size_bytes bigint, arrived_at timestamp"
CLOCK_SCHEMA = "clock timestamp"
ALERT_SCHEMA = "run_id string, dataset string, deadline timestamp, batch bigint"
MONITOR_STORES = {"candidates": CANDIDATE_SCHEMA, "clock": CLOCK_SCHEMA, "alerts": ALERT_SCHEMA}


def stream_delivery_monitor(spark: SparkSession, source: str, schedule: DataFrame, sink: str,
                            drop_root: str = DROP_ROOT, max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Watch listing entries arrive and keep each expected delivery's status.

    Each micro-batch stores its matching candidates and the greatest
    modification time it saw (the stream's clock), then raises one
    SLA_MISSED alert for every delivery that just became late (deadline
    passed with no file, or a late file) and was not alerted before.
    """
    reader = spark.readStream.schema(FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    entries = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        discover_files(schedule, batch, drop_root).write.mode("overwrite") \
            .parquet(f"{sink}/candidates/batch={batch_id}")
        batch.agg(F.max("modified_at").alias("clock")).write.mode("overwrite") \
             .parquet(f"{sink}/clock/batch={batch_id}")
        status = delivery_monitor_view(spark, schedule, sink)
        earlier = read_parts(spark, f"{sink}/alerts", ALERT_SCHEMA).filter(F.col("batch") != batch_id)
        fresh = (status.filter(F.col("status") == "SLA_MISSED")
                 .join(earlier.select("run_id", "dataset"), ["run_id", "dataset"], "left_anti")
                 .select("run_id", "dataset", "deadline", F.lit(batch_id).cast("bigint").alias("batch")))
        fresh.write.mode("overwrite").parquet(f"{sink}/alerts/batch={batch_id}")

    return _run(entries, handle, f"{sink}/_checkpoint", available_now)


def delivery_monitor_view(spark: SparkSession, schedule: DataFrame, sink: str) -> DataFrame:
    """Current status per expected delivery: the newest matching file seen,
    or SLA_MISSED once the stream's clock has passed the deadline."""
    candidates = read_parts(spark, f"{sink}/candidates", CANDIDATE_SCHEMA)
    clock = stream_clock(spark, sink)
    newest = candidates.groupBy("run_id", "dataset").agg(F.max(F.struct("arrived_at", "path")).alias("_n"))
    deadline = F.timestamp_add("MINUTE", F.col("sla_minutes"), F.col("scheduled_at"))
    rows = (schedule.select("run_id", "dataset", deadline.alias("deadline"))
            .join(newest, ["run_id", "dataset"], "left")
            .withColumn("clock", F.lit(clock).cast("timestamp")))
    arrived = F.col("_n.arrived_at")
    late_micros = F.unix_micros(arrived) - F.unix_micros(F.col("deadline"))
    visible = arrived.isNotNull() | (F.col("clock") > F.col("deadline"))
    return rows.filter(visible).select(
        "run_id", "dataset", F.col("_n.path").alias("path"), arrived.alias("arrived_at"), "deadline",
        F.when(arrived <= F.col("deadline"), "ON_TIME").otherwise("SLA_MISSED").alias("status"),
        F.when(arrived.isNull(), F.lit(None).cast("bigint"))
         .when(late_micros <= 0, F.lit(0).cast("bigint"))
         .otherwise(F.ceil(late_micros / F.lit(60_000_000)).cast("bigint")).alias("minutes_late"))


def stream_clock(spark: SparkSession, sink: str):
    """The greatest modification time seen so far (one value)."""
    return read_parts(spark, f"{sink}/clock", CLOCK_SCHEMA).agg(F.max("clock")).first()[0]


def delivery_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_parts(spark, f"{sink}/alerts", ALERT_SCHEMA)
