"""Continuous processing of weekly deliveries.

The drop-folder listing is read as a stream; the stream's clock is the
greatest modification time seen. A run becomes due once the clock reaches
its latest deadline; due runs are taken through the whole run pipeline in
run_id order, each exactly once. When the input ends, the runs still
waiting are processed too.

Progress lives in the stream's checkpoint and in the sink: the clock per
micro-batch, and per run its result rows, which mark it as processed. A run
that broke off is processed again, whichever batch it falls into then; that
replaces its partitions and adds no audit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.plans.pipeline import RESULT_SCHEMA, RunPipeline
from gatehouse.streaming.monitors import CLOCK_SCHEMA, FILES_SCHEMA, _run
from gatehouse.streaming.parts import read_parts

INGEST_STORES = {"clock": CLOCK_SCHEMA, "results": RESULT_SCHEMA}


def _deadlines(pipeline: RunPipeline) -> list[tuple[str, object]]:
    """(run_id, latest deadline) per scheduled run, in run_id order."""
    sched = pipeline.landing.schedule
    deadline = F.timestamp_add("MINUTE", F.col("sla_minutes"), F.col("scheduled_at"))
    rows = sched.groupBy("run_id").agg(F.max(deadline).alias("d")).orderBy("run_id").collect()
    return [(r["run_id"], r["d"]) for r in rows]


def _processed(spark: SparkSession, sink: str) -> set[str]:
    return {r[0] for r in ingest_results(spark, sink).select("run_id").distinct().collect()}


def _process_runs(pipeline: RunPipeline, sink: str, runs: list[str]) -> None:
    if runs:
        (pipeline.process(runs, attempt="stream").result.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{sink}/results"))


def stream_ingest(spark: SparkSession, source: str, pipeline: RunPipeline, sink: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  input_ended: bool = False):
    """Process the runs that are due; with ``input_ended`` all others too, once
    everything that is there has been read."""
    deadlines = _deadlines(pipeline)
    reader = spark.readStream.schema(FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    entries = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.max("modified_at").alias("clock")).write.mode("overwrite") \
             .parquet(f"{sink}/clock/batch={batch_id}")
        clock = read_parts(spark, f"{sink}/clock", CLOCK_SCHEMA).agg(F.max("clock")).first()[0]
        done = _processed(spark, sink)
        due = [r for r, d in deadlines if r not in done and clock is not None and d is not None
               and clock >= d]
        _process_runs(pipeline, sink, due)

    query = _run(entries, handle, f"{sink}/_checkpoint", available_now)
    if available_now and input_ended:
        finish(pipeline, sink)
    return query


def finish(pipeline: RunPipeline, sink: str) -> None:
    """Process every scheduled run not yet processed (the input has ended)."""
    done = _processed(pipeline.spark, sink)
    rest = [r for r, _ in _deadlines(pipeline) if r not in done]
    _process_runs(pipeline, sink, rest)


def ingest_results(spark: SparkSession, sink: str) -> DataFrame:
    return read_parts(spark, f"{sink}/results", RESULT_SCHEMA)
