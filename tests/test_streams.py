"""Streams agree with their batch counterparts after all input has arrived,
across several micro-batches, a restart and replayed rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatehouse.operators import audit, delivery
from gatehouse.plans.pipeline import RunPipeline
from gatehouse.plans.warehouse import Warehouse
from gatehouse.sources.landing import Landing
from gatehouse.streaming import ingest, monitors
from tests.conftest import data_root


@pytest.fixture(scope="module")
def land(spark):
    return Landing(spark, os.path.join(data_root(), "sf0.01"))


def _spread(df, folder: str, parts: int, order: str) -> list[str]:
    """Write the rows as ``parts`` files, each its own slice in ``order``."""
    n = df.count()
    ranked = df.withColumn("_slice", (F.percent_rank().over(Window.orderBy(order)) * parts).cast("int"))
    paths = []
    for i in range(parts + 1):
        path = f"{folder}/part-{i:03d}"
        chunk = ranked.filter(F.col("_slice") == i).drop("_slice")
        if chunk.limit(1).count():
            chunk.coalesce(1).write.parquet(path)
            paths.append(path)
    assert sum(len(os.listdir(p)) > 0 for p in paths) and n > 0
    return paths


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_audit_health_stream_with_replays_and_restart(spark, land, tmp_path):
    events = land.audit
    replayed = events.orderBy("seq").limit(40)       # copies of earlier events arrive again later
    source = tmp_path / "audit"
    staged = tmp_path / "staged"
    _spread(events.unionByName(replayed), str(staged), 4, "seq")
    parts = sorted(os.listdir(staged))
    sink = str(tmp_path / "sink")
    os.makedirs(source)
    for p in parts[:2]:
        os.rename(staged / p, source / p)
    monitors.stream_audit_health(spark, str(source) + "/*", sink, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(staged / p, source / p)
    monitors.stream_audit_health(spark, str(source) + "/*", sink, max_files_per_trigger=1)
    assert _rows(monitors.audit_health_view(spark, sink)) == _rows(audit.delivery_health(events))


def test_delivery_monitor_stream(spark, land, tmp_path):
    source = tmp_path / "files"
    _spread(land.files, str(source), 5, "modified_at")
    sink = str(tmp_path / "sink")
    monitors.stream_delivery_monitor(spark, str(source) + "/*", land.schedule, sink,
                                     max_files_per_trigger=1)
    got = monitors.delivery_monitor_view(spark, land.schedule, sink)
    clock = land.files.agg(F.max("modified_at")).first()[0]
    expected = delivery.delivery_sla_check(land.schedule, land.files).filter(
        F.col("path").isNotNull() | (F.col("deadline") < F.lit(clock)))
    assert _rows(got) == _rows(expected)
    alerts = monitors.delivery_alerts(spark, sink)
    assert alerts.count() == alerts.select("run_id", "dataset").distinct().count()
    assert alerts.count() == got.filter("status = 'SLA_MISSED'").count()


def test_ingest_stream_equals_backfill(spark, tmp_path):
    small = Landing(spark, os.path.join(data_root(), "sf0.001"))
    source = tmp_path / "files"
    _spread(small.files, str(source), 3, "modified_at")
    pipe = RunPipeline(small, Warehouse(spark, str(tmp_path / "wh")))
    sink = pipe.warehouse.path("stream")
    parts = sorted(os.listdir(source))
    later = tmp_path / "later"
    os.makedirs(later)
    for p in parts[1:]:
        os.rename(source / p, later / p)
    # The stream stops after the first files, with its results lost, and starts again when the others are there.
    ingest.stream_ingest(spark, str(source) + "/*", pipe, sink, max_files_per_trigger=1)
    if os.path.exists(f"{sink}/results"):
        os.rename(f"{sink}/results", tmp_path / "lost")
    for p in parts[1:]:
        os.rename(later / p, source / p)
    ingest.stream_ingest(spark, str(source) + "/*", pipe, sink, max_files_per_trigger=1, input_ended=True)
    streamed = _rows(ingest.ingest_results(spark, sink))
    batch = RunPipeline(small, Warehouse(spark, str(tmp_path / "wh2"))).backfill()
    assert streamed == _rows(batch)
    audit_rows = pipe.warehouse.read_audit().count()
    assert audit_rows == Warehouse(spark, str(tmp_path / "wh2")).read_audit().count()
    ingest.finish(pipe, sink)                        # nothing left: adds no rows
    assert pipe.warehouse.read_audit().count() == audit_rows
