"""The run pipeline: reruns leave the same data behind, a weekly run equals
the backfill's rows for that run, and the audit trail records every stage."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.audit import run_summary
from gatehouse.plans.pipeline import RunPipeline
from gatehouse.plans.warehouse import Warehouse
from gatehouse.sources.landing import Landing
from tests.conftest import data_root

CLOCK = dt.datetime(2024, 6, 1, 12, 0)


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def backfilled(spark, small, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    pipe = RunPipeline(Landing(spark, small), wh)
    first = _rows(pipe.backfill(clock=CLOCK))
    state1 = {d: _rows(wh.read_raw(d)) for d in ("encounters", "patients")}
    model1 = {t: wh.read_model()[t].count() for t in ("fct_appointments", "dim_patients")}
    audit1 = wh.read_audit().count()
    second = _rows(pipe.backfill(clock=CLOCK))
    return dict(pipe=pipe, wh=wh, first=first, second=second, state1=state1, model1=model1,
                audit1=audit1)


def test_backfill_twice_gives_same_rows_and_data(backfilled):
    b = backfilled
    assert b["first"] == b["second"]
    wh = b["wh"]
    assert {d: _rows(wh.read_raw(d)) for d in ("encounters", "patients")} == b["state1"]
    assert {t: wh.read_model()[t].count() for t in ("fct_appointments", "dim_patients")} == b["model1"]
    assert wh.read_audit().count() == 2 * b["audit1"]


def test_loaded_rows_match_raw_layer(backfilled, spark):
    wh = backfilled["wh"]
    manifest = wh.read_manifest().filter("status = 'VALID'")
    raw_counts = {(r["_run_id"], "encounters"): r["count"]
                  for r in wh.read_raw("encounters").groupBy("_run_id").count().collect()}
    for r in manifest.filter("dataset = 'encounters'").collect():
        assert raw_counts.get((r["run_id"], "encounters"), 0) == r["row_count"]
    rejected_runs = [r["run_id"] for r in
                     wh.read_manifest().filter("dataset = 'encounters' AND status <> 'VALID'").collect()]
    if rejected_runs:
        assert wh.read_raw("encounters").filter(F.col("_run_id").isin(rejected_runs)).count() == 0


def test_audit_order_and_summary(backfilled):
    wh = backfilled["wh"]
    audit = wh.read_audit()
    assert audit.select("seq").distinct().count() == audit.count()
    last = (audit.groupBy("run_id").agg(F.max(F.struct("seq", "stage")).alias("m"))
            .select("m.stage").distinct().collect())
    assert [r[0] for r in last] == ["POST_VALIDATION"]
    summary = {r["run_id"]: r for r in run_summary(audit).collect()}
    result = {r["run_id"]: r for r in backfilled["pipe"].process(
        backfilled["pipe"].scheduled_runs(), clock=CLOCK, attempt="check").result.collect()}
    for run_id, r in result.items():
        assert summary[run_id]["trusted"] == r["trusted"]


def test_weekly_run_equals_backfill_row(spark, small, tmp_path, backfilled):
    pipe = RunPipeline(Landing(spark, small), Warehouse(spark, str(tmp_path / "wh")))
    runs = pipe.scheduled_runs()
    target = runs[len(runs) // 2]
    weekly = _rows(pipe.weekly_run(target, clock=CLOCK))
    expected = [r for r in backfilled["first"] if r[0] == target]
    assert weekly == expected


def test_rerun_with_no_rows_replaces_partition(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = wh.raw_schema("payers")
    row = {f.name: None for f in schema.fields}
    row.update(id="p1", name="Payer", _run_id="2024-01-01", _loaded_at=CLOCK)
    wh.write_raw("payers", spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema),
                 ["2024-01-01"])
    assert wh.read_raw("payers").count() == 1
    wh.write_raw("payers", spark.createDataFrame([], schema), ["2024-01-01"])
    assert wh.read_raw("payers").count() == 0


def test_replayed_audit_append_adds_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    events = spark.createDataFrame(
        [("r1", "payers", "SENSING", "ON_TIME", None, None, None, False, False, CLOCK)],
        "run_id string, dataset string, stage string, status string, row_count bigint, "
        "failed_checks array<string>, quarantine_path string, notified_slack boolean, "
        "notified_email boolean, recorded_at timestamp_ntz")
    assert wh.append_audit(events, "a1")
    assert not wh.append_audit(events, "a1")
    assert wh.append_audit(events, "a2")
    assert [r["seq"] for r in wh.read_audit().orderBy("seq").collect()] == [1, 2]


def test_post_gate_by_run_equals_rebuilding_each_prefix(backfilled):
    """Brute force: for a few runs, rebuild the model from the raw layer up to
    that run and evaluate the single-run rules directly."""
    from gatehouse.operators import assertions, marts
    from gatehouse.plans.postgate import post_gate_by_run

    wh = backfilled["wh"]
    layer = {d: wh.raw_as_landing(d) for d in ("organizations", "providers", "payers", "patients",
                                                "encounters", "conditions")}
    runs = sorted(r[0] for r in layer["encounters"].select("run_id").distinct().collect())
    fast = {(r["run_id"], r["rule"]): (r["passed"], r["observed"])
            for r in post_gate_by_run(layer["encounters"], layer["patients"], wh.read_model(), runs).collect()}
    for run in runs[:: max(1, len(runs) // 3)]:
        prefix = {d: df.filter(F.col("run_id") <= run) for d, df in layer.items()}
        model = marts.star_schema(prefix)
        fct = model["fct_appointments"]
        slow = {
            "no_orphan_keys": assertions.no_orphan_keys(fct, model["dim_patients"]).first()["orphans"],
            "row_count_bounds": fct.count(),
            "freshness": assertions.freshness(fct, run).first()["run_rows"],
            "metric_validity": assertions.metric_validity(fct).first()["any_rule"],
            "categorical_conformance": assertions.categorical_conformance(fct).first()["bad_rows"],
        }
        for rule, observed in slow.items():
            assert fast[(run, rule)][1] == observed, (run, rule)


def test_gate_only_run_writes_its_side_outputs(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = RunPipeline(Landing(spark, small), wh).process(clock=CLOCK, stop_after="gate")
    stages = {r["stage"] for r in wh.read_audit().select("stage").distinct().collect()}
    assert stages == {"SENSING", "PRE_VALIDATION"}
    skipped = out.verdicts.filter("status = 'SKIPPED'").count()
    pre = wh.read_audit().filter("stage = 'PRE_VALIDATION'")
    assert pre.filter("status = 'SKIPPED'").count() == skipped
    assert pre.count() == out.verdicts.count() + skipped          # VALID then SKIPPED rows
    results = spark.read.parquet(wh.path("check_results"))
    assert results.select("run_id").distinct().count() == out.verdicts.select("run_id").distinct().count()
    for r in out.quarantined.collect():
        assert spark.read.parquet(wh.path(r["quarantine_path"])).count() == r["row_count"]
    rejected = wh.read_outbox().filter("event = 'PRE_VALIDATION_FAILED'").count()
    assert rejected == out.verdicts.filter("status = 'REJECTED'").count()
    assert not wh.exists("raw")


def test_sensing_only_run_audits_and_alerts(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = RunPipeline(Landing(spark, small), wh).process(clock=CLOCK, stop_after="sense")
    assert wh.read_audit().count() == out.sla_full.count()
    missed = out.sla_full.filter("status = 'SLA_MISSED'").count()
    assert wh.read_outbox().filter("event = 'SLA_MISSED'").count() == missed


def test_build_publishes_views(spark, backfilled):
    for name in ("stg_encounters", "stg_patients", "rpt_clinic_activity", "rpt_top_diagnoses"):
        assert spark.table(name).count() >= 0
    assert spark.table("rpt_payer_coverage").columns[-1] == "coverage_ratio"


def test_second_gate_judges_the_published_model(backfilled):
    """A lost or doubled fact partition and a stray column must each fail their rule."""
    from gatehouse.plans.postgate import post_gate_by_run

    wh = backfilled["wh"]
    layer = {d: wh.raw_as_landing(d) for d in ("encounters", "patients")}
    model = wh.read_model()
    fct = model["fct_appointments"]
    run = fct.agg(F.max("_run_id")).first()[0]

    def passed(facts, stored=None):
        rows = post_gate_by_run(layer["encounters"], layer["patients"], {**model, "fct_appointments": facts}, [run], stored)
        return {r["rule"]: r["passed"] for r in rows.collect()}

    whole = passed(fct, wh.stored_columns())
    assert whole["freshness"] and whole["reconciliation"] and whole["no_phi_columns"]
    lost = passed(fct.filter(F.col("_run_id") != run))
    assert not lost["freshness"] and not lost["reconciliation"]
    assert not passed(fct.unionByName(fct.filter(F.col("_run_id") == run)))["reconciliation"]
    assert not passed(fct, {"dim_patients": ["patient_key", "ssn"]})["no_phi_columns"]


def test_quarantined_rows_are_those_delivered(spark, small):
    from gatehouse import jobs
    listed = {(r["run_id"], r["dataset"]): r["row_count"] for r in jobs.quarantine_batches(spark, small).collect()}
    stored = jobs.quarantine_contents(spark, small)
    assert {(r["run_id"], r["dataset"]): r["count"] for r in stored.groupBy("run_id", "dataset").count().collect()} == \
        {k: n for k, n in listed.items() if n}
    (run, dataset), _ = max(listed.items(), key=lambda item: item[1])
    raw = Landing(spark, small).raw(dataset).filter(F.col("run_id") == run).drop("run_id", "bad_line")
    got = stored.filter((F.col("run_id") == run) & (F.col("dataset") == dataset)).select("row_values")
    assert sorted(map(str, (list(r[0]) for r in got.collect()))) == sorted(map(str, (list(r) for r in raw.collect())))


def test_row_bounds_can_be_set(spark, small):
    from gatehouse import jobs
    usual = jobs.check_row_count(spark, small).filter("dataset = 'payers'")
    narrow = jobs.check_row_count(spark, small, bounds={"payers": (0, 0)}).filter("dataset = 'payers'")
    assert usual.filter("passed AND row_count > 0").count() > 0
    assert narrow.filter("passed AND row_count > 0").count() == 0


def test_header_checks_read_no_delivered_rows(spark, small):
    from gatehouse import jobs
    for job in (jobs.check_schema, jobs.schema_drift):
        assert "raw_" not in job(spark, small)._jdf.queryExecution().executedPlan().toString()
    plan = jobs.check_duplicate_composite(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "raw_conditions" in plan and "raw_encounters" not in plan
