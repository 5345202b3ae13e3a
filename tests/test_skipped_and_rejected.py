"""Batches that the gate kept out: loading skipped ones later, reports on rejected
rows, withheld appointments, and what is left when a stage breaks. All deliveries
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gatehouse import jobs
from gatehouse.contracts import CONTRACTS, DATASETS
from gatehouse.operators.checks import BatchChecks
from gatehouse.operators.rejections import rejected_rows
from gatehouse.plans.pipeline import RunPipeline
from gatehouse.plans.warehouse import Warehouse
from gatehouse.sources.landing import FILES_SCHEMA, SCHEDULE_SCHEMA, Landing, raw_schema
from tests.test_gate_cases import good_rows, uid
from tests.test_plans import plan_text

RUNS = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22", "2024-01-29"]
CLOCK = dt.datetime(2024, 6, 1, 12, 0)


def changed(dataset: str, **values) -> list[dict]:
    return [{**row, **values} if k == 1 else row for k, row in enumerate(good_rows(dataset))]


def encounters(first: int) -> list[dict]:
    return [{**row, "id": uid(first + k)} for k, row in enumerate(good_rows("encounters"))]


# What differs from a good delivery: patients are bad in the first, third and last run; payers are
# missing in the third, and its successor has payers but bad clinics, so that clinics' dependents are skipped.
DELIVERED = {
    (RUNS[0], "patients"): changed("patients", gender="X", birthdate=" "),
    (RUNS[0], "encounters"): encounters(1000),
    (RUNS[1], "encounters"): encounters(1001),
    (RUNS[2], "patients"): changed("patients", deathdate="1900-01-01"),
    (RUNS[2], "encounters"): encounters(3000),
    (RUNS[2], "payers"): None,
    (RUNS[3], "organizations"): changed("organizations", id="no id"),
    (RUNS[3], "encounters"): encounters(4000),
    (RUNS[4], "patients"): good_rows("patients") + good_rows("patients", 1),
    (RUNS[4], "encounters"): encounters(5000) + [{"bad_line": "cut, off"}],
    (RUNS[4], "conditions"): [{**good_rows("conditions")[0], "encounter": "NA"}, {**good_rows("conditions")[0], "encounter": None}],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    schedule, files = [], []
    for name in DATASETS:
        columns = [c.split("`")[1] for c in raw_schema(name).split(", ")]
        rows = []
        for run in RUNS:
            delivered = DELIVERED.get((run, name), good_rows(name))
            schedule.append((run, name, f"{name}_*.csv", dt.datetime.fromisoformat(run) + dt.timedelta(7), 60))
            if delivered is not None:
                files.append((f"/drop/weekly/{run}/{name}_1.csv", f"{name}_1.csv", False, 1, schedule[-1][3], ",".join(CONTRACTS[name].header)))
                rows += [tuple({"run_id": run, **r}.get(c) for c in columns) for r in delivered]
        spark.createDataFrame(rows, raw_schema(name)).coalesce(1).write.parquet(f"{root}/raw_{name}.parquet")
    spark.createDataFrame(schedule, SCHEDULE_SCHEMA).write.parquet(f"{root}/delivery_schedule.parquet")
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{root}/delivery_files.parquet")
    return root


def rows(df) -> list[tuple]:
    return sorted(map(str, (tuple(r) for r in df.collect())))


def test_skipped_batches_are_caught_up_once(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipe = RunPipeline(Landing(spark, folder), wh)
    pipe.process(clock=CLOCK)
    before = {r["encounter_id"] for r in wh.read_table("fct_appointments").collect()}
    assert before == {uid(1001 + k) for k in range(3)}
    found = {(r.run_id, r.dataset): (r.blocked_by, r.released_by, r.loaded_rows) for r in pipe.catch_up(CLOCK).collect()}
    assert found == {
        (RUNS[0], "encounters"): (["patients"], RUNS[1], 3),
        (RUNS[0], "conditions"): (["patients"], RUNS[1], 3),
        # Payers come with the fourth run, patients too; that run's own skipped batches release nothing.
        (RUNS[2], "encounters"): (["patients", "payers"], RUNS[3], 3),
        (RUNS[2], "conditions"): (["patients", "payers"], RUNS[3], 3),
        (RUNS[3], "providers"): (["organizations"], RUNS[4], 3),
        (RUNS[3], "encounters"): (["organizations"], RUNS[4], 3),
        (RUNS[3], "conditions"): (["organizations"], RUNS[4], 3),
    }
    loaded = {r["encounter_id"] for r in wh.read_table("fct_appointments").collect()}
    assert loaded == before | {uid(n + k) for n in (1000, 3000, 4000) for k in range(3)}
    events = wh.read_audit().filter("stage = 'LOAD'").groupBy("run_id", "dataset").agg(
        F.sort_array(F.collect_list("status")).alias("s")).collect()
    assert {(r.run_id, r.dataset) for r in events if list(r.s) == ["SKIPPED", "SUCCESS"] or list(r.s) == ["SUCCESS", "SKIPPED"]} == set(found)
    state = [rows(wh.read_raw(d)) for d in DATASETS] + [rows(t) for t in wh.read_model().values()]
    audit = wh.read_audit().count()
    pipe.catch_up(CLOCK)
    assert state == [rows(wh.read_raw(d)) for d in DATASETS] + [rows(t) for t in wh.read_model().values()]
    assert wh.read_audit().count() == audit
    assert pipe._incomplete_before("2025-01-01") == []


def test_late_snapshot_keeps_newer_dimension_rows(spark, folder, tmp_path):
    """The fourth run's clinicians come in after those of the fifth."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipe = RunPipeline(Landing(spark, folder), wh)
    pipe.process(clock=CLOCK)
    newest = rows(wh.read_table("dim_providers"))
    pipe.catch_up(CLOCK)
    assert rows(wh.read_table("dim_providers")) == newest
    assert wh.read_raw("providers").filter(F.col("_run_id") == RUNS[3]).count() == 3


def test_rejected_rows_name_their_rules(spark, folder):
    found = {}
    for r in jobs.rejection_report(spark, folder).collect():
        key = r.row_values[0] if len(r.row_values) == 1 else r.row_values[CONTRACTS[r.dataset].columns.index("encounter" if r.dataset == "conditions" else "id")]
        found.setdefault((r.run_id, r.dataset), []).append((key, r.broken_rules))
    assert {k: sorted(v, key=str) for k, v in found.items()} == {
        (RUNS[0], "patients"): [(uid(401), ["allowed_values:gender", "mandatory_fields:birthdate"])],
        (RUNS[2], "patients"): [(uid(401), ["chronology"])],
        (RUNS[3], "organizations"): [("no id", ["id_format"])],
        (RUNS[4], "patients"): [(uid(400), ["duplicates"])] * 2,
        (RUNS[4], "encounters"): [("cut, off", ["parseability"])],
        # A null token and a null are equal as parts of a key.
        (RUNS[4], "conditions"): [("NA", ["duplicates", "mandatory_fields:encounter"]), (None, ["duplicates", "mandatory_fields:encounter"])],
    }


def test_rejected_rows_are_not_shuffled_by_run(spark, folder):
    land = Landing(spark, folder)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if all tables were large
    try:
        plan = plan_text(rejected_rows(BatchChecks(land.raws(), land.schedule, land.files)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.findall(r"SortMergeJoin \[run_id#\d+\], \[run_id#\d+\], Left(?:Semi|Anti)", plan)


def test_withheld_appointments(spark, folder):
    found = [tuple(r) for r in jobs.withheld_appointments(spark, folder).collect()]
    # uid(1001) and uid(1002) were delivered again by the second run, whose batch is valid.
    assert found == [(dt.date(2024, 1, 1), 13, 3, 10, [RUNS[0], *RUNS[2:]], 3 / 13)]


def test_quarantine_takes_as_many_jobs_for_one_batch_as_for_many(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = spark.createDataFrame([(f"run {k % 8}", f"v{k}") for k in range(80)], "run_id string, value string")

    def jobs_for(group: str, count: int) -> int:
        spark.sparkContext.setJobGroup(group, group)
        wh.write_folders(table, "run_id", {f"run {k}": f"{group}/{k}/x" for k in range(count)})
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for("one", 1) == jobs_for("many", 8)
    for k in range(8):
        assert rows(spark.read.parquet(wh.path(f"many/{k}/x"))) == rows(table.filter(F.col("run_id") == f"run {k}"))
    # Written again, a folder holds the new rows only.
    wh.write_folders(table.filter("value < 'v3'"), "run_id", {"run 0": "many/0/x", "run 9": "many/9/x"})
    assert rows(spark.read.parquet(wh.path("many/0/x"))) == rows(table.filter("run_id = 'run 0' AND value < 'v3'"))
    assert spark.read.parquet(wh.path("many/9/x")).count() == 0


@pytest.mark.parametrize("broken, finished", [
    ("write_manifest", {"SENSING"}),
    ("write_raw", {"SENSING", "PRE_VALIDATION"}),
    ("read_model", {"SENSING", "PRE_VALIDATION", "LOAD"}),
    ("stored_columns", {"SENSING", "PRE_VALIDATION", "LOAD"}),
])
def test_a_broken_stage_leaves_the_events_before_it(spark, folder, tmp_path, monkeypatch, broken, finished):
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def fail(*args, **kwargs):
        raise RuntimeError("disk full")

    monkeypatch.setattr(wh, broken, fail)
    with pytest.raises(RuntimeError):
        RunPipeline(Landing(spark, folder), wh).process(RUNS[:2], clock=CLOCK)
    audit = wh.read_audit()
    assert {r["stage"] for r in audit.collect()} == finished | {"TASK"}
    assert wh.read_outbox().filter("event = 'TASK_ERROR'").count() == 2


def test_a_lost_fact_partition_fails_reconciliation(spark, folder):
    from gatehouse.operators.assertions import reconciliation
    raw, fct = Landing(spark, folder).raw("encounters"), jobs.fct_appointments(spark, folder)
    whole = jobs.reconciliation(spark, folder).collect()
    lost = reconciliation(fct.filter(F.col("_run_id") != RUNS[1]), raw).collect()
    assert [r for r in whole if tuple(r) not in {tuple(x) for x in lost}] == [r for r in whole if r[0] == RUNS[1]]
