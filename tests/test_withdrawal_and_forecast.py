"""Withdrawing a run, reports that settle, forecasts and proposed contracts, on
deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gatehouse import jobs
from gatehouse.contracts import DATASETS
from gatehouse.operators import profile, reports
from gatehouse.plans.pipeline import RunPipeline
from gatehouse.plans.warehouse import Warehouse
from gatehouse.sources.landing import Landing
from tests.test_skipped_and_rejected import CLOCK, RUNS, folder, rows

FACT = "clinic_key string, start_ts timestamp_ntz, total_claim_cost decimal(18,2), _run_id string"


def published(wh: Warehouse) -> list:
    # The load time is the same in all runs of a test.
    return [rows(wh.read_raw(d)) for d in DATASETS] + [rows(t) for t in wh.read_model().values()]


def test_withdrawn_run_leaves_no_trace_in_the_model(spark, folder, tmp_path):
    others = [r for r in RUNS if r != RUNS[1]]
    without = Warehouse(spark, str(tmp_path / "without"))
    RunPipeline(Landing(spark, folder), without).process(others, clock=CLOCK)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipe = RunPipeline(Landing(spark, folder), wh)
    pipe.process(clock=CLOCK)
    complete, events = published(wh), wh.read_audit().count()
    found = {r.table_name: tuple(r)[1:] for r in pipe.withdraw(RUNS[1], CLOCK).collect()}
    # Encounters of all other runs were skipped or rejected.
    assert found["fct_appointments"] == (3, 0, 0)
    assert published(wh) == published(without)
    assert wh.read_audit().filter("stage = 'WITHDRAWAL'").count() == 6 == wh.read_audit().count() - events
    assert rows(wh.read_manifest().filter(F.col("run_id") != RUNS[1])) == rows(without.read_manifest())

    again = pipe.withdraw(RUNS[1], CLOCK).collect()
    assert all(r.rows_before == r.rows_after and not r.reverted_rows for r in again)
    assert wh.read_audit().count() == events + 6
    pipe.process([RUNS[1]], clock=CLOCK)
    assert published(wh) == complete


def test_dimension_rows_go_back_to_the_run_before(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipe = RunPipeline(Landing(spark, folder), wh)
    pipe.process(clock=CLOCK, stop_after="build")
    path = wh.path("raw", "payers", f"_run_id={RUNS[4]}")
    renamed = spark.read.parquet(path).withColumn("name", F.concat("name", F.lit(" Ltd")))
    spark.createDataFrame(renamed.collect(), renamed.schema).write.mode("overwrite").parquet(path)
    pipe._build(set(), {})
    found = {r.table_name: r for r in pipe.withdraw(RUNS[4], CLOCK).collect()}
    payers = found["dim_payers"]
    assert payers.rows_before == payers.rows_after == payers.reverted_rows > 0
    assert found["dim_clinics"].reverted_rows == 0


def test_reports_settle(spark):
    at, money = dt.datetime, Decimal
    fct = spark.createDataFrame([
        ("a", at(2024, 1, 7, 23), None, "r1"), ("a", at(2024, 1, 1), None, "r1"),
        ("b", at(2024, 1, 3), money("2.50"), "r3"), ("b", at(2024, 1, 3), money("2.50"), "r3"),
        ("b", at(2024, 1, 8), money("1.00"), "r3"), (None, None, money("4.00"), "r2")], FACT)
    assert sorted(map(tuple, reports.report_settling(fct).collect()), key=str) == sorted([
        (dt.date(2024, 1, 1), "r1", 2, 2, None, 0.5), (dt.date(2024, 1, 1), "r3", 2, 4, money("5.00"), 1.0),
        (dt.date(2024, 1, 8), "r3", 1, 1, money("1.00"), 1.0), (None, "r2", 1, 1, money("4.00"), 1.0)], key=str)
    assert reports.report_settling(fct.limit(0)).count() == 0


def test_forecast_learns_from_earlier_runs_only(spark):
    day = lambda k: dt.datetime(2024, 1, k, 9)
    learned = [("a", day(1), None, "2024-01-01")] * 4 + [("a", day(10), None, "2024-01-08")] * 2 + [("b", None, None, "2024-01-08")]
    later = [("a", day(9), None, "2024-01-15"), ("c", day(16), None, "2024-01-15")]
    found = reports.clinic_forecast(spark.createDataFrame(learned + later, FACT), "2024-01-08", weeks=2)
    assert sorted(map(tuple, found.collect())) == [
        ("a", dt.date(2024, 1, 15), 3.0), ("a", dt.date(2024, 1, 22), 3.0),
        ("b", dt.date(2024, 1, 15), 0.0), ("b", dt.date(2024, 1, 22), 0.0)]


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    fct = jobs.fct_appointments(spark, sf001).select("clinic_key", "start_ts", "_run_id").checkpoint()
    as_of = sorted(r[0] for r in fct.select("_run_id").distinct().collect())[-5]
    week = F.date_trunc("week", "start_ts").cast("date").alias("appointment_week")
    actual = fct.groupBy("clinic_key", week).agg(F.count("*").alias("n"))
    last = (fct.filter(F.col("_run_id") <= as_of).groupBy("clinic_key").agg(F.count_if(F.date_trunc("week", "start_ts").cast("date") == as_of).alias("last")))
    ours, naive = (reports.clinic_forecast(fct, as_of).join(actual, ["clinic_key", "appointment_week"], "left").join(last, "clinic_key")
                   .fillna(0, ["n"]).agg(F.sum(F.abs(F.col("expected_appointments") - F.col("n"))), F.sum(F.abs(F.col("last") - F.col("n")))).first())
    assert ours <= naive


def test_proposed_contract(spark):
    schema = "run_id string, id string, kind string, owner string, bad_line string"
    pets = [(f"r{r}", f"p{k}", "cat" if k % 2 else "dog", f"o{k % 3}" if k else " ", None) for r in range(2) for k in range(20)]
    pets += [("r0", "p1", "bird", None, "p1,bird"), ("r1", "p99", "newt", "o1", None)]
    owners = [(r, f"o{k}", None) for r in ("r0", "r1") for k in range(3)]
    tables = {"pets": spark.createDataFrame(pets, schema), "owners": spark.createDataFrame(owners, "run_id string, id string, bad_line string"),
              "none": spark.createDataFrame([], "run_id string, id string")}
    assert sorted(map(tuple, profile.propose_contract(tables).collect())) == [
        ("none", "id", False, False, None, []),
        ("owners", "id", True, True, None, []),
        ("pets", "id", True, True, None, []),
        ("pets", "kind", True, False, ["cat", "dog"], []),
        ("pets", "owner", False, False, ["o0", "o1", "o2"], ["owners.id"])]
