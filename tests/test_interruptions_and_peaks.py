"""Interrupted attempts, appointments that fail the second gate and peak
loads, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from gatehouse.operators import assertions, audit, patients
from gatehouse.operators.marts import MODEL_SCHEMAS

FACT_COLUMNS = [c.strip().split(" ")[0] for c in MODEL_SCHEMAS["fct_appointments"].replace("(18,2)", "").split(",")]


def fact(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], MODEL_SCHEMAS["fct_appointments"])


def trail(spark, rows: list[tuple]):
    """Events as (run, dataset, stage, status), numbered in order; each is there twice."""
    events = [(run, dataset, stage, status, None, [], None, False, False, dt.datetime(2024, 1, 1), seq)
              for seq, (run, dataset, stage, status) in enumerate(rows, 1)]
    return spark.createDataFrame(events * 2, audit.AUDIT_SCHEMA)


def test_interrupted_attempts(spark):
    start = lambda run: (run, "organizations", "SENSING", "ON_TIME")
    events = trail(spark, [
        start("mended"), ("mended", "organizations", "PRE_VALIDATION", "SUCCESS"),
        start("mended"), ("mended", "organizations", "LOAD", "SUCCESS"), ("mended", None, "POST_VALIDATION", "FAILED"),
        start("broken"), ("broken", "payers", "SENSING", "ON_TIME"), ("broken", "organizations", "LOAD", "SKIPPED"),
        start("empty"), ("empty", "organizations", "LOAD", "SKIPPED"),
        start("halfway"), ("halfway", "organizations", "LOAD", "SUCCESS"), start("halfway"), (*start("halfway")[:3], "SLA_MISSED")])
    found = audit.interrupted_runs(events)
    assert {tuple(r) for r in found.collect()} == {
        ("mended", 1, "PRE_VALIDATION", 2, True), ("broken", 1, "LOAD", 8, False),
        ("halfway", 1, "LOAD", 12, False), ("halfway", 2, "SENSING", 13, False), ("halfway", 3, "SENSING", 14, False)}
    alerts = audit.interruption_alerts(found).collect()
    assert sorted((a.seq, a.event) for a in alerts) == [(n, "TASK_ERROR") for n in (2, 8, 12, 13, 14)]
    assert audit.interrupted_runs(events.limit(0)).count() == 0


def test_appointments_that_fail_the_gate(spark):
    day = dt.datetime(2024, 1, 2)
    rows = fact(spark, [
        {"encounter_id": "good", "patient_key": "p", "encounter_class": "wellness", "_run_id": "r1"},
        {"encounter_id": "late", "patient_key": "q", "start_ts": day, "stop_ts": day - dt.timedelta(1), "_run_id": "r1"},
        {"encounter_id": "nobody", "encounter_class": "unheard of", "_run_id": "r2"},
        {"encounter_id": "case", "patient_key": "P", "clinic_key": "c", "_run_id": "r2"}])
    known = spark.createDataFrame([("p",), ("q",), (None,)], "patient_key string")
    raw = spark.createDataFrame([("r3", "P"), ("r1", "P"), ("r1", "P"), ("r1", "q"), ("r1", None)], "run_id string, id string")
    found = assertions.failing_appointments(rows, known, raw).collect()
    assert sorted((r.encounter_id, r.run_id, r.clinic_key, r.broken_rules, r.patient_runs) for r in found) == [
        ("case", "r2", "c", ["no_orphan_keys"], ["r1", "r3"]), ("late", "r1", None, ["stop_before_start"], []),
        ("nobody", "r2", None, ["categorical_conformance", "no_orphan_keys"], [])]


def test_peak_loads_match_a_count_at_every_moment(spark):
    rng = random.Random(3)
    zero = dt.datetime(2024, 1, 1, 20)
    rows = []
    for _ in range(300):
        start = zero + dt.timedelta(hours=rng.randrange(60))
        rows.append({"clinic_key": rng.choice(["a", "b", "B", None]), "patient_key": rng.choice([*"pqrstuvwxyz", None]), "start_ts": start,
                     "stop_ts": rng.choice([None, start, *(start + dt.timedelta(hours=h) for h in (-1, 1, 1, 2, 3, 30))])})
    there = defaultdict(set)
    for r in rows:
        if r["patient_key"] and r["stop_ts"]:
            for hour in range(int((r["stop_ts"] - r["start_ts"]).total_seconds() // 3600)):
                there[r["clinic_key"], r["start_ts"] + dt.timedelta(hours=hour)].add(r["patient_key"])
    expected = {}
    for clinic in ("a", "b", "B", None):
        load = [len(there[clinic, zero + dt.timedelta(hours=h)]) for h in range(120)]
        first = load.index(max(load))
        after = next(h for h in range(first, 120) if load[h] < max(load))
        expected[clinic] = (max(load), zero + dt.timedelta(hours=first), zero + dt.timedelta(hours=after))
    assert {r[0]: tuple(r)[1:] for r in patients.clinic_peak_load(fact(spark, rows + rows[:50])).collect()} == expected
    assert patients.clinic_peak_load(fact(spark, rows).limit(0)).count() == 0
