"""Versions of patients, reidentification, readmissions and comorbidity, on
rows made up for the tests and against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from gatehouse.operators import patients
from gatehouse.operators.marts import MODEL_SCHEMAS, dim_patients
from gatehouse.operators.staging import stg_patients
from gatehouse.sources.landing import raw_schema


def raw_patients(spark, rows: list[dict]):
    columns = [c.split("`")[1] for c in raw_schema("patients").split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], raw_schema("patients"))


def test_a_value_that_returns_makes_a_new_version(spark):
    cities = ["Bonn", " Bonn ", "Kiel", None, "Bonn"]
    rows = [{"run_id": f"r{k}", "id": "a", "city": c, "income": str(k), "healthcare_expenses": f"{k}.5"}
            for k, c in enumerate(cities) if c] + [{"run_id": "r4", "id": "a", "city": "Bonn"},
                                                   {"run_id": "r1", "id": "A", "gender": "f"}, {"run_id": "r1", "city": "Kiel"}]
    raw = raw_patients(spark, rows)
    history = patients.patient_history(raw)
    found = sorted((r.patient_key, r.version, r.first_run, r.last_run, r.next_run, r.city, r.gender) for r in history.collect())
    assert found == [("A", 1, "r1", "r1", None, None, "F"), ("a", 1, "r0", "r1", "r2", "Bonn", None),
                     ("a", 2, "r2", "r2", "r4", "Kiel", None), ("a", 3, "r4", "r4", None, "Bonn", None)]
    now = history.filter("next_run IS NULL").select("patient_key", *patients.TRACKED)
    assert sorted(map(str, now.collect())) == sorted(map(str, dim_patients(stg_patients(raw)).filter("patient_key IS NOT NULL")
                                                         .select("patient_key", *patients.TRACKED).collect()))
    assert patients.patient_history(raw.limit(0)).count() == 0


def test_reidentification_counts_every_choice_of_details(spark):
    rng = random.Random(4)
    rows = [tuple(rng.choice(["x", "X", None, "y "]) for _ in range(3)) for _ in range(40)] + [("only", None, None)]
    table = spark.createDataFrame(rows, "zip string, gender string, race string")
    expected = {}
    for size in (1, 2, 3):
        for chosen in itertools.combinations(range(3), size):
            n = Counter(tuple(r[k] for k in chosen) for r in rows)
            alone = sum(c == 1 for c in n.values())
            expected[",".join(("zip", "gender", "race")[k] for k in chosen)] = (41, len(n), min(n.values()), alone, alone / 41)
    found = patients.reidentification_risk(table, ("zip", "gender", "race"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert patients.reidentification_risk(table.limit(0), ("zip", "gender")).count() == 0


def test_readmissions_match_a_comparison_of_all_stays(spark):
    rng = random.Random(7)
    day = dt.timedelta(days=1)
    columns = [c.strip().split(" ")[0] for c in MODEL_SCHEMAS["fct_appointments"].replace("decimal(18,2)", "x").split(",")]
    rows = []
    for k in range(260):
        start = dt.datetime(2023, 12, 1) + rng.choice([0, 1, 29, 30, 31, 45, 60, 90, 91]) * day + rng.choice([0, 0, 1]) * dt.timedelta(seconds=1)
        rows.append({"encounter_id": f"e{k % 250}" if k % 31 else None, "patient_key": rng.choice([*"abcdefghijklmnopq", None]),
                     "clinic_key": rng.choice(["c1", "c2", None]), "start_ts": start, "encounter_class": rng.choice(["inpatient"] * 4 + ["home"]),
                     "stop_ts": rng.choice([start, start, start + day, start + 3 * day, start - day, None]), "_run_id": f"r{k // 250}"})
    latest = {r["encounter_id"]: r for r in rows if r["encounter_id"]}
    stays = [r for r in latest.values() if r["encounter_class"] == "inpatient" and r["patient_key"] and r["stop_ts"] and r["stop_ts"] >= r["start_ts"]]
    expected = defaultdict(lambda: [0, 0])
    for s in stays:
        expected[s["clinic_key"]][0] += 1
        expected[s["clinic_key"]][1] += any(o is not s and o["patient_key"] == s["patient_key"] and
                                            s["stop_ts"] <= o["start_ts"] <= s["stop_ts"] + 30 * day for o in stays)
    fct = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], MODEL_SCHEMAS["fct_appointments"])
    found = patients.clinic_readmissions(fct).collect()
    assert {r.clinic_key: [r.stays, r.readmitted] for r in found} == dict(expected)
    assert all(r.readmission_rate == r.readmitted / r.stays for r in found)
    assert patients.clinic_readmissions(fct.limit(0)).count() == 0


def test_comorbid_diagnoses_match_counted_pairs(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["p1", "p2", "p3", "p4", "P4", None]), rng.choice(["10", "9", "é", "Z", "a", None])) for _ in range(40)]
    rows += [("busy", str(k)) for k in range(60)] + [("twin", str(k)) for k in range(60)]
    codes = defaultdict(set)
    for patient, code in rows:
        if patient and code:
            codes[patient].add(code)
    single = Counter(c for own in codes.values() for c in own)
    pairs = Counter(p for own in codes.values() for p in itertools.combinations(sorted(own), 2))
    expected = {(a, b): (n, single[a], single[b], round(n * len(codes) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}
    table = spark.createDataFrame(rows, "patient_key string, condition_code string")
    found = patients.comorbid_diagnoses(table).collect()
    assert {(r.code_a, r.code_b): (r.patients, r.patients_a, r.patients_b, round(r.lift, 9)) for r in found} == expected
    assert len(found) == len(expected)
    assert patients.comorbid_diagnoses(table.limit(0)).count() == 0
