"""The gate on small hand-built deliveries (all names and values made up for
the tests), one behaviour per test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.contracts import CONTRACTS, DATASETS
from gatehouse.operators import delivery, gate
from gatehouse.operators.checks import BatchChecks
from gatehouse.sources.landing import FILES_SCHEMA, SCHEDULE_SCHEMA, raw_schema

RUN = "2024-01-01"
SCHEDULED = dt.datetime(2024, 1, 8, 6, 0)


def uid(n: int) -> str:
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def batch(spark, dataset: str, rows: list[dict], run_id: str = RUN):
    cols = ["run_id", *CONTRACTS[dataset].columns] + (["bad_line"] if CONTRACTS[dataset].has_bad_line else [])
    data = [tuple({"run_id": run_id, **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, raw_schema(dataset))


def good_rows(dataset: str, n: int = 3) -> list[dict]:
    base = {
        "organizations": lambda i: {"id": uid(100 + i), "name": f"Clinic {i}", "zip": "02118"},
        "providers": lambda i: {"id": uid(200 + i), "organization": uid(100), "name": f"Dr {i}", "gender": "F"},
        "payers": lambda i: {"id": uid(300 + i), "name": f"Payer {i}"},
        "patients": lambda i: {"id": uid(400 + i), "birthdate": "1980-01-01", "first": "Ann", "last": "Lee",
                               "gender": "M", "marital": ""},
        "encounters": lambda i: {"id": uid(500 + i), "start": "2024-01-02T09:00:00Z",
                                 "stop": "2024-01-02T10:00:00Z", "patient": uid(400), "organization": uid(100),
                                 "provider": uid(200), "encounterclass": "wellness", "total_claim_cost": "10.00"},
        "conditions": lambda i: {"start": "2024-01-02", "patient": uid(400), "encounter": uid(500),
                                 "code": str(1000 + i)},
    }[dataset]
    return [base(i) for i in range(n)]


def landing(spark, overrides: dict | None = None, missing: tuple = (), headers: dict | None = None,
            arrivals: dict | None = None):
    overrides = overrides or {}
    raws = {d: batch(spark, d, overrides.get(d, good_rows(d))) for d in DATASETS}
    schedule = spark.createDataFrame(
        [(RUN, d, f"{d}_*.csv", SCHEDULED, 60) for d in DATASETS], SCHEDULE_SCHEMA)
    files = []
    for d in DATASETS:
        if d in missing:
            continue
        header = (headers or {}).get(d, ",".join(CONTRACTS[d].header))
        arrived = (arrivals or {}).get(d, dt.datetime(2024, 1, 8, 6, 30))
        files.append((f"/drop/weekly/{RUN}/{d}_20240101.csv", f"{d}_20240101.csv", False, 100, arrived, header))
    return raws, schedule, spark.createDataFrame(files, FILES_SCHEMA)


def verdicts(spark, **kw) -> dict[str, tuple]:
    raws, schedule, files = landing(spark, **kw)
    rows = gate.pre_load_gate(BatchChecks(raws, schedule, files)).collect()
    return {r["dataset"]: (r["status"], r["row_count"], list(r["failed_checks"])) for r in rows}


def test_clean_delivery_is_valid(spark):
    v = verdicts(spark)
    assert {d: s for d, (s, _, _) in v.items()} == {d: "VALID" for d in DATASETS}
    assert v["patients"][1] == 3


@pytest.mark.parametrize("change,family", [
    ({"birthdate": ""}, "mandatory_fields"),
    ({"id": "not-a-uuid"}, "id_format"),
    ({"gender": "X"}, "allowed_values"),
    ({"deathdate": "1900-01-01"}, "chronology"),
])
def test_one_bad_patient_fails_one_family(spark, change, family):
    rows = good_rows("patients")
    rows[1] = {**rows[1], **change}
    v = verdicts(spark, overrides={"patients": rows})
    assert v["patients"][0] == "REJECTED" and v["patients"][2] == [family]
    assert v["encounters"][0] == "SKIPPED" and v["conditions"][0] == "SKIPPED"
    assert v["organizations"][0] == v["providers"][0] == v["payers"][0] == "VALID"


def test_shared_id_fails_duplicates(spark):
    rows = good_rows("patients")
    rows[2] = {**rows[2], "id": rows[0]["id"]}
    assert verdicts(spark, overrides={"patients": rows})["patients"][2] == ["duplicates"]


def test_null_id_fails_mandatory_and_format(spark):
    rows = good_rows("organizations", 1) + [{"name": "No id"}]
    assert verdicts(spark, overrides={"organizations": rows})["organizations"][2] == \
        ["mandatory_fields", "id_format"]


def test_missing_file_and_header_only_batches(spark):
    v = verdicts(spark, missing=("payers",), overrides={"conditions": [], "payers": []})
    assert v["payers"] == ("REJECTED", 0, ["file_missing"])
    assert v["conditions"][0] == "SKIPPED"          # encounters depend on payers
    v = verdicts(spark, overrides={"conditions": []})
    assert v["conditions"] == ("VALID", 0, [])
    v = verdicts(spark, overrides={"patients": []})
    assert v["patients"] == ("REJECTED", 0, ["row_count_sanity"])


def test_truncated_snapshot_still_passes(spark):
    assert verdicts(spark, overrides={"patients": good_rows("patients", 1)})["patients"][0] == "VALID"


def test_unparseable_line_rejects_on_parseability_alone(spark):
    rows = good_rows("encounters") + [{"bad_line": 'x,"unterminated'}]
    v = verdicts(spark, overrides={"encounters": rows})
    assert v["encounters"] == ("REJECTED", 0, ["parseability"])
    assert v["conditions"][0] == "SKIPPED"


def test_header_lacking_a_column_fails_schema(spark):
    header = ",".join(c for c in CONTRACTS["patients"].header if c != "SUFFIX")
    assert verdicts(spark, headers={"patients": header})["patients"][2] == ["schema"]


def test_repeat_counting(spark):
    raws, schedule, files = landing(spark, overrides={
        "patients": good_rows("patients") + [good_rows("patients")[0]] * 2,
        "conditions": good_rows("conditions") + [good_rows("conditions")[0]] * 2})
    checks = BatchChecks(raws, schedule, files)
    ids = {r["dataset"]: r["violations"] for r in checks.duplicate_keys(composite=False).collect()}
    assert ids["patients"] == 1
    comp = checks.duplicate_keys(composite=True).collect()
    assert comp[0]["violations"] == 3


@pytest.mark.parametrize("stop,passes", [("2024-01-02T09:00:00Z", True), (None, True), ("junk", True),
                                         ("2024-01-01T09:00:00Z", False), ("01/02/2024 08:59", False)])
def test_chronology_edges(spark, stop, passes):
    rows = good_rows("encounters", 1)
    rows[0] = {**rows[0], "stop": stop}
    raws, schedule, files = landing(spark, overrides={"encounters": rows})
    r = BatchChecks(raws, schedule, files).chronology().filter(F.col("dataset") == "encounters").first()
    assert r["passed"] is passes


def test_sla_boundary(spark):
    deadline = SCHEDULED + dt.timedelta(minutes=60)
    _, schedule, files = landing(spark, arrivals={"organizations": deadline,
                                                  "payers": deadline + dt.timedelta(seconds=1)})
    rows = {r["dataset"]: r for r in delivery.delivery_sla_check(schedule, files).collect()}
    assert rows["organizations"]["status"] == "ON_TIME" and rows["organizations"]["minutes_late"] == 0
    assert rows["payers"]["status"] == "SLA_MISSED" and rows["payers"]["minutes_late"] == 1


def test_cascade_is_idempotent_and_order_free(spark):
    rows = good_rows("organizations")
    rows[0] = {**rows[0], "id": "bad"}
    raws, schedule, files = landing(spark, overrides={"organizations": rows})
    once = gate.cascade_skip(gate.batch_verdict(BatchChecks(raws, schedule, files)))
    twice = gate.cascade_skip(once.drop("blocked_by"))
    assert sorted(once.collect()) == sorted(twice.collect())
    statuses = {r["dataset"]: (r["status"], list(r["blocked_by"])) for r in once.collect()}
    assert statuses["providers"] == ("SKIPPED", ["organizations"])
    assert statuses["conditions"] == ("SKIPPED", ["organizations"])
    shuffled = {d: df.repartition(3).orderBy(F.rand(7)) for d, df in raws.items()}
    again = gate.pre_load_gate(BatchChecks(shuffled, schedule, files)).collect()
    assert sorted(again) == sorted(gate.pre_load_gate(BatchChecks(raws, schedule, files)).collect())


def test_delivery_matching_edges(spark):
    t = dt.datetime(2024, 1, 8, 6, 30)
    schedule = spark.createDataFrame(
        [(RUN, d, f"{d}_*.csv", SCHEDULED, 60) for d in ("payers", "patients", "providers")], SCHEDULE_SCHEMA)
    base = f"/drop/weekly/{RUN}"
    files = spark.createDataFrame([
        (f"{base}/payers_a.csv", "payers_a.csv", False, 10, t, "Id"),
        (f"{base}/payers_b.csv", "payers_b.csv", False, 10, t, "Id"),          # same instant, greater path
        (f"{base}/patients_x.csv.part", "patients_x.csv.part", False, 0, t, None),
        (f"{base}/patients_dir.csv", "patients_dir.csv", True, 0, t, None),
        (f"{base}/Providers_x.csv", "Providers_x.csv", False, 10, t, "Id"),
        ("/drop/weekly/2024-01-08/providers_x.csv", "providers_x.csv", False, 10, t, "Id"),
    ], FILES_SCHEMA)
    latest = {r["dataset"]: r for r in delivery.latest_delivery(schedule, files).collect()}
    assert set(latest) == {"payers"}
    assert latest["payers"]["path"].endswith("payers_b.csv") and latest["payers"]["candidates"] == 2
    done = delivery.run_completeness(schedule, files).first()
    assert (done["expected"], done["delivered"], list(done["missing_datasets"]), done["complete"]) == \
        (3, 1, ["patients", "providers"], False)
