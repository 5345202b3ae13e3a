"""Trusted activity on a hand-built landing (values made up for the test):
one clean run, and one run whose loaded encounters break a money rule."""

import datetime as dt

from pyspark.sql import functions as F

from gatehouse import jobs
from gatehouse.contracts import CONTRACTS, DATASETS
from gatehouse.sources.landing import AUDIT_SCHEMA, FILES_SCHEMA, SCHEDULE_SCHEMA
from tests.test_gate_cases import batch, good_rows

RUNS = ("2024-01-01", "2024-01-08")


def test_only_trusted_runs_reach_the_dashboard(spark, scratch):
    for name in DATASETS:
        rows = []
        for i, run in enumerate(RUNS):
            part = good_rows(name)
            if name == "encounters":
                part = [{**r, "id": f"{r['id'][:-1]}{i}"} for r in part]
                if run == RUNS[1]:
                    part[0] = {**part[0], "total_claim_cost": "-5.00"}
            rows.append(batch(spark, name, part, run_id=run))
        rows[0].unionByName(rows[1]).write.parquet(f"{scratch}/{CONTRACTS[name].raw_table}.parquet")
    schedule = [(run, d, f"{d}_*.csv", dt.datetime(2024, 1, 8, 6, 0) + dt.timedelta(days=7 * i), 60)
                for i, run in enumerate(RUNS) for d in DATASETS]
    spark.createDataFrame(schedule, SCHEDULE_SCHEMA).write.parquet(f"{scratch}/delivery_schedule.parquet")
    files = [(f"/drop/weekly/{run}/{d}_{run.replace('-', '')}.csv", f"{d}_{run.replace('-', '')}.csv", False,
              100, dt.datetime(2024, 1, 8, 6, 30) + dt.timedelta(days=7 * i), ",".join(CONTRACTS[d].header))
             for i, run in enumerate(RUNS) for d in DATASETS]
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{scratch}/delivery_files.parquet")
    spark.createDataFrame([], AUDIT_SCHEMA).write.parquet(f"{scratch}/run_audit.parquet")

    result = {(r["run_id"], r["dataset"]): r for r in jobs.backfill_runs(spark, scratch).collect()}
    assert result[(RUNS[0], "encounters")]["trusted"] is True
    assert result[(RUNS[1], "encounters")]["post_status"] == "FAILED"
    assert result[(RUNS[1], "encounters")]["loaded_rows"] == 3

    trusted = jobs.trusted_clinic_activity(spark, scratch).collect()
    everything = jobs.rpt_clinic_activity(spark, scratch)
    assert sum(r["appointment_count"] for r in trusted) == 3
    assert everything.agg(F.sum("appointment_count")).first()[0] == 6
