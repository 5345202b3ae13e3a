"""Audit analytics and delivery profiles agree with their SQL statements."""

import pytest
from pyspark.sql import functions as F

from gatehouse import jobs
from gatehouse.operators import audit_sql as A
from tests.compare import assert_same, duck, rows_of_sql

CASES = [
    ("rejected_or_skipped", A.REJECTED_OR_SKIPPED_SQL, "seq"),
    ("sla_on_time_rate", A.SLA_ON_TIME_RATE_SQL, None),
    ("delivery_health", A.DELIVERY_HEALTH_SQL, None),
    ("check_failure_frequency", A.CHECK_FAILURE_FREQUENCY_SQL, None),
    ("rerun_history", A.RERUN_HISTORY_SQL, None),
    ("stage_timeline", A.STAGE_TIMELINE_SQL, None),
    ("run_summary", A.RUN_SUMMARY_SQL, None),
    ("batch_size_anomalies", A.BATCH_SIZE_ANOMALIES_SQL, None),
    ("encounter_resends", A.ENCOUNTER_RESENDS_SQL, None),
    ("referential_profile", A.REFERENTIAL_PROFILE_SQL, None),
    ("snapshot_changes", A.SNAPSHOT_CHANGES_SQL, None),
    ("matching_children", A.MATCHING_CHILDREN_LATEST_RUN_SQL, None),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql,ordered_by", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, con, name, sql, ordered_by):
    assert_same(getattr(jobs, name)(spark, sf001), con, sql, ordered_by)


def test_alert_outbox_events(spark, sf001, con):
    got = jobs.alert_outbox(spark, sf001)
    assert_same(got.drop("subject", "body"), con, A.ALERT_EVENTS_SQL)
    assert got.filter(F.col("subject").isNull() | F.col("body").isNull()).count() == 0


def test_raw_column_profile_exact_parts_and_estimate(spark, sf001, con):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.raw_column_profile(spark, sf001).collect()}
    cols, rows = rows_of_sql(con, A.RAW_COLUMN_PROFILE_EXACT_SQL)
    assert len(got) == len(rows)
    for row in rows:
        exp = dict(zip(cols, row))
        r = got[(exp["table_name"], exp["column_name"])]
        for k in ("rows", "nulls", "null_tokens", "blanks", "max_length"):
            assert r[k] == exp[k], (exp["table_name"], exp["column_name"], k)
        assert abs(r["distinct_estimate"] - exp["distinct_exact"]) <= 0.05 * exp["distinct_exact"] + 1
