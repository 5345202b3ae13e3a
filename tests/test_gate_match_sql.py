"""Delivery matching and every gate check agree with their SQL statements on
the sf0.01 landing folder, whose batches include broken ones."""

import pytest

from gatehouse import jobs
from gatehouse.operators import gate_sql as G
from tests.compare import assert_same, duck

CASES = [
    ("discover_files", G.DISCOVER_FILES_SQL),
    ("latest_delivery", G.LATEST_DELIVERY_SQL),
    ("delivery_sla_check", G.DELIVERY_SLA_CHECK_SQL),
    ("run_completeness", G.RUN_COMPLETENESS_SQL),
    ("check_parseability", G.CHECK_PARSEABILITY_SQL),
    ("check_schema", G.CHECK_SCHEMA_SQL),
    ("check_mandatory_fields", G.CHECK_MANDATORY_FIELDS_SQL),
    ("check_id_format", G.CHECK_ID_FORMAT_SQL),
    ("check_allowed_values", G.CHECK_ALLOWED_VALUES_SQL),
    ("check_chronology", G.CHECK_CHRONOLOGY_SQL),
    ("check_duplicate_ids", G.CHECK_DUPLICATE_IDS_SQL),
    ("check_duplicate_composite", G.CHECK_DUPLICATE_COMPOSITE_SQL),
    ("check_row_count", G.CHECK_ROW_COUNT_SQL),
    ("validate_contract", G.VALIDATE_CONTRACT_SQL),
    ("batch_verdict", G.BATCH_VERDICT_SQL),
    ("cascade_skip", G.CASCADE_SKIP_SQL),
    ("pre_load_gate", G.PRE_LOAD_GATE_SQL),
    ("schema_drift", G.SCHEMA_DRIFT_SQL),
    ("row_count_profile", G.ROW_COUNT_PROFILE_SQL),
    ("check_results", G.CHECK_RESULTS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, con, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), con, sql)


def test_gate_rejects_and_skips_something(spark, sf001):
    """The landing folder has broken batches: verdicts must not be all VALID."""
    statuses = {r["status"] for r in jobs.pre_load_gate(spark, sf001).collect()}
    assert {"VALID", "REJECTED", "SKIPPED"} <= statuses
