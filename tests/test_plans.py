"""Physical plans: no Python on the data path, no pairing joins, filters and
column pruning reach the Parquet scan, and keyed reductions combine map-side."""

from __future__ import annotations

import pytest

from gatehouse import jobs

READ_ONLY_JOBS = [
    "discover_files", "latest_delivery", "delivery_sla_check", "run_completeness", "read_run_audit",
    "check_parseability", "check_schema", "check_mandatory_fields", "check_id_format",
    "check_allowed_values", "check_chronology", "check_duplicate_ids", "check_duplicate_composite",
    "check_row_count", "validate_contract", "batch_verdict", "cascade_skip", "pre_load_gate",
    "stg_organizations", "stg_providers", "stg_payers", "stg_patients", "stg_encounters",
    "stg_conditions", "minimize_phi", "latest_per_key", "dim_patients", "dim_providers", "dim_clinics",
    "dim_payers", "fct_appointments", "conditions_detail", "dim_date", "star_join", "orphan_rows",
    "matching_children", "rpt_clinic_activity", "rpt_provider_workload", "rpt_payer_coverage",
    "rpt_monthly_trends", "rpt_top_diagnoses", "clinic_volume", "provider_workload_for_run", "payer_mix",
    "kpi_summary", "appointments_by_week_and_class", "approx_clinic_week_patients",
    "claim_cost_quantiles", "no_orphan_keys", "no_phi_columns", "row_count_bounds",
    "no_duplicate_natural_keys", "freshness", "reconciliation", "metric_validity",
    "categorical_conformance", "test_unique", "test_not_null", "test_relationships", "schema_drift",
    "referential_profile", "row_count_profile", "raw_column_profile", "snapshot_changes",
    "encounter_resends", "late_encounters", "batch_size_anomalies", "rejected_or_skipped",
    "sla_on_time_rate", "delivery_health", "check_failure_frequency", "rerun_history", "stage_timeline",
    "run_summary", "alert_outbox", "assign_week", "last_n_periods", "split_into_weeks",
]

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF", "FlatMapCoGroupsInPandas")
PAIRING_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_pairing_joins(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in PYTHON_OPERATORS + PAIRING_JOINS:
        assert op not in text, (name, op)


def test_run_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.provider_workload_for_run(spark, sf0001, run_id="2024-01-08"))
    assert "EqualTo(run_id,2024-01-08)" in text


def test_staging_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.stg_encounters(spark, sf0001))
    scan = [line for line in text.splitlines() if "raw_encounters" in line][0]
    assert "reasoncode" not in scan and "reasondescription" not in scan


def test_latest_row_per_key_combines_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.dim_patients(spark, sf0001))
    partial = text.find("partial_max")
    exchange = text.find("Exchange hashpartitioning(id")
    assert partial != -1 and exchange != -1 and partial > exchange   # printed top-down: partial below
    assert "Window" not in text
