"""Staging models, the star schema and the reports agree with their SQL
statements on the sf0.01 landing folder."""

import pytest

from gatehouse import jobs
from gatehouse.operators import models_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("stg_organizations", S.STG_ORGANIZATIONS_SQL, None),
    ("stg_providers", S.STG_PROVIDERS_SQL, None),
    ("stg_payers", S.STG_PAYERS_SQL, None),
    ("stg_patients", S.STG_PATIENTS_SQL, None),
    ("stg_encounters", S.STG_ENCOUNTERS_SQL, None),
    ("stg_conditions", S.STG_CONDITIONS_SQL, None),
    ("minimize_phi", S.MINIMIZE_PHI_SQL, None),
    ("dim_patients", S.DIM_PATIENTS_SQL, None),
    ("dim_providers", S.DIM_PROVIDERS_SQL, None),
    ("dim_clinics", S.DIM_CLINICS_SQL, None),
    ("dim_payers", S.DIM_PAYERS_SQL, None),
    ("fct_appointments", S.FCT_APPOINTMENTS_SQL, None),
    ("conditions_detail", S.CONDITIONS_DETAIL_SQL, None),
    ("dim_date", S.DIM_DATE_SQL, None),
    ("rpt_clinic_activity", S.RPT_CLINIC_ACTIVITY_SQL, None),
    ("rpt_provider_workload", S.RPT_PROVIDER_WORKLOAD_SQL, None),
    ("rpt_payer_coverage", S.RPT_PAYER_COVERAGE_SQL, None),
    ("rpt_monthly_trends", S.RPT_MONTHLY_TRENDS_SQL, None),
    ("rpt_top_diagnoses", S.RPT_TOP_DIAGNOSES_SQL, "diagnosis_count"),
    ("clinic_volume", S.CLINIC_VOLUME_SQL, "appointments"),
    ("payer_mix", S.PAYER_MIX_SQL, "appointments"),
    ("kpi_summary", S.KPI_SUMMARY_SQL, None),
    ("appointments_by_week_and_class", S.APPOINTMENTS_BY_WEEK_AND_CLASS_SQL, None),
    ("star_join", S.STAR_JOIN_SQL, None),
    ("no_orphan_keys", S.NO_ORPHAN_KEYS_SQL, None),
    ("row_count_bounds", S.ROW_COUNT_BOUNDS_SQL, None),
    ("no_duplicate_natural_keys", S.NO_DUPLICATE_NATURAL_KEYS_SQL, None),
    ("metric_validity", S.METRIC_VALIDITY_SQL, None),
    ("categorical_conformance", S.CATEGORICAL_CONFORMANCE_SQL, None),
    ("reconciliation", S.RECONCILIATION_SQL, None),
    ("orphan_rows", S.ORPHAN_ROWS_SQL, None),
    ("assign_week", S.ASSIGN_WEEK_SQL, None),
    ("last_n_periods", S.LAST_N_PERIODS_SQL, None),
    ("split_into_weeks", S.SPLIT_INTO_WEEKS_SQL, None),
    ("late_encounters", S.LATE_ENCOUNTERS_SQL, None),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql,ordered_by", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, con, name, sql, ordered_by):
    assert_same(getattr(jobs, name)(spark, sf001), con, sql, ordered_by)
