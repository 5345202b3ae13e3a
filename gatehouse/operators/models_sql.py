"""Expected results of the staging models, the star schema and the reports,
stated in DuckDB SQL over the landing tables (registered as views under
their names). Tests compare each Spark job with its statement here.
"""

from __future__ import annotations

from gatehouse.contracts import ENCOUNTER_CLASSES
from gatehouse.functions import duckdb_sql as q


def _latest(table: str, cols: list[str]) -> str:
    """Last delivered row per id; ties broken by the greatest values."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    return (f"SELECT id, run_id, {', '.join(cols)} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, {order}) = 1")


_ORG_COLS = ["name", "address", "city", "state", "zip", "lat", "lon", "phone", "revenue",
             "utilization", "npi"]
_PROV_COLS = ["organization", "name", "gender", "speciality", "city", "state", "zip",
              "encounters", "procedures", "npi"]
_PAYER_COLS = ["name", "ownership", "state_headquartered", "amount_covered", "amount_uncovered",
               "covered_encounters", "uncovered_encounters", "unique_customers"]
_PATIENT_COLS = ["birthdate", "deathdate", "marital", "race", "ethnicity", "gender", "city", "state",
                 "county", "fips", "zip", "healthcare_expenses", "healthcare_coverage"]

STG_ORGANIZATIONS_SQL = f"""
SELECT id AS organization_id, {q.clean('name')} AS organization_name, {q.clean('address')} AS address,
       {q.clean('city')} AS city, {q.clean('state')} AS state, {q.clean('zip')} AS zip,
       {q.double('lat')} AS latitude, {q.double('lon')} AS longitude, {q.clean('phone')} AS phone,
       {q.money('revenue')} AS revenue, {q.whole('utilization')} AS utilization, {q.clean('npi')} AS npi,
       run_id AS _run_id
FROM ({_latest('raw_organizations', _ORG_COLS)}) t
"""

STG_PROVIDERS_SQL = f"""
SELECT id AS provider_id, organization AS organization_id, {q.clean('name')} AS provider_name,
       upper({q.clean('gender')}) AS gender, {q.clean('speciality')} AS speciality,
       {q.clean('city')} AS city, {q.clean('state')} AS state, {q.clean('zip')} AS zip,
       {q.whole('encounters')} AS lifetime_encounters, {q.whole('procedures')} AS lifetime_procedures,
       {q.clean('npi')} AS npi, run_id AS _run_id
FROM ({_latest('raw_providers', _PROV_COLS)}) t
"""

STG_PAYERS_SQL = f"""
SELECT id AS payer_id, {q.clean('name')} AS payer_name, upper({q.clean('ownership')}) AS ownership,
       {q.clean('state_headquartered')} AS state_headquartered,
       {q.money('amount_covered')} AS amount_covered, {q.money('amount_uncovered')} AS amount_uncovered,
       {q.whole('covered_encounters')} AS covered_encounters,
       {q.whole('uncovered_encounters')} AS uncovered_encounters,
       {q.whole('unique_customers')} AS unique_customers, run_id AS _run_id
FROM ({_latest('raw_payers', _PAYER_COLS)}) t
"""

STG_PATIENTS_SQL = f"""
SELECT id AS patient_id, {q.strict_date('birthdate')} AS birthdate, {q.strict_date('deathdate')} AS deathdate,
       upper({q.clean('marital')}) AS marital_status, {q.clean('race')} AS race,
       {q.clean('ethnicity')} AS ethnicity, upper({q.clean('gender')}) AS gender,
       {q.clean('city')} AS city, {q.clean('state')} AS state, {q.clean('county')} AS county,
       {q.clean('fips')} AS fips, {q.clean('zip')} AS zip,
       {q.money('healthcare_expenses')} AS healthcare_expenses,
       {q.money('healthcare_coverage')} AS healthcare_coverage, run_id AS _run_id
FROM ({_latest('raw_patients', _PATIENT_COLS)}) t
"""

STG_ENCOUNTERS_SQL = f"""
SELECT id AS encounter_id, {q.wallclock('start')} AS start_ts, {q.wallclock('stop')} AS stop_ts,
       patient AS patient_id, organization AS organization_id, provider AS provider_id,
       payer AS payer_id, lower({q.clean('encounterclass')}) AS encounter_class,
       {q.clean('code')} AS encounter_code, {q.clean('description')} AS encounter_description,
       {q.money('base_encounter_cost')} AS base_encounter_cost,
       {q.money('total_claim_cost')} AS total_claim_cost,
       {q.money('payer_coverage')} AS payer_coverage, run_id AS _run_id
FROM raw_encounters WHERE bad_line IS NULL
"""

STG_CONDITIONS_SQL = f"""
SELECT {q.wallclock('start')} AS start_ts, {q.wallclock('stop')} AS stop_ts, patient AS patient_id,
       encounter AS encounter_id, {q.clean('system')} AS code_system, {q.clean('code')} AS condition_code,
       {q.clean('description')} AS condition_description, run_id AS _run_id
FROM raw_conditions
"""

MINIMIZE_PHI_SQL = """
SELECT run_id, id, birthdate, deathdate, marital, race, ethnicity, gender, city, state, county, fips,
       zip, healthcare_expenses, healthcare_coverage
FROM raw_patients
"""

DIM_PATIENTS_SQL = f"""
SELECT patient_id AS patient_key, birthdate, deathdate, marital_status, race, ethnicity, gender, city,
       state, county, fips, zip, healthcare_expenses, healthcare_coverage
FROM ({STG_PATIENTS_SQL}) s
"""

DIM_PROVIDERS_SQL = f"""
SELECT provider_id AS provider_key, organization_id AS clinic_key, provider_name, gender, speciality,
       city, state, zip, lifetime_encounters, lifetime_procedures, npi
FROM ({STG_PROVIDERS_SQL}) s
"""

DIM_CLINICS_SQL = f"""
SELECT organization_id AS clinic_key, organization_name AS clinic_name, address, city, state, zip,
       latitude, longitude, phone, revenue, utilization, npi
FROM ({STG_ORGANIZATIONS_SQL}) s
"""

DIM_PAYERS_SQL = f"""
SELECT payer_id AS payer_key, payer_name, ownership, state_headquartered, amount_covered,
       amount_uncovered, covered_encounters, uncovered_encounters, unique_customers
FROM ({STG_PAYERS_SQL}) s
"""

FCT_APPOINTMENTS_SQL = f"""
SELECT encounter_id, patient_id AS patient_key, provider_id AS provider_key,
       organization_id AS clinic_key, payer_id AS payer_key, start_ts, stop_ts, encounter_class,
       encounter_code, encounter_description, base_encounter_cost, total_claim_cost, payer_coverage,
       _run_id
FROM ({STG_ENCOUNTERS_SQL}) s
"""

CONDITIONS_DETAIL_SQL = f"""
SELECT encounter_id, patient_id AS patient_key, start_ts, stop_ts, code_system, condition_code,
       condition_description, _run_id
FROM ({STG_CONDITIONS_SQL}) s
"""

DIM_DATE_SQL = f"""
WITH b AS (SELECT min(CAST(start_ts AS DATE)) lo, max(CAST(start_ts AS DATE)) hi FROM ({FCT_APPOINTMENTS_SQL}) f),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b WHERE lo IS NOT NULL)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(isodow(date_day) AS INTEGER) AS day_of_week,
       {q.week('date_day')} AS week_start, {q.month('date_day')} AS month_start
FROM d
"""

_F = f"({FCT_APPOINTMENTS_SQL})"
_WEEK = q.week("CAST(f.start_ts AS DATE)")

RPT_CLINIC_ACTIVITY_SQL = f"""
SELECT f.clinic_key, c.clinic_name, {_WEEK} AS appointment_week, count(*) AS appointment_count,
       CAST(sum(f.total_claim_cost) AS DECIMAL(28,2)) AS total_claim_cost
FROM {_F} f JOIN ({DIM_CLINICS_SQL}) c ON f.clinic_key = c.clinic_key
GROUP BY ALL
"""

RPT_PROVIDER_WORKLOAD_SQL = f"""
SELECT f.provider_key, p.provider_name, p.speciality, count(*) AS appointment_count,
       CASE WHEN count(f.total_claim_cost) > 0
            THEN CAST(sum(f.total_claim_cost) AS DOUBLE) / count(f.total_claim_cost) END AS avg_claim_cost,
       min(f.start_ts) AS first_appointment, max(f.start_ts) AS last_appointment
FROM {_F} f JOIN ({DIM_PROVIDERS_SQL}) p ON f.provider_key = p.provider_key
GROUP BY ALL
"""

RPT_PAYER_COVERAGE_SQL = f"""
WITH g AS (
  SELECT f.payer_key, p.payer_name, p.ownership, count(*) AS appointment_count,
         CAST(sum(f.total_claim_cost) AS DECIMAL(28,2)) AS total_claim_cost,
         CAST(sum(f.payer_coverage) AS DECIMAL(28,2)) AS total_payer_coverage
  FROM {_F} f JOIN ({DIM_PAYERS_SQL}) p ON f.payer_key = p.payer_key
  GROUP BY ALL)
SELECT *, {q.ratio('total_payer_coverage', 'total_claim_cost')} AS coverage_ratio FROM g
"""

RPT_MONTHLY_TRENDS_SQL = f"""
SELECT {q.month('CAST(f.start_ts AS DATE)')} AS appointment_month, f.encounter_class,
       count(*) AS appointment_count, CAST(sum(f.total_claim_cost) AS DECIMAL(28,2)) AS total_claim_cost,
       CASE WHEN count(f.total_claim_cost) > 0
            THEN CAST(sum(f.total_claim_cost) AS DOUBLE) / count(f.total_claim_cost) END AS avg_claim_cost
FROM {_F} f
GROUP BY ALL
"""

RPT_TOP_DIAGNOSES_SQL = f"""
SELECT condition_code, condition_description, count(*) AS diagnosis_count,
       count(DISTINCT patient_key) AS distinct_patients
FROM ({CONDITIONS_DETAIL_SQL}) d
GROUP BY ALL
ORDER BY diagnosis_count DESC
"""

CLINIC_VOLUME_SQL = f"""
SELECT c.clinic_name, count(*) AS appointments
FROM {_F} f JOIN ({DIM_CLINICS_SQL}) c ON f.clinic_key = c.clinic_key
GROUP BY ALL ORDER BY appointments DESC
"""

PAYER_MIX_SQL = f"""
SELECT p.payer_name, count(*) AS appointments, CAST(sum(f.payer_coverage) AS DECIMAL(28,2)) AS total_covered
FROM {_F} f JOIN ({DIM_PAYERS_SQL}) p ON f.payer_key = p.payer_key
GROUP BY ALL ORDER BY appointments DESC
"""

KPI_SUMMARY_SQL = f"""
WITH g AS (
  SELECT count(*) AS appointment_count, count(DISTINCT encounter_id) AS distinct_encounters,
         count(DISTINCT patient_key) AS distinct_patients,
         CAST(sum(total_claim_cost) AS DECIMAL(28,2)) AS total_claim_cost,
         CAST(sum(payer_coverage) AS DECIMAL(28,2)) AS total_payer_coverage
  FROM {_F} f)
SELECT *, {q.ratio('total_payer_coverage', 'total_claim_cost')} AS coverage_ratio FROM g
"""

APPOINTMENTS_BY_WEEK_AND_CLASS_SQL = f"""
SELECT f.clinic_key, {_WEEK} AS appointment_week, f.encounter_class, count(*) AS appointment_count,
       count(DISTINCT f.patient_key) AS distinct_patients,
       CAST(sum(f.total_claim_cost) AS DECIMAL(28,2)) AS total_claim_cost,
       CAST(sum(f.payer_coverage) AS DECIMAL(28,2)) AS total_payer_coverage
FROM {_F} f JOIN ({DIM_CLINICS_SQL}) c ON f.clinic_key = c.clinic_key
GROUP BY ALL
"""

STAR_JOIN_SQL = f"""
SELECT f.encounter_id, f._run_id, f.start_ts, f.total_claim_cost, f.payer_coverage, pa.gender,
       pa.birthdate, pr.provider_name, pr.speciality, c.clinic_name, py.payer_name, py.ownership
FROM {_F} f
JOIN ({DIM_PATIENTS_SQL}) pa ON f.patient_key = pa.patient_key
JOIN ({DIM_PROVIDERS_SQL}) pr ON f.provider_key = pr.provider_key
JOIN ({DIM_CLINICS_SQL}) c ON f.clinic_key = c.clinic_key
JOIN ({DIM_PAYERS_SQL}) py ON f.payer_key = py.payer_key
"""

_CLASSES = ", ".join(f"'{c}'" for c in ENCOUNTER_CLASSES)

NO_ORPHAN_KEYS_SQL = f"""
SELECT count(*) AS orphans, count(*) = 0 AS passed
FROM {_F} f
WHERE f.patient_key IS NULL OR f.patient_key NOT IN (
  SELECT patient_key FROM ({DIM_PATIENTS_SQL}) d WHERE patient_key IS NOT NULL)
"""

ROW_COUNT_BOUNDS_SQL = f"SELECT count(*) AS fact_rows, TRUE AS passed FROM {_F} f"

NO_DUPLICATE_NATURAL_KEYS_SQL = f"""
SELECT count(*) AS duplicate_keys, count(*) = 0 AS passed FROM (
  SELECT patient_key FROM ({DIM_PATIENTS_SQL}) d WHERE patient_key IS NOT NULL
  GROUP BY patient_key HAVING count(*) > 1) t
"""

METRIC_VALIDITY_SQL = f"""
WITH r AS (
  SELECT COALESCE(base_encounter_cost < 0, FALSE) AS a, COALESCE(total_claim_cost < 0, FALSE) AS b,
         COALESCE(payer_coverage < 0, FALSE) AS c, COALESCE(payer_coverage > total_claim_cost, FALSE) AS d,
         COALESCE(stop_ts < start_ts, FALSE) AS e
  FROM {_F} f)
SELECT count_if(a) AS negative_base, count_if(b) AS negative_claim, count_if(c) AS negative_coverage,
       count_if(d) AS coverage_above_claim, count_if(e) AS stop_before_start,
       count_if(a OR b OR c OR d OR e) AS any_rule, count_if(a OR b OR c OR d OR e) = 0 AS passed
FROM r
"""

CATEGORICAL_CONFORMANCE_SQL = f"""
SELECT count_if(encounter_class IS NOT NULL AND encounter_class NOT IN ({_CLASSES})) AS bad_rows,
       count_if(encounter_class IS NOT NULL AND encounter_class NOT IN ({_CLASSES})) = 0 AS passed
FROM {_F} f
"""

RECONCILIATION_SQL = f"""
WITH a AS (SELECT _run_id AS run_id, count(*) AS fact_rows FROM {_F} f GROUP BY 1),
b AS (SELECT run_id, count(*) AS raw_rows FROM raw_encounters WHERE bad_line IS NULL GROUP BY 1)
SELECT COALESCE(a.run_id, b.run_id) AS run_id, COALESCE(fact_rows, 0) AS fact_rows,
       COALESCE(raw_rows, 0) AS raw_rows, COALESCE(fact_rows, 0) = COALESCE(raw_rows, 0) AS passed
FROM a FULL JOIN b ON a.run_id = b.run_id
"""

ORPHAN_ROWS_SQL = f"""
SELECT encounter_id, patient_key, _run_id FROM {_F} f
WHERE patient_key IS NOT NULL AND patient_key NOT IN (
  SELECT patient_key FROM ({DIM_PATIENTS_SQL}) d WHERE patient_key IS NOT NULL)
"""

ASSIGN_WEEK_SQL = f"""
SELECT run_id, id, {q.week(q.utc_date(q.instant('start')))} AS week_start
FROM raw_encounters
WHERE bad_line IS NULL AND {q.instant('start')} IS NOT NULL
"""

LAST_N_PERIODS_SQL = f"""
WITH w AS ({ASSIGN_WEEK_SQL})
SELECT * FROM w WHERE week_start IN (SELECT DISTINCT week_start FROM w ORDER BY week_start DESC LIMIT 4)
"""

SPLIT_INTO_WEEKS_SQL = f"""
WITH w AS ({ASSIGN_WEEK_SQL}),
e AS (SELECT week_start, count(*) AS encounters FROM w GROUP BY 1),
p AS (SELECT DISTINCT id, week_start FROM w),
c AS (SELECT p.week_start, count(*) AS conditions FROM raw_conditions r JOIN p ON r.encounter = p.id GROUP BY 1)
SELECT e.week_start, e.encounters, COALESCE(c.conditions, 0) AS conditions
FROM e LEFT JOIN c ON e.week_start = c.week_start
"""

LATE_ENCOUNTERS_SQL = f"""
WITH r AS (
  SELECT run_id, {q.utc_date(q.instant('start'))} AS d, TRY_CAST(run_id AS DATE) AS w
  FROM raw_encounters WHERE bad_line IS NULL)
SELECT run_id, count(*) AS rows,
       COALESCE(count_if(d IS NOT NULL AND d >= w AND d < w + 7), 0) AS in_week_rows,
       COALESCE(count_if(d < w), 0) AS late_rows, COALESCE(count_if(d >= w + 7), 0) AS future_rows,
       count_if(d IS NULL) AS unparsed_rows
FROM r GROUP BY run_id
"""
