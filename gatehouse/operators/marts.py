"""The published star schema: four dimensions, the appointment fact, the
condition detail and a generated calendar.

Keys are the natural ids: no surrogate is invented and no lookup filters the
fact, so facts pointing at unknown dimension rows stay in the fact and drop
out only where a report joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions import month_start, week_start
from gatehouse.operators import staging


def dim_patients(stg_patients: DataFrame) -> DataFrame:
    return stg_patients.select(
        F.col("patient_id").alias("patient_key"), "birthdate", "deathdate",
        "marital_status", "race", "ethnicity", "gender", "city", "state",
        "county", "fips", "zip", "healthcare_expenses", "healthcare_coverage")


def dim_providers(stg_providers: DataFrame) -> DataFrame:
    return stg_providers.select(
        F.col("provider_id").alias("provider_key"),
        F.col("organization_id").alias("clinic_key"), "provider_name", "gender",
        "speciality", "city", "state", "zip", "lifetime_encounters",
        "lifetime_procedures", "npi")


def dim_clinics(stg_organizations: DataFrame) -> DataFrame:
    return stg_organizations.select(
        F.col("organization_id").alias("clinic_key"),
        F.col("organization_name").alias("clinic_name"), "address", "city",
        "state", "zip", "latitude", "longitude", "phone", "revenue",
        "utilization", "npi")


def dim_payers(stg_payers: DataFrame) -> DataFrame:
    return stg_payers.select(
        F.col("payer_id").alias("payer_key"), "payer_name", "ownership",
        "state_headquartered", "amount_covered", "amount_uncovered",
        "covered_encounters", "uncovered_encounters", "unique_customers")


def fct_appointments(stg_encounters: DataFrame) -> DataFrame:
    return stg_encounters.select(
        "encounter_id", F.col("patient_id").alias("patient_key"),
        F.col("provider_id").alias("provider_key"),
        F.col("organization_id").alias("clinic_key"),
        F.col("payer_id").alias("payer_key"), "start_ts", "stop_ts",
        "encounter_class", "encounter_code", "encounter_description",
        "base_encounter_cost", "total_claim_cost", "payer_coverage", "_run_id")


def conditions_detail(stg_conditions: DataFrame) -> DataFrame:
    return stg_conditions.select(
        "encounter_id", F.col("patient_id").alias("patient_key"), "start_ts",
        "stop_ts", "code_system", "condition_code", "condition_description",
        "_run_id")


def dim_date(fct: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last appointment start.

    The span is found with one global aggregate; the days are generated from
    that single row, so the output size follows the calendar span, not the
    fact size.
    """
    bounds = fct.select(F.to_date("start_ts").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day"))
    day = F.col("date_day")
    return days.select(
        day, F.year(day).alias("year"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"),
        ((F.dayofweek(day) + 5) % 7 + 1).alias("day_of_week"),
        week_start(day).alias("week_start"), month_start(day).alias("month_start"))


def star_schema(raws: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six published tables from raw-shaped inputs (lazy)."""
    return {
        "dim_patients": dim_patients(staging.stg_patients(raws["patients"])),
        "dim_providers": dim_providers(staging.stg_providers(raws["providers"])),
        "dim_clinics": dim_clinics(staging.stg_organizations(raws["organizations"])),
        "dim_payers": dim_payers(staging.stg_payers(raws["payers"])),
        "fct_appointments": fct_appointments(staging.stg_encounters(raws["encounters"])),
        "conditions_detail": conditions_detail(staging.stg_conditions(raws["conditions"])),
    }


PUBLISHED_TABLES = ("dim_patients", "dim_providers", "dim_clinics", "dim_payers",
                    "fct_appointments", "conditions_detail")

# Schemas of the published tables, used whenever they are read back (a
# partition value such as 2024-01-08 must stay text).
MODEL_SCHEMAS = {
    "dim_patients": "patient_key string, birthdate date, deathdate date, marital_status string, "
                    "race string, ethnicity string, gender string, city string, state string, "
                    "county string, fips string, zip string, healthcare_expenses decimal(18,2), "
                    "healthcare_coverage decimal(18,2)",
    "dim_providers": "provider_key string, clinic_key string, provider_name string, gender string, "
                     "speciality string, city string, state string, zip string, "
                     "lifetime_encounters bigint, lifetime_procedures bigint, npi string",
    "dim_clinics": "clinic_key string, clinic_name string, address string, city string, state string, "
                   "zip string, latitude double, longitude double, phone string, "
                   "revenue decimal(18,2), utilization bigint, npi string",
    "dim_payers": "payer_key string, payer_name string, ownership string, state_headquartered string, "
                  "amount_covered decimal(18,2), amount_uncovered decimal(18,2), "
                  "covered_encounters bigint, uncovered_encounters bigint, unique_customers bigint",
    "fct_appointments": "encounter_id string, patient_key string, provider_key string, clinic_key string, "
                        "payer_key string, start_ts timestamp_ntz, stop_ts timestamp_ntz, "
                        "encounter_class string, encounter_code string, encounter_description string, "
                        "base_encounter_cost decimal(18,2), total_claim_cost decimal(18,2), "
                        "payer_coverage decimal(18,2), _run_id string",
    "conditions_detail": "encounter_id string, patient_key string, start_ts timestamp_ntz, "
                         "stop_ts timestamp_ntz, code_system string, condition_code string, "
                         "condition_description string, _run_id string",
}
