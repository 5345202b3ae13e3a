"""Staging models: typed, tidied, de-identified views of delivered rows.

Snapshot datasets (organizations, providers, payers, patients) keep the last
delivered row per id; delta datasets (encounters, conditions) keep every line,
repeats included. Keys pass through untouched; text is trimmed of spaces and
blank becomes NULL; numbers, dates and times are parsed strictly.

Input frames are shaped like the raw tables: lower-case file columns plus
``run_id`` (and ``bad_line`` for encounters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions import (clean_text, lower_clean, parse_wallclock,
                                 strict_date, try_double, try_money,
                                 try_whole_number, upper_clean)

# Patient columns that may reach the model. Everything else a patient file
# carries (names, identity numbers, address, coordinates, birthplace, income,
# and any column added later) is left behind.
PATIENT_ALLOW_LIST = (
    "run_id", "id", "birthdate", "deathdate", "marital", "race", "ethnicity",
    "gender", "city", "state", "county", "fips", "zip", "healthcare_expenses",
    "healthcare_coverage",
)


def latest_per_key(df: DataFrame, key: str = "id", order: str = "run_id") -> DataFrame:
    """One whole row per key (NULL keys form one group): the row with the
    greatest ``order`` value; ties go to the greatest remaining values.

    Written as an aggregate so each task reduces its rows to one per key
    before the shuffle; a key holding a large share of the rows therefore
    never lands whole in one task.
    """
    columns = df.columns
    rest = [c for c in columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest]))
    picked = df.groupBy(key).agg(best.alias("_latest"))
    return picked.select(F.col(key), *[F.col(f"_latest.{c}").alias(c)
                                       for c in [order] + rest]).select(*columns)


def without_bad_lines(raw: DataFrame) -> DataFrame:
    if "bad_line" in raw.columns:
        return raw.filter(F.col("bad_line").isNull())
    return raw


def _latest(raw: DataFrame, columns: list[str]) -> DataFrame:
    return latest_per_key(raw.select("id", "run_id", *columns))


def stg_organizations(raw: DataFrame) -> DataFrame:
    src = _latest(raw, ["name", "address", "city", "state", "zip", "lat", "lon",
                        "phone", "revenue", "utilization", "npi"])
    return src.select(
        F.col("id").alias("organization_id"),
        clean_text("name").alias("organization_name"),
        clean_text("address").alias("address"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
        clean_text("zip").alias("zip"),
        try_double("lat").alias("latitude"),
        try_double("lon").alias("longitude"),
        clean_text("phone").alias("phone"),
        try_money("revenue").alias("revenue"),
        try_whole_number("utilization").alias("utilization"),
        clean_text("npi").alias("npi"),
        F.col("run_id").alias("_run_id"),
    )


def stg_providers(raw: DataFrame) -> DataFrame:
    src = _latest(raw, ["organization", "name", "gender", "speciality", "city",
                        "state", "zip", "encounters", "procedures", "npi"])
    return src.select(
        F.col("id").alias("provider_id"),
        F.col("organization").alias("organization_id"),
        clean_text("name").alias("provider_name"),
        upper_clean("gender").alias("gender"),
        clean_text("speciality").alias("speciality"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
        clean_text("zip").alias("zip"),
        try_whole_number("encounters").alias("lifetime_encounters"),
        try_whole_number("procedures").alias("lifetime_procedures"),
        clean_text("npi").alias("npi"),
        F.col("run_id").alias("_run_id"),
    )


def stg_payers(raw: DataFrame) -> DataFrame:
    src = _latest(raw, ["name", "ownership", "state_headquartered",
                        "amount_covered", "amount_uncovered",
                        "covered_encounters", "uncovered_encounters",
                        "unique_customers"])
    return src.select(
        F.col("id").alias("payer_id"),
        clean_text("name").alias("payer_name"),
        upper_clean("ownership").alias("ownership"),
        clean_text("state_headquartered").alias("state_headquartered"),
        try_money("amount_covered").alias("amount_covered"),
        try_money("amount_uncovered").alias("amount_uncovered"),
        try_whole_number("covered_encounters").alias("covered_encounters"),
        try_whole_number("uncovered_encounters").alias("uncovered_encounters"),
        try_whole_number("unique_customers").alias("unique_customers"),
        F.col("run_id").alias("_run_id"),
    )


def minimize_phi(raw_patients: DataFrame) -> DataFrame:
    """Allow-list projection of patient rows, values unchanged."""
    return raw_patients.select(*PATIENT_ALLOW_LIST)


def stg_patients(raw: DataFrame) -> DataFrame:
    return typed_patients(latest_per_key(minimize_phi(raw)))


def typed_patients(rows: DataFrame) -> DataFrame:
    """Allow-listed patient rows, typed and tidied one by one."""
    return rows.select(
        F.col("id").alias("patient_id"),
        strict_date("birthdate").alias("birthdate"),
        strict_date("deathdate").alias("deathdate"),
        upper_clean("marital").alias("marital_status"),
        clean_text("race").alias("race"),
        clean_text("ethnicity").alias("ethnicity"),
        upper_clean("gender").alias("gender"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
        clean_text("county").alias("county"),
        clean_text("fips").alias("fips"),
        clean_text("zip").alias("zip"),
        try_money("healthcare_expenses").alias("healthcare_expenses"),
        try_money("healthcare_coverage").alias("healthcare_coverage"),
        F.col("run_id").alias("_run_id"),
    )


def stg_encounters(raw: DataFrame) -> DataFrame:
    return without_bad_lines(raw).select(
        F.col("id").alias("encounter_id"),
        parse_wallclock("start").alias("start_ts"),
        parse_wallclock("stop").alias("stop_ts"),
        F.col("patient").alias("patient_id"),
        F.col("organization").alias("organization_id"),
        F.col("provider").alias("provider_id"),
        F.col("payer").alias("payer_id"),
        lower_clean("encounterclass").alias("encounter_class"),
        clean_text("code").alias("encounter_code"),
        clean_text("description").alias("encounter_description"),
        try_money("base_encounter_cost").alias("base_encounter_cost"),
        try_money("total_claim_cost").alias("total_claim_cost"),
        try_money("payer_coverage").alias("payer_coverage"),
        F.col("run_id").alias("_run_id"),
    )


def stg_conditions(raw: DataFrame) -> DataFrame:
    return without_bad_lines(raw).select(
        parse_wallclock("start").alias("start_ts"),
        parse_wallclock("stop").alias("stop_ts"),
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        clean_text("system").alias("code_system"),
        clean_text("code").alias("condition_code"),
        clean_text("description").alias("condition_description"),
        F.col("run_id").alias("_run_id"),
    )


STAGING = {
    "organizations": stg_organizations,
    "providers": stg_providers,
    "payers": stg_payers,
    "patients": stg_patients,
    "encounters": stg_encounters,
    "conditions": stg_conditions,
}

