"""Reports and business questions over the star schema.

Every dimension holds one row per key, so an inner join of the fact to a
dimension matches each fact row at most once. The reports therefore
aggregate the fact by the dimension key first (map-side partial aggregation
folds a hot clinic or payer into one row per task) and join the small result
to the dimension afterwards; the join then moves one row per key instead of
one row per appointment. Whether the dimension is broadcast is left to AQE,
which decides from the measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import mean_as_double, month_start, safe_ratio, week_start

MONEY_TOTAL = "decimal(28,2)"


def _week(col: str = "start_ts"):
    return week_start(F.to_date(col))


def rpt_clinic_activity(fct: DataFrame, clinics: DataFrame) -> DataFrame:
    per_key = (fct.select("clinic_key", _week().alias("appointment_week"),
                          "total_claim_cost")
               .groupBy("clinic_key", "appointment_week")
               .agg(F.count(F.lit(1)).alias("appointment_count"),
                    F.sum("total_claim_cost").cast(MONEY_TOTAL).alias("total_claim_cost")))
    return (per_key.join(clinics.select("clinic_key", "clinic_name"), "clinic_key")
            .select("clinic_key", "clinic_name", "appointment_week",
                    "appointment_count", "total_claim_cost"))


def rpt_provider_workload(fct: DataFrame, providers: DataFrame) -> DataFrame:
    per_key = fct.groupBy("provider_key").agg(
        F.count(F.lit(1)).alias("appointment_count"),
        F.sum("total_claim_cost").alias("_claims"),
        F.count("total_claim_cost").alias("_claim_rows"),
        F.min("start_ts").alias("first_appointment"),
        F.max("start_ts").alias("last_appointment"))
    joined = per_key.join(
        providers.select("provider_key", "provider_name", "speciality"), "provider_key")
    return joined.select(
        "provider_key", "provider_name", "speciality", "appointment_count",
        mean_as_double(F.col("_claims"), F.col("_claim_rows")).alias("avg_claim_cost"),
        "first_appointment", "last_appointment")


def rpt_payer_coverage(fct: DataFrame, payers: DataFrame) -> DataFrame:
    per_key = fct.groupBy("payer_key").agg(
        F.count(F.lit(1)).alias("appointment_count"),
        F.sum("total_claim_cost").cast(MONEY_TOTAL).alias("total_claim_cost"),
        F.sum("payer_coverage").cast(MONEY_TOTAL).alias("total_payer_coverage"))
    joined = per_key.join(payers.select("payer_key", "payer_name", "ownership"), "payer_key")
    return joined.select(
        "payer_key", "payer_name", "ownership", "appointment_count",
        "total_claim_cost", "total_payer_coverage",
        safe_ratio(F.col("total_payer_coverage"), F.col("total_claim_cost")).alias("coverage_ratio"))


def rpt_monthly_trends(fct: DataFrame) -> DataFrame:
    out = (fct.select(month_start(F.to_date("start_ts")).alias("appointment_month"),
                      "encounter_class", "total_claim_cost")
           .groupBy("appointment_month", "encounter_class")
           .agg(F.count(F.lit(1)).alias("appointment_count"),
                F.sum("total_claim_cost").alias("_claims"),
                F.count("total_claim_cost").alias("_claim_rows")))
    return out.select(
        "appointment_month", "encounter_class", "appointment_count",
        F.col("_claims").cast(MONEY_TOTAL).alias("total_claim_cost"),
        mean_as_double(F.col("_claims"), F.col("_claim_rows")).alias("avg_claim_cost"))


def rpt_top_diagnoses(detail: DataFrame) -> DataFrame:
    """Diagnoses by frequency. The distinct-patient count is planned by Spark
    as a two-level aggregate keyed first by (code, description, patient), so
    one very common code is spread over its patients before it is counted."""
    return (detail.groupBy("condition_code", "condition_description")
            .agg(F.count(F.lit(1)).alias("diagnosis_count"),
                 F.countDistinct("patient_key").alias("distinct_patients"))
            .orderBy(F.desc("diagnosis_count"), "condition_code", "condition_description"))


def clinic_volume(fct: DataFrame, clinics: DataFrame) -> DataFrame:
    per_key = fct.groupBy("clinic_key").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(clinics.select("clinic_key", "clinic_name"), "clinic_key")
            .groupBy("clinic_name").agg(F.sum("n").alias("appointments"))
            .orderBy(F.desc("appointments"), "clinic_name"))


def provider_workload_for_run(fct: DataFrame, providers: DataFrame, run_id: str) -> DataFrame:
    per_key = (fct.filter(F.col("_run_id") == F.lit(run_id))
               .groupBy("provider_key").agg(F.count(F.lit(1)).alias("n")))
    return (per_key.join(providers.select("provider_key", "provider_name"), "provider_key")
            .groupBy("provider_name").agg(F.sum("n").alias("appointments"))
            .orderBy(F.desc("appointments"), "provider_name"))


def payer_mix(fct: DataFrame, payers: DataFrame) -> DataFrame:
    per_key = fct.groupBy("payer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payer_coverage").alias("covered"))
    return (per_key.join(payers.select("payer_key", "payer_name"), "payer_key")
            .groupBy("payer_name")
            .agg(F.sum("n").alias("appointments"),
                 F.sum("covered").cast(MONEY_TOTAL).alias("total_covered"))
            .orderBy(F.desc("appointments"), "payer_name"))


def kpi_summary(fct: DataFrame) -> DataFrame:
    totals = fct.agg(
        F.count(F.lit(1)).alias("appointment_count"),
        F.countDistinct("encounter_id").alias("distinct_encounters"),
        F.countDistinct("patient_key").alias("distinct_patients"),
        F.sum("total_claim_cost").cast(MONEY_TOTAL).alias("total_claim_cost"),
        F.sum("payer_coverage").cast(MONEY_TOTAL).alias("total_payer_coverage"))
    return totals.select(
        "*", safe_ratio(F.col("total_payer_coverage"), F.col("total_claim_cost")).alias("coverage_ratio"))


def appointments_by_week_and_class(fct: DataFrame, clinics: DataFrame) -> DataFrame:
    cube = (fct.select("clinic_key", _week().alias("appointment_week"), "encounter_class",
                       "patient_key", "total_claim_cost", "payer_coverage")
            .groupBy("clinic_key", "appointment_week", "encounter_class")
            .agg(F.count(F.lit(1)).alias("appointment_count"),
                 F.countDistinct("patient_key").alias("distinct_patients"),
                 F.sum("total_claim_cost").cast(MONEY_TOTAL).alias("total_claim_cost"),
                 F.sum("payer_coverage").cast(MONEY_TOTAL).alias("total_payer_coverage")))
    return cube.join(clinics.select("clinic_key"), "clinic_key", "left_semi")


def approx_clinic_week_patients(fct: DataFrame, clinics: DataFrame,
                                relative_sd: float = 0.01) -> DataFrame:
    """Distinct patients per clinic and week by HyperLogLog++ sketches, which
    merge map-side and never gather a group's patients in one place."""
    est = (fct.select("clinic_key", _week().alias("appointment_week"), "patient_key")
           .groupBy("clinic_key", "appointment_week")
           .agg(F.count(F.lit(1)).alias("appointment_count"),
                F.approx_count_distinct("patient_key", relative_sd).alias("patients_estimate")))
    return est.join(clinics.select("clinic_key"), "clinic_key", "left_semi")


def claim_cost_quantiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail claims per class from mergeable quantile sketches;
    rank error is at most 1/accuracy of the group size."""
    q = F.percentile_approx(F.col("total_claim_cost").cast("double"),
                            [0.5, 0.9, 0.99], accuracy)
    out = (fct.filter(F.col("total_claim_cost").isNotNull())
           .groupBy("encounter_class")
           .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q")))
    return out.select("encounter_class", "claims",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def star_join(fct: DataFrame, patients: DataFrame, providers: DataFrame,
              clinics: DataFrame, payers: DataFrame) -> DataFrame:
    """Appointments with their dimension attributes; a fact whose key is NULL
    or unknown in any of the four dimensions drops out."""
    return (fct.select("encounter_id", "_run_id", "start_ts", "total_claim_cost",
                       "payer_coverage", "patient_key", "provider_key", "clinic_key",
                       "payer_key")
            .join(patients.select("patient_key", "gender", "birthdate"), "patient_key")
            .join(providers.select("provider_key", "provider_name", "speciality"), "provider_key")
            .join(clinics.select("clinic_key", "clinic_name"), "clinic_key")
            .join(payers.select("payer_key", "payer_name", "ownership"), "payer_key")
            .select("encounter_id", "_run_id", "start_ts", "total_claim_cost",
                    "payer_coverage", "gender", "birthdate", "provider_name",
                    "speciality", "clinic_name", "payer_name", "ownership"))


def report_settling(fct: DataFrame) -> DataFrame:
    """What the reports showed for each week after each run that delivered appointments for it.

    Appointments are counted per week and run first, so the running totals
    cover one row per run, however busy a week is.
    """
    delivered = fct.groupBy(_week().alias("appointment_week"), F.col("_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("new_appointments"), F.sum("total_claim_cost").alias("cost"))
    week = Window.partitionBy("appointment_week")
    so_far = week.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    count = F.sum("new_appointments").over(so_far)
    return delivered.select(
        "appointment_week", "run_id", "new_appointments", count.alias("appointment_count"),
        F.sum("cost").over(so_far).cast(MONEY_TOTAL).alias("total_claim_cost"),
        (count / F.sum("new_appointments").over(week)).alias("final_share"))


def clinic_forecast(fct: DataFrame, as_of: str, weeks: int = 4, history: int = 8) -> DataFrame:
    """Appointments to expect at each clinic in the weeks after the run ``as_of``.

    The forecast is the clinic's weekly mean over the last ``history`` weeks up to
    that run, or since the first run if there are fewer. Weeks without
    appointments count; rows of later runs don't.
    """
    learned = fct.filter((F.col("_run_id") <= as_of) & F.col("clinic_key").isNotNull())
    day = dt.date.fromisoformat(as_of)
    monday = day - dt.timedelta(day.weekday())
    first = learned.agg(F.min("_run_id")).first()[0] or as_of
    known = (monday - dt.date.fromisoformat(first)).days // 7 + 1
    span = max(1, min(history, known))
    recent = _week().between(monday - dt.timedelta(7 * (span - 1)), monday)
    coming = F.array(*[F.lit(monday + dt.timedelta(7 * k)) for k in range(1, weeks + 1)]).cast("array<date>")
    return (learned.groupBy("clinic_key").agg((F.count_if(recent) / span).alias("expected_appointments"))
            .select("clinic_key", F.explode(coming).alias("appointment_week"), "expected_appointments"))
