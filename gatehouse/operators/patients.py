"""Patients over time and in company: versions of their details, how well these
hide them, stays that follow each other, and diagnoses that occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators import staging
from gatehouse.session import shared_dir

# Details whose changes make a new version of a patient. Money amounts drift with every delivery.
TRACKED = ("birthdate", "deathdate", "marital_status", "race", "ethnicity", "gender",
           "city", "state", "county", "fips", "zip")
DEMOGRAPHICS = ("birthdate", "zip", "gender", "race", "ethnicity")


def patient_history(raw: DataFrame) -> DataFrame:
    """One row per version of a patient: the runs it held for and its details.

    Consecutive deliveries with equal details are one version; a value that
    returns after a change makes a new one. Runs without the patient neither end
    nor start a version. The last version equals the patient's dimension row.
    """
    rows = staging.minimize_phi(raw).filter(F.col("id").isNotNull())
    rest = [c for c in rows.columns if c not in ("id", "run_id")]
    # Repeated rows of a run are folded as latest_per_key() folds them.
    one = (rows.groupBy("id", "run_id").agg(F.max(F.struct(*rest)).alias("_row"))
           .select("id", "run_id", *[F.col(f"_row.{c}").alias(c) for c in rest]))
    typed = staging.typed_patients(one).withColumn("_details", F.struct(*TRACKED))
    # A patient has one row per run, so these windows are as long as the history has runs.
    runs = Window.partitionBy("patient_id").orderBy("_run_id")
    changed = ~F.col("_details").eqNullSafe(F.lag("_details").over(runs))
    versions = (typed.withColumn("_changed", changed.cast("int")).withColumn("version", F.sum("_changed").over(runs).cast("int"))
                .groupBy("patient_id", "version")
                .agg(F.min("_run_id").alias("first_run"), F.max("_run_id").alias("last_run"), F.first("_details").alias("_details")))
    following = F.lead("first_run").over(Window.partitionBy("patient_id").orderBy("version"))
    return versions.select(F.col("patient_id").alias("patient_key"), "version", "first_run", "last_run",
                           following.alias("next_run"), *[F.col(f"_details.{c}").alias(c) for c in TRACKED])


def reidentification_risk(dim_patients: DataFrame, details: tuple[str, ...] = DEMOGRAPHICS) -> DataFrame:
    """For every choice of details, how many patients share them and how many stand alone.

    Patients are counted once, by all details together; smaller choices add up
    those counts. Null is a value like others.
    """
    finest = dim_patients.groupBy(*details).agg(F.count(F.lit(1)).alias("n"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in details])
    groups = finest.cube(*details).agg(F.sum("n").alias("n"), chosen.alias("details")).filter("details <> ''")
    return (groups.groupBy("details")
            .agg(F.sum("n").alias("patients"), F.count(F.lit(1)).alias("groups"), F.min("n").alias("smallest_group"),
                 F.count_if(F.col("n") == 1).alias("unique_patients"))
            .withColumn("unique_share", F.col("unique_patients") / F.col("patients")))


def clinic_readmissions(fct: DataFrame, days: int = 30) -> DataFrame:
    """Inpatient stays per clinic and how many of them another stay of the patient follows in time.

    A stay follows if it starts at or after the other one's end, at most ``days``
    times 24 hours later. Time is cut into periods of that length. Within a
    patient's period, a sweep back in time finds the next start after each end;
    of the period after it, only the first start matters.
    """
    latest = staging.latest_per_key(
        fct.select("encounter_id", "patient_key", "clinic_key", "start_ts", "stop_ts", "encounter_class", "_run_id")
        .filter(F.col("encounter_id").isNotNull()), "encounter_id", "_run_id")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    stays = latest.filter((F.col("encounter_class") == "inpatient") & F.col("patient_key").isNotNull()
                          & (F.col("stop_ts") >= F.col("start_ts"))).select(
        F.col("encounter_id").alias("id"), "patient_key", "clinic_key", micros("start_ts").alias("start"), micros("stop_ts").alias("stop"))
    span = days * 86_400_000_000 or 1
    period = F.expr(f"(at - pmod(at, {span}L)) div {span}L").alias("period")
    starts = stays.select("id", "patient_key", F.lit(None).cast("string").alias("clinic_key"), F.col("start").alias("at"), F.lit(1).alias("starts"))
    stops = stays.select("id", "patient_key", "clinic_key", F.col("stop").alias("at"), F.lit(0).alias("starts"))
    events = starts.unionByName(stops).select("*", period)
    later = (Window.partitionBy("patient_key", "period").orderBy(F.desc("at"), F.desc("starts"), F.desc("id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    next_start = lambda value: F.last(F.when(F.col("starts") == 1, value), ignorenulls=True).over(later)
    swept = (events.withColumn("after", next_start(F.col("at")))
             .withColumn("next", next_start(F.struct("id", "at", "after"))).filter("starts = 0"))
    # A stay without length starts when it ends, but doesn't follow itself.
    soon = F.when(F.col("next.id") == F.col("id"), F.col("next.after")).otherwise(F.col("next.at"))
    first = (events.filter("starts = 1").groupBy("patient_key", (F.col("period") - 1).alias("period"))
             .agg(F.min("at").alias("first")))
    judged = swept.withColumn("soon", soon).join(first, ["patient_key", "period"], "left")
    within = lambda c: F.coalesce(F.col(c) <= F.col("at") + days * 86_400_000_000, F.lit(False))
    return (judged.groupBy("clinic_key")
            .agg(F.count(F.lit(1)).alias("stays"), F.count_if(within("soon") | within("first")).alias("readmitted"))
            .withColumn("readmission_rate", F.col("readmitted") / F.col("stays")))


def clinic_peak_load(fct: DataFrame) -> DataFrame:
    """The most patients that each clinic had at the same time, and the first period with that many.

    Someone is there from the start of an appointment until just before its end,
    and counts once however many appointments overlap. Arrivals and departures
    are added up within each day first, then from day to day, so a busy
    clinic's days are spread over tasks.
    """
    visits = (fct.filter(F.col("patient_key").isNotNull() & (F.col("stop_ts") > F.col("start_ts")))
              .groupBy("clinic_key", "patient_key", "start_ts").agg(F.max("stop_ts").alias("stop_ts")))
    own = Window.partitionBy("clinic_key", "patient_key").orderBy("start_ts")
    until_now = F.max("stop_ts").over(own.rowsBetween(Window.unboundedPreceding, -1))
    arrives = F.coalesce((F.col("start_ts") > until_now).cast("int"), F.lit(1))
    stays = (visits.withColumn("arrives", arrives)
             .withColumn("stay", F.sum("arrives").over(own.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("clinic_key", "patient_key", "stay").agg(F.min("start_ts").alias("start"), F.max("stop_ts").alias("stop")))
    changes = (stays.select("clinic_key", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))))
        .groupBy("clinic_key", "at").agg(F.sum("change").alias("change")).filter("change != 0")
        .withColumn("day", F.to_date("at")))
    within = Window.partitionBy("clinic_key", "day").orderBy("at")
    days = (changes.withColumn("there", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next", F.lead("at").over(within))
            .groupBy("clinic_key", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"),
                                              F.min(F.struct((-F.col("there")).alias("less"), "at", "next")).alias("most")))
    calendar = Window.partitionBy("clinic_key").orderBy("day")
    before = F.coalesce(F.sum("change").over(calendar.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # After the greatest number, any change is a drop.
    peak = F.struct((F.col("most.less") - before).alias("less"), F.col("most.at").alias("at"),
                    F.coalesce("most.next", F.lead("first").over(calendar)).alias("until"))
    return (days.select("clinic_key", peak.alias("peak")).groupBy("clinic_key").agg(F.min("peak").alias("peak"))
            .select("clinic_key", (-F.col("peak.less")).alias("peak_patients"),
                    F.col("peak.at").alias("peak_from"), F.col("peak.until").alias("peak_until")))


def comorbid_diagnoses(conditions: DataFrame) -> DataFrame:
    """Every pair of diagnoses that some patient has both of, with patient counts and lift.

    Patients with the same diagnoses are counted together first. Each diagnosis
    of such a group is then paired with those behind it, as a row of its own, so
    that groups with many diagnoses are spread over tasks.
    """
    known = (conditions.select("patient_key", F.col("condition_code").alias("code"))
             .filter(F.col("patient_key").isNotNull() & F.col("code").isNotNull()).distinct())
    groups = (known.groupBy("patient_key").agg(F.sort_array(F.collect_list("code")).alias("codes"))
              .groupBy("codes").agg(F.count(F.lit(1)).alias("n")))
    shared_dir(conditions.sparkSession)
    groups = groups.checkpoint()
    total = groups.agg(F.sum("n")).first()[0] or 0
    single = groups.select("n", F.explode("codes").alias("code")).groupBy("code").agg(F.sum("n").alias("patients"))
    pairs = (groups.filter(F.size("codes") > 1).select("n", "codes", F.posexplode("codes").alias("at", "code_a"))
             .repartition("codes", "at")
             .select("n", "code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
             .groupBy("code_a", "code_b").agg(F.sum("n").alias("patients")))
    return (pairs.join(single.toDF("code_a", "patients_a"), "code_a").join(single.toDF("code_b", "patients_b"), "code_b")
            .select("code_a", "code_b", "patients", "patients_a", "patients_b",
                    (F.col("patients").cast("double") * total / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift")))
