"""The second gate for many runs in one plan.

Runs are processed in run_id order, so when run r is judged the published
model holds exactly the loaded batches of runs up to r. Each rule is a
count over that prefix, and so can be written as a running sum over runs:

* fact rows, rule-breaking rows and unknown classes are counted per run and
  summed cumulatively;
* a fact row's patient is known at run r when the patient was first loaded
  at or before r, so a row with fact run f and first patient run p is matched
  from run max(f, p) on; orphans(r) = facts(<= r) - matched(<= r);
* the patient dimension keeps one row per id, so it has no repeated key.

Everything is aggregated per run before the running sums, whose window spans
one row per run.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.contracts import ENCOUNTER_CLASSES
from gatehouse.operators import assertions
from gatehouse.operators.staging import without_bad_lines


def post_gate_by_run(raw_encounters: DataFrame, raw_patients: DataFrame,
                     model: Mapping[str, DataFrame], run_ids: Iterable[str],
                     stored: Mapping[str, list[str]] | None = None) -> DataFrame:
    """(run_id, rule, passed, observed) for every run given.

    ``raw_encounters`` and ``raw_patients`` are the loaded raw layer shaped
    like landing tables (``run_id`` column). ``model`` is the published model as
    read back: the fact rows and the patients that are judged are those in it.
    ``stored`` names the columns its files hold, which a reading schema may hide.
    """
    spark = raw_encounters.sparkSession
    targets = spark.createDataFrame([(r,) for r in sorted(set(run_ids))], "run_id string")
    fct = model["fct_appointments"]

    broken = [F.coalesce(c, F.lit(False)) for c in (
        F.col("base_encounter_cost") < 0, F.col("total_claim_cost") < 0, F.col("payer_coverage") < 0,
        F.col("payer_coverage") > F.col("total_claim_cost"), F.col("stop_ts") < F.col("start_ts"))]
    any_rule = reduce(lambda a, b: a | b, broken)
    bad_class = F.col("encounter_class").isNotNull() & ~F.col("encounter_class").isin(*ENCOUNTER_CLASSES)
    per_run = fct.groupBy(F.col("_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(any_rule).alias("broken"),
        F.count_if(bad_class).alias("bad_class"))

    first_seen = (raw_patients.filter(F.col("id").isNotNull())
                  .groupBy(F.col("id").alias("patient_key")).agg(F.min("run_id").alias("_p"))
                  .join(model["dim_patients"].select("patient_key"), "patient_key", "left_semi"))
    keyed = fct.groupBy("patient_key", "_run_id").agg(F.count(F.lit(1)).alias("_n"))
    matched = (keyed.join(first_seen, "patient_key")
               .groupBy(F.greatest("_run_id", "_p").alias("run_id"))
               .agg(F.sum("_n").alias("matched")))
    raw_rows = (without_bad_lines(raw_encounters).groupBy("run_id")
                .agg(F.count(F.lit(1)).alias("raw_rows")))

    zero = F.lit(0).cast("bigint")
    measures = ["facts", "broken", "bad_class", "matched", "raw_rows"]

    def measure(df: DataFrame, name: str) -> DataFrame:
        return df.select("run_id", *[(F.col(m) if m == name else zero).cast("bigint").alias(m)
                                     for m in measures])

    long = reduce(DataFrame.unionByName, [
        per_run.select("run_id", *[F.col(m).cast("bigint") if m in per_run.columns else zero.alias(m)
                                   for m in measures]),
        measure(matched, "matched"), measure(raw_rows, "raw_rows"),
        targets.select("run_id", *[zero.alias(m) for m in measures])])
    by_run = long.groupBy("run_id").agg(*[F.sum(m).alias(m) for m in measures])
    upto = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = by_run.select(
        "run_id", "facts", "raw_rows",
        *[F.sum(m).over(upto).alias(f"cum_{m}") for m in ("facts", "broken", "bad_class", "matched")])

    stored = stored or {table: df.columns for table, df in model.items()}
    phi_found = len([c for columns in stored.values() for c in columns
                     if c.upper() in assertions.PHI_COLUMNS])
    dups_value = assertions.duplicate_values(model["dim_patients"], "patient_key").first()[0]
    rows = cumulative.join(targets, "run_id", "left_semi")

    orphans = F.col("cum_facts") - F.col("cum_matched")
    recon = F.col("facts") - F.col("raw_rows")
    def rule(name: str, passed, observed):
        return F.struct(F.lit(name).alias("rule"), passed.alias("passed"),
                        observed.cast("bigint").alias("observed"))

    rules = F.array(
        rule("no_orphan_keys", orphans == 0, orphans),
        rule("no_phi_columns", F.lit(phi_found == 0), F.lit(phi_found)),
        rule("row_count_bounds", F.col("cum_facts") >= 0, F.col("cum_facts")),
        rule("no_duplicate_natural_keys", F.lit(dups_value == 0), F.lit(dups_value)),
        rule("freshness", F.col("facts") > 0, F.col("facts")),
        rule("reconciliation", recon == 0, recon),
        rule("metric_validity", F.col("cum_broken") == 0, F.col("cum_broken")),
        rule("categorical_conformance", F.col("cum_bad_class") == 0, F.col("cum_bad_class")),
    )
    eight = rows.select("run_id", F.inline(rules)).select(
        "run_id", F.col("rule"), F.col("passed"), F.col("observed").cast("bigint"))
    overall = eight.groupBy("run_id").agg(
        F.lit("post_validate").alias("rule"), F.bool_and("passed").alias("passed"),
        F.count_if(~F.col("passed")).cast("bigint").alias("observed"))
    return eight.unionByName(overall)
