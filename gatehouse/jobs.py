"""Ready-to-run jobs: each takes a session and a landing folder and returns a
DataFrame. A landing folder holds the parsed deliveries (``raw_<dataset>``),
the delivery schedule and listing, and the audit history, one Parquet table
each (see :mod:`gatehouse.sources.landing`).

Jobs that write (loads, the model, the audit trail) do so in a fresh folder
under the cluster's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back. Parameters default to values taken from the data:
single-run jobs use the latest scheduled run, rehearsals the earliest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.contracts import CONTRACTS, DATASETS, with_bounds
from gatehouse.operators import (assertions, audit, delivery, faults, gate,
                                 marts, patients, periods, profile, rejections, reports, staging)
from gatehouse.operators.checks import BatchChecks
from gatehouse.plans import rehearsal
from gatehouse.plans.pipeline import RunPipeline
from gatehouse.plans.warehouse import Warehouse
from gatehouse.functions.temporal import ntz_literal
from gatehouse.session import work_dir
from gatehouse.streaming import ingest, monitors
from gatehouse.sources.landing import Landing


# -- helpers -------------------------------------------------------------------
def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


def _model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return marts.star_schema(_landing(spark, root).raws())


# Smallest and largest row count of a batch by dataset, where the contract's own don't fit.
Bounds = dict[str, tuple[int, int]]


def _checks(spark: SparkSession, root: str, bounds: Bounds | None = None) -> BatchChecks:
    """All checks of a landing folder, with the per-batch counters and rule
    results checkpointed so every derived answer reads a few rows."""
    land = _landing(spark, root)
    return BatchChecks(land.raws(), land.schedule, land.files, with_bounds(bounds)).materialize()


def _check(spark: SparkSession, root: str, family: str, counted: list[str] | None = None,
           bounds: Bounds | None = None) -> BatchChecks:
    """One check family, which reads only the tables and columns it needs."""
    land = _landing(spark, root)
    return BatchChecks(land.raws(), land.schedule, land.files, with_bounds(bounds), families=[family],
                       counted=counted)


def _latest_run(land: Landing) -> str:
    return land.schedule.agg(F.max("run_id")).first()[0]


def _earliest_run(land: Landing) -> str:
    return land.schedule.agg(F.min("run_id")).first()[0]


def _pipeline(spark: SparkSession, root: str, name: str, with_history: bool = False,
              bounds: Bounds | None = None) -> RunPipeline:
    land = _landing(spark, root)
    wh = Warehouse(spark, work_dir(spark, name))
    return RunPipeline(land, wh, with_bounds(bounds), audit_history=land.audit if with_history else None)


# -- sources and sinks -------------------------------------------------------
def discover_files(spark, root):
    land = _landing(spark, root)
    return delivery.discover_files(land.schedule, land.files)


def latest_delivery(spark, root):
    land = _landing(spark, root)
    return delivery.latest_delivery(land.schedule, land.files)


def delivery_sla_check(spark, root):
    """Arrival status of every expected delivery; records one SENSING audit
    event per delivery and an alert per missed one."""
    out = _pipeline(spark, root, "sensing").process(stop_after="sense")
    return out.sla_full


def run_completeness(spark, root):
    land = _landing(spark, root)
    return delivery.run_completeness(land.schedule, land.files)


def load_raw(spark, root, run_id: str | None = None, loaded_at: dt.datetime | None = None,
             dataset: str = "encounters"):
    """Write one run's batch into a raw layer and return that partition."""
    land = _landing(spark, root)
    run_id = run_id or _latest_run(land)
    loaded_at = loaded_at or dt.datetime(2024, 1, 1)
    wh = Warehouse(spark, work_dir(spark, "load_raw"))
    contract = CONTRACTS[dataset]
    rows = (staging.without_bad_lines(land.raw(dataset)).filter(F.col("run_id") == run_id)
            .select(*contract.columns, ntz_literal(loaded_at).alias("_loaded_at"),
                    F.col("run_id").alias("_run_id")))
    wh.write_raw(dataset, rows, [run_id])
    return wh.read_raw(dataset).filter(F.col("_run_id") == run_id).select(
        *contract.columns, "_run_id", "_loaded_at")


def gated_raw_load(spark, root):
    out = _pipeline(spark, root, "gated_raw_load").process(stop_after="load")
    return out.loads.select("run_id", "dataset", F.col("load_status").alias("status"),
                            F.col("loaded_rows").alias("row_count"))


def quarantine_batches(spark, root):
    out = _pipeline(spark, root, "quarantine").process(stop_after="gate")
    return out.quarantined


def quarantine_contents(spark, root, run_id: str | None = None, dataset: str | None = None):
    """The rows set aside for each rejected batch, as delivered, read from quarantine."""
    pipe = _pipeline(spark, root, "quarantine")
    batches = pipe.process(stop_after="gate").quarantined.collect()
    rows = spark.createDataFrame([], "run_id string, dataset string, row_values array<string>")
    for name in DATASETS:
        paths = [pipe.warehouse.path(b["quarantine_path"]) for b in batches
                 if b["dataset"] == name and dataset in (None, name) and run_id in (None, b["run_id"])]
        if paths:
            stored = spark.read.schema(pipe.landing.raw(name).schema).parquet(*paths)
            values = F.array(*[F.col(c) for c in stored.columns if c not in ("run_id", "bad_line")])
            rows = rows.unionByName(stored.select("run_id", F.lit(name).alias("dataset"), values.alias("row_values")))
    return rows


def verdict_manifest(spark, root):
    out = _pipeline(spark, root, "manifest").process(stop_after="gate")
    return out.verdicts.select("run_id", "dataset", "status")


def append_audit(spark, root, clock: dt.datetime | None = None):
    """Append this listing's SENSING events to the audit history."""
    land = _landing(spark, root)
    wh = Warehouse(spark, work_dir(spark, "audit"))
    wh.seed_audit(land.audit)
    sla = delivery.delivery_sla_check(land.schedule, land.files)
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    events = sla.select("run_id", "dataset", F.lit("SENSING").alias("stage"), "status",
                        F.lit(None).cast("bigint").alias("row_count"),
                        F.lit(None).cast("array<string>").alias("failed_checks"),
                        F.lit(None).cast("string").alias("quarantine_path"),
                        F.lit(False).alias("notified_slack"), F.lit(False).alias("notified_email"),
                        ntz_literal(clock).alias("recorded_at"))
    wh.append_audit(events, "sensing")
    return wh.read_audit()


def read_run_audit(spark, root, run_id: str | None = None):
    land = _landing(spark, root)
    run_id = run_id or land.audit.agg(F.max("run_id")).first()[0]
    return audit.read_run_audit(land.audit, run_id)


# -- the gate ----------------------------------------------------------------
def check_parseability(spark, root):
    return _check(spark, root, "parseability").parseability()


def check_schema(spark, root):
    return _check(spark, root, "schema").schema()


def check_mandatory_fields(spark, root):
    return _check(spark, root, "mandatory_fields").mandatory_fields()


def check_id_format(spark, root):
    return _check(spark, root, "id_format").id_format()


def check_allowed_values(spark, root):
    return _check(spark, root, "allowed_values").allowed_values()


def check_chronology(spark, root):
    return _check(spark, root, "chronology").chronology()


def check_duplicate_ids(spark, root):
    with_id = [n for n, c in CONTRACTS.items() if c.id_column]
    return _check(spark, root, "duplicates", with_id).duplicate_keys(composite=False)


def check_duplicate_composite(spark, root):
    without_id = [n for n, c in CONTRACTS.items() if not c.id_column]
    return _check(spark, root, "duplicates", without_id).duplicate_keys(composite=True)


def check_row_count(spark, root, bounds: Bounds | None = None):
    return _check(spark, root, "row_count_sanity", bounds=bounds).row_count()


def validate_contract(spark, root, bounds: Bounds | None = None):
    return gate.validate_contract(_checks(spark, root, bounds)).drop("family_order")


def batch_verdict(spark, root):
    return gate.batch_verdict(_checks(spark, root))


def cascade_skip(spark, root):
    return gate.cascade_skip(gate.batch_verdict(_checks(spark, root))).select(
        "run_id", "dataset", "status", "blocked_by")


def pre_load_gate(spark, root, bounds: Bounds | None = None):
    """Verdicts of the gate for every run; writes the check results, the
    verdict manifest, quarantined copies, the audit events and the alerts."""
    out = _pipeline(spark, root, "pre_load_gate", bounds=bounds).process(stop_after="gate")
    return out.verdicts.select("run_id", "dataset", "status", "row_count", "failed_checks")


def check_results(spark, root):
    """Every rule instance of every delivered batch, passing ones included:
    the detail behind each verdict (which column, key or date pair failed,
    and how often)."""
    return _checks(spark, root).results()


# -- staging and the model -------------------------------------------------------
def stg_organizations(spark, root):
    return staging.stg_organizations(_landing(spark, root).raw("organizations"))


def stg_providers(spark, root):
    return staging.stg_providers(_landing(spark, root).raw("providers"))


def stg_payers(spark, root):
    return staging.stg_payers(_landing(spark, root).raw("payers"))


def stg_patients(spark, root):
    return staging.stg_patients(_landing(spark, root).raw("patients"))


def stg_encounters(spark, root):
    return staging.stg_encounters(_landing(spark, root).raw("encounters"))


def stg_conditions(spark, root):
    return staging.stg_conditions(_landing(spark, root).raw("conditions"))


def minimize_phi(spark, root):
    return staging.minimize_phi(_landing(spark, root).raw("patients"))


def latest_per_key(spark, root):
    return staging.latest_per_key(_landing(spark, root).raw("patients"))


def dim_patients(spark, root):
    return _model(spark, root)["dim_patients"]


def dim_providers(spark, root):
    return _model(spark, root)["dim_providers"]


def dim_clinics(spark, root):
    return _model(spark, root)["dim_clinics"]


def dim_payers(spark, root):
    return _model(spark, root)["dim_payers"]


def fct_appointments(spark, root):
    """The appointment fact, written partitioned by run and read back."""
    wh = Warehouse(spark, work_dir(spark, "fct_appointments"))
    wh.replace_partitions(_model(spark, root)["fct_appointments"], wh.model_path("fct_appointments"),
                          "_run_id", [], non_empty=[])
    return wh.read_table("fct_appointments")


def conditions_detail(spark, root):
    return _model(spark, root)["conditions_detail"]


def dim_date(spark, root):
    return marts.dim_date(_model(spark, root)["fct_appointments"])


def build_star_schema(spark, root):
    out = _pipeline(spark, root, "star_schema").process(stop_after="build")
    parts = [df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for t, df in out.model.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# -- joins, reports and questions ------------------------------------------------
def star_join(spark, root):
    m = _model(spark, root)
    return reports.star_join(m["fct_appointments"], m["dim_patients"], m["dim_providers"],
                             m["dim_clinics"], m["dim_payers"])


def orphan_rows(spark, root, null_is_orphan: bool = False):
    m = _model(spark, root)
    return assertions.orphan_rows(m["fct_appointments"], m["dim_patients"], null_is_orphan)


def matching_children(spark, root, run_id: str | None = None):
    """Condition rows (any run) whose encounter was delivered in ``run_id``."""
    land = _landing(spark, root)
    run_id = run_id or _latest_run(land)
    parents = (staging.without_bad_lines(land.raw("encounters")).filter(F.col("run_id") == run_id)
               .select(F.col("id").alias("encounter")).distinct())
    return land.raw("conditions").join(parents, "encounter", "left_semi").select(
        "run_id", "start", "stop", "patient", "encounter", "system", "code", "description")


def rpt_clinic_activity(spark, root):
    m = _model(spark, root)
    return reports.rpt_clinic_activity(m["fct_appointments"], m["dim_clinics"])


def rpt_provider_workload(spark, root):
    m = _model(spark, root)
    return reports.rpt_provider_workload(m["fct_appointments"], m["dim_providers"])


def rpt_payer_coverage(spark, root):
    m = _model(spark, root)
    return reports.rpt_payer_coverage(m["fct_appointments"], m["dim_payers"])


def rpt_monthly_trends(spark, root):
    return reports.rpt_monthly_trends(_model(spark, root)["fct_appointments"])


def rpt_top_diagnoses(spark, root):
    return reports.rpt_top_diagnoses(_model(spark, root)["conditions_detail"])


def clinic_volume(spark, root):
    m = _model(spark, root)
    return reports.clinic_volume(m["fct_appointments"], m["dim_clinics"])


def report_settling(spark, root):
    """How each week's reported appointments and claims grew from run to run."""
    return reports.report_settling(_model(spark, root)["fct_appointments"])


def clinic_forecast(spark, root, as_of: str | None = None, weeks: int = 4):
    """Appointments to expect at each clinic after a run, by default the latest delivered."""
    fct = _model(spark, root)["fct_appointments"]
    as_of = as_of or fct.agg(F.max("_run_id")).first()[0] or _latest_run(_landing(spark, root))
    return reports.clinic_forecast(fct, as_of, weeks)


def provider_workload_for_run(spark, root, run_id: str | None = None):
    m = _model(spark, root)
    run_id = run_id or _latest_run(_landing(spark, root))
    return reports.provider_workload_for_run(m["fct_appointments"], m["dim_providers"], run_id)


def payer_mix(spark, root):
    m = _model(spark, root)
    return reports.payer_mix(m["fct_appointments"], m["dim_payers"])


def kpi_summary(spark, root):
    return reports.kpi_summary(_model(spark, root)["fct_appointments"])


def appointments_by_week_and_class(spark, root):
    m = _model(spark, root)
    return reports.appointments_by_week_and_class(m["fct_appointments"], m["dim_clinics"])


def approx_clinic_week_patients(spark, root):
    m = _model(spark, root)
    return reports.approx_clinic_week_patients(m["fct_appointments"], m["dim_clinics"])


def claim_cost_quantiles(spark, root):
    return reports.claim_cost_quantiles(_model(spark, root)["fct_appointments"])


# -- rules on the model ------------------------------------------------------------
def no_orphan_keys(spark, root):
    m = _model(spark, root)
    return assertions.no_orphan_keys(m["fct_appointments"], m["dim_patients"])


def no_phi_columns(spark, root):
    """Identifying columns in the model's files, as found after publishing it."""
    wh = Warehouse(spark, work_dir(spark, "no_phi_columns"))
    for table, df in _model(spark, root).items():
        df.write.parquet(wh.model_path(table))
    return assertions.no_phi_columns(spark, wh.stored_columns())


def row_count_bounds(spark, root, min_rows: int = 0, max_rows: int | None = None):
    return assertions.row_count_bounds(_model(spark, root)["fct_appointments"], min_rows, max_rows)


def no_duplicate_natural_keys(spark, root):
    return assertions.no_duplicate_natural_keys(_model(spark, root)["dim_patients"])


def freshness(spark, root, run_id: str | None = None):
    run_id = run_id or _latest_run(_landing(spark, root))
    return assertions.freshness(_model(spark, root)["fct_appointments"], run_id)


def reconciliation(spark, root):
    """Delivered rows against those of the fact as it was written, run by run."""
    return assertions.reconciliation(fct_appointments(spark, root), _landing(spark, root).raw("encounters"))


def metric_validity(spark, root, run_id: str | None = None):
    return assertions.metric_validity(_model(spark, root)["fct_appointments"], run_id)


def categorical_conformance(spark, root):
    return assertions.categorical_conformance(_model(spark, root)["fct_appointments"])


def explain_failed_gate(spark, root):
    """Every published appointment that makes the second gate fail, with the rules it breaks."""
    m = _model(spark, root)
    return assertions.failing_appointments(m["fct_appointments"], m["dim_patients"], _landing(spark, root).raw("patients"))


def test_unique(spark, root):
    return assertions.test_unique(_model(spark, root))


def test_not_null(spark, root):
    return assertions.test_not_null(_model(spark, root))


def test_relationships(spark, root):
    return assertions.test_relationships(_model(spark, root))


def post_load_gate(spark, root, run_id: str | None = None):
    """The second gate for one run, after all runs up to it were processed."""
    pipe = _pipeline(spark, root, "post_load_gate")
    run_id = run_id or _latest_run(pipe.landing)
    out = pipe.process(pipe.scheduled_runs(last=run_id))
    post = out.post if out.post is not None else spark.createDataFrame(
        [], "run_id string, rule string, passed boolean, observed bigint")
    return post.filter(F.col("run_id") == run_id).select("rule", "passed", "observed")


def post_gate_by_run(spark, root):
    """The eight second-gate rules and the overall decision for every run that
    loaded something, each judged on the model as it stood after that run."""
    out = _pipeline(spark, root, "post_gate_by_run").process()
    if out.post is None:
        return spark.createDataFrame([], "run_id string, rule string, passed boolean, observed bigint")
    return out.post


# -- profiles ------------------------------------------------------------------
def schema_drift(spark, root):
    return profile.schema_drift(_check(spark, root, "schema"))


def referential_profile(spark, root):
    return profile.referential_profile(_landing(spark, root).raws())


def row_count_profile(spark, root, bounds: Bounds | None = None):
    return profile.row_count_profile(_check(spark, root, "row_count_sanity", bounds=bounds))


def raw_column_profile(spark, root):
    land = _landing(spark, root)
    return profile.raw_column_profile({CONTRACTS[d].raw_table: land.raw(d) for d in DATASETS})


def propose_contract(spark, root, share: float = 0.9):
    """The contract that the deliveries so far suggest, column by column."""
    return profile.propose_contract(_landing(spark, root).raws(), share)


def snapshot_changes(spark, root):
    return profile.snapshot_changes(_landing(spark, root).raws())


def encounter_resends(spark, root):
    return profile.encounter_resends(_landing(spark, root).raw("encounters"))


def late_encounters(spark, root):
    return profile.late_encounters(_landing(spark, root).raw("encounters"))


def batch_size_anomalies(spark, root):
    land = _landing(spark, root)
    return profile.batch_size_anomalies(land.audit, _check(spark, root, "row_count_sanity"))


# -- delivery monitoring and audit analytics -------------------------------------
def rejected_or_skipped(spark, root):
    return audit.rejected_or_skipped(_landing(spark, root).audit)


def sla_on_time_rate(spark, root, last_n_runs: int | None = None):
    return audit.sla_on_time_rate(_landing(spark, root).audit, last_n_runs)


def delivery_health(spark, root):
    return audit.delivery_health(_landing(spark, root).audit)


def check_failure_frequency(spark, root):
    return audit.check_failure_frequency(_landing(spark, root).audit)


def rerun_history(spark, root):
    return audit.rerun_history(_landing(spark, root).audit)


def interrupted_runs(spark, root):
    """Attempts that broke off before the second gate; writes an alert for each."""
    broken = audit.interrupted_runs(_landing(spark, root).audit)
    Warehouse(spark, work_dir(spark, "interrupted")).append_outbox(audit.interruption_alerts(broken))
    return broken


def stage_timeline(spark, root):
    return audit.stage_timeline(_landing(spark, root).audit)


def run_summary(spark, root):
    return audit.run_summary(_landing(spark, root).audit)


def alert_outbox(spark, root):
    """Alerts the audit trail calls for, written to an outbox and read back."""
    wh = Warehouse(spark, work_dir(spark, "outbox"))
    wh.append_outbox(audit.alert_outbox(_landing(spark, root).audit))
    return wh.read_outbox()


# -- runs ----------------------------------------------------------------------
def weekly_run(spark, root, run_id: str | None = None):
    pipe = _pipeline(spark, root, "weekly_run", with_history=True)
    run_id = run_id or _latest_run(pipe.landing)
    return pipe.weekly_run(run_id)


def backfill_runs(spark, root, first_run: str | None = None, last_run: str | None = None):
    pipe = _pipeline(spark, root, "backfill", with_history=True)
    return pipe.backfill(first_run, last_run)


def catch_up_skipped(spark, root):
    """Load the batches that were skipped, once what blocked them was delivered, and publish the model again."""
    pipe = _pipeline(spark, root, "catch_up")
    pipe.process(stop_after="build")
    return pipe.catch_up()


def withdraw_run(spark, root, run_id: str | None = None):
    """Load all runs, then take one out of the published data again, by default the latest with a valid batch."""
    pipe = _pipeline(spark, root, "withdraw_run")
    verdicts = pipe.process(stop_after="build").verdicts
    run_id = run_id or verdicts.filter("status = 'VALID'").agg(F.max("run_id")).first()[0] or _latest_run(pipe.landing)
    return pipe.withdraw(run_id)


def trusted_clinic_activity(spark, root):
    """Weekly clinic activity from runs that passed both gates only."""
    pipe = _pipeline(spark, root, "trusted")
    out = pipe.process()
    trusted = out.result.filter("trusted").select(F.col("run_id").alias("_run_id")).distinct()
    fct = out.model["fct_appointments"].join(F.broadcast(trusted), "_run_id", "left_semi")
    return reports.rpt_clinic_activity(fct, out.model["dim_clinics"])


# -- patients over time and in company ---------------------------------------------
def patient_history(spark, root):
    """Every version of each patient's published details, with the runs it held for."""
    return patients.patient_history(_landing(spark, root).raw("patients"))


def reidentification_risk(spark, root, details: tuple[str, ...] = patients.DEMOGRAPHICS):
    """How many published patients stand alone with their demographic details."""
    return patients.reidentification_risk(_model(spark, root)["dim_patients"], details)


def clinic_readmissions(spark, root, days: int = 30):
    """Share of each clinic's inpatient stays that another one follows within some days."""
    return patients.clinic_readmissions(_model(spark, root)["fct_appointments"], days)


def clinic_peak_load(spark, root):
    """The most patients each clinic ever had in the building at the same time, and when."""
    return patients.clinic_peak_load(_model(spark, root)["fct_appointments"])


def comorbid_diagnoses(spark, root):
    """Diagnoses that the same patients have, and how much more often than by chance."""
    return patients.comorbid_diagnoses(_model(spark, root)["conditions_detail"])


# -- what the gate kept out --------------------------------------------------------
def rejection_report(spark, root):
    """Every offending row of the rejected batches with the rules it breaks, written as one
    JSON report per run and dataset for the sender, and read back."""
    land = _landing(spark, root)
    checks = BatchChecks(land.raws(), land.schedule, land.files)
    wh = Warehouse(spark, work_dir(spark, "rejections"))
    return wh.write_reports(rejections.rejected_rows(checks))


def withheld_appointments(spark, root):
    """Appointments per week that the reports lack because their batch was kept out."""
    verdicts = gate.pre_load_gate(_checks(spark, root))
    return rejections.withheld_appointments(_model(spark, root)["fct_appointments"], verdicts)


# -- periods -------------------------------------------------------------------
def assign_week(spark, root):
    return periods.assign_week(_landing(spark, root).raw("encounters"))


def last_n_periods(spark, root, n: int = 4):
    return periods.last_n_periods(periods.assign_week(_landing(spark, root).raw("encounters")), n)


def split_into_weeks(spark, root, limit_weeks: int = 0, out_dir: str | None = None):
    """Counts per week; the weekly deliveries are written as headed CSV under
    ``out_dir`` (default: a fresh folder under the shared folder)."""
    raws = _landing(spark, root).raws()
    return periods.write_weekly_deliveries(raws, out_dir or work_dir(spark, "weeks"), limit_weeks)


# -- rehearsals ------------------------------------------------------------------
def _batch(spark, root, dataset: str, run_id: str | None) -> DataFrame:
    land = _landing(spark, root)
    run_id = run_id or _earliest_run(land)
    batch = land.raw(dataset).filter(F.col("run_id") == run_id)
    return staging.without_bad_lines(batch).drop("bad_line") if dataset == "encounters" else batch


def fault_missing_required(spark, root, run_id: str | None = None):
    return faults.fault_missing_required(_batch(spark, root, "patients", run_id), CONTRACTS["patients"].columns)


def fault_bad_id_format(spark, root, run_id: str | None = None):
    return faults.fault_bad_id_format(_batch(spark, root, "organizations", run_id),
                                      CONTRACTS["organizations"].columns)


def fault_duplicate_ids(spark, root, run_id: str | None = None):
    return faults.fault_duplicate_ids(_batch(spark, root, "providers", run_id), CONTRACTS["providers"].columns)


def fault_bad_chronology(spark, root, run_id: str | None = None):
    return faults.fault_bad_chronology(_batch(spark, root, "encounters", run_id),
                                       CONTRACTS["encounters"].columns)


def fault_truncated(spark, root, run_id: str | None = None):
    return faults.fault_truncated(_batch(spark, root, "patients", run_id), CONTRACTS["patients"].columns)


def fault_plan(spark, root, source_run: str | None = None, plan: dict | None = None):
    land = _landing(spark, root)
    source_run = source_run or _earliest_run(land)
    return rehearsal.rehearse(land, Warehouse(spark, work_dir(spark, "rehearsal")), source_run,
                              plan or rehearsal.DEFAULT_PLAN)


# -- streams -------------------------------------------------------------------
def _stream_source(spark: SparkSession, root: str, name: str) -> str:
    """A landing table as a file-stream source: its folder, or a glob
    matching the file when the table is a single file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(jpath).isDirectory() else path + "*"


def stream_audit_health(spark, root):
    sink = work_dir(spark, "audit_health")
    monitors.stream_audit_health(spark, _stream_source(spark, root, "run_audit"), sink)
    return monitors.audit_health_view(spark, sink)


def stream_delivery_monitor(spark, root):
    land = _landing(spark, root)
    sink = work_dir(spark, "delivery_monitor")
    monitors.stream_delivery_monitor(spark, _stream_source(spark, root, "delivery_files"),
                                     land.schedule, sink)
    return monitors.delivery_monitor_view(spark, land.schedule, sink)


def ingest_deliveries_stream(spark, root):
    pipe = _pipeline(spark, root, "ingest", with_history=True)
    sink = pipe.warehouse.path("stream")
    ingest.stream_ingest(spark, _stream_source(spark, root, "delivery_files"), pipe, sink, input_ended=True)
    return ingest.ingest_results(spark, sink)
