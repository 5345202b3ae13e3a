"""A weekly run, or a whole backfill, as one batch job.

Stages, in order, for every run given:

1. sensing    – judge each expected delivery's arrival against its deadline;
2. gate       – validate every delivered batch, reject bad ones whole, skip
                their dependents; write check results, the verdict manifest
                and quarantined copies;
3. load       – replace each run's raw partitions with its valid batches;
4. build      – stage the raw layer and publish the star schema;
5. post gate  – judge each run against the model as it stood after that run;

Each stage appends its audit events when it ends, with the alerts they call
for, so a job that breaks off keeps those of the stages before.

All runs are handled together (one pass per check family, one write per
table), yet the result equals processing them one by one in run_id order:
checks and the cascade are per run, the model after the last run is the same,
and the second gate is evaluated against each run's prefix of the model.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.contracts import CONTRACTS, DATASETS, Contract
from gatehouse.operators import audit as audit_ops
from gatehouse.operators.checks import BatchChecks
from gatehouse.operators.delivery import DROP_ROOT, delivery_sla_check
from gatehouse.operators.gate import batch_verdict, cascade_skip, empty_list, released_batches
from gatehouse.operators.marts import star_schema
from gatehouse.plans.postgate import post_gate_by_run
from gatehouse.plans.warehouse import Warehouse
from gatehouse.functions.temporal import ntz_literal
from gatehouse.session import shared_dir
from gatehouse.sources.landing import Landing

RESULT_SCHEMA = ("run_id string, dataset string, sla_status string, gate_status string, "
                 "failed_checks array<string>, loaded_rows bigint, post_status string, "
                 "run_ok boolean, trusted boolean")

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _audit_frame(df: DataFrame, stage: str, stage_order: int, clock: dt.datetime,
                 status="status", row_count=None, failed=None, quarantine=None,
                 sub_order=0) -> DataFrame:
    def col_or_null(c, typ):
        if c is None:
            return F.lit(None).cast(typ)
        return F.col(c) if isinstance(c, str) else c
    return df.select(
        "run_id", F.col("dataset").cast("string").alias("dataset"), F.lit(stage).alias("stage"),
        (F.col(status) if isinstance(status, str) else status).alias("status"),
        col_or_null(row_count, "bigint").cast("bigint").alias("row_count"),
        col_or_null(failed, "array<string>").alias("failed_checks"),
        col_or_null(quarantine, "string").alias("quarantine_path"),
        F.lit(False).alias("notified_slack"), F.lit(False).alias("notified_email"),
        ntz_literal(clock).alias("recorded_at"),
        F.lit(stage_order).alias("_stage"), F.lit(sub_order).alias("_sub"))


class RunPipeline:
    def __init__(self, landing: Landing, warehouse: Warehouse,
                 contracts: Mapping[str, Contract] = CONTRACTS, drop_root: str = DROP_ROOT,
                 audit_history: DataFrame | None = None):
        self.landing = landing
        self.warehouse = warehouse
        self.contracts = dict(contracts)
        self.drop_root = drop_root
        self.spark = landing.spark
        if audit_history is not None:
            warehouse.seed_audit(audit_history)

    # -- helpers --------------------------------------------------------------
    def scheduled_runs(self, first: str | None = None, last: str | None = None) -> list[str]:
        runs = self.landing.schedule.select("run_id").distinct()
        if first is not None:
            runs = runs.filter(F.col("run_id") >= first)
        if last is not None:
            runs = runs.filter(F.col("run_id") <= last)
        return sorted(r[0] for r in runs.collect())

    def _quarantine(self, listed, raws: Mapping[str, DataFrame]) -> DataFrame:
        """Copy rejected batches that have a file and parsed; landing data is
        only read. ``listed`` holds the collected verdict rows. Returns
        (run_id, dataset, quarantine_path, row_count)."""
        rows = [(r["run_id"], r["dataset"], f"quarantine/{r['run_id']}/{r['dataset']}", r["row_count"])
                for r in listed if r["status"] == "REJECTED"
                and not {"file_missing", "parseability"} & set(r["failed_checks"] or [])]
        for name, raw in raws.items():
            self.warehouse.write_folders(raw, "run_id", {run: path for run, dataset, path, _ in rows if dataset == name})
        return self.spark.createDataFrame(rows, "run_id string, dataset string, quarantine_path string, "
                                                "row_count bigint")

    # -- the job --------------------------------------------------------------
    def process(self, run_ids: Iterable[str] | None = None, clock: dt.datetime | None = None,
                attempt: str | None = None, stop_after: str | None = None) -> "RunOutputs":
        """Take the given runs (default: all scheduled) through the stages.

        ``stop_after`` ends the job after 'sense', 'gate', 'load' or 'build'; the audit
        trail then records the stages that ran. ``attempt`` names this append
        of audit rows: repeating an attempt adds no rows.
        """
        run_ids = sorted(set(run_ids)) if run_ids is not None else self.scheduled_runs()
        clock = clock or _now()
        attempt = attempt or uuid.uuid4().hex
        try:
            return self._process(run_ids, clock, attempt, stop_after)
        except Exception as exc:
            self._record_error(run_ids, clock, attempt, exc)
            raise

    def _record_error(self, run_ids, clock, attempt, exc) -> None:
        """Audit a broken job as one TASK / ERROR row per run, which no rule
        about data matches, and alert on it. The error is then raised again."""
        detail = f"error: {type(exc).__name__}: {exc}"
        rows = self.spark.createDataFrame([(r,) for r in run_ids], "run_id string")
        frame = _audit_frame(rows.withColumn("dataset", F.lit(None).cast("string")), "TASK", 4,
                             clock, status=F.lit("ERROR"), failed=F.array(F.lit(detail)))
        try:
            self._append_events([frame], f"{attempt}:error")
        except Exception as second:
            exc.add_note(f"The error could not be audited: {second}")

    def _process(self, run_ids: list[str], clock: dt.datetime, attempt: str,
                 stop_after: str | None) -> "RunOutputs":
        wh = self.warehouse
        in_runs = F.col("run_id").isin(run_ids)
        schedule = self.landing.schedule.filter(in_runs & F.col("dataset").isin(list(self.contracts)))
        files = self.landing.files
        raws = {d: self.landing.raw(d).filter(in_runs) for d in self.contracts}
        out = RunOutputs()

        # 1. sensing
        out.sla_full = delivery_sla_check(schedule, files, self.drop_root)
        out.sla = out.sla_full.select("run_id", "dataset", F.col("status").alias("sla_status"))
        self._append_events([_audit_frame(out.sla, "SENSING", 0, clock, status="sla_status")], f"{attempt}:sense")
        if stop_after == "sense":
            return out

        # 2. gate: checks, verdicts (manifest), quarantine
        checks = BatchChecks(raws, schedule, files, self.contracts, self.drop_root).materialize()
        wh.replace_partitions(checks.results(), wh.path("check_results"), "run_id", run_ids,
                              non_empty=run_ids)
        verdict = batch_verdict(checks).withColumn("pre_status", F.col("status"))
        final = cascade_skip(verdict, self.contracts).select(
            "run_id", "dataset", "status", "row_count",
            F.when(F.col("status") == "SKIPPED", empty_list()).otherwise(F.col("failed_checks"))
             .alias("failed_checks"), "pre_status")
        wh.write_manifest(final, run_ids)
        verdicts = out.verdicts = wh.read_manifest().filter(in_runs)
        # The verdicts are one row per run and dataset: small enough to bring
        # to the driver, and they say which partitions each write fills.
        listed = verdicts.select("run_id", "dataset", "status", "row_count", "failed_checks").collect()
        loaded = {(r["run_id"], r["dataset"]) for r in listed if r["status"] == "VALID" and r["row_count"]}
        out.quarantined = self._quarantine(listed, raws)
        gate_rows = (verdicts.withColumnRenamed("status", "final")
                     .join(out.quarantined.select("run_id", "dataset", "quarantine_path"),
                           ["run_id", "dataset"], "left"))
        self._append_events([
            _audit_frame(gate_rows, "PRE_VALIDATION", 1, clock, status="pre_status",
                         row_count="row_count", failed="failed_checks", quarantine="quarantine_path"),
            _audit_frame(gate_rows.filter(F.col("final") == "SKIPPED"), "PRE_VALIDATION", 1, clock,
                         status=F.lit("SKIPPED"), row_count="row_count",
                         failed=F.array().cast("array<string>"), sub_order=1),
        ], f"{attempt}:gate")
        out.loads = verdicts.select(
            "run_id", "dataset",
            F.when(F.col("status") == "VALID", "SUCCESS").otherwise(F.col("status")).alias("load_status"),
            F.when(F.col("status") == "VALID", F.col("row_count")).otherwise(F.lit(0)).cast("bigint")
             .alias("loaded_rows"))
        post_rows = self.spark.createDataFrame([], "run_id string, post_status string, "
                                                   "failed_rules array<string>")
        if stop_after != "gate":
            # 3. load
            self._load(raws, verdicts.filter(F.col("status") == "VALID"), clock, loaded, dict.fromkeys(raws, run_ids))
            self._append_events([_audit_frame(out.loads, "LOAD", 2, clock, status="load_status",
                                              row_count="loaded_rows")], f"{attempt}:load")
        if stop_after not in ("gate", "load"):
            # 4. build the model from the whole raw layer
            out.model = self._build(loaded, dict.fromkeys(raws, run_ids))
        if stop_after is None:
            # 5. second gate, for the runs that loaded something
            loaded_runs = sorted({r["run_id"] for r in listed if r["status"] == "VALID"})
            if loaded_runs:
                out.post = post_gate_by_run(wh.raw_as_landing("encounters"), wh.raw_as_landing("patients"),
                                            out.model, loaded_runs, wh.stored_columns()).checkpoint()
                post_rows = out.post.filter(F.col("rule") != "post_validate").groupBy("run_id").agg(
                    F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("rule")))).alias("failed_rules"),
                    F.bool_and("passed").alias("ok")).select(
                    "run_id", F.when(F.col("ok"), "SUCCESS").otherwise("FAILED").alias("post_status"),
                    "failed_rules")
            self._append_events([_audit_frame(post_rows.withColumn("dataset", F.lit(None).cast("string")),
                                              "POST_VALIDATION", 3, clock, status="post_status",
                                              failed="failed_rules")], f"{attempt}:post")

        # result: one row per run and dataset
        result = (verdicts.select("run_id", "dataset", F.col("status").alias("gate_status"),
                                  "failed_checks")
                  .join(out.sla, ["run_id", "dataset"], "left")
                  .join(out.loads.select("run_id", "dataset", "loaded_rows"), ["run_id", "dataset"], "left")
                  .join(post_rows.select("run_id", "post_status"), "run_id", "left"))
        # A run's rows are its six datasets, so this window is tiny.
        rejected = F.max((F.col("gate_status") == "REJECTED").cast("int")).over(Window.partitionBy("run_id"))
        run_ok = (rejected == 0) & (F.coalesce(F.col("post_status"), F.lit("")) != "FAILED")
        out.result = result.select(
            "run_id", "dataset", "sla_status", "gate_status", "failed_checks", "loaded_rows",
            "post_status", run_ok.alias("run_ok"),
            (run_ok & (F.coalesce(F.col("post_status"), F.lit("")) == "SUCCESS")).alias("trusted"))
        return out

    def _load(self, raws: Mapping[str, DataFrame], batches: DataFrame, clock: dt.datetime,
              filled: set[tuple[str, str]], replaced: Mapping[str, Iterable[str]]) -> None:
        """Write the given batches (run_id, dataset) to the raw layer. ``replaced`` names the runs whose
        partitions are replaced, by dataset; ``filled`` the batches that have rows."""
        for name, run_ids in replaced.items():
            runs = batches.filter(F.col("dataset") == name).select("run_id")
            rows = (raws[name].join(F.broadcast(runs), "run_id", "left_semi")
                    .select(*self.contracts[name].columns, ntz_literal(clock).alias("_loaded_at"),
                            F.col("run_id").alias("_run_id")))
            self.warehouse.write_raw(name, rows, run_ids, non_empty=[r for r, d in filled if d == name])

    def _build(self, filled: set[tuple[str, str]], replaced: Mapping[str, Iterable[str]]) -> dict[str, DataFrame]:
        """Publish the model from the whole raw layer. Dimensions are written anew; of the fact and the
        detail, only the partitions of the runs in ``replaced``."""
        wh = self.warehouse
        layer = {d: wh.raw_as_landing(d) for d in DATASETS}
        model = star_schema(layer)
        for table in ("dim_patients", "dim_providers", "dim_clinics", "dim_payers"):
            model[table].write.mode("overwrite").parquet(wh.model_path(table))
        for table, source in (("fct_appointments", "encounters"), ("conditions_detail", "conditions")):
            run_ids = list(replaced.get(source, []))
            # These runs have rows exactly where their batch was loaded with rows.
            wh.replace_partitions(model[table].filter(F.col("_run_id").isin(run_ids)), wh.model_path(table), "_run_id",
                                  run_ids, non_empty=[r for r, d in filled if d == source])
        published = wh.read_model()
        publish_views(layer, published)
        return published

    def catch_up(self, clock: dt.datetime | None = None) -> DataFrame:
        """Load skipped batches whose blocking datasets were delivered successfully since.

        Returns one row per skipped batch: run_id, dataset, blocked_by, released_by (the first
        later run by which every blocking dataset had a valid batch, or null) and loaded_rows.
        Released batches keep their own run, so they never replace newer dimension rows. Each
        adds a LOAD event, unless its latest one says that it is loaded. Doing this again
        leaves the same data behind.
        """
        wh, clock = self.warehouse, clock or _now()
        shared_dir(self.spark)
        skipped = released_batches(wh.read_manifest(), self.contracts).checkpoint()
        released = skipped.filter("released_by IS NOT NULL")
        # One row per skipped batch: verdict-sized.
        listed = {(r["run_id"], r["dataset"]): r["loaded_rows"] for r in released.collect()}
        if not listed:
            return skipped
        replaced: dict[str, list[str]] = {}
        for run, dataset in sorted(listed):
            replaced.setdefault(dataset, []).append(run)
        filled = {batch for batch, rows in listed.items() if rows}
        self._load({d: self.landing.raw(d) for d in replaced}, released, clock, filled, replaced)
        self._build(filled, replaced)
        latest = (wh.read_audit().filter("stage = 'LOAD'").groupBy("run_id", "dataset")
                  .agg(F.max_by("status", "seq").alias("last")).filter("last = 'SUCCESS'"))
        events = released.join(latest, ["run_id", "dataset"], "left_anti")
        self._append_events([_audit_frame(events, "LOAD", 2, clock, status=F.lit("SUCCESS"), row_count="loaded_rows")],
                            f"catch-up-{uuid.uuid4().hex}")
        return skipped

    def withdraw(self, run_id: str, clock: dt.datetime | None = None) -> DataFrame:
        """Take a run's batches out of the raw layer and publish the model as if they had never been loaded.

        Returns one row per published table: its rows before and after, and how many dimension keys
        went back to an earlier row. The manifest forgets the run's loaded and skipped batches, so that
        they release no others and aren't caught up; quarantine, landing files and earlier events stay.
        A run with nothing loaded changes nothing. Processing the run again loads it again.
        """
        wh = self.warehouse
        shared_dir(self.spark)
        of_run = F.col("_run_id") == run_id
        batches = {d: wh.read_raw(d).filter(of_run).count() for d in DATASETS}
        verdicts = wh.read_manifest().filter(F.col("run_id") == run_id)
        kept = verdicts.filter("status = 'REJECTED'").collect()  # one row per dataset at most
        before, former = self._row_counts(), self._dimension_rows().checkpoint()
        # The manifest changes last, so a withdrawal that broke off is done again.
        if any(batches.values()) or not verdicts.filter("status = 'VALID'").isEmpty():
            for name in DATASETS:
                wh.write_raw(name, self.spark.createDataFrame([], wh.raw_schema(name)), [run_id], non_empty=[])
            self._build(set(), {"encounters": [run_id], "conditions": [run_id]})
            gone = self.spark.createDataFrame([(run_id, d, n) for d, n in batches.items() if n],
                                              "run_id string, dataset string, row_count bigint")
            self._append_events([_audit_frame(gone, "WITHDRAWAL", 5, clock or _now(), status=F.lit("SUCCESS"),
                                              row_count="row_count")], f"withdraw-{uuid.uuid4().hex}")
            wh.replace_partitions(self.spark.createDataFrame(kept, verdicts.schema), wh.path("manifest"), "run_id",
                                  [run_id], fmt="json", non_empty=[run_id] if kept else [])
        reverted = (former.unionByName(self._dimension_rows()).groupBy("table_name", "key")
                    .agg((F.min("content") != F.max("content")).alias("differs"))
                    .filter("differs").groupBy("table_name").count())
        changed, after = dict(map(tuple, reverted.collect())), self._row_counts()
        return self.spark.createDataFrame([(t, n, after[t], changed.get(t, 0)) for t, n in before.items()],
                                          "table_name string, rows_before bigint, rows_after bigint, reverted_rows bigint")

    def _row_counts(self) -> dict[str, int]:
        return {t: df.count() for t, df in self.warehouse.read_model().items()}

    def _dimension_rows(self) -> DataFrame:
        """Key and digest of every dimension row."""
        return reduce(DataFrame.unionByName, [
            df.select(F.lit(t).alias("table_name"), F.col(df.columns[0]).alias("key"), F.md5(F.to_json(F.struct("*"))).alias("content"))
            for t, df in self.warehouse.read_model().items() if t.startswith("dim_")])

    def _append_events(self, events: list[DataFrame], attempt: str) -> None:
        """One audit append, then the alerts that its events call for; a
        repeated attempt adds neither."""
        wh = self.warehouse
        before = wh.read_audit().agg(F.max("seq")).first()[0] or 0
        if wh.append_audit(reduce(DataFrame.unionByName, events), attempt,
                           order=["run_id", "_stage", "_sub", "dataset"]):
            wh.append_outbox(audit_ops.alert_outbox(wh.read_audit().filter(F.col("seq") > before)))

    # -- conveniences ---------------------------------------------------------
    def weekly_run(self, run_id: str, clock: dt.datetime | None = None) -> DataFrame:
        """Process ``run_id`` after every earlier scheduled run that isn't
        complete; return that run's rows."""
        # Runs taken together give the same results as one after another.
        return (self.process(self._incomplete_before(run_id) + [run_id], clock)
                .result.filter(F.col("run_id") == run_id))

    def _incomplete_before(self, run_id: str) -> list[str]:
        """Earlier scheduled runs that broke off: a run is complete once its
        second gate is audited, or its load if that loaded nothing."""
        load, status = F.col("stage") == "LOAD", F.col("status")
        # A batch that was skipped and caught up later says nothing about its run.
        per_dataset = self.warehouse.read_audit().groupBy("run_id", "dataset").agg(
            F.bool_or(F.col("stage") == "POST_VALIDATION").alias("judged"), F.bool_or(load).alias("load"),
            (F.bool_or(load & (status == "SUCCESS")) & ~F.bool_or(load & (status == "SKIPPED"))).alias("loaded"))
        complete = F.bool_or("judged") | (F.bool_or("load") & ~F.bool_or("loaded"))
        done = {r[0] for r in per_dataset.groupBy("run_id").agg(complete.alias("done"))
                .filter("done").select("run_id").collect()}
        return [r for r in self.scheduled_runs(last=run_id) if r < run_id and r not in done]

    def backfill(self, first: str | None = None, last: str | None = None,
                 clock: dt.datetime | None = None) -> DataFrame:
        """Process a range of runs, after the earlier ones that aren't complete,
        so that each gives what it would give week by week."""
        runs = self.scheduled_runs(first, last)
        earlier = self._incomplete_before(runs[0]) if runs else []
        return self.process(earlier + runs, clock).result.filter(F.col("run_id").isin(runs))


def publish_views(layer: Mapping[str, DataFrame], model: Mapping[str, DataFrame]) -> None:
    """Expose the staging models over the raw layer and the five reports over
    the published model as temporary views of the session."""
    from gatehouse.operators import reports, staging
    for name, build in staging.STAGING.items():
        build(layer[name]).createOrReplaceTempView(f"stg_{name}")
    fct = model["fct_appointments"]
    views = {
        "rpt_clinic_activity": reports.rpt_clinic_activity(fct, model["dim_clinics"]),
        "rpt_provider_workload": reports.rpt_provider_workload(fct, model["dim_providers"]),
        "rpt_payer_coverage": reports.rpt_payer_coverage(fct, model["dim_payers"]),
        "rpt_monthly_trends": reports.rpt_monthly_trends(fct),
        "rpt_top_diagnoses": reports.rpt_top_diagnoses(model["conditions_detail"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


class RunOutputs:
    """Frames produced by one job (each read back from what was written)."""

    def __init__(self):
        self.sla: DataFrame | None = None
        self.sla_full: DataFrame | None = None
        self.verdicts: DataFrame | None = None
        self.quarantined: DataFrame | None = None
        self.loads: DataFrame | None = None
        self.model: dict[str, DataFrame] | None = None
        self.post: DataFrame | None = None
        self.result: DataFrame | None = None
