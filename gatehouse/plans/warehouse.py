"""Storage layout of a deployment, all Parquet or JSON under one root.

    raw/<dataset>/_run_id=<run>/        loaded batches, text unchanged, plus _loaded_at
    quarantine/<run>/<dataset>/         rejected batches set aside
    manifest/run_id=<run>/              final gate status per dataset (JSON)
    check_results/run_id=<run>/         every rule instance of every batch
    model/<table>/                      published star schema (fact and detail by _run_id)
    audit/                              append-only stage events
    outbox/                             alerts waiting for a sender
    rejections/run_id=<run>/dataset=<name>/   rejected rows and the rules they break (JSON)

Writes that belong to a run replace that run's partition, including when the
new content is empty, so rerunning a run leaves the same data behind. The
root must be shared storage on a cluster; nothing here falls back to a local
temporary folder.
"""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.contracts import CONTRACTS
from gatehouse.operators.audit import AUDIT_SCHEMA

MANIFEST_SCHEMA = ("run_id string, dataset string, status string, row_count bigint, "
                   "failed_checks array<string>, pre_status string")
OUTBOX_SCHEMA = ("seq bigint, run_id string, event string, dataset string, "
                 "failed_checks array<string>, subject string, body string")
STORED_AUDIT_SCHEMA = AUDIT_SCHEMA + ", _append_id string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, *parts: str) -> bool:
        return _exists(self.spark, self.path(*parts))

    # -- partition replacement ------------------------------------------------
    def replace_partitions(self, df: DataFrame, table_path: str, column: str,
                           values: Iterable[str], fmt: str = "parquet",
                           non_empty: Iterable[str] | None = None) -> None:
        """Replace the partitions ``column=value`` for every value given; a
        value without rows gets an empty partition instead of keeping its old
        files (a value that never had a partition needs nothing). One
        dynamic-overwrite write covers the values with rows.

        ``non_empty`` names the values known to have rows (for instance from
        the gate's verdicts); without it they are found with a distinct query.
        """
        values = sorted(set(values))
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).format(fmt).save(table_path))
        if non_empty is None:
            present = {r[0] for r in df.select(column).distinct().collect()}
        else:
            present = set(non_empty)
        empty = df.drop(column).limit(0)
        for v in values:
            # Only a partition left by an earlier write needs replacing.
            target = f"{table_path}/{column}={v}"
            if v not in present and _exists(self.spark, target):
                empty.write.mode("overwrite").format(fmt).save(target)

    def write_folders(self, rows: DataFrame, column: str, folders: dict[str, str]) -> None:
        """Write the rows of each value of a column, unchanged, to the folder named for it.

        One write covers all values, to a folder of its own; its parts are then renamed. A folder
        that is already there is overwritten by itself.
        """
        if not folders:
            return
        values = sorted(folders)
        numbers = self.spark.createDataFrame(list(zip(values, range(len(values)))), "_value string, _folder int")
        staged = self.path(f"staged-{uuid.uuid4().hex}")
        (rows.join(F.broadcast(numbers), F.col(column) == F.col("_value")).drop("_value")
         .write.partitionBy("_folder").parquet(staged))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(staged).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for number, value in enumerate(values):
            source, target = f"{staged}/_folder={number}", self.path(folders[value])
            if fs.exists(path(target)) or not fs.exists(path(source)):
                part = self.spark.read.schema(rows.schema).parquet(source) if fs.exists(path(source)) else rows.limit(0)
                part.write.mode("overwrite").parquet(target)
                continue
            fs.mkdirs(path(target).getParent())
            if not fs.rename(path(source), path(target)):
                raise OSError(f"Could not rename {source} to {target}")
        fs.delete(path(staged), True)

    # -- raw layer ------------------------------------------------------------
    def raw_schema(self, dataset: str) -> T.StructType:
        cols = [T.StructField(c, T.StringType()) for c in CONTRACTS[dataset].columns]
        return T.StructType(cols + [T.StructField("_loaded_at", T.TimestampNTZType()),
                                    T.StructField("_run_id", T.StringType())])

    def read_raw(self, dataset: str) -> DataFrame:
        schema = self.raw_schema(dataset)
        if not self.exists("raw", dataset):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("raw", dataset))

    def raw_as_landing(self, dataset: str) -> DataFrame:
        """The raw layer shaped like a landing table (``run_id`` column)."""
        return self.read_raw(dataset).withColumnRenamed("_run_id", "run_id")

    def write_raw(self, dataset: str, rows: DataFrame, run_ids: Iterable[str],
                  non_empty: Iterable[str] | None = None) -> None:
        self.replace_partitions(rows, self.path("raw", dataset), "_run_id", run_ids, non_empty=non_empty)

    # -- manifest -------------------------------------------------------------
    def write_manifest(self, verdicts: DataFrame, run_ids: Iterable[str]) -> None:
        """Every expected delivery has a verdict, so every run has rows."""
        run_ids = list(run_ids)
        self.replace_partitions(verdicts, self.path("manifest"), "run_id", run_ids, fmt="json",
                                non_empty=run_ids)

    def read_manifest(self) -> DataFrame:
        if not self.exists("manifest"):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self.path("manifest"))

    # -- audit ----------------------------------------------------------------
    def read_audit(self) -> DataFrame:
        if not self.exists("audit"):
            return self.spark.createDataFrame([], STORED_AUDIT_SCHEMA).drop("_append_id")
        return self.spark.read.schema(STORED_AUDIT_SCHEMA).parquet(self.path("audit")).drop("_append_id")

    def append_audit(self, rows: DataFrame, append_id: str, order: list[str] | None = None) -> bool:
        """Append stage events in one write, numbering them after every
        existing ``seq`` in ``order`` (default: run, dataset). Runs that were
        already written under this ``append_id`` are left out; returns False
        when nothing is left to write."""
        from pyspark.sql import Window
        path = self.path("audit")
        start = 0
        name = F.concat_ws(":", F.lit(append_id), F.col("run_id"))
        if self.exists("audit"):
            stored = self.spark.read.schema(STORED_AUDIT_SCHEMA).parquet(path)
            seen = [r[0] for r in stored.filter(F.col("_append_id") == name).select("run_id").distinct().collect()]
            if seen:
                rows = rows.filter(~F.col("run_id").isin(seen))
                if rows.isEmpty():
                    return False
            start = stored.agg(F.max("seq")).first()[0] or 0
        order_cols = order or ["run_id", "dataset"]
        # The rows of one append are a stage's events (runs x datasets), so a
        # single ordered window over them is small.
        w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
        numbered = rows.withColumn("seq", F.lit(start) + F.row_number().over(w))
        cols = [f.split(" ")[0] for f in AUDIT_SCHEMA.split(", ")]
        numbered.select(*cols, name.alias("_append_id")).write.mode("append").parquet(path)
        return True

    def seed_audit(self, history: DataFrame) -> None:
        """Start the trail from earlier events, kept as they are."""
        if not self.exists("audit"):
            cols = [f.split(" ")[0] for f in AUDIT_SCHEMA.split(", ")]
            history.select(*cols, F.lit("history").alias("_append_id")).write.mode("append") \
                   .parquet(self.path("audit"))

    # -- outbox ---------------------------------------------------------------
    def append_outbox(self, alerts: DataFrame) -> None:
        alerts.write.mode("append").parquet(self.path("outbox"))

    def read_outbox(self) -> DataFrame:
        if not self.exists("outbox"):
            return self.spark.createDataFrame([], OUTBOX_SCHEMA)
        return self.spark.read.schema(OUTBOX_SCHEMA).parquet(self.path("outbox"))

    # -- reports for senders --------------------------------------------------
    def write_reports(self, rows: DataFrame) -> DataFrame:
        """Write rejected rows as JSON, a folder per run and dataset; large ones get several files."""
        path = self.path("rejections")
        (rows.hint("rebalance", "run_id", "dataset").write.mode("overwrite").partitionBy("run_id", "dataset").json(path))
        return self.spark.read.schema(rows.schema).json(path).select(*rows.columns)

    # -- model ----------------------------------------------------------------
    def model_path(self, table: str) -> str:
        return self.path("model", table)

    def read_table(self, table: str) -> DataFrame:
        from gatehouse.operators.marts import MODEL_SCHEMAS
        return self.spark.read.schema(MODEL_SCHEMAS[table]).parquet(self.model_path(table))

    def stored_columns(self) -> dict[str, list[str]]:
        """The columns that the model's files hold, in any of their partitions."""
        from gatehouse.operators.marts import MODEL_SCHEMAS
        return {t: self.spark.read.option("mergeSchema", True).parquet(self.model_path(t)).columns
                for t in MODEL_SCHEMAS if self._has_data("model", t)}

    def _has_data(self, *parts: str) -> bool:
        """Whether a table has any file; one written without rows may have none, and no schema to read."""
        if not self.exists(*parts):
            return False
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return any("=" in name or not name.startswith(("_", ".")) for name in names)

    def read_model(self) -> dict[str, DataFrame]:
        from gatehouse.operators.marts import MODEL_SCHEMAS
        return {t: self.spark.read.schema(s).parquet(self.model_path(t))
                for t, s in MODEL_SCHEMAS.items()}
