"""Access to a landing area: parsed deliveries, schedule, listing and audit.

A landing folder holds one Parquet table per name: ``raw_<dataset>`` (the
parsed lines of the newest file delivered per run and dataset, every file
column a nullable string plus ``run_id``), ``delivery_schedule`` (expected
deliveries), ``delivery_files`` (the drop-folder listing) and ``run_audit``
(events of earlier runs). Reads are lazy, so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatehouse.contracts import CONTRACTS, DATASETS

SCHEDULE_SCHEMA = ("run_id string, dataset string, file_pattern string, scheduled_at timestamp, "
                   "sla_minutes int")
FILES_SCHEMA = ("path string, file_name string, is_dir boolean, size_bytes bigint, "
                "modified_at timestamp, header_line string")
AUDIT_SCHEMA = ("run_id string, dataset string, stage string, status string, row_count bigint, "
                "failed_checks array<string>, quarantine_path string, notified_slack boolean, "
                "notified_email boolean, recorded_at timestamp_ntz, seq bigint")


def raw_schema(dataset: str) -> str:
    """Schema of a parsed-delivery table: run_id, the file columns as text,
    and bad_line where lines can fail to split."""
    contract = CONTRACTS[dataset]
    cols = ["run_id"] + list(contract.columns) + (["bad_line"] if contract.has_bad_line else [])
    return ", ".join(f"`{c}` string" for c in cols)


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """A landing table; with a schema given, no file footer is read to
        infer one and the columns come in the declared order."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def raw(self, dataset: str) -> DataFrame:
        return self.table(CONTRACTS[dataset].raw_table, raw_schema(dataset))

    def raws(self) -> dict[str, DataFrame]:
        return {d: self.raw(d) for d in DATASETS}

    @property
    def schedule(self) -> DataFrame:
        return self.table("delivery_schedule", SCHEDULE_SCHEMA)

    @property
    def files(self) -> DataFrame:
        return self.table("delivery_files", FILES_SCHEMA)

    @property
    def audit(self) -> DataFrame:
        return self.table("run_audit", AUDIT_SCHEMA)


def landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)
