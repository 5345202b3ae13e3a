"""Fault injection for rehearsing the gate on full-size batches.

Each operator takes one batch (rows of one dataset and run) and corrupts it
deterministically. Rows are ordered by the md5 of their file-column values
joined by '|' (NULL written as ''), which does not depend on partitioning;
identical rows share a hash and are interchangeable.

Positions in that order are computed without a global window: the batch is
range-partitioned by hash (and a per-row id, so copies of one row can span
partitions) and sorted within partitions, each partition counts its rows,
and a row's position is its partition's offset (a running sum over one row
per partition) plus its index inside the partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import row_fingerprint
from gatehouse.session import shared_dir

# Columns tried in order as the target of a blanked mandatory value.
BLANK_TARGETS = ("birthdate", "name", "start", "gender")
# Date pairs tried in order for a reversed-chronology fault.
CHRONOLOGY_PAIRS = (("birthdate", "deathdate"), ("start", "stop"))
BAD_DATE = "1900-01-01"


def hash_positions(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The batch with ``_pos``: 0-based position in md5 order."""
    spark = batch.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Copies of one row share a hash; a per-row id as the second range key
    # spreads a large group of copies over several partitions. Copies are
    # interchangeable, so their order among themselves does not matter.
    ranged = (batch.withColumn("_h", row_fingerprint(list(columns)))
              .withColumn("_uid", F.monotonically_increasing_id())
              .repartitionByRange(parts, "_h", "_uid").sortWithinPartitions("_h", "_uid")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Pin partition ids and row ids before they are used twice below.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn("_pos", F.col("_off") + local)
            .drop("_h", "_uid", "_pid", "_mid", "_off"))


def _file_columns(batch: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return [c for c in columns if c in batch.columns]
    return [c for c in batch.columns if c not in ("run_id", "bad_line", "_run_id", "_loaded_at")]


def fault_missing_required(batch: DataFrame, columns: Sequence[str] | None = None,
                           fraction: float = 0.2) -> DataFrame:
    """Blank the first present of birthdate/name/start/gender (else the first
    file column) on the first max(1, floor(fraction * n)) rows."""
    cols = _file_columns(batch, columns)
    target = next((c for c in BLANK_TARGETS if c in cols), cols[0])
    placed = hash_positions(batch, cols)
    total = placed.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    k = max(1, int(total * fraction + 1e-9)) if total else 0
    return placed.withColumn(target, F.when(F.col("_pos") < k, F.lit("")).otherwise(F.col(target))) \
                 .select(*batch.columns)


def fault_bad_id_format(batch: DataFrame, columns: Sequence[str] | None = None,
                        count: int = 3) -> DataFrame:
    cols = _file_columns(batch, columns)
    target = "id" if "id" in cols else cols[0]
    placed = hash_positions(batch, cols)
    return placed.withColumn(
        target, F.when(F.col("_pos") < count, F.concat(F.lit("not-a-uuid-"), F.col("_pos").cast("string")))
        .otherwise(F.col(target))).select(*batch.columns)


def fault_duplicate_ids(batch: DataFrame, columns: Sequence[str] | None = None,
                        count: int = 3) -> DataFrame:
    """Append one more copy of each of the first ``count`` rows (a top-k of
    bounded size)."""
    cols = _file_columns(batch, columns)
    first = (batch.withColumn("_h", row_fingerprint(cols)).orderBy("_h").limit(count)
             .drop("_h"))
    return batch.unionByName(first)


def fault_bad_chronology(batch: DataFrame, columns: Sequence[str] | None = None,
                         count: int = 3) -> DataFrame:
    cols = _file_columns(batch, columns)
    pair = next((p for p in CHRONOLOGY_PAIRS if p[0] in cols and p[1] in cols), None)
    if pair is None:
        return batch
    placed = hash_positions(batch, cols)
    return placed.withColumn(pair[1], F.when(F.col("_pos") < count, F.lit(BAD_DATE))
                             .otherwise(F.col(pair[1]))).select(*batch.columns)


def fault_truncated(batch: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep only the first row in hash order (a top-1)."""
    cols = _file_columns(batch, columns)
    return (batch.withColumn("_h", row_fingerprint(cols)).orderBy("_h").limit(1)
            .drop("_h"))


FAULTS = {
    "missing_required": fault_missing_required,
    "bad_id_format": fault_bad_id_format,
    "duplicate_ids": fault_duplicate_ids,
    "bad_chronology": fault_bad_chronology,
    "truncated": fault_truncated,
}
