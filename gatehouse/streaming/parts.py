"""What streams store: a folder per micro-batch or run, merged into few files from time to time.

    <store>/batch=<number>/ or run_id=<run>/   what one micro-batch or run contributed
    <store>/_merged/<number>/rows/             the rows of many such parts
    <store>/_merged/<number>/parts/            their folder names, written last

Readers take the newest finished merge and the parts that it doesn't name. So
a merge that breaks off changes nothing, and a micro-batch that is replayed
after its part was merged adds nothing. Merged parts stay where they are, as
someone may still be reading them; replaced_parts() lists what can be removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of a folder's entries; none if it isn't there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in fs.listStatus(folder)) if fs.exists(folder) else []


def _newest_merge(spark: SparkSession, store: str) -> tuple[int, set[str]]:
    """The number of the newest finished merge and the parts it holds; 0 if there is none."""
    for number in sorted((int(n) for n in names_in(spark, f"{store}/_merged")), reverse=True):
        names = f"{store}/_merged/{number}/parts"
        if "_SUCCESS" in names_in(spark, names):
            return number, {row[0] for row in spark.read.text(names).collect()}
    return 0, set()


def _parts(spark: SparkSession, store: str) -> list[str]:
    return [name for name in names_in(spark, store) if "=" in name]


def _rows(spark: SparkSession, store: str, schema: str, merge: int, parts: list[str]) -> DataFrame:
    rows = spark.createDataFrame([], schema)
    columns = rows.columns
    if parts:
        rows = (spark.read.schema(schema).option("basePath", store)
                .parquet(*[f"{store}/{name}" for name in parts]).select(*columns))
    if merge:
        merged = spark.read.schema(schema).parquet(f"{store}/_merged/{merge}/rows")
        rows = merged.unionByName(rows) if parts else merged
    return rows


def read_parts(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """All rows of a store, with exactly the schema's columns."""
    merge, held = _newest_merge(spark, store)
    return _rows(spark, store, schema, merge, [name for name in _parts(spark, store) if name not in held])


def merge_parts(spark: SparkSession, store: str, schema: str, finished: Callable[[str], bool]) -> bool:
    """Merge all parts that are finished and not merged yet; returns whether there were any.

    Only one merge of a store may run at a time; its readers and its stream may go on.
    """
    merge, held = _newest_merge(spark, store)
    there = _parts(spark, store)
    fresh = [name for name in there if name not in held and finished(name)]
    if not fresh:
        return False
    # A merge that broke off left its number behind, which is then overwritten.
    target = f"{store}/_merged/{merge + 1}"
    _rows(spark, store, schema, merge, fresh).hint("rebalance").write.mode("overwrite").parquet(f"{target}/rows")
    names = sorted({*fresh, *held.intersection(there)})
    spark.createDataFrame([(name,) for name in names], "name string").coalesce(1).write.mode("overwrite").text(f"{target}/parts")
    return True


def replaced_parts(spark: SparkSession, store: str) -> list[str]:
    """Folders that no new reader opens: parts that were merged, and earlier merges."""
    merge, held = _newest_merge(spark, store)
    return ([f"{store}/{name}" for name in _parts(spark, store) if name in held]
            + [f"{store}/_merged/{n}" for n in names_in(spark, f"{store}/_merged") if int(n) < merge])


def last_committed(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that a stream has committed and won't write again; -1 if there is none."""
    return max((int(name) for name in names_in(spark, f"{checkpoint}/commits") if name.isdigit()), default=-1)


def compact_stores(spark: SparkSession, sink: str, stores: dict[str, str]) -> None:
    """Merge the parts of a stream's stores, given as schemas by name, up to its last committed micro-batch."""
    last = last_committed(spark, f"{sink}/_checkpoint")

    def finished(part: str) -> bool:
        kind, _, value = part.partition("=")
        return kind != "batch" or int(value) <= last

    for name, schema in stores.items():
        merge_parts(spark, f"{sink}/{name}", schema, finished)


def stored_files(spark: SparkSession, sink: str, stores: dict[str, str]) -> int:
    """How many data files a reader of the stores opens."""
    return sum(len(read_parts(spark, f"{sink}/{name}", schema).inputFiles()) for name, schema in stores.items())
