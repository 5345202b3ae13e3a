"""Reading delivered CSV files as all-text batches.

A delivered file is headed, comma-separated and quoted with '"' (a quote
inside a quoted value is doubled). Nothing is inferred: each file's own
header names its columns, every value stays text exactly as delivered, and a
line that does not split into the header's columns is kept whole in
``bad_line`` with every column NULL.

Spark binds an explicit CSV schema by position and ignores the header, so
the header of every file is read first (one short read per file, on the
driver) and files are grouped by header; each group is then read by Spark in
parallel with a schema built from that header.

Spark splits large files at line ends, so values with line breaks need care.
Files in which a line leaves a quote open are read as lines first. Every split
finds out how it would end if it began inside a quoted value and if it didn't;
put together, this tells how each really begins, and splits are then cut into
records in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a path or glob (folders are listed recursively)."""
    jpath, fs = _fs(spark, pattern)
    found: list[str] = []
    stack = list(fs.globStatus(jpath) or [])
    while stack:
        status = stack.pop()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if status.isDirectory():
            stack.extend(fs.listStatus(status.getPath()))
        else:
            found.append(status.getPath().toString())
    return sorted(found)


def read_header(spark: SparkSession, path: str) -> str | None:
    """First line of a file (None for an empty file)."""
    jvm = spark.sparkContext._jvm
    jpath, fs = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return None
    return line.lstrip("\ufeff").rstrip("\r")


# A quoted empty field stays '', an unquoted empty one is NULL.
OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad_line", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": ""}


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file``, ``block`` (where its split starts), ``id`` (its order in the split) and ``value`` of every line."""
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("id"), "value"))


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def ends_inside(begins_inside: bool) -> Column:
    """Whether a line ends inside a quoted value. Only a quote at the start of a value opens one."""
    def step(inside: Column, part: Column) -> Column:
        return F.when(inside | part.startswith('"'), inside != (_quotes(part) % 2 == 1)).otherwise(F.lit(False))
    return F.when(F.contains("value", F.lit('"')), F.aggregate(F.split("value", ","), F.lit(begins_inside), step)).otherwise(begins_inside)


def with_state(rows: DataFrame, group: list[str], order: str, start: Column) -> DataFrame:
    """Add ``inside`` and ``after``: whether each row begins and ends inside a quoted value.

    ``out`` and ``into`` say how a row ends if it begins outside and inside. Where both are
    equal, what came before doesn't matter; else the row keeps or turns the state.
    """
    so_far = Window.partitionBy(*group).orderBy(order)
    turns = F.sum(F.when(F.col("out") & ~F.col("into"), 1).otherwise(0)).over(so_far)
    rows = rows.withColumn("turns", turns).withColumn("fixed", F.last(
        F.when(F.col("out") == F.col("into"), F.struct("out", "turns")), ignorenulls=True).over(so_far))
    since = F.col("turns") - F.coalesce("fixed.turns", F.lit(0))
    return (rows.withColumn("after", F.coalesce("fixed.out", start) != (since % 2 == 1))
            .withColumn("inside", F.coalesce(F.lag("after").over(so_far), start)))


def split_records(lines: DataFrame, fits: Column) -> DataFrame:
    """``file`` and ``record`` for every record of some headed files, header and blank lines left out.

    Most lines are records of their own and stay where they are. A quote that was left open by
    mistake swallows no lines: where those up to the next quote don't make a record that
    ``fits``, or the file ends first, they are taken one by one.
    """
    split, place = ["file", "block"], F.struct("block", "nth")
    lines = lines.withColumn("out", ends_inside(False)).withColumn("into", ends_inside(True))
    ends = (with_state(lines, split, "id", F.lit(False)).groupBy(*split)
            .agg(F.max_by(F.struct("after", "fixed"), "id").alias("last"))
            # Unless a line fixed the state, beginning inside turns the end around.
            .select(*split, F.col("last.after").alias("out"), (F.col("last.after") != F.col("last.fixed").isNull()).alias("into")))
    starts = with_state(ends, ["file"], "block", F.lit(False)).select(*split, F.col("inside").alias("start"))
    order = Window.partitionBy(*split).orderBy("id")
    lines = (with_state(lines.join(starts, split), split, "id", F.col("start"))
             .withColumn("header", (F.col("block") == 0) & (F.row_number().over(order) == 1))
             .withColumn("nth", F.sum((~F.col("inside")).cast("int")).over(order)))
    file = Window.partitionBy("file").orderBy("block")
    whole_file = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opened = lines.groupBy(*split).agg(F.max("nth").alias("nth"), F.max_by("after", "id").alias("after"))
    opened = opened.withColumn("place", F.when(F.col("nth") > 0, place)).select(
        *split, F.last("place", ignorenulls=True).over(file.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.when(F.last("after").over(whole_file), F.last("place", ignorenulls=True).over(whole_file)).alias("unclosed"))
    lines = (lines.join(opened, split).filter("NOT header")
             .withColumn("begin", F.when(F.col("nth") > 0, place).otherwise(F.col("earlier"))))
    alone = (~F.col("inside") & ~F.col("after")) | F.coalesce(F.col("begin") == F.col("unclosed"), F.lit(False))
    joined = (lines.filter(~alone).groupBy("file", "begin")
              .agg(F.array_sort(F.collect_list(F.struct("block", "id", "value"))).alias("parts"))
              .select("file", F.transform("parts", lambda p: p["value"]).alias("parts"))
              .withColumn("record", F.regexp_replace(F.array_join("parts", "\n"), "\r$", ""))
              .select("file", F.explode(F.when(fits, F.array("record")).otherwise(F.col("parts"))).alias("record")))
    records = lines.filter(alone).select("file", F.col("value").alias("record")).unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).filter(F.col("record").rlike(r"[^\x00-\x20]"))


def read_batch(spark: SparkSession, pattern: str) -> DataFrame:
    """All CSV files under ``pattern`` as text columns named by their own
    header, plus ``bad_line`` and ``source_file``. Empty files contribute no
    rows; files with different headers are unioned by name."""
    groups: dict[tuple[str, bool], list[str]] = {}
    headers = {path: header for path in list_files(spark, pattern) if (header := read_header(spark, path))}
    if headers:
        # One name per file that has such lines; the headers were read file by file as well.
        broken = read_lines(spark, list(headers)).filter(_quotes(F.col("value")) % 2 == 1).select("file").distinct().collect()
        broken = {_fs(spark, r["file"])[0].toUri().getPath() for r in broken}
        for path, header in headers.items():
            groups.setdefault((header, _fs(spark, path)[0].toUri().getPath() in broken), []).append(path)
    frames = []
    for (header, by_records), paths in groups.items():
        names = header.split(",")
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                              + [T.StructField("bad_line", T.StringType())])
        if by_records:
            ddl = ", ".join(f"`{n.replace('`', '``')}` string" for n in schema.names)
            row = F.from_csv("record", ddl, OPTIONS | {"multiLine": "true"})
            df = (split_records(read_lines(spark, paths), row["bad_line"].isNull())
                  .select(row.alias("row"), F.col("file").alias("source_file"))
                  .select("row.*", "source_file"))
        else:
            df = (spark.read.schema(schema).option("header", True).option("enforceSchema", True).options(**OPTIONS)
                  .csv(paths).select("*", F.col("_metadata.file_path").alias("source_file")))
        cols = [F.col(f"`{n}`") for n in names]
        bad = F.col("bad_line").isNotNull()
        # bad_line depends on every column, so a query that asks only for it
        # still makes the parser split whole lines and find ragged ones.
        every_column = F.length(F.concat_ws("\u0001", *cols)) >= 0
        frames.append(df.select(*[F.when(~bad, c).alias(n) for c, n in zip(cols, names)],
                                F.when(every_column | bad, F.col("bad_line")).alias("bad_line"), "source_file"))
    if not frames:
        return spark.createDataFrame([], "bad_line string, source_file string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
