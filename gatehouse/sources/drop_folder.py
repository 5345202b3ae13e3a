"""The drop-folder listing as a table.

Delivery monitoring works on a listing table (path, name, folder flag, size,
modification time, first line). This builds it from a real folder on any
Hadoop-compatible file system: the listing is metadata (one entry per
delivered file, a few per run), and each file's first line is one short read.
Zero-byte files and unfinished uploads are listed like any other entry, so
they can be told apart from absent files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.csv_batches import read_header
from gatehouse.sources.landing import FILES_SCHEMA


def list_drop_folder(spark: SparkSession, root: str, strip_prefix: str | None = None,
                     path_prefix: str = "") -> DataFrame:
    """Every entry under ``root`` (recursively) as a listing row.

    ``strip_prefix`` and ``path_prefix`` rewrite the stored path, e.g. to
    present ``file:/mnt/drop/weekly/...`` as ``/drop/weekly/...``.
    """
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows, stack = [], list(fs.listStatus(jroot))
    while stack:
        status = stack.pop()
        full = status.getPath().toString()
        shown = full[len(strip_prefix):] if strip_prefix and full.startswith(strip_prefix) else full
        is_dir = status.isDirectory()
        size = 0 if is_dir else status.getLen()
        header = None if is_dir or size == 0 else read_header(spark, full)
        modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
        rows.append((path_prefix + shown, status.getPath().getName(), is_dir, size, modified, header))
        if is_dir:
            stack.extend(fs.listStatus(status.getPath()))
    return spark.createDataFrame(sorted(rows), FILES_SCHEMA)
