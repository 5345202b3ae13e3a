"""Delivery monitoring: match a drop-folder listing to the expected files,
pick the newest copy, and judge arrival against each deadline.

The listing is a table (one row per folder entry), so any number of runs is
judged in one plan, and a zero-byte file, which file-system scans tend to
omit, still counts as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.patterns import glob_regex_column

DROP_ROOT = "/drop/weekly"


def discover_files(schedule: DataFrame, files: DataFrame,
                   drop_root: str = DROP_ROOT) -> DataFrame:
    """Every (expected delivery, listing entry) pair that matches.

    An entry matches when it is a file, sits directly in the run's folder
    (``<drop_root>/<run_id>/<file_name>``) and its name matches the dataset's
    case-sensitive glob. The run folder is cut out of the path so the join is
    an equi-join on run_id; the glob is tested only on that run's entries.
    """
    prefix = drop_root.rstrip("/") + "/"
    n = len(prefix)
    entries = (files.filter(~F.col("is_dir") & F.col("path").startswith(prefix)
                            & F.col("path").endswith(F.concat(F.lit("/"), F.col("file_name"))))
               .select("path", "file_name", "size_bytes", "modified_at",
                       F.expr(f"substring(path, {n + 1}, "
                              f"length(path) - {n} - length(file_name) - 1)").alias("_run")))
    expected = schedule.select("run_id", "dataset",
                               glob_regex_column(F.col("file_pattern")).alias("_regex"))
    matched = expected.join(entries, expected["run_id"] == entries["_run"])
    return (matched.filter(F.expr("file_name RLIKE _regex"))
            .select("run_id", "dataset", "path", "size_bytes",
                    F.col("modified_at").alias("arrived_at")))


def latest_delivery(schedule: DataFrame, files: DataFrame,
                    drop_root: str = DROP_ROOT) -> DataFrame:
    """The newest candidate per run and dataset (ties: greatest path)."""
    newest = (discover_files(schedule, files, drop_root)
              .groupBy("run_id", "dataset")
              .agg(F.max(F.struct("arrived_at", "path")).alias("_n"),
                   F.count(F.lit(1)).alias("candidates")))
    return newest.select("run_id", "dataset", F.col("_n.path").alias("path"),
                         F.col("_n.arrived_at").alias("arrived_at"), "candidates")


def matched_files(schedule: DataFrame, files: DataFrame,
                  drop_root: str = DROP_ROOT) -> DataFrame:
    """Each expected delivery with its chosen file and that file's header
    (path and header NULL when nothing matched)."""
    chosen = latest_delivery(schedule, files, drop_root).select("run_id", "dataset", "path", "arrived_at")
    headers = files.select("path", "header_line")
    return (schedule.select("run_id", "dataset", "scheduled_at", "sla_minutes")
            .join(chosen, ["run_id", "dataset"], "left")
            .join(headers, "path", "left")
            .withColumn("has_file", F.col("path").isNotNull()))


def delivery_sla_check(schedule: DataFrame, files: DataFrame,
                       drop_root: str = DROP_ROOT) -> DataFrame:
    """Arrival status of every expected delivery.

    ON_TIME when the newest match arrived at or before scheduled_at plus the
    SLA; a late or absent file is SLA_MISSED. minutes_late rounds up, so one
    second late is one minute.
    """
    m = matched_files(schedule, files, drop_root)
    deadline = F.timestamp_add("MINUTE", F.col("sla_minutes"), F.col("scheduled_at"))
    late_micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("deadline"))
    return (m.withColumn("deadline", deadline)
            .select("run_id", "dataset", "path", "arrived_at", "deadline",
                    F.when(F.col("arrived_at") <= F.col("deadline"), "ON_TIME")
                     .otherwise("SLA_MISSED").alias("status"),
                    F.when(F.col("arrived_at").isNull(), F.lit(None).cast("bigint"))
                     .when(late_micros <= 0, F.lit(0).cast("bigint"))
                     .otherwise(F.ceil(late_micros / F.lit(60_000_000)).cast("bigint"))
                     .alias("minutes_late")))


def run_completeness(schedule: DataFrame, files: DataFrame,
                     drop_root: str = DROP_ROOT) -> DataFrame:
    """Per run: expected and delivered counts, missing datasets, last arrival."""
    sla = delivery_sla_check(schedule, files, drop_root)
    out = sla.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count("path").alias("delivered"),
        F.sort_array(F.collect_list(F.when(F.col("path").isNull(), F.col("dataset"))))
         .alias("missing_datasets"),
        F.max("arrived_at").alias("last_arrival"),
        F.max("deadline").alias("latest_deadline"))
    return out.select("run_id", "expected", "delivered", "missing_datasets",
                      (F.col("delivered") == F.col("expected")).alias("complete"),
                      "last_arrival", "latest_deadline")
