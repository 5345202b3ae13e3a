"""Distributed union-find: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.session import work_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts its lineage and fixes its rows, whichever executors are lost later.
    """
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a link to another.

    Every round hangs all neighbours of a node on the smallest of them, first
    the larger ones, then the smaller, until only stars are left. Minima are
    taken per task before any shuffle, and the joins on busy nodes can be split.
    Links may repeat and point either way; null ends are left out.
    """
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    edges, before = settle(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(edges.select("low", "low").distinct()))
        before = now
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = settle(large, "large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).where("high != low")
        edges = settle(small.union(least.select("u", "m")).distinct(), "small")
