"""Merkle manifest of a dataset: digests that prove which rows it holds.

The digests of a group's rows are the leaves of a tree; every few neighbours are
hashed into one node, up to one root per group, and the groups' roots into the
root of all. Only every few levels are stored. A proof needs the levels between
as well: they are computed again inside each stored node's subtree, give their
siblings and are forgotten. No task sees more than one such subtree.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.components import settle
from gatehouse.llm.texts import for_workers

TEXTS = T.ArrayType(T.StringType())
PATH = [T.StructField("left", TEXTS), T.StructField("right", TEXTS), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())]


def digest_of(columns: list[Column]) -> Column:
    """SHA-256 of some values, each as its size in bytes, a colon and its text, or a dash if null."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                                        F.lit("-")) for c in columns]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place in its tree counted from 0, and ``size``, the tree's number of rows.

    Rows are range-partitioned, so a tree may span many tasks; only their counts are summed up.
    """
    rows = settle(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "leaves").withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    starts = settle(rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size")), "starts")
    return rows.join(starts, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def subtree(nodes: list[str], size: int, arity: int, height: int) -> list[list[str]]:
    """All levels above some neighbouring nodes of a level with ``size`` nodes, themselves included.

    The levels end at the given height, or at the root if the tree isn't that high.
    """
    levels, left = [nodes], size
    while left > 1 and len(levels) <= height:
        below, left = levels[-1], -(-left // arity)
        levels.append([sha256("".join(below[k:k + arity]).encode()).hexdigest() for k in range(0, len(below), arity)])
    return levels


def stored_levels(leaves: DataFrame, arity: int, height: int) -> list[DataFrame]:
    """Every ``height``-th level of each tree, from the leaves to the roots."""
    span = arity**height

    def top(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        size, part = nodes["size"][0].as_py(), nodes["part"][0].as_py()
        node = subtree(nodes["node"].to_pylist(), size, arity, height)[-1]
        return pa.table({"tree": nodes["tree"][:1], "at": [part], "size": [-(-size // span)], "node": node})

    levels = [leaves]
    while True:
        nodes = levels[-1].select("tree", "at", "size", "node", F.floor(F.col("at") / span).alias("part"))
        levels.append(settle(nodes.groupBy("tree", "part").applyInArrow(top, "tree string, at long, size long, node string"), "nodes"))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return levels


def with_siblings(names: list[str], arity: int, height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that gives some neighbouring nodes their siblings up to a stored node, then that node's own."""
    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, above = nodes.sort_by("at"), above.to_pylist()[0]
        levels = subtree(nodes["node"].to_pylist(), nodes["size"][0].as_py(), arity, height)[:-1]
        left, right = [], []
        for at in range(len(nodes)):
            before, after = [], []
            for level in levels:
                first = at - at % arity
                before.append("".join(level[first:at]))
                after.append("".join(level[at + 1:first + arity]))
                at //= arity
            left.append(before + above["left"])
            right.append(after + above["right"])
        sides = [pa.array(side, pa.list_(pa.string())) for side in (left, right)]
        roots = [pa.array([above[name]] * len(nodes), pa.string()) for name in ("subroot", "root")]
        return pa.Table.from_arrays([*nodes.select(names).columns, *sides, *roots], names=[*names, *[f.name for f in PATH]])
    return extend


def descend(levels: list[DataFrame], above: DataFrame, arity: int, height: int) -> DataFrame:
    """The leaves with the siblings on their way up: those of their tree, then those ``above`` it."""
    for level in reversed(levels[:-1]):
        nodes = level.withColumn("part", F.floor(F.col("at") / arity**height))
        above = (nodes.groupBy("tree", "part").cogroup(above.withColumnRenamed("at", "part").groupBy("tree", "part"))
                 .applyInArrow(with_siblings(level.columns, arity, height), T.StructType([*level.schema, *PATH])))
    return above


def prove_rows(df: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang",
               keep: list[str] | None = None, arity: int = 2, height: int = 10) -> DataFrame:
    """Build the manifest over all rows and give every row its proof.

    One row per input row: the key, the columns in ``keep``, ``leaf`` (digest of ``columns``),
    ``left`` and ``right`` (per level the digests of the siblings before and behind, put
    together), ``subroot`` of its group and ``root`` of all. Leaves stand in the order of their
    keys, equal keys in that of their digests; groups in that of their names, null first. A node
    without siblings is hashed alone; the only row of a group is its subroot. Nulls count as
    values of their own. An empty table gives an empty result.
    """
    for_workers(df.sparkSession)
    keep = keep or []
    # A letter before each name keeps null and the empty name apart, and in order.
    leaves = df.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                       F.col(key).alias("__key"), *[F.col(c).alias(f"__{k}") for k, c in enumerate(keep)],
                       digest_of([F.col(c) for c in columns]).alias("node"))
    levels = stored_levels(numbered(leaves, ["__key", "node"]), arity, height)
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = stored_levels(numbered(groups, ["name"]), arity, height)
    none = F.array().cast("array<string>")
    root = upper[-1].select("tree", "at", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = descend(upper, root, arity, height).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "left", "right", F.col("node").alias("subroot"), "root")
    return descend(levels, settle(above, "subroots"), arity, height).select(
        F.col("__key").alias(key), *[F.col(f"__{k}").alias(c) for k, c in enumerate(keep)],
        F.col("node").alias("leaf"), "left", "right", "subroot", "root")


def folded(leaf: Column) -> Column:
    """The root that a leaf and the siblings in ``left`` and ``right`` lead to."""
    return F.aggregate(F.arrays_zip("left", "right"), leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def proof_digest() -> Column:
    """One digest over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), ""), 256)
