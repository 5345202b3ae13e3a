"""Near-duplicate embeddings: all pairs above a cosine threshold by cover trees.

Vectors are dealt into blocks around pivots. For every pair of blocks that may
hold links, a task builds a cover tree of each block, nested nets of centres
with growing radii, and walks both down together. Nodes whose centres lie
further apart than their covering radii and the threshold allow are dropped
with all that is below them; what is left is compared in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.components import connected_components, settle
from gatehouse.llm.texts import for_workers, give_back

RADII = (0.25, 0.5, 1.0)
SLACK = 1e-4  # for distances in single precision
ROUNDING = 1e-5  # for products in single precision
# How many blocks to deal into, and how large they may be: every vector travels once per pair of its block.
BLOCKS, LEAST, MOST = 24, 4096, 32768


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between unit vectors, along the chord."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def net(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Points chosen as centres so that every point has one within the radius, and the number of each point's."""
    least = 1 - radius * radius / 2
    centres, chosen, node = np.empty_like(points), [], np.full(len(points), -1)
    for at in range(0, len(points), 256):
        part, mine = points[at:at + 256], node[at:at + 256]
        if chosen:
            alike = part @ centres[:len(chosen)].T
            best = alike.argmax(axis=1)
            mine[:] = np.where(alike[np.arange(len(part)), best] >= least, best, -1)
        left = np.flatnonzero(mine < 0)
        near = part[left] @ part[left].T >= least
        open_ = np.ones(len(left), dtype=bool)
        for k in range(len(left)):
            if open_[k]:
                near[k, k] = True
                mine[left[near[k] & open_]] = len(chosen)
                open_ &= ~near[k]
                centres[len(chosen)] = part[left[k]]
                chosen.append(at + int(left[k]))
    return np.array(chosen, dtype=np.int64), node


class CoverTree:
    """Nested nets of one block, from fine to coarse.

    centres and reach: per level, the centres and how far each one's vectors
    may lie; above: per level, the node there of each node on the next finer
    level, or of each vector. A coarser level is left out if its net has more
    than half as many centres, as it would cost more than it rules out.
    """

    def __init__(self, points: np.ndarray):
        self.centres, self.reach, self.above = [], [], []
        lower, reach = points, np.zeros(len(points), dtype=np.float32)
        for radius in RADII:
            if self.centres and len(net(lower[:1024], radius)[0]) > min(len(lower), 1024) / 2:
                break
            chosen, node = net(lower, radius)
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", lower, lower[chosen][node]), 0) + ROUNDING)
            apart[chosen] = 0
            widest = np.zeros(len(chosen), dtype=np.float32)
            np.maximum.at(widest, node, apart + reach)
            lower, reach = lower[chosen], widest
            self.centres.append(lower)
            self.reach.append(reach)
            self.above.append(node)
        self.members = np.argsort(self.above[0], kind="stable")
        self.sizes = np.bincount(self.above[0])
        self.starts = np.cumsum(self.sizes) - self.sizes


def near_nodes(one: CoverTree, two: CoverTree, level: int, r: np.ndarray, c: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the nodes r and c of a level that may hold vectors no further apart than ``most``."""
    reach, other = one.reach[level][r], two.reach[level][c]
    if not len(r) or not len(c):
        return r[:0], c[:0]
    alike = one.centres[level][r] @ two.centres[level][c].T
    # Few pairs pass the bound of the widest nodes; only these are held against their own.
    i, j = np.divmod(np.flatnonzero(alike >= 1 - (reach.max() + other.max() + most) ** 2 / 2 - ROUNDING), len(c))
    own = alike[i, j] >= 1 - (reach[i] + other[j] + most) ** 2 / 2 - ROUNDING
    return r[i[own]], c[j[own]]


def surviving(one: CoverTree, two: CoverTree, most: float, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of finest nodes that may hold vectors no further apart than ``most``, for some nodes of the first tree at a time."""
    top = min(len(one.centres), len(two.centres)) - 1
    above = [np.arange(len(one.centres[0]))]
    for level in range(1, top + 1):
        above.append(one.above[level][above[-1]])
    order = np.argsort(above[top], kind="stable")
    for at in range(0, len(order), rows):
        mine = order[at:at + rows]
        keep = np.ones(len(two.centres[top]), dtype=bool)
        for level in range(top, 0, -1):
            _, found = near_nodes(one, two, level, np.unique(above[level][mine]), np.flatnonzero(keep), most)
            keep[:] = False
            keep[found] = True
            keep = keep[two.above[level]]  # their children
        yield near_nodes(one, two, 0, mine, np.flatnonzero(keep), most)


def vector_pairs(one: CoverTree, two: CoverTree, i: np.ndarray, j: np.ndarray, most: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of vectors from pairs of finest nodes, about so many at a time."""
    ends = np.cumsum(one.sizes[i] * two.sizes[j])
    at = 0
    while at < len(i):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        a, b = i[at:stop], j[at:stop]
        if one.sizes[a[0]] * two.sizes[b[0]] > most:  # a pair of large nodes is cut into strips
            rows = one.members[one.starts[a[0]]:][:one.sizes[a[0]]]
            columns = two.members[two.starts[b[0]]:][:two.sizes[b[0]]]
            strip = max(1, most // len(columns))
            for k in range(0, len(rows), strip):
                yield np.repeat(rows[k:k + strip], len(columns)), np.tile(columns, len(rows[k:k + strip]))
        else:
            many, width = one.sizes[a] * two.sizes[b], two.sizes[b]
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            row, column = np.divmod(place, np.repeat(width, many))
            yield one.members[np.repeat(one.starts[a], many) + row], two.members[np.repeat(two.starts[b], many) + column]
        at = stop


def connect(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give linked vectors, and all that had their labels, the same label."""
    while True:
        a, b = label[x], label[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        label[np.maximum(a, b)] = np.minimum(a, b)
        while (label[label] != label).any():
            label[:] = label[label]


def linked(left: np.ndarray, right: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact links between two blocks of unit vectors, or within one if right is None.

    Per vector, left ones first: how many links it has, and the number of a
    vector that stands for all that are connected through these links.
    """
    most = math.sqrt(max(0.0, 2 - 2 * threshold))
    one = CoverTree(left.astype(np.float32))
    two = one if right is None else CoverTree(right.astype(np.float32))
    other, shift = (left, 0) if right is None else (right, len(left))
    count = np.zeros(shift + len(other), dtype=np.int64)
    label = np.arange(len(count))
    for i, j in surviving(one, two, most):
        if right is None:
            i, j = i[i <= j], j[i <= j]
        for a, b in vector_pairs(one, two, i, j):
            near = np.einsum("ij,ij->i", left[a], other[b]) >= threshold
            if right is None:  # within a node, each pair comes twice
                near &= (a < b) | (one.above[0][a] != one.above[0][b])
            a, b = a[near], b[near] + shift
            if len(a):
                count += np.bincount(a, minlength=len(count)) + np.bincount(b, minlength=len(count))
                connect(label, a, b)
    return count, label


def to_units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision of rows that all have a direction."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_vectors(df: DataFrame, embedding: str = "embedding", key: str = "vec_id",
                    threshold: float = 0.9, block: int | None = None) -> DataFrame:
    """Link all vectors whose cosine is at least the threshold, and group them.

    One row per vector: the key, ``n_links``, ``component_id`` (the smallest key
    it reaches) and ``kept`` (whether it is that one). Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing. The
    others must have one length. Equal vectors link with each other; keys must be
    unique and not null. Other columns are left out. ``block`` is the number of
    vectors compared with as many others in one task; by default it grows with
    the input, so that what is shuffled grows no faster.
    """
    spark = df.sparkSession
    for_workers(spark)
    kind = df.schema[key].dataType.simpleString()
    vectors = df.select(F.col(key).alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    valid = vectors.where("size(v) > 0 AND exists(v, x -> x != 0) AND "
                          "forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    count = valid.count()
    if not count:
        return vectors.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                              F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    block = block or min(MOST, max(LEAST, -(-count // BLOCKS)))
    # Pivots only deal vectors out to blocks, so a few serve any number of vectors.
    few = valid.orderBy(F.xxhash64("id"), "id").limit(max(1, min(256, count // block))).select("v").toArrow()
    pivots = to_units(few.column(0).combine_chunks())

    def deal(batches):
        for batch in batches:
            if not len(batch):
                continue
            units = to_units(batch.column(1))
            apart = distances(units, pivots)
            cell = apart.argmin(axis=1)
            ends = np.arange(0, units.size + 1, units.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, units.ravel()), pa.array(cell, pa.int32()),
                 pa.array(apart[np.arange(len(cell)), cell])], names=["id", "v", "cell", "apart"])

    dealt = settle(valid.mapInArrow(deal, f"id {kind}, v array<double>, cell int, apart double"), "vectors")
    cells = {r["cell"]: r for r in dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("reach")).collect()}
    most = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    parts = {c: -(-r["n"] // block) for c, r in cells.items()}
    near = [(a, b, parts[a], parts[b]) for a in cells for b in cells
            if distances(pivots[[a]], pivots[[b]])[0, 0] <= cells[a]["reach"] + cells[b]["reach"] + most]
    # Every vector goes to each pair of its own block with one that its cell can reach.
    partners = F.broadcast(spark.createDataFrame(near, "cell int, other int, own int, parts int"))
    mine, theirs = F.struct("cell", "part"), F.struct(F.col("other").alias("cell"), F.col("to").alias("part"))
    pairs = (dealt.join(partners, "cell").withColumn("part", F.pmod(F.xxhash64("id"), "own").cast("int"))
             .withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("id", "v", F.least(mine, theirs).alias("first"), F.greatest(mine, theirs).alias("second"),
                     (mine <= theirs).alias("left")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        left = table["left"].to_numpy()
        ids = table["id"].combine_chunks().take(pa.array(np.argsort(~left, kind="stable")))
        units = table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        alone = table["first"][0] == table["second"][0]
        if not alone and left.all() == left.any():  # the other block has no vectors
            return pa.table({"id": ids[:0], "n": pa.array([], pa.int64()), "root": ids[:0]})
        links, root = linked(units[left], None if alone else units[~left], threshold)
        has = np.flatnonzero(links)
        give_back()
        return pa.table({"id": ids.take(pa.array(has)), "n": links[has], "root": ids.take(pa.array(root[has]))})

    found = settle(pairs.groupBy("first", "second").applyInArrow(compare, f"id {kind}, n long, root {kind}"), "similar")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "id")
    return (vectors.select("id").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
