"""Best-fit packing of token sequences by minimum bin slack.

Each sequence is filled as far as any combination of the lengths at hand
allows, found by subset sums on a bitset. Only how many pieces there are of
each length matters for that, a table of fixed size, so the plan is made once
and every piece then looks up its place by its number among those of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.fragments import tokenizer_path, word_encoder
from gatehouse.llm.texts import for_workers, frugal, slices
from gatehouse.session import work_dir


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills the room best, larger ones first."""
    reached, steps = 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left = min(counts[size], room // size)
        take = 1
        while left and not reached >> room & 1:
            take = min(take, left)
            steps.append((reached, size, take))
            reached |= (reached << size * take) & ((2 << room) - 1)
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    at, chosen = reached.bit_length() - 1, {}
    for before, size, take in reversed(steps):
        if not before >> at & 1:
            at -= size * take
            chosen[size] = chosen.get(size, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    A row covers pieces number ``first`` to ``stop`` of a length: every
    ``copies`` of them share a sequence, from ``sequence`` on, at ``offset``.
    A combination is used as often as the pieces last, so each one uses up a
    length and there are at most as many combinations as lengths.
    """
    counts, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        largest = max(counts)
        rest = {s: n - (s == largest) for s, n in counts.items() if n > (s == largest)}
        chosen = fullest(rest, capacity - largest)
        chosen[largest] = chosen.get(largest, 0) + 1
        times, offset = min(counts[s] // n for s, n in chosen.items()), 0
        for size, copies in sorted(chosen.items(), reverse=True):
            rows.append((size, used[size], used[size] + copies * times, copies, sequence, offset))
            offset += size * copies
            used[size] += copies * times
            counts[size] -= copies * times
            if not counts[size]:
                del counts[size]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "stop", "copies", "sequence", "offset"], dtype=np.int64)


def cut_into_pieces(df: DataFrame, path: str, capacity: int, end_id: int, text: str, key: str,
                    with_ids: bool) -> DataFrame:
    """Token ids of each whole text and an end token, cut only where they exceed the capacity.

    ``task`` and ``nth`` number the pieces of one length within a task.
    """
    for_workers(df.sparkSession)
    kind = df.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"
              + ", ids array<int>" * with_ids)
    end = np.array([end_id], dtype="<u4").tobytes()

    @frugal
    def run(batches):
        encoder, task, seen = word_encoder(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at, stop in slices(batch.column(1)):
                keys, rows = batch.column(0).slice(at, stop - at), []
                for row, ids in enumerate(encoder.encode([t or "" for t in batch.column(1).slice(at, stop - at).to_pylist()])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        size = len(part) // 4
                        rows.append((row, piece, start // 4, size, zlib.crc32(part), task, seen[size], part))
                        seen[size] += 1
                owner, *columns, parts = zip(*rows)
                out = [keys.take(pa.array(owner))]
                out += [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
                if with_ids:
                    out.append(pa.array([np.frombuffer(p, dtype="<i4") for p in parts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(out, names=[key, "piece", "start", "length", "ids_crc32", "task", "nth"]
                                                 + ["ids"] * with_ids)

    return df.select(key, text).mapInArrow(run, schema)


def pack_texts(df: DataFrame, path: str | None = None, capacity: int = 4096, end_id: int = 1,
               text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` tokens as the method finds.

    One row per piece: the key, ``piece``, ``start`` (tokens of the text before
    it), ``length``, ``ids_crc32`` (over little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset`` in that sequence; with_ids adds ``ids``. Pieces
    fill a sequence without gaps. A null or empty text is its end token alone.
    Repeated rows are packed each; an empty table gives an empty result; other
    columns are left out.
    """
    spark = df.sparkSession
    path = path or tokenizer_path("word_bpe_49k.json")
    # Written once: the numbering must not change if an executor is lost later.
    folder = work_dir(spark, "pieces")
    cut_into_pieces(df, path, capacity, end_id, text, key, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(
        {size: rows.drop(columns="length").to_numpy().T for size, rows in plan_sequences(totals, capacity).groupby("length")})
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tasks.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), dtype=np.int64)
        sizes, nth = lengths.to_numpy(), numbers.to_numpy()
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(rows):
                first, _, copies, sequence, offset = plan.value[int(sizes[rows[0]])]
                k = np.searchsorted(first, nth[rows], side="right") - 1
                turn, slot = np.divmod(nth[rows] - first[k], copies[k])
                out[rows] = np.stack([sequence[k] + turn, offset[k] + slot * sizes[rows]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (pieces.join(firsts, ["length", "task"])
            .withColumn("place", placed("length", F.col("nth") + F.col("earlier")))
            .select(key, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *["ids"] * with_ids))
