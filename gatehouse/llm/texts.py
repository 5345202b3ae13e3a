"""Whole texts as byte arrays: words, lines and their hashes for many rows at once.

Tasks receive Arrow batches. A batch is worked on in slices of a few megabytes
of text, so memory stays flat however many or however long the rows are (one
row longer than a slice is a slice of its own). Words are maximal runs of
characters other than space and the controls 0x09 to 0x0D.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 21
# For work that needs much memory for each byte of text.
SMALL_SLICE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# A fixed random value per byte, and the odd multiplier of the rolling hash.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
MULTIPLIER = 0x9E3779B97F4A7C15


def for_workers(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where it was loaded.

    On a cluster, install the package on the executors or pass it with --py-files.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def frugal(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """The same function on batches, giving memory back when a task ends.

    Workers live on from task to task. What they freed but didn't return to the
    system would add up in an executor that also has a heap to feed.
    """
    @wraps(run)
    def wrapped(*args):
        try:
            yield from run(*args)
        finally:
            _powers.cache_clear()
            give_back()
    return wrapped


def give_back() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return powers(MULTIPLIER), powers(pow(MULTIPLIER, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TextSlice:
    """The UTF-8 bytes of some consecutive texts, with their boundaries."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.texts = texts
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[self.bounds])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end byte and text number of every word."""
        inside = ~IS_SPACE[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = self.bounds[:-1]
        starts = starts[starts < len(self.data)]
        first[starts] = inside[starts]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return begin, end, np.searchsorted(self.bounds, begin, side="right") - 1

    def hasher(self, fold_case: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function that hashes byte ranges; equal bytes give equal 64-bit hashes.

        fold_case: A-Z count as a-z.
        """
        size = 1 << max(10, int(len(self.data)).bit_length())
        power, inverse = _powers(size)
        table = FOLDED_VALUES if fold_case else BYTE_VALUES
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(table[self.data] * power[:len(self.data)], dtype=np.uint64, out=sums[1:])
        return lambda begin, end: mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def windows(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of n words that lie inside one text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.flatnonzero(owner[:count] == owner[n - 1:])
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(MULTIPLIER) + hashes[k:k + count]
    return inside, mix(total[inside])


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges of at most so many bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield at, stop
        at = stop


def annotate(df: DataFrame, text: str, fields: list[tuple[str, T.DataType]],
             prepare: Callable[[], Callable[[pa.Array], Iterable]], keep: list[str] | None = None,
             most: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from whole texts, without a shuffle.

    prepare() runs once in each task and returns the function that maps an
    array of texts, of at most so many bytes or one text, to one array per field.
    ``keep`` names the input columns to return (all if None); an input column
    named like a field is replaced.
    """
    for_workers(df.sparkSession)
    names = {name for name, _ in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(n, t) for n, t in fields])
    # A text that is returned too is sent to the workers once.
    place = kept.index(text) if text in kept else len(kept)
    source = df.select(*[f"`{c}`" for c in kept], *([] if text in kept else [df[text].alias("__text")]))

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        work = prepare()
        for batch in batches:
            texts = batch.column(place)
            for at, stop in slices(texts, most):
                columns = [c.slice(at, stop - at) for c in batch.columns[:len(kept)]]
                columns += list(work(texts.slice(at, stop - at)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) if not isinstance(c, pa.Array) else c.cast(f.type)
                     for c, f in zip(columns, out, strict=True)], schema=out)

    return source.mapInArrow(run, schema)
