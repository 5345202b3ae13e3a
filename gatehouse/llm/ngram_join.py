"""Set-similarity join of texts on word n-grams with adaptive multi-match prefixes.

If two sets are similar enough, their first n - a + k members in a common
order share at least k, where a is the least overlap. One more shared member
can be asked for with each member that the prefix grows by. Documents whose
prefix holds common n-grams, and so would meet many others, take a longer one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.components import connected_components, settle
from gatehouse.llm.texts import TextSlice, for_workers, frugal, slices, windows

BINS = 128
MATCHES = (1, 2, 4, 8, 16, 32)
COMMON = np.uint64(1 << 62)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted hashes; a shorter text is one n-gram, one without words none."""
    part = TextSlice(texts)
    begin, end, owner = part.words()
    hashes = part.hasher(fold_case=True)(begin, end)
    counts = np.bincount(owner, minlength=len(part))
    at, grams = windows(hashes, owner, n)
    cuts = np.searchsorted(owner[at], np.arange(len(part) + 1))
    first = np.concatenate(([0], np.cumsum(counts)))
    out = []
    for k in range(len(part)):
        if counts[k] >= n:
            out.append(np.unique(grams[cuts[k]:cuts[k + 1]] >> np.uint64(2)))
        else:
            out.append(windows(hashes[first[k]:first[k + 1]], np.zeros(counts[k]), int(counts[k]))[1] >> np.uint64(2)
                       if counts[k] else np.zeros(0, np.uint64))
    return out


def common_ngrams(df: DataFrame, text: str, n: int, share: float) -> dict[int, int]:
    """How many texts hold each n-gram that at least so large a share of them hold.

    Such an n-gram has the share in some slice of the texts too, so each slice
    reports only those. At most (mean set size / share) n-grams can reach it.
    """
    @frugal
    def report(batches):
        for batch in batches:
            for at, stop in slices(batch.column(0)):
                sets = ngram_sets(batch.column(0).slice(at, stop - at), n)
                grams, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= max(2, share * len(sets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(([-1], grams[often].view(np.int64)))),
                     pa.array(np.concatenate(([len(sets)], counts[often])).astype(np.int64))], names=["gram", "n"])

    counts = df.select(text).mapInArrow(report, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    total = counts.where("gram = -1").agg(F.sum("n")).first()[0] or 0
    return {r["gram"]: r["n"] for r in counts.where((F.col("gram") >= 0) & (F.col("n") >= max(4, share * total))).collect()}


def least_overlap(sizes, percent: int):
    return (percent * sizes + 99) // 100


def profiles(df: DataFrame, text: str, key: str, n: int, percent: int, common: dict[int, int]) -> DataFrame:
    """Per text: size and digest of its set, how many matches it asks for, its prefix, and a histogram.

    The histogram counts the set's members by bin. Two histograms never differ
    by more than the sets do, so they rule out most pairs without the sets.
    """
    shared = df.sparkSession.sparkContext.broadcast(
        (np.array(sorted(common), dtype=np.uint64), np.array([common[g] for g in sorted(common)], dtype=np.uint64)))
    kind = df.schema[key].dataType.simpleString()

    @frugal
    def run(batches):
        grams, counts = shared.value

        def profile(own: np.ndarray):
            size = len(own)
            if not size:
                return 0, 0, 0, 0, [], b""
            where = np.minimum(np.searchsorted(grams, own), max(len(grams) - 1, 0))
            hit = grams[where] == own if len(grams) else np.zeros(size, dtype=bool)
            cost = np.where(hit, counts[where], np.uint64(1)) if len(grams) else np.ones(size, np.uint64)
            # Rare ones first, common ones last, the most common at the very end.
            keys = own.copy()
            keys[hit] = COMMON | np.minimum(cost[hit], np.uint64(2**22 - 1)) << np.uint64(40) | own[hit] & np.uint64(2**40 - 1)
            order = np.argsort(keys)
            least = int(least_overlap(size, percent))
            met = np.cumsum(cost[order], dtype=np.float64)
            choices = [k for k in MATCHES if k <= least]
            # Meeting a text costs a look at a prefix; of those met, one in k at most is compared in full.
            k = min(choices, key=lambda k: met[size - least + k - 1] * (1 + size / 16 / k))
            bins = np.minimum(np.bincount((own & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255)
            mixed = own * np.uint64(0x9E3779B97F4A7C15)
            return (size, int(own.sum(dtype=np.uint64).view(np.int64)), int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64)),
                    k, keys[order[:size - least + k]].view(np.int64), bins.astype(np.uint8).tobytes())

        for batch in batches:
            for at, stop in slices(batch.column(1)):
                columns = zip(*map(profile, ngram_sets(batch.column(1).slice(at, stop - at), n)))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, stop - at), *map(pa.array, columns, kinds)],
                                                 names=["id", "size", "sum1", "sum2", "matches", "prefix", "bins"])

    return df.select(F.col(key).alias("id"), text).mapInArrow(
        run, f"id {kind}, size long, sum1 long, sum2 long, matches int, prefix array<long>, bins binary")


def _may_link(sizes_a, sizes_b, bins_a: np.ndarray, bins_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the histograms leave room for a link: the sets may differ by so many members at most."""
    total = sizes_a + sizes_b
    apart = np.abs(bins_a.astype(np.int16) - bins_b).sum(axis=-1, dtype=np.int64)
    return apart * (100 + percent) <= (100 - percent) * total


def _bins(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, BINS)


def _meet(table: pa.Table, ends: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs within runs of rows; ends gives the end of each row's run.

    All rows are paired with the next one of their run, then with the one after
    that, and so on, so that many small runs cost no more than a few large ones.
    """
    ids = table["id"].combine_chunks()
    component = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    one, two, left, size, matches = (table[c].to_numpy() for c in ("one", "two", "left", "size", "matches"))
    bins, alone, rows, step = _bins(table["bins"].combine_chunks()), one == two, np.arange(len(table)), 0
    found, waiting = [], 0
    while len(rows):
        step += 1
        rows = rows[rows + step < ends[rows]]
        a, b = rows, rows + step
        fit = ((component[a] != component[b]) & (alone[a] | (left[a] != left[b]))
               & (100 * size[a] >= percent * size[b]) & (100 * size[b] >= percent * size[a]))
        a, b = a[fit], b[fit]
        fit = _may_link(size[a], size[b], bins[a], bins[b], percent)
        found.append((a[fit], b[fit]))
        waiting += int(fit.sum())
        if waiting > 1 << 16 or not len(rows):
            a, b = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(a)), ids.take(pa.array(b)), pa.array(np.minimum(matches[a], matches[b]), pa.int32())],
                names=["a", "b", "matches"])
            found, waiting = [], 0


@frugal
def meetings(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that meet in a block of an n-gram and may link, from rows sorted by block."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if not len(table):
            continue
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("gram", "one", "two")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        # The last block may go on in the next batch.
        last = int(cuts[-1]) if len(cuts) else 0
        rest = table.slice(last)
        if last:
            yield from _meet(table.slice(0, last), np.repeat(cuts, np.diff(cuts, prepend=0)), percent)
    if rest is not None and len(rest):
        yield from _meet(rest, np.full(len(rest), len(rest)), percent)


def verify(pairs: DataFrame, reps: DataFrame, df: DataFrame, text: str, key: str, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) that really link, by their whole sets."""
    kind = pairs.schema["a"].dataType.simpleString()
    sides = reps.select("id", "size", "bins")

    @frugal
    def sift(batches):
        for batch in batches:
            sizes = [batch.column(k).to_numpy() for k in (2, 4)]
            good = _may_link(*sizes, _bins(batch.column(3)), _bins(batch.column(5)), percent)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good))

    near = (pairs.join(sides.toDF("a", "size_a", "bins_a"), "a").join(sides.toDF("b", "size_b", "bins_b"), "b")
            .select("a", "b", "size_a", "bins_a", "size_b", "bins_b").mapInArrow(sift, f"a {kind}, b {kind}"))
    near = settle(near, "candidates")

    @frugal
    def whole(batches):
        for batch in batches:
            for at, stop in slices(batch.column(1)):
                sets = [s.tobytes() for s in ngram_sets(batch.column(1).slice(at, stop - at), n)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, stop - at), pa.array(sets, pa.binary())], names=["id", "grams"])

    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).distinct()
    sets = settle(df.select(F.col(key).alias("id"), text).join(wanted, "id", "left_semi")
                  .mapInArrow(whole, f"id {kind}, grams binary"), "sets")

    @frugal
    def compare(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (near.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
            .select("a", "b", "grams_a", "grams_b").mapInArrow(compare, f"a {kind}, b {kind}"))


def similar_texts(df: DataFrame, text: str = "text", key: str = "doc_id", n: int = 5, percent: int = 80,
                  common_share: float = 0.002, block: int = 2048) -> DataFrame:
    """Group texts whose sets of word n-grams have a Jaccard similarity of at least ``percent`` / 100.

    One row per text: the key, ``n_shingles`` (its set's size) and
    ``component_id``, the smallest key it reaches by links, itself included.
    A-Z count as a-z. A text with fewer than n words is one n-gram; null texts
    and texts without words link with nothing. Equal sets link. Keys must be
    unique and not null; other columns are left out.
    """
    for_workers(df.sparkSession)
    kind = df.schema[key].dataType.simpleString()
    common = common_ngrams(df, text, n, common_share)
    everyone = settle(profiles(df, text, key, n, percent, common), "profiles")
    # Texts with equal sets are one from here on.
    same = ["size", "sum1", "sum2"]
    classes = everyone.where("size > 0").groupBy(*same).agg(F.min("id").alias("rep"))
    reps = everyone.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")

    members = (reps.select("id", "matches", F.explode("prefix").alias("gram"))
               .repartition("gram"))
    groups = members.groupBy("gram").agg(F.count("*").alias("met"), F.min("id").alias("leader")).where("met > 1")
    met = settle(members.join(groups, "gram"), "met")
    # First every text is compared with the first one that it meets by an n-gram. Most copies end up together so.
    first = met.where("id != leader").groupBy(F.col("id").alias("a"), F.col("leader").alias("b")).agg(
        F.count("*").alias("shared"), F.max("matches").alias("matches"))
    asks = reps.select(F.col("id").alias("b"), F.col("matches").alias("other"))
    first = first.join(asks, "b").where(F.col("shared") >= F.least("matches", "other"))
    links = settle(verify(first.select("a", "b"), reps, df, text, key, n, percent), "links")
    found = settle(connected_components(links), "components")

    # Then only texts that meet without being in one group are left to compare.
    grouped = (met.join(found.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = (grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("gram"))
    # Large groups are cut into blocks, and every pair of blocks is a task's work.
    part, parts = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.ceil(F.col("met") / block).cast("int")
    open_ = (grouped.join(mixed, "gram").join(reps.select("id", "size", "bins"), "id")
             .withColumn("parts", parts).withColumn("part", part)
             .withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("gram", F.least("part", "to").alias("one"), F.greatest("part", "to").alias("two"),
                     (F.col("part") <= F.col("to")).alias("left"), "id", "component", "size", "matches", "bins"))

    keys = ["gram", "one", "two"]
    rest = (open_.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(lambda batches: meetings(batches, percent), f"a {kind}, b {kind}, matches int")
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.count("*").alias("shared"), F.max("matches").alias("matches")).where("shared >= matches"))
    more = verify(rest.select("a", "b"), reps, df, text, key, n, percent)
    final = connected_components(links.union(more)).select(F.col("node").alias("rep"), "component")
    return (everyone.select("id", *same).join(classes, same, "left").join(final, "rep", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "rep", "id").alias("component_id")))
