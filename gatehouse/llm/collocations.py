"""Phrases whose words occur together more often than apart, by weighted acyclic automata.

Each task sorts the word runs of its texts and builds automata from them: a path
is a phrase, and its weight says how often it occurs. Runs that begin alike go to
the same range of prefixes, whatever task they come from, where the automata are
united and their weights summed. The parts of a phrase are looked up by composing
the automaton of all wanted parts with the one of all counted phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.components import settle
from gatehouse.llm.texts import MULTIPLIER, TextSlice, for_workers, frugal, give_back, mix, slices

# A-Z count as a-z. Punctuation and line ends separate pieces, which no phrase crosses.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[[*b".,;:!?\x0b\x0c\x0d"]] = ord("\n")

LONGEST = 4
# Words that a task gathers before it builds automata from them.
GATHERED = 1 << 20
# Size of the map that tells which words may occur often enough, 8 MB.
MAP_BITS = 1 << 26
# So many of the most frequent words have short labels in automata on their way to other tasks.
COMMON = 1 << 17


class CountAutomaton:
    """Phrases of up to LONGEST words as paths, shorter ones filled up with the label 0, and their weights.

    States of a depth are numbered in the order of their paths. ``arcs`` holds the label that leads
    to each state and ``kids`` how many states follow each state of the depth before.
    """

    def __init__(self, paths: np.ndarray, weights: np.ndarray):
        """Built from any phrases; those that occur twice add up."""
        self.alphabet, labels = np.unique(paths, return_inverse=True)
        labels = labels.reshape(paths.shape).astype(np.uint32)
        order = np.lexsort(labels.T[::-1])
        labels = labels[order]
        # A state begins wherever a phrase leaves the path of the one before it.
        begins = np.ones(labels.shape, dtype=bool)
        begins[1:] = np.logical_or.accumulate(labels[1:] != labels[:-1], axis=1)
        self.arcs = [labels[begins[:, d], d] for d in range(LONGEST)]
        states = np.cumsum(begins, axis=0)
        ends = [np.append(np.flatnonzero(begins[:, d])[1:], len(labels)) - 1 for d in range(LONGEST)]
        self.kids = [np.diff(states[ends[d], d + 1], prepend=0).astype(np.uint32) for d in range(LONGEST - 1)]
        self.weights = np.add.reduceat(weights[order], np.flatnonzero(begins[:, -1])) if len(labels) else weights

    def paths(self) -> np.ndarray:
        """The phrases in order, a row each."""
        rows = self.arcs[0][:, None]
        for kids, arcs in zip(self.kids, self.arcs[1:]):
            rows = np.column_stack([np.repeat(rows, kids, axis=0), arcs])
        return self.alphabet[rows]

    def totals(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """All paths of so many words and how many phrases run along each."""
        paths = self.paths()[:, :depth]
        first = np.flatnonzero(np.append(True, (paths[1:] != paths[:-1]).any(axis=1))) if len(paths) else []
        return paths[first], np.add.reduceat(self.weights, first) if len(paths) else self.weights

    def compose(self, wanted: np.ndarray) -> np.ndarray:
        """The weights of the wanted phrases, 0 where there is no such path."""
        state, good = np.zeros(len(wanted), np.int64), np.ones(len(wanted), dtype=bool)
        kids = [np.array([len(self.arcs[0])]), *self.kids]
        for depth in range(LONGEST):
            label = np.minimum(np.searchsorted(self.alphabet, wanted[:, depth]), len(self.alphabet) - 1)
            good &= self.alphabet[label] == wanted[:, depth]
            known = np.repeat(np.arange(len(kids[depth]), dtype=np.uint64), kids[depth]) << np.uint64(32) | self.arcs[depth]
            key = state.astype(np.uint64) << np.uint64(32) | label.astype(np.uint64)
            state = np.minimum(np.searchsorted(known, key), len(known) - 1)
            good &= known[state] == key
        return np.where(good, self.weights[state], 0)

    def to_bytes(self, common: np.ndarray) -> bytes:
        """``common`` holds sorted labels that both sides know, so that they needn't be spelled out."""
        at = np.searchsorted(common, self.alphabet)
        known = np.append(common, 0)[at] == self.alphabet
        known &= at < len(common)
        steps = np.diff(at[known], prepend=0).astype(np.uint32)
        parts = [self.alphabet[~known], known, steps, *self.arcs, *self.kids, self.weights.astype(np.int64)]
        data = b"".join([np.array([len(p) for p in parts]).tobytes(), *[p.tobytes() for p in parts]])
        return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes, common: np.ndarray) -> CountAutomaton:
        plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
        kinds = [np.uint64, np.bool_, np.uint32, *[np.uint32] * (2 * LONGEST - 1), np.int64]
        sizes, at, parts = np.frombuffer(plain, np.int64, len(kinds)), 8 * len(kinds), []
        for kind, size in zip(kinds, sizes):
            parts.append(np.frombuffer(plain, kind, size, at))
            at += parts[-1].nbytes
        spelled, known, steps, *rest = parts
        self = cls.__new__(cls)
        self.alphabet = np.empty(len(known), dtype=np.uint64)
        self.alphabet[known], self.alphabet[~known] = common[np.cumsum(steps, dtype=np.int64)], spelled
        self.arcs, self.kids, self.weights = rest[:LONGEST], rest[LONGEST:-1], rest[-1]
        return self

    @classmethod
    def union(cls, automata: Iterable[CountAutomaton]) -> CountAutomaton:
        automata = list(automata)
        return cls(np.concatenate([a.paths() for a in automata]), np.concatenate([a.weights for a in automata]))


def read_words(texts: pa.Array, marks: np.ndarray) -> tuple[TextSlice, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts: their bytes' bounds, text numbers, ids and piece numbers.

    Words of different languages have different ids, by the languages' marks.
    """
    part = TextSlice(texts)
    part.data = FOLDED[part.data]
    begin, end, owner = part.words()
    ids = np.maximum(mix(part.hasher()(begin, end) ^ marks[owner]), np.uint64(1))
    return part, begin, end, owner, ids, np.cumsum(part.data == ord("\n"))[begin] + owner


def prefix_hashes(ids: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """A row per length with the hash of the phrase of that length from each word on; 0 if its piece ends before."""
    out = np.zeros((LONGEST, len(ids)), dtype=np.uint64)
    out[0] = ids
    for k in range(1, min(LONGEST, len(ids))):
        inside = pieces[k:] == pieces[:-k]
        out[k, :-k][inside] = mix(out[k - 1, :-k][inside] * np.uint64(MULTIPLIER) + ids[k:][inside])
    return out


def gathered(batches: Iterable[pa.RecordBatch], possible: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and piece numbers of the words of many texts at a time.

    Words that aren't marked in the map of possible ones are left out and end their pieces.
    """
    held, size, last = [], 0, 0
    for batch in batches:
        for at, stop in slices(batch.column(0)):
            marks = batch.column(1).slice(at, stop - at).to_numpy().view(np.uint64)
            *_, ids, pieces = read_words(batch.column(0).slice(at, stop - at), marks)
            bit = ids & np.uint64(MAP_BITS - 1)
            good = possible[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
            pieces = pieces + np.cumsum(~good) + last
            last = int(pieces[-1]) + 1 if len(pieces) else last
            held.append((ids[good], pieces[good]))
            size += len(held[-1][0])
            if size >= GATHERED:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size, last = [], 0, 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def busy_prefixes(ids: np.ndarray, pieces: np.ndarray, share: float) -> np.ndarray:
    """Hashes of the two- and three-word prefixes that hold at least so large a share of some words."""
    found, least = [np.zeros(0, np.uint64)], max(2, share * len(ids))
    for row in prefix_hashes(ids, pieces)[1:LONGEST - 1]:
        # Most prefixes are ruled out by a count of all that share their first bits.
        cell = (row >> np.uint64(48)).astype(np.int64)
        keys, n = np.unique(row[(np.bincount(cell, minlength=1 << 16) >= least)[cell] & (row > 0)], return_counts=True)
        found.append(keys[n >= least])
    return np.concatenate(found)


def count_vocabulary(texts: DataFrame, busy_share: float) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` for every word of every language.

    Rows without a word are busy prefixes: ``n`` counts the words of all stretches of text where
    they have the share. A prefix that has it over all texts has it in many stretches.
    """
    @frugal
    def count(batches):
        for batch in batches:
            for at, stop in slices(batch.column(0)):
                languages = batch.column(2).slice(at, stop - at)
                marks = batch.column(1).slice(at, stop - at).to_numpy().view(np.uint64)
                part, begin, end, owner, ids, pieces = read_words(batch.column(0).slice(at, stop - at), marks)
                busy = busy_prefixes(ids, pieces, busy_share)
                known, first, n = np.unique(ids, return_index=True, return_counts=True)
                raw = part.data.tobytes()
                words = pa.array([raw[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist())], pa.binary())
                none = pa.nulls(len(busy), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(known, busy).view(np.int64)), pa.concat_arrays([languages.take(pa.array(owner[first])), none]),
                     pa.concat_arrays([words.cast(pa.string()), none]), pa.array(np.append(n, np.full(len(busy), len(ids))))],
                    names=["id", "lang", "word", "n"])

    return (texts.mapInArrow(count, "id long, lang string, word string, n long")
            .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))


def map_of(ids: DataFrame) -> np.ndarray:
    """A map of MAP_BITS bits in which those of the given ids are set, and few others."""
    # Spark numbers bits from 1.
    bit = F.col("id").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    rows = (ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros(MAP_BITS // 8, dtype=np.uint8)
    for row in rows:
        out[(row["bucket"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def _rows(paths: np.ndarray) -> pa.Array:
    """Phrases as lists of word ids, without what fills them up."""
    sizes = np.append(0, np.cumsum((paths > 0).sum(axis=1)))
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(paths[paths > 0].view(np.int64)))


def _paths(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), LONGEST), dtype=np.uint64)
    out[np.arange(LONGEST) < sizes[:, None]] = lists.flatten().to_numpy().view(np.uint64)
    return out


def count_phrases(texts: DataFrame, words: int, least: int, per_range: int, busy: np.ndarray,
                  possible: np.ndarray, common: np.ndarray) -> DataFrame:
    """``phrase`` (word ids) and ``f`` for all phrases of two words or more that occur at least so often.

    Runs of words are dealt by their first two words. Where that prefix is busy, they are dealt by one
    word more, and the prefix is counted by itself, in range -1.
    """
    context = texts.sparkSession.sparkContext
    ranges, busy, possible, common = max(1, -(-words // per_range)), *map(context.broadcast, (busy, possible, common))

    def known(hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(busy.value, hashes)
        return busy.value[np.minimum(at, len(busy.value) - 1)] == hashes if len(busy.value) else np.zeros(len(hashes), dtype=bool)

    @frugal
    def build(batches):
        for ids, pieces in gathered(batches, possible.value):
            hashes = prefix_hashes(ids, pieces)
            paths = np.zeros((len(ids), LONGEST), dtype=np.uint64)
            for k in range(min(LONGEST, len(ids))):
                paths[:len(ids) - k, k] = np.where(hashes[k, :len(ids) - k] > 0, ids[k:], 0)
            own, out = hashes[1].copy(), []
            for k in range(1, LONGEST - 1):
                full = np.flatnonzero((own == hashes[k]) & known(hashes[k]))
                if len(full):
                    out.append((-1, CountAutomaton(np.where(np.arange(LONGEST) <= k, paths[full], 0), np.ones(len(full), np.int64))))
                    own[full] = np.where(hashes[k + 1, full] > 0, hashes[k + 1, full], own[full])
            part = ((own >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            some = np.flatnonzero(own)
            some = some[np.argsort(part[some], kind="stable")]
            for rows in np.split(some, np.flatnonzero(np.diff(part[some])) + 1):
                if len(rows):
                    out.append((int(part[rows[0]]), CountAutomaton(paths[rows], np.ones(len(rows), np.int64))))
            for at in range(0, len(out), 256):
                numbers, automata = zip(*out[at:at + 256])
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([a.to_bytes(common.value) for a in automata], pa.binary())],
                                                 names=["part", "automaton"])

    def unite(table: pa.Table) -> pa.Table:
        automaton = CountAutomaton.union(CountAutomaton.from_bytes(x.as_py(), common.value) for x in table["automaton"])
        counted = table["part"][0].as_py() < 0
        out = []
        for depth in range(2, LONGEST + 1):
            paths, totals = automaton.totals(depth)
            good = (totals >= least) & (paths[:, -1] > 0)
            if depth < LONGEST:
                rest = np.zeros(len(good), dtype=bool)
                own = np.flatnonzero(good)
                key = paths[own, 0]
                for k in range(1, depth):
                    key = mix(key * np.uint64(MULTIPLIER) + paths[own, k])
                rest[own] = known(key)
                good &= ~rest
            if not counted:
                out.append((_rows(paths[good]), totals[good]))
        if counted:
            out = [(_rows(automaton.paths()[automaton.weights >= least]), automaton.weights[automaton.weights >= least])]
        give_back()
        return pa.table({"phrase": pa.concat_arrays([p for p, _ in out]), "f": np.concatenate([n for _, n in out])})

    return (texts.mapInArrow(build, "part long, automaton binary").groupBy("part")
            .applyInArrow(unite, "phrase array<long>, f long"))


def look_up(wanted: DataFrame, counted: DataFrame, parts: int) -> DataFrame:
    """``phrase`` and ``f`` of the wanted phrases, by composing their automaton with the counts."""
    def compose(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (CountAutomaton(_paths(right["phrase"]), right["f"].to_numpy()).compose(_paths(left["phrase"]))
                 if len(left) and len(right) else np.zeros(len(left), np.int64))
        return pa.table({"phrase": left["phrase"], "f": found})

    dealt = F.pmod(F.xxhash64("phrase"), F.lit(parts)).alias("part")
    return (wanted.select("phrase", dealt).distinct().groupBy("part").cogroup(counted.select("phrase", "f", dealt).groupBy("part"))
            .applyInArrow(compose, "phrase array<long>, f long"))


def find_collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000,
                      scale: int = 2_000_000, covered: int = 80, per_range: int = 1_000_000, busy_share: float = 0.002) -> DataFrame:
    """The highest-scoring phrases of two to four words of each language.

    One row per phrase: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    the two parts that it is cut into), ``n`` (all words of the language) and ``score``, which is
    scale * a / (l + r), rounded down, at the cut where that is lowest. Phrases below ``least`` occurrences are
    left out, and so are those that stand in a longer phrase in at least ``covered`` percent of their
    occurrences. Words are split at white space, phrases end at punctuation and line ends, A-Z count as a-z.
    Ranks go by score, occurrences, then the phrase's bytes. Null languages are ``und``; null texts have no
    words; an empty table gives an empty result.
    """
    for_workers(df.sparkSession)
    known = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = df.select(F.col(text).alias("text"), F.xxhash64(known).alias("mark"), known.alias("lang"))
    counts = settle(count_vocabulary(texts, busy_share), "vocabulary")
    vocabulary = counts.where(F.col("word").isNotNull())
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    often = vocabulary.where(F.col("n") >= least)
    words = sizes.agg(F.sum("n")).first()[0] or 0
    # There are at most a few times 1 / busy_share of them.
    busy = [r["id"] for r in counts.where(F.col("word").isNull() & (F.col("n") >= 0.5 * words)).collect()]
    common = [r["id"] for r in often.orderBy(F.desc("n"), "id").limit(COMMON).select("id").collect()]
    busy, common = (np.sort(np.array(x, dtype=np.int64).view(np.uint64)) for x in (busy, common))
    phrases = settle(count_phrases(texts, words, least, per_range, busy, map_of(often), common), "phrases")
    cuts = phrases.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("one"),
        F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")).alias("two"))
    counted = phrases.union(often.select(F.array("id"), "n"))
    parts = settle(look_up(cuts.select(F.col("one").alias("phrase")).union(cuts.select("two")), counted, 32 + words // per_range), "parts")
    score = F.expr(f"cast(a AS decimal(19, 0)) * {scale} div (cast(l AS decimal(19, 0)) + r)")
    scored = (cuts.join(parts.toDF("one", "l"), "one").join(parts.toDF("two", "r"), "two").withColumn("score", score)
              .groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where(F.size("phrase") > 2).select("f", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("phrase") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.size("phrase") - size + 1), lambda at: F.slice("phrase", at, size))))).alias("phrase"))
             .groupBy("phrase").agg(F.max("f").alias("longer")))
    alone = scored.join(inner, "phrase", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    # The texts of the words are only fetched for phrases that can be among the first.
    order = [F.desc("cut.score"), F.desc("a")]
    best = settle(alone.join(vocabulary.select("id", "lang"), F.col("phrase")[0] == F.col("id"))
                  .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
                  .select("phrase", "lang", "a", "cut"), "best")
    spelled = (best.select("phrase", F.posexplode("phrase").alias("at", "id")).join(vocabulary.select("id", "word"), "id")
               .groupBy("phrase").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("words")))
    ranked = Window.partitionBy("lang").orderBy(*order, "words")
    return (best.join(spelled, "phrase").withColumn("rank", F.row_number().over(ranked).cast("long")).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", F.col("words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
