"""Toxic passages: maximum-scoring segments over token log-odds.

Words get the log-odds of toxic against clean texts, smoothed by a Dirichlet
prior. A linear scan finds every maximal segment of a text whose words sum to
a high score. How surprising a sum is in clean text of that length follows an
extreme-value law, which makes short and long texts comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.components import settle
from gatehouse.llm.texts import TextSlice, annotate, for_workers, slices

# Words are known by their beginnings, so that inflected and disguised forms count together.
STEMS = (4, 5, 6)
PASSAGES = T.ArrayType(T.StructType([T.StructField("first_word", T.IntegerType()),
                                     T.StructField("last_word", T.IntegerType()),
                                     T.StructField("bits", T.DoubleType())]))


def split_unspaced(part: TextSlice, begin: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start a new word at every character of scripts that don't set spaces: Chinese, Japanese and Thai, also Korean."""
    data = part.data
    starts = (data >= 0xE3) & (data <= 0xED)
    starts[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xB9)
    if not starts.any():
        return begin, end, owner
    every = np.union1d(begin, np.flatnonzero(starts))
    word = np.searchsorted(begin, every, side="right") - 1
    return every, end[word], owner[word]


def stems(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each word's beginnings, one row per length, and the words' text numbers."""
    begin, end, owner = split_unspaced(part, *part.words())
    hashed = part.hasher(fold_case=True)
    return np.stack([hashed(begin, np.minimum(end, begin + size)) for size in STEMS]), owner


def maximal_segments(at: np.ndarray, scores: np.ndarray, gap: float) -> list[tuple[int, int, float]]:
    """All disjoint maximal-scoring segments of a text, in one pass.

    at and scores give the words that score above zero; every other word costs gap.
    """
    stack: list[tuple[float, float, int, int]] = []  # sum before, sum after, first and last word
    total, last = 0.0, -1
    for word, score in zip(at.tolist(), scores.tolist()):
        before = total - gap * (word - last - 1)
        total, last = before + score, word
        first, left = word, before
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][0] >= left:
                k -= 1
            if k < 0 or stack[k][1] >= total:
                break
            left, first = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((left, total, first, word))
    return [(first, end, right - left) for left, right, first, end in stack]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores by stem hash (sorted), the cost of other words, and the calibration."""

    stems: np.ndarray
    scores: np.ndarray
    gap: float
    rate: float
    slope: float = 1.0
    shift: float = -5.0

    def passages(self, texts: pa.Array) -> tuple[list[list[tuple[int, int, float]]], np.ndarray]:
        """Significant passages of every text, and each text's surprise in natural log units."""
        part = TextSlice(texts)
        hashes, owner = stems(part)
        score = np.zeros(len(owner))
        seen = np.zeros(1 << 16, dtype=bool)
        seen[(self.stems >> np.uint64(48)).astype(np.int64)] = True
        for row in hashes:
            maybe = np.flatnonzero(seen[(row >> np.uint64(48)).astype(np.int64)])
            where = np.searchsorted(self.stems, row[maybe])
            hit = self.stems[np.minimum(where, len(self.stems) - 1)] == row[maybe] if len(self.stems) else where < 0
            score[maybe[hit]] = np.maximum(score[maybe[hit]], self.scores[where[hit]])
        starts = np.searchsorted(owner, np.arange(len(part) + 1))
        hits = np.flatnonzero(score)
        cuts = np.searchsorted(hits, starts)
        found, surprise = [], np.full(len(part), -10.0)
        for i in range(len(part)):
            own = hits[cuts[i]:cuts[i + 1]]
            if not len(own):
                found.append([])
                continue
            chance = np.log(starts[i + 1] - starts[i])
            segments = [(a, b, self.rate * s - chance)
                        for a, b, s in maximal_segments(own - starts[i], score[own], self.gap)]
            surprise[i] = max(s for _, _, s in segments)
            found.append([x for x in segments if x[2] > 0])
        return found, surprise

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.shift, -30, 30)))


def _calibrate(surprise: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a weak prior."""
    x = np.stack([surprise, np.ones(len(surprise))], axis=1)
    w = np.array([0.5, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(w[0]), 0.0), float(w[1])


def fit_toxicity(df: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 most_rows: int = 60_000, prior: float = 500.0, least_z: float = 2.4,
                 least_odds: float = 2.0) -> ToxicityModel:
    """Learn from the texts in ``df`` that have a label; rows with a null text or label are left out.

    All toxic rows and about twice as many clean ones are used, but no more than
    about most_rows in all, chosen by a hash of the key. Three quarters of
    them teach the words, one quarter calibrates the scores.
    """
    for_workers(df.sparkSession)
    marked = (labels.where(F.col(label).isNotNull())
              .select(key, (F.col(label) > 0).cast("int").alias("toxic"),
                      (F.xxhash64(F.lit("sample"), F.col(key)) % 1_000_000 / 2_000_000 + 0.5).alias("draw")))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    toxic = min(sizes.get(1, 0), most_rows // 3)
    take = {1: toxic / max(sizes.get(1, 0), 1), 0: (2 * toxic + 500) / max(sizes.get(0, 0), 1)}
    # The rows are chosen before their texts are fetched, and fetched once.
    chosen = settle(marked.where(F.col("draw") <= F.when(F.col("toxic") == 1, take[1]).otherwise(take[0])).drop("draw"), "chosen")
    rows = settle(df.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(chosen, key)
                  .select("text", "toxic"), "labelled")
    teach = F.xxhash64("text") % 4 != 0

    def count(batches):
        for batch in batches:
            for at, stop in slices(batch.column(0), 1 << 23):
                hashes, owner = stems(TextSlice(batch.column(0).slice(at, stop - at)))
                bad = batch.column(1).slice(at, stop - at).to_numpy()[owner]
                for size, row in zip(STEMS, hashes):
                    keys, which = np.unique(row, return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), size), pa.int32()), pa.array(keys.view(np.int64)),
                         pa.array(np.bincount(which, weights=bad).astype(np.int64)),
                         pa.array(np.bincount(which, weights=1 - bad).astype(np.int64))],
                        names=["size", "stem", "bad", "good"])

    counts = (rows.where(teach).select("text", "toxic")
              .mapInArrow(count, "size int, stem long, bad long, good long")
              .groupBy("size", "stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    words = rows.where(teach).groupBy("toxic").agg(F.sum(F.size(F.split("text", r"\s+"))).alias("n")).collect()
    n_bad, n_good = (float(next((r["n"] for r in words if r["toxic"] == k), 0) or 1) for k in (1, 0))
    # The prior spreads `prior` words over the vocabulary as all texts use it.
    own = F.lit(prior) * (F.col("bad") + F.col("good")) / (n_bad + n_good) + 0.5
    bad, good = F.col("bad") + own, F.col("good") + own
    odds = F.log(bad / (n_bad + prior - bad)) - F.log(good / (n_good + prior - good))
    lexicon = (counts.where(F.col("bad") >= 3).withColumn("odds", odds)
               .withColumn("z", F.col("odds") / F.sqrt(1 / bad + 1 / good))
               .where((F.col("z") >= least_z) & (F.col("odds") >= least_odds)).toPandas())
    lexicon = lexicon.assign(stem=lexicon["stem"].to_numpy(np.int64).view(np.uint64))
    lexicon = lexicon.groupby("stem", as_index=False).max().sort_values("stem")
    scores = lexicon["odds"].to_numpy(float)
    # A word that isn't in the lexicon is a little likelier in clean text.
    one = lexicon[lexicon["size"] == STEMS[0]] if len(lexicon) else lexicon
    gap = max(0.02, min(0.2, float(one["bad"].sum() / n_bad)))
    often = np.maximum(lexicon["good"].to_numpy(float), 0.5) / n_good
    low, high = 0.01, 3.0
    for _ in range(50):  # the rate at which chance sums thin out: the mean of exp(rate * score) is 1
        rate = (low + high) / 2
        mean = (often * np.exp(rate * scores)).sum() + max(0.0, 1 - often.sum()) * np.exp(-rate * gap)
        low, high = (rate, high) if mean < 1 else (low, rate)
    model = ToxicityModel(lexicon["stem"].to_numpy(np.uint64), scores, gap, max(low, 0.2))

    def surprise(batches):
        for batch in batches:
            for at, stop in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(model.passages(batch.column(0).slice(at, stop - at))[1]),
                     batch.column(1).slice(at, stop - at)], names=["surprise", "toxic"])

    judged = (rows.where(~teach).select("text", "toxic")
              .mapInArrow(surprise, "surprise double, toxic int").toPandas())
    if judged["toxic"].nunique() < 2:
        return model
    weight = _calibrate(judged["surprise"].to_numpy(float), judged["toxic"].to_numpy(float))
    return ToxicityModel(model.stems, scores, gap, model.rate, *weight)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``passages`` for every whole text.

    passages lists all significant toxic passages by their first and last word,
    counted from 0; in scripts without spaces every character counts as a word. A null or empty text has none and gets the lowest score.
    Equal texts get equal scores. Input columns named like a result are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def work(texts: pa.Array):
            found, surprise = shared.value.passages(texts)
            score = shared.value.probability(surprise)
            rows = [[{"first_word": int(a), "last_word": int(b), "bits": float(s)} for a, b, s in x] for x in found]
            return score, (score >= 0.5).astype(np.int32), rows
        return work

    return annotate(df, text, [("score", T.DoubleType()), ("predicted", T.IntegerType()), ("passages", PASSAGES)],
                    prepare, keep)
