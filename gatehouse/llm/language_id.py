"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit one classifier of letter
three-grams tells the languages whose codewords have a 1 there from the rest;
a text's language is the codeword that loses least against all answers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.texts import SMALL_SLICE_BYTES, TextSlice, annotate, for_workers, frugal, mix, slices

BUCKETS = 1 << 16
UNDETERMINED = "und"

# Letters as bytes: a-z and all bytes of multi-byte characters; A-Z are folded, the rest is a gap.
LETTERS = np.zeros(256, dtype=np.uint64)
LETTERS[ord("a"):ord("z") + 1] = np.arange(1, 27)
LETTERS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
LETTERS[0x80:] = np.arange(27, 27 + 128)


def codewords(classes: int, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 per class, far apart from each other.

    Up to seven classes take every way to split them in two; more take the
    best of many random codes, of a length that grows with the logarithm.
    """
    if classes <= 1:
        return np.ones((classes, 1))
    if classes <= 7:
        splits = [s for k in range(1, classes) for s in combinations(range(classes), k) if 0 in s]
        return np.array([[1.0 if c in s else -1.0 for s in splits] for c in range(classes)])
    rng, bits = np.random.default_rng(seed), int(np.ceil(15 * np.log2(classes)))
    best, least = None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (classes, bits))
        apart = bits - code @ code.T
        np.fill_diagonal(apart, 2 * bits)
        if apart.min() > least and (np.abs(code.sum(axis=0)) < classes).all():
            best, least = code, apart.min()
    return best


def grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all three-grams of letters and single gaps inside a text, and where each text's begin."""
    letters = LETTERS[part.data]
    use = np.ones(len(letters), dtype=bool)
    use[1:] = (letters[1:] > 0) | (letters[:-1] > 0)
    starts = part.bounds[:-1]
    use[starts[starts < len(letters)]] = True
    before = np.concatenate(([0], np.cumsum(use)))
    letters = letters[use]
    bounds = before[part.bounds]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(len(part.bounds), np.int64)
    code = letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:]
    # The last two letters of a text start none.
    inside = np.ones(len(letters), dtype=bool)
    ends = bounds[1:][np.diff(bounds) > 0]
    inside[ends - 1] = False
    inside[np.maximum(ends - 2, 0)] = False
    inside = inside[:len(code)]
    before = np.concatenate(([0], np.cumsum(inside)))
    return (mix(code[inside]) >> np.uint64(48)).astype(np.int64), before[np.minimum(bounds, len(code))]


@dataclass(frozen=True)
class LanguageModel:
    """languages, their codewords, bit weights per language, and a weight per bit and bucket."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        part = TextSlice(texts)
        buckets, bounds = grams(part)
        size = np.maximum(np.diff(bounds), 1)
        answers = np.empty((len(part), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums = np.concatenate(([0.0], np.cumsum(weights[buckets], dtype=np.float64)))
            answers[:, bit] = np.diff(sums[bounds]) / size
        # Loss-weighted decoding: each bit counts as much as it can be trusted for that language.
        loss = np.stack([np.exp(-4 * answers * row) @ trust for row, trust in zip(self.code, self.trust)], axis=1)
        certain = np.exp(-np.minimum(np.sqrt(size), 30.0)[:, None] * (loss - loss.min(axis=1, keepdims=True)))
        share = certain / certain.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        margin = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
        lettered = np.array([self._lettered(part, i) for i in range(len(part))], dtype=bool)
        best = share.argmax(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, np.where(lettered, ranked[:, -1], 0.0), np.where(lettered, margin, 0.0)

    @staticmethod
    def _lettered(part: TextSlice, i: int) -> bool:
        data = part.data[part.bounds[i]:part.bounds[i + 1]]
        codes = LETTERS[data[:512]]
        return bool(((codes > 0) & (codes < 27)).any()) or any(map(str.isalpha, part.texts[i].as_py()))


def fit_languages(df: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows with a language; rows without are left out.

    Tasks count three-grams per language in a table of fixed size, and only
    the sums, at most one per language and bucket, reach the driver.
    """
    for_workers(df.sparkSession)

    @frugal
    def count(batches):
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1)
            for at, stop in slices(texts, SMALL_SLICE_BYTES):
                buckets, bounds = grams(TextSlice(texts.slice(at, stop - at)))
                names, which = np.unique(np.array(langs.slice(at, stop - at).to_pylist(), dtype=object).astype(str),
                                         return_inverse=True)
                owner = np.repeat(which, np.diff(bounds))
                buckets = buckets[:len(owner)]
                for k, name in enumerate(names):
                    table = tables.setdefault(str(name), np.zeros(BUCKETS, dtype=np.int64))
                    table += np.bincount(buckets[owner == k], minlength=BUCKETS)
        for name, table in tables.items():
            there = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(there), pa.string()), pa.array(there, pa.int32()), pa.array(table[there])],
                names=["lang", "bucket", "n"])

    rows = (df.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[[languages.index(x) for x in rows["lang"]], rows["bucket"].to_numpy(int)] = rows["n"]
    share = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((code.shape[1], BUCKETS), dtype=np.float32)
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        ones = code[:, bit] > 0
        weights[bit] = np.clip(np.log(share[ones].mean(axis=0) / share[~ones].mean(axis=0)), -4, 4)
    # How clearly a bit's classifier answers for texts of each language.
    clear = np.maximum(code * (share @ weights.T), 0.01)
    return LanguageModel(languages, code, clear / clear.sum(axis=1, keepdims=True), weights)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text",
                      keep: list[str] | None = None, clear_margin: float = 0.2) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every whole text.

    A text that is null, empty or without letters is ``und`` with score 0 and
    ambiguous; so is every text if the model knows no language. ``ambiguous``
    marks texts whose two nearest codewords lie closer than clear_margin.
    Equal texts get equal answers. Input columns named like a result are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        known = shared.value

        def work(texts: pa.Array):
            if not known.languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
            names, score, margin = known.predict(texts)
            return names, score, margin < clear_margin
        return work

    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("ambiguous", T.BooleanType())]
    return annotate(df, text, fields, prepare, keep, SMALL_SLICE_BYTES)


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number from a row's key."""
    return F.crc32(key.cast("string").cast("binary")) % folds
