"""Token counts by looking words up in two tiers, without shuffling any word.

The first tier is a broadcast table of the most frequent words' token counts.
Words that it lacks are encoded once by each worker and kept in its cache.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.components import settle
from gatehouse.llm.fragments import FragmentCache, tokenizer_path
from gatehouse.llm.texts import annotate, for_workers, slices

# The tokenizer writes a space as U+2581 and no token has one behind another
# character, so a text falls apart into words with the spaces before them. The
# first space of each is left out: the tokenizer puts one before every input.
WORD = re.compile(r"(?:^| )( *[^ ]+| *$)")


def words_of(text: str) -> list[str]:
    """The independent parts of a text; their token counts add up to the text's."""
    return WORD.findall(text.replace("▁", " ")) if text else []


class PieceCounter:
    """Counts a word's tokens with a sentencepiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.cache = FragmentCache(self.count)

    def count(self, words: list[str]) -> list[int]:
        # Nothing but the space that was left out is one token.
        return [len(ids) or 1 for ids in self.model.encode(words, num_threads=1)]


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def frequent_words(df: DataFrame, path: str, text: str = "text", least_share: float = 5e-5) -> dict[str, int]:
    """Token counts of all words that make up at least so large a share of all words.

    A word with that share in all texts has it in some batch of them, so each
    batch reports only such words. No more than 1 / least_share words can reach
    the share, whatever the size of the input.
    """
    for_workers(df.sparkSession)

    def report(batches):
        for batch in batches:
            for at, stop in slices(batch.column(0), 1 << 23):
                seen = Counter()
                for t in batch.column(0).slice(at, stop - at).to_pylist():
                    seen.update(words_of(t or ""))
                total = seen.total()
                often = {w: n for w, n in seen.items() if n >= max(2, least_share * total) and len(w) < 64}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *often], pa.string()), pa.array([total, *often.values()], pa.int64())],
                    names=["word", "n"])

    counts = settle(df.select(text).mapInArrow(report, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    words = [r["word"] for r in counts.where(F.col("word").isNotNull() & (F.col("n") >= least_share * total)).collect()]
    return dict(zip(words, piece_counter(path).count(words))) if words else {}


def count_tokens(df: DataFrame, path: str | None = None, text: str = "text", keep: list[str] | None = None,
                 limit: int = 4096, least_share: float = 5e-5) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for every whole text.

    A null text counts as empty: no bytes, no tokens. Equal texts get equal
    counts; input columns named like a result are replaced.
    """
    path = path or tokenizer_path("piece_bpe_32k.model")
    shared = df.sparkSession.sparkContext.broadcast(frequent_words(df, path, text, least_share))

    def prepare():
        frequent, cache = shared.value, piece_counter(path).cache

        def count(words: list[str]) -> int:
            first = list(map(frequent.get, words))
            missed = first.count(None)
            if not missed:
                return sum(first)
            return sum(n if n is not None else cache[w] for n, w in zip(first, words))

        def work(texts: pa.Array):
            rows = [t or "" for t in texts.to_pylist()]
            words = [words_of(t) for t in rows]
            cache.prepare(words, frequent)
            counts = [count(w) for w in words]
            return [len(t.encode()) for t in rows], counts, [n > limit for n in counts]
        return work

    return annotate(df, text, [("n_bytes", T.LongType()), ("n_tokens", T.LongType()),
                               ("over_limit", T.BooleanType())], prepare, keep)
