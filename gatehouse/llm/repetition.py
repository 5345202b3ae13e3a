"""Quality rules on repetition: how much of a text lies in repeated word runs and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gatehouse.llm.texts import IS_SPACE, SMALL_SLICE_BYTES, TextSlice, annotate, windows

# Largest share of a text's word characters that may lie inside repeated runs
# of so many words, and inside repeated lines.
RUN_SHARES = {5: 0.40, 8: 0.35, 10: 0.30}
LINE_SHARE = 0.35
BASE_RUN = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

FIELDS = [("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()),
          ("n_dup_lines", T.LongType()), ("n_repeat_words", T.LongType()),
          ("repeat_coverage", T.DoubleType()), ("line_coverage", T.DoubleType()),
          ("base_failed", T.BooleanType()), ("kept", T.BooleanType())]


def _repeated(keys: np.ndarray, first: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those come later (than the first one, if first)."""
    order = np.argsort(keys, kind="stable" if first else None)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    every = again.copy()
    every[order[:-1]] |= same
    return every, again


def _own(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return hashes ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def measure(texts: pa.Array, run_shares: dict[int, float], line_share: float,
            least_words: int, most_repeated: float) -> list[np.ndarray]:
    part = TextSlice(texts)
    n = len(part)
    begin, end, owner = part.words()
    hashed = part.hasher()
    hashes = hashed(begin, end)
    letters = (part.data & 0xC0) != 0x80
    chars_before = np.concatenate(([0], np.cumsum(letters & ~IS_SPACE[part.data], dtype=np.int64)))
    word_chars = chars_before[end] - chars_before[begin]
    per_text = lambda weights: np.bincount(owner, weights=weights, minlength=n).astype(np.int64)
    n_words, total = np.bincount(owner, minlength=n), per_text(word_chars)

    covered = {}
    for size in sorted({BASE_RUN, *run_shares}):
        at, keys = windows(hashes, owner, size)
        at = at[_repeated(_own(keys, owner[at]))[0]]
        edge = np.zeros(len(hashes) + 1, dtype=np.int64)
        edge[at] += 1
        edge[at + size] -= 1
        covered[size] = np.cumsum(edge)[:-1] > 0

    # Lines: cut at every line feed and at the ends of texts.
    cuts = np.flatnonzero(part.data == 0x0A)
    line_begin = np.sort(np.concatenate((part.bounds[:-1], cuts + 1)))
    line_owner = np.sort(np.concatenate((np.arange(n), np.searchsorted(part.bounds, cuts, side="right") - 1)))
    line_end = np.minimum(np.concatenate((line_begin[1:] - 1, [len(part.data)])), part.bounds[line_owner + 1])
    last = np.concatenate((line_owner[1:] != line_owner[:-1], [True])) if n else np.zeros(0, bool)
    line_end[last] = part.bounds[line_owner[last] + 1]
    line_chars = chars_before[line_end] - chars_before[line_begin]
    real = line_chars > 0
    line_owner, line_chars = line_owner[real], line_chars[real]
    again = _repeated(_own(hashed(line_begin[real], line_end[real]), line_owner), first=True)[1]
    dup_lines = np.bincount(line_owner[again], minlength=n)

    share = lambda part_chars: part_chars / np.maximum(total, 1)
    shares = {size: share(per_text(word_chars * covered[size])) for size in run_shares}
    lines = share(np.bincount(line_owner[again], weights=line_chars[again], minlength=n))
    repeat_words = per_text(covered[BASE_RUN])
    failed = (n_words < least_words) | (100 * repeat_words > 100 * most_repeated * n_words)
    good = (lines <= line_share) & np.all([shares[k] <= most for k, most in run_shares.items()], axis=0)
    widest = np.max([shares[k] for k in run_shares], axis=0)
    return [n_words, total, part.per_text(SYMBOLS[part.data]), dup_lines, repeat_words,
            widest, lines, failed, ~failed & good]


def repetition_rules(df: DataFrame, text: str = "text", keep: list[str] | None = None,
                     run_shares: dict[int, float] | None = None, line_share: float = LINE_SHARE,
                     least_words: int = 20, most_repeated: float = 0.3) -> DataFrame:
    """Measure repetition in every whole text and judge it.

    Rolling hashes of word runs of several lengths find runs that occur twice
    or more in a text; their characters, counted once, over all word characters
    give the coverage. Repeated lines are measured alike. ``kept`` is false for
    texts that are too short, or that exceed a share.

    A null or empty text has no words and fails. Rows are judged one by one:
    repeated rows give repeated results, an empty table an empty result. Other
    columns pass through; those named like a result column are replaced.
    """
    shares = dict(RUN_SHARES if run_shares is None else run_shares)
    return annotate(df, text, FIELDS,
                    lambda: lambda texts: measure(texts, shares, line_share, least_words, most_repeated), keep,
                    SMALL_SLICE_BYTES)
