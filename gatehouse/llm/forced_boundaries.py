"""Byte-level BPE with forced boundaries.

Merges only ever build tokens of the vocabulary. A pair of bytes that stands
side by side inside no token therefore marks a certain cut: both sides can be
encoded on their own and put together again. Short independent fragments
repeat a lot, so most of them come from a worker's cache.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers.models import BPE

from gatehouse.llm.fragments import GAPS, LATIN, FragmentCache, byte_letters, tokenizer_path
from gatehouse.llm.texts import annotate

# The published split pattern of this family of tokenizers.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The same for texts of Latin letters only, which it splits faster.
NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
LATIN_SPLIT = re.compile(f" ?[{LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{GAPS}{LATIN}{NUMBERS}]+"
                         f"|[{GAPS}]+(?![^{GAPS}])|[{GAPS}]+")
OTHERS = re.compile("[^\u0000-\u024f]")


def split(text: str) -> list[str]:
    """The parts between which no merge takes place."""
    return (SPLIT if OTHERS.search(text) else LATIN_SPLIT).findall(text)


class BoundaryEncoder:
    """Encodes and decodes whole texts with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.letters = byte_letters()
        to_byte = {c: b for b, c in enumerate(self.letters)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(map(to_byte.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if t not in added}
        joined = np.zeros((256, 256), dtype=np.uint8)
        for token in self.tokens.values():
            for a, b in pairwise(token):
                joined[a, b] = 1
        self.joined = [row.tobytes() for row in joined]
        self.tokens |= {i: t.encode() for t, i in added.items()}
        self.added = {t: np.array([i], dtype="<u4").tobytes() for t, i in added.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merges = BPE(vocab=spec["model"]["vocab"], merges=merges, cache_capacity=0)
        self.pieces = {}
        self.cache = FragmentCache(lambda words: map(self._word, words))

    def cuts(self, data: bytes) -> list[bytes]:
        """Cut wherever two bytes meet that never do inside a token."""
        joined, at, out = self.joined, 0, []
        for k in range(1, len(data)):
            if not joined[data[k - 1]][data[k]]:
                out.append(data[at:k])
                at = k
        out.append(data[at:])
        return out

    def _word(self, word: str) -> bytes:
        return b"".join([self.pieces.get(piece) or self._merge(piece) for piece in self.cuts(word.encode())])

    def _merge(self, piece: bytes) -> bytes:
        """Apply the merges to one independent piece."""
        tokens = self.merges.tokenize("".join([self.letters[b] for b in piece]))
        ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        if len(piece) <= 8 and len(self.pieces) < 300_000:
            self.pieces[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        The strings of added tokens inside a text become those tokens.
        """
        runs = [self.special.split(t) if self.special and self.special.search(t) else [t] for t in texts]
        words = [[w for run in text for w in ([run] if run in self.added else split(run))] for text in runs]
        self.cache.prepare(words, self.added)
        found = self.cache.get
        return [b"".join([self.added.get(w) or found(w) for w in text]) if len(run) > 1 or run[0] in self.added
                else b"".join(map(self.cache.__getitem__, text)) for text, run in zip(words, runs)]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        data = b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def boundary_encoder(path: str) -> BoundaryEncoder:
    return BoundaryEncoder(path)


def encode_texts(df: DataFrame, path: str | None = None, text: str = "text", keep: list[str] | None = None,
                 digests: bool = False) -> DataFrame:
    """Add the token ids of every whole text, and what they decode to.

    Columns: ``n_tokens``, and ``ids`` and ``decoded``; or with digests their
    SHA-256 (``ids_sha256`` over little-endian unsigned 32-bit ids,
    ``decoded_sha256`` over UTF-8), which keeps results small. A null text counts
    as empty and has no tokens. Equal texts get equal results; input columns
    named like a result are replaced.
    """
    path = path or tokenizer_path("byte_bpe_50k.json")

    def prepare():
        encoder = boundary_encoder(path)

        def work(texts: pa.Array):
            ids = encoder.encode([t or "" for t in texts.to_pylist()])
            decoded = map(encoder.decode, ids)
            counts = [len(x) // 4 for x in ids]
            if digests:
                return (counts, [hashlib.sha256(x).hexdigest() for x in ids],
                        [hashlib.sha256(x.encode()).hexdigest() for x in decoded])
            return counts, [np.frombuffer(x, dtype="<u4").astype(np.int32) for x in ids], list(decoded)
        return work

    fields = ([("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())] if digests
              else [("ids", T.ArrayType(T.IntegerType())), ("decoded", T.StringType())])
    return annotate(df, text, [("n_tokens", T.LongType()), *fields], prepare, keep)
