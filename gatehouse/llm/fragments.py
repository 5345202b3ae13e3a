"""A worker's cache of encoded text fragments, shared by the tokenizer operators."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

import numpy as np


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class FragmentCache(dict):
    """Results by fragment; what is missing is computed in batches.

    Text is long-tailed, so the cache starts anew when it is full: memory stays
    bounded and frequent fragments come back at once.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int = 600_000):
        super().__init__()
        self.compute, self.most = compute, most

    def prepare(self, fragments: Sequence[list[str]], known: dict | None = None) -> None:
        """Make sure that all fragments are there, or in ``known``."""
        known = known or {}
        wanted = set().union(*fragments)
        new = [w for w in wanted if w not in self and w not in known]
        if len(self) + len(new) > self.most:
            self.clear()
            new = [w for w in wanted if w not in known]
        for at in range(0, len(new), 4096):
            self.update(zip(new[at:at + 4096], self.compute(new[at:at + 4096])))


def byte_letters() -> list[str]:
    """The printable character that vocabulary files write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


# Fragments that a lower-casing word tokenizer encodes independently of what
# surrounds them: letter runs, and runs of other characters, which take the
# letters after a closing apostrophe along ('s, 't, 'll). This holds for Latin
# letters; texts with characters from U+0180 on, where some lower-case forms aren't
# among them, are encoded whole.
LATIN = "a-zA-Z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
GAPS = "\t-\r \u0085\u00a0"
PARTS = re.compile(f"[{LATIN}]+|[^{LATIN}{GAPS}]+(?:(?<=')[{LATIN}]+)?")
# Control characters are left out, of which split() takes some for white space, and
# U+0130, which lower-casing turns into two characters.
OTHERS = re.compile("[^\t-\r -\u012f\u0131-\u017f]|<\\|")


class WordEncoder:
    """Token ids of whole texts by a tokenizer file that lower-cases and drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges, self.letters = self.tokenizer.model, byte_letters()
        self.parts = FragmentCache(self._parts)
        self.words = FragmentCache(self._join)

    def _join(self, words: list[str]) -> list[bytes]:
        parts = [PARTS.findall(w) for w in words]
        self.parts.prepare(parts)
        return [b"".join([self.parts[x] for x in p]) for p in parts]

    def _parts(self, parts: list[str]) -> list[bytes]:
        """Runs of letters need nothing but the merges; the tokenizer cuts others up further."""
        others = [p for p in parts if not p.isalpha()]
        found = dict(zip(others, self._whole(others)))
        return [found[p] if p in found else self._merge(p) for p in parts]

    def _merge(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = "".join([self.letters[b] for b in letters.encode()])
        tokens = self.merges.tokenize(letters)
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [None if OTHERS.search(t) else t.lower().split() for t in texts]
        self.words.prepare([w for w in words if w is not None])
        return [b"".join(map(self.words.__getitem__, w)) if w is not None else self._whole([t])[0]
                for w, t in zip(words, texts)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    return WordEncoder(path)
