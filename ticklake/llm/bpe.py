"""Byte-level BPE encoding of whole texts with the ``tokenizers`` library, word by word.

A byte-level BPE tokenizer first cuts a text into pieces and merges bytes inside each
piece only. A space that follows a visible character, or precedes one, always starts a new
piece, so the ids of a text are those of its words joined. Words repeat, so each is
encoded once and remembered. Texts where that cut is not safe (two white-space characters
around a space, or a special token) are encoded as one string.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ticklake.llm.remembered import Remembered


def _printable_bytes() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others take the code points from 256 on."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(Remembered):
    """Ids, as little-endian 32-bit integers, of a word after ``lead`` (a space, or nothing
    at the start of a text or line); None where it cannot be encoded apart from its
    neighbours."""

    def __init__(self, tokenizer: Tokenizer, lead: str, starts: _Words | None = None):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.letters = _printable_bytes()
        self.lead = lead
        self.starts = self if starts is None else starts

    def _piece(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        return np.array([t.id for t in tokens], dtype="<u4").tobytes()

    def _encoded(self, word: str) -> bytes | None:
        if not word or word[0].isspace() or "<|" in word:
            return None
        if word.isalpha():
            return self._piece(self.lead + word)
        if word[-1] in ".,;:!?" and word[:-1].isalpha():
            return self[word[:-1]] + self.starts.mark(word[-1])
        lines = word.split("\n")
        if len(lines) > 1 and not any(not line or line[0].isspace() or line[-1].isspace() for line in lines):
            # A line break between visible characters is a piece of its own.
            return self.starts.mark("\n").join([self[lines[0]], *(self.starts[line] for line in lines[1:])])
        return np.array(self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def mark(self, mark: str) -> bytes:
        """A single punctuation mark or line break; kept apart from words."""
        key = (mark,)
        if key not in self:
            return self.remember(key, self._piece(mark))
        return self[key]

    def __missing__(self, word: str) -> bytes | None:
        return self.remember(word, self._encoded(word))


class TextEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.starts = _Words(self.tokenizer, "")
        self.words = _Words(self.tokenizer, " ", self.starts)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        ids = [self.starts[first] if first else b"", *map(self.words.__getitem__, rest)]
        if None in ids:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(ids)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, so that later tasks find its words."""
    return TextEncoder(path)
