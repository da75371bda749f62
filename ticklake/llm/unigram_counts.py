"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece inside a word in one scan. At each
position the dynamic programme keeps two numbers, the score of the best segmentation that
ends there and how many pieces it has, so no path is stored or walked back. Where scores
tie, the piece that starts earliest wins, as in the ``tokenizers`` library.

Defined results: null and empty texts have 0 tokens; repeated rows and null ids are kept;
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ticklake.llm.files import in_arrow
from ticklake.llm.remembered import Remembered

#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"


class PieceCounter(Remembered):
    """Number of tokens of each word seen so far; a missing word is counted on first use.

    ``pieces`` are (piece, score) pairs. A character that no piece covers costs one token
    for each of its UTF-8 bytes with ``byte_fallback``, else a run of them costs one.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]], byte_fallback: bool = True):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def __missing__(self, word: str) -> int:
        text = SPACE + word
        n = len(text)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, match in self.automaton.iter(text):
            matches[last + 1].append(match)
        score, count, ends_unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best, single = None, False
            for length, piece_score in sorted(matches[end], reverse=True):
                candidate = piece_score + score[end - length]
                single |= length == 1
                if best is None or candidate > best:
                    best, pieces, unknown = candidate, count[end - length] + 1, False
            if not single and (best is None or self.unknown + score[end - 1] > best):
                best, unknown = self.unknown + score[end - 1], True
                fused = ends_unknown[end - 1] and not self.byte_fallback
                cost = len(text[end - 1].encode()) if self.byte_fallback else 1
                pieces = count[end - 1] + (0 if fused else cost)
            score[end], count[end], ends_unknown[end] = best, pieces, unknown
        return self.remember(word, count[n])

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            words = words[1:]
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a SentencePiece model file, one for each worker process. Control
    pieces never match text, and byte pieces only stand in for unknown characters."""
    return PieceCounter(vocabulary(path))


def vocabulary(path: str) -> list[tuple[str, float]]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


def token_counts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; no shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary_file)
        for batch in batches:
            counts = [counter.tokens(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return in_arrow(docs.select("doc_id", "text"), count, "doc_id long, n_tokens long")
