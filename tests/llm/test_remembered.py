"""What encoders keep in memory for texts without spaces, and that it changes no result."""

import random

import pytest

from ticklake.llm import remembered
from ticklake.llm.bpe import TextEncoder
from ticklake.llm.jobs import tokenizer_file
from ticklake.llm.unigram_counts import PieceCounter, vocabulary

TEXTS = ["".join(random.Random(i).choices("日本語中文漢字仮名交文章", k=2000)) for i in range(30)]
TEXTS += [f"short words {i} repeat, here and there {i % 7}\nand {i}" for i in range(300)]


@pytest.mark.parametrize("limit", [5_000, 100_000_000])
def test_memory_stays_bounded_and_results_equal(monkeypatch, limit):
    monkeypatch.setattr(remembered, "MAX_BYTES", limit)
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    counter = PieceCounter(vocabulary(tokenizer_file("piece_bpe_32k.model")))
    for text in TEXTS:
        want = b"".join(i.to_bytes(4, "little") for i in encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(text) == want
        assert counter.tokens(text) == sum(PieceCounter.__missing__(counter, word) for word in text.split(" "))
        for words in (encoder.starts, encoder.words, counter):
            assert words.used <= limit and all(len(word) <= remembered.MAX_CHARS for word in words)
