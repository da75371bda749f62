import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ticklake.llm import unigram_counts as uc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def reference(pieces, byte_fallback):
    special = [("<unk>", 0.0)] + ([(f"<0x{b:02X}>", 0.0) for b in range(256)] if byte_fallback else [])
    out = Tokenizer(models.Unigram(special + pieces, unk_id=0, byte_fallback=byte_fallback))
    out.pre_tokenizer = pre_tokenizers.Metaspace()
    return out


# Equal scores on purpose: the number of pieces then depends on the tie rule alone.
TIES = [(uc.SPACE, -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), (uc.SPACE + "a", -2.0), ("bb", -1.5)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é\n", max_size=30))
def test_ties_and_unknowns_follow_the_tokenizer(text):
    for byte_fallback in (True, False):
        # The lowest score sets the price of unknown characters; special pieces score 0.
        plain = reference(TIES, byte_fallback)
        assert uc.PieceCounter(TIES, byte_fallback).tokens(text) == len(plain.encode(text).ids), text


def test_whole_vocabulary(spark, data_dir):
    plain = reference(uc.vocabulary(MODEL), True)
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "  two  東京 🙂 "), (None, "x")], "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(odd)
    want = sorted((r.doc_id or 0, len(plain.encode(r.text or "").ids)) for r in both.collect())
    assert sorted((r.doc_id or 0, r.n_tokens) for r in uc.token_counts(both, MODEL).collect()) == want


def test_empty_table(spark):
    assert uc.token_counts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
