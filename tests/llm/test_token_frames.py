import os
import zlib

import numpy as np
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm import token_frames as tf
from ticklake.llm.bpe import TextEncoder
from ticklake.llm.files import open_store

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with the white space, marks and control strings that make word cuts unsafe.
TEXTS = [
    "", " ", "a", "The cat's hat, sat.", "two  spaces", "line\n break \n end ", " lead", "tab\t x \ty", "é ü 東京 ١٢٣ 4.5",
    "end<|endoftext|>start <|endoftext|> again", "x" * 3000, "a,b c.,d e;", "\n\n a", "a \x1c b\x85 c", "word " * 500, "emoji 🙂🙂 ok", "a.\nB c\n\nd e\n f", "x\n" * 5000 + "y",
]


def test_word_encoding_equals_the_tokenizer():
    plain, ours = Tokenizer.from_file(VOCABULARY), TextEncoder(VOCABULARY)
    for text in TEXTS + [a + b for a in TEXTS for b in TEXTS]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_round_trip(spark, scratch):
    rows = [(i * 3, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (7, None, None), (7, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = tf.write_token_frames(docs, scratch + "/frames", VOCABULARY, end_id=2)
    out = tf.read_token_frames(files).orderBy(F.col("start")).collect()
    ids = [r.doc_id for r in out]
    assert ids == sorted(ids, key=lambda x: -1 if x is None else x) and len(ids) == len(rows)
    plain = Tokenizer.from_file(VOCABULARY)
    start = 0
    for r in out:
        assert r.start == start
        start += r.n_tokens
        if r.doc_id not in (7, None):
            want = np.array(plain.encode(TEXTS[r.doc_id // 3], add_special_tokens=False).ids + [2], "<u4")
            assert (r.n_tokens, r.ids_crc32) == (len(want), zlib.crc32(want.tobytes()))
    # One document is read alone, and plain zstandard tools can read the whole file.
    for f in files.collect():
        store, path = open_store(f.path)
        with store.open_input_file(path) as source:
            reader = tf.FrameReader(source)
            wanted = int(reader.doc_ids[-1])
            assert reader.documents([wanted])[wanted][-1] == 2
            source.seek(0)
            whole = zstandard.ZstdDecompressor().stream_reader(source.read(), read_across_frames=True).read()
            assert len(whole) == 4 * f.n_tokens


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tf.read_token_frames(tf.write_token_frames(docs, scratch + "/none", VOCABULARY)).count() == 0
