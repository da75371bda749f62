"""Importance resampling against a plain restatement of its rules."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from ticklake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    S, T = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in s}
    rows, eligible = {}, []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(found), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: 25 * len(eligible) // 100], 1):
        rows[doc_id][4] = rank
    return sorted(map(tuple, rows.values()))


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_features", "weight", "score", "rank").collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_documents(spark, data_dir, tables):
    docs, target = (spark.read.parquet(os.path.join(data_dir, tables, f"{t}.parquet")) for t in ("documents", "benchmark"))
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert result(importance.resample(docs, target)) == want


def test_odd_texts_and_ties(spark, monkeypatch):
    monkeypatch.setattr(importance, "SLICE_BYTES", 300)
    texts = [None, "", "...", "One", "one  ONE\n\0one", "Ünï Çödé 日本語 日本語", "a b " * 5000, "z" * 100_000, *["the same words " * 9] * 40]
    docs = list(enumerate(texts))
    target = ["the same", None, "unseen words"]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((docs, "doc_id long, text string"), ([(t,) for t in target], "text string"))]
    assert result(importance.resample(*frames)) == expected(docs, target)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    assert result(importance.resample(none, some)) == []
    assert importance.resample(some, none).count() == 3


def test_equal_scores_are_ranked_by_id(spark):
    rows = [(i, 30, 5, 0, 10 * (i % 3)) for i in range(40)] + [(99, 3, 5, 0, 1000)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    drawn = {r.doc_id: r.rank for r in importance.ranked(scored).collect() if r.rank}
    want = sorted(range(40), key=lambda i: (-10 * (i % 3), i))[:10]
    assert drawn == {doc_id: rank for rank, doc_id in enumerate(want, 1)}
