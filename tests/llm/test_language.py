import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticklake.llm import language as la


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = la.fit_centroids(docs.where(~la.held_out()))
    out = la.identify(docs.where(la.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(out) > 150 and (out.lang == out.lang_pred).mean() >= 0.97
    assert out.rejected.mean() < 0.02 and out.score.between(0, 1).all()


def plain_counts(text):
    """Hashed runs of two and three characters that hold a letter, one at a time."""
    codes = [ord(c) if c.isalpha() else 32 for c in f" {text.lower()} "]
    found = Counter()
    for size in (2, 3):
        for i in range(len(codes) - size + 1):
            run = codes[i : i + size]
            if any(c != 32 for c in run):
                mixed = 0
                for c, factor in zip(run, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)):
                    mixed ^= c * factor % 2**32
                found[mixed * 0x27D4EB2F % 2**32 >> 20] += 1
    return found


def test_results_equal_a_plain_nearest_centroid(spark):
    draw = random.Random(6)
    words = {"en": "the house and a river with people", "de": "das haus und ein fluss mit vielen", "es": "la casa y un río con mucha gente"}
    text = lambda lang, n: " ".join(draw.choices(words[lang].split(), k=n))
    labelled = [(i, text(lang, 12), lang) for i, lang in enumerate(["en", "de", "es"] * 15)]
    asked = [text("en", 5), text("de", 4) + " " + text("es", 5), text("es", 30), "xyzzy qwrt", "é", "Haus, Haus! 12 THE"]

    counts = [(lang, plain_counts(t)) for _, t, lang in labelled]
    seen = Counter(b for _, c in counts for b in c)
    idf = lambda b: math.log((1 + len(counts)) / (1 + seen[b])) + 1
    def unit(v):
        size = math.sqrt(sum(x * x for x in v.values()))
        return {b: x / size for b, x in v.items()}
    vector = lambda c: unit({b: math.sqrt(n) * idf(b) for b, n in c.items()})
    cosine = lambda a, b: sum(x * b.get(i, 0.0) for i, x in a.items())
    centres = {}
    for lang in words:
        total = Counter()
        for own, c in counts:
            if own == lang:
                total.update(vector(c))
        centres[lang] = unit(total)

    fitted = la.fit_centroids(spark.createDataFrame(labelled, "doc_id long, text string, lang string"), k=1)
    for t, (lang, score, rejected) in zip(asked, fitted.nearest(asked)):
        own = {name: cosine(vector(plain_counts(t)), centre) for name, centre in centres.items()}
        least = min(cosine(vector(c), centres[lang]) for name, c in counts if name == lang)
        assert score == pytest.approx(max(own.values()), abs=1e-4)
        assert own[lang] == pytest.approx(max(own.values()), abs=1e-4)
        if score < 0.9 * la.SLACK * least or score > 1.1 * la.SLACK * least:
            assert rejected == (score < la.SLACK * least)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, lang) for i in range(40) for t, lang in ((f"the cat and the dog number {i} " * 3, "en"), ("der hund und die katze " * 3, "de"))]
    return la.fit_centroids(spark.createDataFrame(rows, "doc_id long, text string, lang string"), k=2)


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 34 !!", "x"), (4, "the dog and the cat", "x"), (4, "the dog and the cat", "x"), (None, "die katze und der hund " * 9000, "x"), (5, "漢字仮名", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    out = [(r.doc_id, r.lang_pred, r.rejected) for r in la.identify(docs, model).collect()]
    assert out[:3] == [(i, "und", True) for i in (1, 2, 3)]
    assert out[3:6] == [(4, "en", False), (4, "en", False), (None, "de", False)]
    assert out[6][2]


def test_no_labels_and_no_rows(spark, model):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert la.identify(docs, la.fit_centroids(docs)).first().lang_pred == "und"
    assert la.identify(docs.where(F.lit(False)), model).count() == 0
    assert la.keep_identified(docs).columns == docs.columns


def test_texts_for_learning_are_bounded_for_any_ids(spark):
    rows = [(None, f"text {i}", "en") for i in range(300)] + [(7, f"text {i}", "de") for i in range(300)]
    rows += [(8, "same", "fr")] * 300 + [(i, "few", "es") for i in range(3)] + [(9, None, "it"), (10, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    chosen = {r["lang"]: r["count"] for r in la.chosen_texts(docs, 20).groupBy("lang").count().collect()}
    assert chosen == {"en": 20, "de": 20, "fr": 20, "es": 3}
