import itertools
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm import mixing
from ticklake.llm.jobs import tokenizer_file


def test_weights_equal_plain_fitting(spark):
    rng = np.random.default_rng(1)
    rows = [(s, la, t, float(rng.integers(1, 1000))) for s, la, t in itertools.product(["a", "b", None], ["x", "y"], ["p", "q"])]
    cells = mixing.cell_weights(spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens double"), mixing.FLATTENING)
    out = mixing.rake(cells, ["source", "lang", "topic"]).toPandas()
    cube = np.array([r[3] for r in rows]).reshape(3, 2, 2)
    weights = cube.copy()
    targets = []
    for axis, power in enumerate((0.7, 0.7, 1.0)):
        share = cube.sum(axis=tuple({0, 1, 2} - {axis})) ** power
        targets.append(share / share.sum())
    for _ in range(200):
        for axis in range(3):
            shape = [1, 1, 1]
            shape[axis] = -1
            weights *= (targets[axis] / weights.sum(axis=tuple({0, 1, 2} - {axis}))).reshape(shape)
    want = {r[:3]: w for r, w in zip(rows, weights.ravel())}
    for r in out.itertuples():
        key = tuple(None if x is None or x != x else x for x in (r.source, r.lang, r.topic))
        assert abs(want[key] - r.weight) < 1e-3


def test_sample_meets_the_targets(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    drawn = mixing.mix(docs, keep=0.4).withColumn("n", mixing.token_estimate(F.col("text")))
    shares = drawn.groupBy("lang").agg(F.sum("n").alias("n")).toPandas().set_index("lang").n
    before = docs.groupBy("lang").agg(F.sum(mixing.token_estimate(F.col("text"))).alias("n")).toPandas().set_index("lang").n
    want = before**0.7 / (before**0.7).sum()
    assert (abs(shares / shares.sum() - want) < 0.03).all()
    assert abs(shares.sum() / before.sum() - 0.4) < 0.03


def test_cells_that_run_short_are_taken_whole(spark):
    cells = spark.createDataFrame([("a", 10.0, 0.5), ("b", 90.0, 0.5)], "source string, tokens double, weight double")
    got = {r.source: r.probability for r in mixing.draw_probabilities(cells, 0.5).collect()}
    assert got["a"] == 1.0 and abs(got["b"] - 40 / 90) < 1e-9


def test_odd_rows(spark):
    rows = [(1, None, None, None, "z"), (1, None, None, None, "z"), (None, "", "s", "en", "z"), (3, "a b " * 5000, "s", None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability string").drop("probability")
    assert mixing.mix(docs, keep=1.0).count() == 4
    assert mixing.mix(docs.where("doc_id < 0")).count() == 0


def test_estimate_follows_tokens_in_every_script(spark):
    texts = [
        "人工智能是计算机科学的一个分支，它企图了解智能的实质。" * 9, "人工知能とは、計算という概念と道具を用いて知能を研究する分野を指す。" * 9,
        "ปัญญาประดิษฐ์เป็นสาขาหนึ่งของวิทยาการคอมพิวเตอร์" * 9, "Свойство систем выполнять творческие функции. " * 9,
        "alpha\nbeta\ngamma\ndelta\n" * 50, "for (int i = 0; i < n; i++) { sum += a[i]; }\n" * 20,
    ]
    encoder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    frame = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    for text, row in zip(texts, frame.select(mixing.token_estimate(F.col("text")).alias("n")).collect()):
        assert 0.6 < row.n / len(encoder.encode(text).ids) < 1.6, text


def test_given_token_counts_are_used(spark):
    rows = [(i, "a b", "long" if i % 2 else "short", "en", 900 if i % 2 else 100) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long")
    chance = {r.source: r.probability for r in mixing.mix(docs, tokens="size").collect()}
    want = (900 / 100) ** 0.3
    assert abs(chance["short"] / chance["long"] - want) < 0.01


def test_given_targets_are_met(spark):
    rows = [(i, "a b", "abc"[i % 3], [None, "en"][i % 5 > 0], 10) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long")
    languages = spark.createDataFrame([(None, 0.5), ("en", 0.5)], "value string, share double")
    drawn = mixing.mix(docs, keep=0.3, tokens="size", targets={"source": {"a": 3, "b": 1, "nowhere": 6}, "lang": languages}).toPandas()
    assert set(drawn.source) == {"a", "b"}
    chance = drawn.groupby(["source", drawn.lang.isna()]).probability.first()
    # 225 of the 200 documents of source a without language would be needed, so all are taken.
    assert chance["a", True] == 1.0 and abs(chance["a", False] / chance["b", False] - 3) < 0.01
    assert abs(len(drawn) / 2000 - 0.3) < 0.04
