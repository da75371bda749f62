"""Whitening against plain sums over the same vectors."""

import math
import os

import numpy as np
import pytest

from ticklake.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>"


def check(rows, vectors):
    """``rows`` of the operator against a plain calculation over (id, vector) pairs."""
    whole = [(i, [math.floor(256 * c) for c in v]) for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    distinct = {tuple(x) for _, x in whole}
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    deviation = [(i, sum((n * a - s) ** 2 for a, s in zip(x, sums))) for i, x in whole]
    assert sorted((r.vec_id, r.deviation) for r in rows if r.component == 1) == sorted(deviation)
    assert {r.n for r in rows} == {n}

    centred = np.array(sorted(distinct), float) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    top = min(4, len(sums))
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len({i for i, _ in whole}) * top
    for k in range(1, top + 1):
        want = {i: (np.array(x) - np.array(sums) / n) @ directions[:, -k] / np.sqrt(values[-k]) for i, x in whole}
        found = {i: got[i, k].whitened for i in want}
        biggest = max(want, key=lambda i: abs(want[i]))
        sign = np.sign(want[biggest] * found[biggest])
        assert max(abs(found[i] - sign * want[i]) for i in want) < 1e-6
        assert {got[i, k].explained for i in want}.pop() == pytest.approx(values[-k] / np.trace(covariance), rel=1e-6)
    assert {r.identity_error for r in rows}.pop() < 1e-6


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_table(spark, data_dir, tables):
    embeddings = spark.read.parquet(os.path.join(data_dir, tables, "embeddings.parquet"))
    check(whiten(embeddings).collect(), [(r.vec_id, r.embedding) for r in embeddings.collect()])


def test_odd_vectors(spark):
    generator = np.random.default_rng(5)
    vectors = [(i, [float(c) for c in generator.normal(size=3)]) for i in range(40)]
    vectors += [(40, vectors[0][1]), (41, None), (42, [0.5, None, 1.0]), (43, [0.5, float("nan"), 1.0]), (44, [0.5, float("-inf"), 1.0]), (45, [])]
    frame = spark.createDataFrame(vectors, SCHEMA)
    rows = frame.collect()  # as floats
    check(whiten(frame).collect(), [(r.vec_id, r.embedding) for r in rows])
    other_length = frame.union(spark.createDataFrame([(46, [1.0, 2.0])], SCHEMA))
    assert whiten(other_length).count() == 41 * 3


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], SCHEMA)
    assert {(r.n, r.deviation, r.whitened, r.explained) for r in whiten(same).collect()} == {(1, 0, None, None)}
    line = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], SCHEMA)
    assert {(r.component, r.whitened is None) for r in whiten(line).collect()} == {(1, False), (2, True)}
    assert whiten(same.limit(0)).collect() == []


def test_huge_entries(spark):
    huge = spark.createDataFrame([(1, [1e30, 1.0]), (2, [-3.0, 2.0]), (3, [4.0, 3.0])], SCHEMA)
    assert {r.vec_id: r.deviation for r in whiten(huge).collect()} == {1: None, 2: None, 3: None}


@pytest.mark.parametrize("reach", [1, 50, 2**31, 2**62])
def test_cross_products_are_exact(reach):
    x = np.random.default_rng(reach % 7).integers(-reach, reach, size=(77, 5), endpoint=True)
    x[:, 2] = reach
    whole = x.astype(object)
    assert (cross_products(x).astype(object) == whole.T @ whole).all()
