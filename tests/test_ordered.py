"""Block-wise order statistics against direct computations, with tiny blocks so that
almost every row crosses a block boundary."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.plans.ordered import count_at_or_above, positions, previous_row, running_totals

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.integers(-5, 5)),
    min_size=0,
    max_size=30,
    unique_by=lambda r: (r[0], r[1]),
)


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, o long, v long")


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_positions(spark, rows, width):
    got = {(r.k, r.o): r.position for r in positions(frame(spark, rows), ["k"], ["o"], F.floor(F.col("o") / width)).collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        for i, o in enumerate(sorted(o for k, o, _ in rows if k == key)):
            expected[(key, o)] = i + 1
    assert got == expected


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_previous_row(spark, rows, width):
    df = previous_row(frame(spark, rows), ["k"], ["o"], F.floor(F.col("o") / width), ["v", "o"])
    got = {(r.k, r.o): (r.prev_v, r.prev_o) for r in df.collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        mine = sorted((o, v) for k, o, v in rows if k == key)
        for i, (o, _) in enumerate(mine):
            expected[(key, o)] = (mine[i - 1][1], mine[i - 1][0]) if i else (None, None)
    assert got == expected


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_running_totals(spark, rows, width):
    df = running_totals(frame(spark, rows), ["k"], ["o"], F.floor(F.col("o") / width), [("v", "sum", "s"), ("v", "max", "m")])
    got = {(r.k, r.o): (r.s, r.m) for r in df.collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        total, best = 0, None
        for o, v in sorted((o, v) for k, o, v in rows if k == key):
            total += v
            best = v if best is None else max(best, v)
            expected[(key, o)] = (total, best)
    assert got == expected


@SETTINGS
@given(rows_strategy, st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-3, 70)), max_size=8), st.integers(1, 9))
def test_count_at_or_above(spark, rows, probes, width):
    probe_df = spark.createDataFrame(probes, "k string, t long")
    got = count_at_or_above(frame(spark, rows), probe_df, ["k"], "o", "t", width, name="n").collect()
    expected = sorted((k, t, sum(1 for rk, o, _ in rows if rk == k and o >= t)) for k, t in probes)
    assert sorted((r.k, r.t, r.n) for r in got) == expected
