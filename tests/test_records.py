"""Topic-record jobs against a plain-Python restatement of the rules (``rules.py``)."""

import json
from collections import Counter

import pytest

import rules
from ticklake.functions.payload import REASONS
from ticklake.operators import records
from ticklake.sources import tables

SCALES = ["odd", "sf0.01"]


def distinct_records(base):
    import duckdb

    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT topic, partition, \"offset\", key, value, timestamp FROM read_parquet('{base}/topic_messages.parquet')"
    ).fetchall()


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, distinct_records(base)


@pytest.mark.parametrize("live", [False, True])
def test_validate_matches_rules(spark, scale, live):
    base, recs = scale
    got = {(r.partition, r.offset): tuple(r)[2:] for r in records.validate(tables.topic_messages(spark, base), live).collect()}
    expected = {(p, o): rules.classify(v, live) for _, p, o, _, v, _ in recs}
    assert len(got) == len(expected)
    mismatches = [(k, got.get(k), v) for k, v in expected.items() if got.get(k) != v]
    assert mismatches == []


def test_decode_matches_rules(spark, scale):
    base, recs = scale
    got = {(r.partition, r.offset): tuple(r)[2:] for r in records.decode(tables.topic_messages(spark, base)).collect()}
    for _, p, o, _, v, _ in recs:
        assert got[(p, o)] == rules.decode(v), (p, o, v)


def test_drop_payload_filters(spark, scale):
    base, recs = scale
    wire = tables.topic_messages(spark, base)
    empty = {(r.partition, r.offset) for r in records.drop_empty(wire).collect()}
    malformed = {(r.partition, r.offset) for r in records.drop_malformed(wire).collect()}
    reasons = {(p, o): rules.classify(v)[0] for _, p, o, _, v, _ in recs}
    assert empty == {k for k, r in reasons.items() if r != "empty"}
    assert malformed == {k for k, r in reasons.items() if r not in ("empty", "bad_utf8", "bad_json")}


def test_reason_counts_law(spark, scale):
    base, recs = scale
    counts = {(r.path, r.reason): r.records for r in records.reason_counts(tables.topic_messages(spark, base)).collect()}
    for path, live in (("archive", False), ("live", True)):
        expected = Counter(rules.classify(v, live)[0] for _, _, _, _, v, _ in recs)
        accepted = expected.pop(None, 0)
        assert {r: n for (p, r), n in counts.items() if p == path} == dict(expected)
        assert sum(n for (p, _), n in counts.items() if p == path) + accepted == len(recs)
        assert set(expected) <= set(REASONS)


def test_project_live_and_archive_times(spark, scale):
    import datetime as dt

    base, recs = scale
    wire = tables.topic_messages(spark, base)
    live = {(r.partition, r.offset): r.created_at for r in records.project_live(records.accepted(wire, True)).collect()}
    archive = {(r.partition, r.offset): r.created_at for r in records.project_archive(records.accepted(wire, False)).collect()}
    for _, p, o, _, v, _ in recs:
        reason, *_rest, created = rules.classify(v, True)
        if reason is None:
            whole = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(created // 1))
            assert live[(p, o)] == whole.strftime("%Y-%m-%d %H:%M:%S")
        reason, *_rest, created = rules.classify(v, False)
        if reason is None:
            assert archive[(p, o)] == rules.archive_time(created)


def test_encode_round_trip(spark, scale):
    base, _ = scale
    wire = tables.topic_messages(spark, base)
    accepted = records.accepted(wire, live=True)
    encoded = records.encode_ticks(accepted).collect()
    originals = {(r.partition, r.offset): (r.ticker, r.price, r.volume, r.created_at) for r in accepted.collect()}
    assert len(encoded) == len(originals)
    for r in encoded:
        assert rules.classify(bytes(r.value), live=True) == (None, *originals[(r.partition, r.offset)])
        assert json.loads(bytes(r.key).decode("utf-8")) == originals[(r.partition, r.offset)][0]
