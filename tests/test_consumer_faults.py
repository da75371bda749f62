"""The consumers on landings that repeat, reject or delay records. All ticks are made up."""

import dataclasses
import json
import os

import pytest
from pyspark.sql import functions as F

import rules
from ticklake.functions.ids import split_entry_id
from ticklake.functions.payload import with_tick_fields
from ticklake.operators import records
from ticklake.session import configure

WIRE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def tick(ticker="AAA", price=1.5):
    return json.dumps({"ticker": ticker, "price": price, "volume": 3, "created_at": 1772500000.5})


def land(spark, folder, *values, first=0):
    rows = [(b"k", v.encode(), "stock_data", 0, first + i) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    frame = frame.withColumns({"timestamp": F.lit("2026-03-03 00:00:00").cast("timestamp"), "timestampType": F.lit(0)})
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_payload_rules(spark):
    configure(spark)
    body = '"price": 1, "volume": 2, "created_at": 3'
    cases = {
        '{"ticker": 7.50, %s}' % body: (None, "7.50"),
        '{"ticker": 1e5, %s}' % body: (None, "1e5"),
        '{"ticker": "A", "x": 1, "x": 2, "ticker": "B", %s}' % body: (None, "B"),
        '{"ticker": 7, %s, "extra": {"ticker": 9}}' % body: (None, "7"),
        '{"extra": [{"ticker": 9}], "ticker" : -0.0, %s}' % body: (None, "-0.0"),
        '{"ticker": 7.0, %s} {"ticker": 8}' % body: (None, "7.0"),
        '{"ticker": 7, "ticker": 8E+2, %s}' % body: (None, "8E+2"),
        r'{"\u0074ic\u006Ber": 5, %s}' % body: (None, "5"),
        r'{"a\\": "\\\"ticker\": 1 {", "ticker": 6, "b": "\"ticker\": 2", %s}' % body: (None, "6"),
        '{"ticker": 3, "long": "%s", %s}' % (r"\"{\n" * 20_000, body): (None, "3"),
        '{"ticker": "A", %s} tail' % body: (None, "A"),
        "42junk": ("not_object", None),
        "NaN": ("bad_json", None),
    }
    frame = spark.createDataFrame([(k.encode(),) for k in cases], "value binary")
    got = {bytes(r.value).decode(): (r.reason, r.ticker) for r in with_tick_fields(frame, live=True).collect()}
    assert got == cases
    restated = {k: rules.classify(k.encode(), live=True)[:2] for k in cases if k != "42junk"}
    assert restated == {k: v for k, v in cases.items() if k in restated}


def test_infinite_prices_and_long_keys(spark):
    configure(spark)
    ticks = spark.createDataFrame([(0, 1, 'a","price":"Infinity"', float("inf"), 2, 3.0), (0, 2, "b", float("-inf"), 2, 3.0)], "partition int, offset long, ticker string, price double, volume int, created_at double")
    encoded = records.encode_ticks(ticks)
    back = with_tick_fields(encoded.select("offset", "value"), live=True).orderBy("offset").collect()
    assert [(r.reason, r.price, r.ticker) for r in back] == [(None, float("inf"), 'a","price":"Infinity"'), (None, float("-inf"), "b")]
    keys = spark.createDataFrame([(0, 1, ('"' + "k" * 100_000 + '"').encode(), "k")], "partition int, offset long, key binary, ticker string")
    assert records.key_mismatch(keys).count() == 1
    parts = spark.createDataFrame([("9999999999999999999-1",), ("5-6",)], "id string").select(*split_entry_id(F.col("id"))).collect()
    assert [tuple(r) for r in parts] == [(None, None), (5, 6)]
