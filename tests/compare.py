"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("topic_messages", "log_entries", "stock_archive", "group_commits", "ws_sessions", "symbols", "archive_receipts", "viewer_sockets")


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def diff(spark_rows, duck_rows, limit: int = 5) -> tuple[int, list]:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    return len(only_spark) + len(only_duck), [("spark", r) for r in only_spark[:limit]] + [("duckdb", r) for r in only_duck[:limit]]
