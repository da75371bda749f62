"""Readers for the feed's tables stored as Parquet under one base folder.

Each reader names the columns it needs so the scan reads only those (column pruning
reaches the Parquet reader as ``ReadSchema``), and filters written on the result are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("topic_messages", "log_entries", "stock_archive", "group_commits", "ws_sessions", "symbols")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def topic_messages(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "topic_messages", columns)


def log_entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_entries")


def stock_archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stock_archive")


def group_commits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "group_commits")


def ws_sessions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ws_sessions")


def symbols(spark: SparkSession, base: str) -> DataFrame:
    """The symbol list: a few hundred rows, fixed in size, safe to broadcast."""
    return read_table(spark, base, "symbols", ["position", "ticker", "added_at"])
