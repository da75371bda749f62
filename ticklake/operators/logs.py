"""Operators over the ticker logs exported from the keyed stream store.

An export row is (stream_key, entry_id, price, volume, created_at, processed_at), all text.
Ticker logs are the keys starting with ``stock:`` (case-sensitive). An entry is one
(stream_key, entry_id); an export can hold an entry twice, and it counts once. Entry ids
are ``<ms>-<seq>``: arrival time in epoch milliseconds and a sequence number, and entries
order by the two numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.ids import packed_order, split_entry_id
from ticklake.plans.ordered import running_total

PREFIX = "stock:"
ENTRY = ["stream_key", "entry_id"]
TEXT_FIELDS = ["price", "volume", "created_at", "processed_at"]

# Stored times: the tick time in whole seconds, and the consumer clock with an optional
# fraction of up to six digits.
CREATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"
PROCESSED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def ticker_logs(log: DataFrame) -> DataFrame:
    """Rows of ticker logs only (a prefix filter the Parquet scan can push down)."""
    return log.where(F.col("stream_key").startswith(PREFIX))


def entries(log: DataFrame) -> DataFrame:
    """Distinct entries of ticker logs, with the numeric ``ms`` and ``seq`` of their id."""
    ms, seq = split_entry_id(F.col("entry_id"))
    return ticker_logs(log).dropDuplicates(ENTRY).withColumns({"ms": ms, "seq": seq})


def key_ticker(stream_key: str = "stream_key"):
    """The ticker part of a ``stock:<ticker>`` key, unchanged (case and spaces kept)."""
    return F.substring(F.col(stream_key), len(PREFIX) + 1, 1 << 30)


def text_to_double(col):
    """Stored price text as a double; ``nan`` reads as NaN, unreadable text as null."""
    return F.col(col).try_cast("double")


def type_entries(log: DataFrame) -> DataFrame:
    """Typed rows: numbers and zoneless timestamps parsed from the stored text."""
    typed = entries(log).where(F.col("ms").isNotNull() & F.col("seq").isNotNull())
    return typed.select(
        "stream_key",
        key_ticker().alias("ticker"),
        "entry_id",
        F.col("ms").alias("arrival_ms"),
        "seq",
        text_to_double("price").alias("price"),
        F.col("volume").try_cast("int").alias("volume"),
        F.try_to_timestamp(F.col("created_at"), F.lit(CREATED_AT_FORMAT)).cast("timestamp_ntz").alias("created_at"),
        F.try_to_timestamp(F.col("processed_at"), F.lit(PROCESSED_AT_FORMAT)).cast("timestamp_ntz").alias("processed_at"),
    )


def list_streams(log: DataFrame) -> DataFrame:
    return ticker_logs(log).select("stream_key").distinct()


def stream_sizes(log: DataFrame) -> DataFrame:
    """Distinct entry ids per ticker log; no retention applied.

    Spark plans the distinct count as two aggregations: the first is keyed on the entry,
    so a hot log spreads over all tasks, and the second is a partial count per log.
    """
    return ticker_logs(log).groupBy("stream_key").agg(F.count_distinct("entry_id").cast("long").alias("size"))


def latest_quote(log: DataFrame) -> DataFrame:
    """Per ticker log, the entry with the greatest id: the last to arrive, even if its
    tick time is older.

    The greatest id is found as one number, which hash-aggregates in every task, and joined
    back to the log for the entry's text. An id that cannot be read is the least.
    """
    order = F.coalesce(packed_order(*split_entry_id(F.col("entry_id"))), F.lit(-1)).alias("_order")
    rows = ticker_logs(log).select(*ENTRY, "price", "volume", "created_at", order)
    latest = rows.groupBy("stream_key").agg(F.max("_order").alias("_order"))
    return rows.join(latest, ["stream_key", "_order"]).dropDuplicates(["stream_key"]).select(
        key_ticker().alias("ticker"),
        "entry_id",
        F.col("price").try_cast("double").alias("price"),
        F.col("volume").try_cast("int").alias("volume"),
        "created_at",
    )


def delays_by_hour(log: DataFrame, materialize=None) -> DataFrame:
    """Per hour of arrival, how long entries took from their tick time to the log, in ms:
    three percentiles (values that occur) and the greatest.

    Equal delays of an hour are counted first; a running count over them, in blocks of one
    minute of delay, finds the percentiles exactly without gathering an hour in one task.
    """
    delay = F.col("arrival_ms") - F.unix_millis(F.col("created_at").cast("timestamp"))
    hour = F.date_trunc("hour", F.timestamp_millis("arrival_ms"))
    typed = type_entries(log).where(F.col("created_at").isNotNull())
    counts = typed.groupBy(hour.alias("hour"), delay.alias("delay")).agg(F.count("*").alias("n"))
    if materialize:
        counts = materialize(counts)
    running = running_total(counts, ["hour"], ["delay"], F.floor(F.col("delay") / 60_000), "n", name="_upto")
    totals = counts.groupBy("hour").agg(F.sum("n").alias("entries"))
    reached = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("entries") * percent, F.col("delay")))
    return running.join(totals, "hour").groupBy("hour").agg(
        F.first("entries").alias("entries"),
        *[reached(percent).alias(f"p{percent}_ms") for percent in (50, 95, 99)],
        F.max("delay").alias("max_ms"),
    )


def display_line(price="price", volume="volume", created_at="created_at"):
    """The viewer's row text, built from the stored strings verbatim."""
    return F.concat(
        F.lit("Price: $"), F.col(price), F.lit(" | Volume: "), F.col(volume), F.lit(" | Time: "), F.col(created_at)
    )


def display_rows(log: DataFrame) -> DataFrame:
    return ticker_logs(log).dropDuplicates(ENTRY).select("stream_key", "entry_id", display_line().alias("line"))


def orphan_stream_keys(log: DataFrame, symbols: DataFrame) -> DataFrame:
    """Ticker logs whose ticker is not on the symbol list, with their entry counts.

    Counts are aggregated first, so the anti join sees one row per log; the symbol list
    is short, so Spark broadcasts it by its size.
    """
    sizes = stream_sizes(log).withColumnRenamed("size", "entries")
    listed = symbols.select(F.col("ticker").alias("_listed"))
    return sizes.join(listed, key_ticker() == F.col("_listed"), "left_anti")
