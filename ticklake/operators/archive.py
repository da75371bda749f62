"""Operators over the archive table: lookups, key rules, replayed batches, batching and
republishing to the topic."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.ids import packed_order
from ticklake.functions.payload import json_string
from ticklake.functions.timefmt import LIVE_TIME_FORMAT, archive_time_to_epoch
from ticklake.plans.ordered import positions

TICK_CONTENT = ["ticker", "price", "volume", "created_at"]
ARCHIVE_COLUMNS = ["id", *TICK_CONTENT]
# Offsets are ranked in blocks of this many positions when numbering insert batches.
OFFSET_BLOCK = 1 << 16
# Lists of at most this many ids are looked up by equality.
EQUAL_IDS = 100
# Rows in one file of a clustered archive, about, and the largest Bloom filter of its columns.
CLUSTERED_FILE_ROWS = 1_000_000
BLOOM_BYTES = 2 << 20


def lookup_by_ticker(archive: DataFrame, ticker: str) -> DataFrame:
    """Rows whose ticker equals ``ticker`` exactly (an equality Parquet can push down)."""
    return archive.where(F.col("ticker") == F.lit(ticker)).select(*ARCHIVE_COLUMNS)


def lookup_by_ids(archive: DataFrame, ids: DataFrame | list[int]) -> DataFrame:
    """Rows whose id is in ``ids``.

    The ids are de-duplicated and semi-joined; adaptive execution broadcasts them when
    their measured size is small and shuffles both sides on ``id`` otherwise. For a list,
    the range it spans is pushed into the scan as well. A short list becomes equalities
    instead: those reach the Bloom filters of a clustered archive.
    """
    if isinstance(ids, list):
        if 0 < len(ids) <= EQUAL_IDS:
            return archive.where(reduce(or_, [F.col("id") == i for i in ids])).select(*ARCHIVE_COLUMNS)
        archive = archive.where(F.col("id").between(min(ids, default=0), max(ids, default=-1)))
        ids = archive.sparkSession.createDataFrame([(i,) for i in ids], "id long")
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).distinct()
    return archive.join(wanted, "id", "left_semi").select(*ARCHIVE_COLUMNS)


def id_violations(archive: DataFrame) -> DataFrame:
    """Ids held by more than one row; a null id, if any, forms its own row."""
    counts = archive.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | F.col("id").isNull())


def ticker_violations(archive: DataFrame) -> DataFrame:
    """Non-null tickers held by more than one row (the first schema's unique rule)."""
    counts = archive.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1)


def replayed_batches(archive: DataFrame) -> DataFrame:
    """Tick contents written more than once under different ids.

    Grouping treats null as equal to null and NaN as equal to NaN, and compares text
    exactly. A partial aggregate: each task reduces its rows before the shuffle.
    """
    groups = archive.groupBy(*TICK_CONTENT).agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return groups.where(F.col("rows") > 1)


def dedupe(archive: DataFrame) -> DataFrame:
    """One row per tick content: the first written (lowest id), columns unchanged."""
    return archive.groupBy(*TICK_CONTENT).agg(F.min("id").alias("id")).select(*ARCHIVE_COLUMNS)


def daily_bars(archive: DataFrame) -> DataFrame:
    """Per ticker and day of the tick time: opening, highest, lowest and closing price,
    traded volume and number of ticks.

    Replayed copies count once; rows without a ticker or a price are left out. Time and id
    are packed into one number, so that opening and closing need fixed-width buffers and
    each task reduces its rows before the shuffle.
    """
    ticks = dedupe(archive).where(F.col("ticker").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    order = packed_order(F.unix_micros(F.col("created_at").cast("timestamp")), F.col("id"))
    return ticks.groupBy("ticker", F.to_date("created_at").alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        F.count("*").alias("ticks"),
    )


def as_logs(archive: DataFrame, as_of: str, max_age_s: float, max_len: int, materialize) -> DataFrame:
    """The archive's recent ticks as ticker logs, in the shape of a log export, with the
    ``id`` of the archive row and the ``position`` in the log.

    Ticks that the live path would reject are left out. A log follows the order in which
    its ticks were archived: every entry arrives at ``as_of``, numbered by archive id.

    Positions are counted within ranges of ids that Spark makes equally large, whether ids
    are dense or far apart. ``materialize`` (a checkpoint) fixes the ranges for both reads.
    """
    end = F.unix_micros(F.lit(as_of).cast("timestamp"))
    at = F.unix_micros(F.col("created_at").cast("timestamp"))
    complete = F.col("ticker").isNotNull() & F.col("volume").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    rows = dedupe(archive).where(complete & at.between(end - int(max_age_s * 1_000_000), end))
    rows = materialize(rows.repartitionByRange("id").withColumn("_range", F.spark_partition_id()))
    ranked = positions(rows, ["ticker"], ["id"], F.col("_range"))
    cut = rows.groupBy("ticker").agg(F.greatest(F.count("*") - max_len, F.lit(0)).alias("_cut"))
    kept = ranked.join(cut, "ticker").where(F.col("position") > F.col("_cut"))
    return kept.select(
        "id",
        F.concat(F.lit("stock:"), "ticker").alias("stream_key"),
        (F.col("position") - F.col("_cut")).alias("position"),
        F.concat_ws("-", F.floor(end / 1000), "id").alias("entry_id"),
        F.col("price").cast("string").alias("price"),
        F.col("volume").cast("string").alias("volume"),
        F.date_format("created_at", LIVE_TIME_FORMAT).alias("created_at"),
        F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss").alias("processed_at"),
    )


def write_version(rows: DataFrame, dest: str) -> DataFrame:
    """Write ``rows`` as a new table version at ``dest`` (never over an existing one) and
    return the written table."""
    rows.write.mode("errorifexists").parquet(dest)
    return rows.sparkSession.read.parquet(dest)


def write_clustered(archive: DataFrame, dest: str, file_rows: int = CLUSTERED_FILE_ROWS) -> DataFrame:
    """Write the archive as a new table version in which lookups read few files.

    Rows are ordered by ticker and id over all files, so a ticker lies in neighbouring files,
    a busy one in several. An id may be in any of them; each file has a Bloom filter of its
    ids and tickers, by which Spark's reader leaves out nearly all that do not hold a match.
    """
    files = -(-archive.count() // file_rows) or 1
    writer = archive.repartitionByRange(files, "ticker", "id").sortWithinPartitions("ticker", "id").write
    for column in ("id", "ticker"):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true").option("parquet.bloom.filter.max.bytes", str(BLOOM_BYTES))
    writer.mode("errorifexists").parquet(dest)
    return archive.sparkSession.read.schema(archive.schema).parquet(dest)


def count_batches(ticks: DataFrame, size: int = 50) -> DataFrame:
    """Consecutive insert batches of ``size`` records per partition, in offset order.

    Records are numbered per partition block-wise (see ``ticklake.plans.ordered``), so a
    partition holding a third of the topic is numbered by many tasks.
    """
    numbered = positions(
        ticks.select("partition", "offset"), ["partition"], ["offset"], F.floor(F.col("offset") / OFFSET_BLOCK)
    )
    batches = numbered.groupBy("partition", F.floor((F.col("position") - 1) / size).cast("long").alias("batch_no")).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return batches.withColumn("is_full", F.col("records") == F.lit(size))


def to_topic_messages(archive: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Archive rows as keyed topic messages routed to their ticker's partition.

    Returns (messages, refused). A row is published when its ticker is on the symbol list
    (exact text) and its price and volume are present with a finite price; the rest are
    refused with their id. ``created_at`` goes out as exact epoch seconds with six
    decimals, so parsing the message gives back the row's microseconds. The symbol list is
    short, so Spark broadcasts it by its size.
    """
    listed = symbols.select(F.col("ticker").alias("_symbol"), F.col("position").alias("_position"))
    routed = archive.join(listed, F.col("ticker") == F.col("_symbol"), "left")
    finite = ~F.isnan("price") & (F.abs("price") != F.lit(float("inf")))
    ok = F.col("_position").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull() & finite
    routed = routed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    value = F.to_json(
        F.struct(
            "ticker", "price", "volume", archive_time_to_epoch(F.col("created_at")).alias("created_at")
        )
    )
    messages = routed.where("_ok").select(
        "id",
        F.col("_position").alias("partition"),
        json_string(F.col("ticker")).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
    refused = routed.where(~F.col("_ok")).select(
        "id",
        F.when(F.col("_position").isNull(), "unlisted_ticker")
        .when(F.col("price").isNull() | F.col("volume").isNull(), "null_field")
        .otherwise("non_finite_price")
        .alias("reason"),
    )
    return messages, refused


def route_partitions(tickers: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each distinct ticker with its list position (null when unlisted)."""
    listed = symbols.select(F.col("ticker").alias("_symbol"), F.col("position").alias("partition"))
    return (
        tickers.select("ticker")
        .where(F.col("ticker").isNotNull())
        .distinct()
        .join(listed, F.col("ticker") == F.col("_symbol"), "left")
        .select("ticker", "partition")
    )


def misrouted(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Records on a partition other than their ticker's list position, or unlisted."""
    listed = symbols.select(F.col("ticker").alias("_symbol"), F.col("position").alias("expected_partition"))
    joined = ticks.where(F.col("ticker").isNotNull()).join(listed, F.col("ticker") == F.col("_symbol"), "left")
    return joined.where(
        F.col("expected_partition").isNull() | (F.col("expected_partition") != F.col("partition"))
    ).select("partition", "offset", "ticker", "expected_partition")
