"""Small summaries of every ticker log, one row per log and hour, kept current while it grows.

A summary holds the number of entries, the first and last arrival, and a quantile sketch of
how late the ticks were. Summaries of one log and hour add up to one, in any order, so each
micro-batch writes its own and readers combine them. Reports on any span of time then read
summaries, not entries: how late ticks reached the log (``delay_report``), and when a log
was idle for so long that it expired (``lives``), whether or not an entry followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.ids import split_entry_id
from ticklake.operators.logs import CREATED_AT_FORMAT, ENTRY, ticker_logs
from ticklake.streaming.merged_log import merge, overwrite_batch, read_merged
from ticklake.streaming.state import first_seen, state_session
from ticklake.streaming.views import stream_log

HOUR_MS = 3_600_000
SCHEMA = "stream_key string, from_ms long, entries long, first_ms long, last_ms long, timed long, delays binary, max_delay_ms long"
KEY = ["stream_key", "from_ms"]
#: Sketch size at which percentiles are off by about 0.3 points of rank, merged or not.
SKETCH_K = 1000
#: Micro-batches after which their summaries are merged.
MERGE_EVERY = 100


def summarised(log: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """One row per log and span of ``width_ms`` of arrival. Entries without a readable
    arrival are left out; those without a readable tick time have no delay."""
    ms, _ = split_entry_id(F.col("entry_id"))
    created = F.unix_millis(F.try_to_timestamp(F.col("created_at"), F.lit(CREATED_AT_FORMAT)))
    rows = log.select("stream_key", ms.alias("ms"), (ms - created).alias("delay")).where("ms IS NOT NULL")
    return rows.groupBy("stream_key", (F.floor(F.col("ms") / width_ms) * width_ms).alias("from_ms")).agg(
        F.count("*").alias("entries"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
        F.count("delay").alias("timed"),
        F.kll_sketch_agg_bigint("delay", SKETCH_K).alias("delays"),
        F.max("delay").alias("max_delay_ms"),
    )


def combined(summaries: DataFrame) -> DataFrame:
    """One summary for each log and span."""
    return summaries.groupBy(*KEY).agg(
        F.sum("entries").alias("entries"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("timed").alias("timed"),
        F.kll_merge_agg_bigint("delays", SKETCH_K).alias("delays"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )


def start_summaries(
    spark: SparkSession,
    log_path: str,
    dest: str,
    checkpoint: str,
    base_path: str | None = None,
    trigger: str | None = "1 second",
    exported: bool = True,
    until_ms: int | None = None,
    width_ms: int = HOUR_MS,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
):
    """Follow a log and write the summaries of new entries to ``dest``, each entry counted
    once; only entries that arrived up to ``until_ms``, if given."""
    rows = ticker_logs(stream_log(state_session(spark, state_partitions), log_path, base_path, exported, max_files_per_trigger))
    if until_ms is not None:
        rows = rows.where(split_entry_id(F.col("entry_id"))[0] <= until_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(summarised(batch, width_ms), dest, batch_id)
        if batch_id % merge_every == merge_every - 1:
            merge(batch.sparkSession, dest, SCHEMA, "stream_key", ["from_ms"], batch_id, keep=_merged)

    writer = first_seen(rows.select(*ENTRY, "created_at"), ENTRY).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def _merged(rows: DataFrame) -> DataFrame:
    # A merged summary belongs to no single micro-batch.
    return combined(rows).withColumn("batch_id", F.lit(None).cast("long"))


def read_summaries(spark: SparkSession, dest: str) -> DataFrame:
    return combined(read_merged(spark, dest, SCHEMA))


def delay_report(summaries: DataFrame, since_ms: int | None = None, until_ms: int | None = None) -> DataFrame:
    """Percentiles of the time from tick to log entry, per log and day, per log, per day and
    over all, where the other column is null. The span takes whole summaries: ``since_ms``
    is included, ``until_ms`` isn't."""
    if since_ms is not None:
        summaries = summaries.where(F.col("from_ms") >= since_ms)
    if until_ms is not None:
        summaries = summaries.where(F.col("from_ms") < until_ms)
    day = F.timestamp_millis("from_ms").cast("date")
    totals = summaries.where("timed > 0").withColumn("day", day).cube("stream_key", "day").agg(
        F.sum("timed").alias("entries"), F.kll_merge_agg_bigint("delays", SKETCH_K).alias("delays"), F.max("max_delay_ms").alias("max_ms")
    )
    reached = [F.kll_sketch_get_quantile_bigint("delays", F.lit(p / 100)).alias(f"p{p}_ms") for p in (50, 95, 99)]
    return totals.where("entries > 0").select("stream_key", "day", "entries", *reached, "max_ms")


def lives(summaries: DataFrame, ttl_ms: int, as_of_ms: int | None = None) -> DataFrame:
    """The lives of every log: runs of entries without a gap longer than ``ttl_ms``.

    ``expired_ms`` says when viewers lost a life's history; it is null while the life goes
    on at ``as_of_ms``, by default the latest arrival in any log. Summaries must not be
    wider than ``ttl_ms``; then no gap inside one can end a life.
    """
    if as_of_ms is None:
        as_of_ms = summaries.agg(F.max("last_ms")).first()[0]
    order = Window.partitionBy("stream_key").orderBy("from_ms")
    begins = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(order) > ttl_ms, F.lit(True))
    numbered = summaries.withColumn("begins", begins.cast("long")).withColumn("life", F.sum("begins").over(order))
    each = numbered.groupBy("stream_key", "life").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("entries").alias("entries"))
    ends = F.col("last_ms") + ttl_ms
    return each.withColumn("expired_ms", F.when(ends < F.lit(as_of_ms), ends))


def unexpired(log: DataFrame, lives: DataFrame) -> DataFrame:
    """The entries of ``log`` that viewers still get: those of lives that go on."""
    going_on = lives.where("expired_ms IS NULL").select("stream_key", "first_ms")
    ms, _ = split_entry_id(F.col("entry_id"))
    return log.join(going_on, "stream_key").where(ms >= F.col("first_ms")).drop("first_ms")
