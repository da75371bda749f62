"""Alerts for ticks that are not in the archive in time, while topic and receipts come in.

A tick is due some time after it was published. Both tables are read as streams, and their
clock is the latest time seen in either. Once it has passed the moment at which a tick was
due, and no receipt up to that moment is known, the alert is raised, whether or not a
receipt ever comes.

Receipts may be read late. A timely one that turns up after its alert withdraws it, and so
the alerts that stand are the same however fast, in whatever order and in how many
micro-batches the tables are read.

What is still open is kept in a small table, of which every micro-batch writes a new
version: ticks not yet archived, receipts without a tick, and raised alerts. An archived
tick leaves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.payload import with_tick_fields
from ticklake.sources.topic import TopicSource, stream_topic
from ticklake.streaming.merged_log import overwrite_batch, remove_batch
from ticklake.streaming.state import first_seen, state_session

POSITION = ["partition", "offset"]
RECEIPTS = "partition int, offset long, written_at timestamp"
OPEN = "partition int, offset long, ticker string, published_at timestamp, written_at timestamp, raised boolean, change string"
ALERTS = "partition int, offset long, ticker string, published_at timestamp, change string"


def _arrivals(ticks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both tables in one shape. Rejected records and receipts without a position have none
    here; they only move the clock."""
    accepted, placed = F.col("reason").isNull(), F.col("partition").isNotNull() & F.col("offset").isNotNull()
    no_time = F.lit(None).cast("timestamp")
    ticks = with_tick_fields(ticks.select(*POSITION, "value", "timestamp")).select(
        *[F.when(accepted, F.col(c)).alias(c) for c in POSITION],
        F.when(accepted, F.col("ticker")).alias("ticker"),
        F.col("timestamp").alias("published_at"),
        no_time.alias("written_at"),
    )
    receipts = receipts.select(
        *[F.when(placed, F.col(c)).alias(c) for c in POSITION],
        F.lit(None).cast("string").alias("ticker"),
        no_time.alias("published_at"),
        "written_at",
    )
    return ticks.unionByName(receipts)


def judged(still_open: DataFrame, arrivals: DataFrame, wait_s: float) -> DataFrame:
    """The next version of the open table; ``change`` names alerts raised or withdrawn now."""
    before = still_open.where("change IS NULL OR change = 'raised'").drop("change")
    rows = before.unionByName(arrivals.withColumn("raised", F.lit(False)))
    clock = F.lit(rows.agg(F.max(F.greatest("published_at", "written_at"))).first()[0]).cast("timestamp")
    each = rows.groupBy(*POSITION).agg(
        F.max("ticker").alias("ticker"), F.max("published_at").alias("published_at"), F.min("written_at").alias("written_at"), F.max("raised").alias("raised")
    )
    due = F.timestamp_add("MICROSECOND", F.lit(round(wait_s * 1_000_000)), F.col("published_at"))
    timely = F.coalesce(F.col("written_at") <= due, F.lit(False))
    change = F.when(F.col("raised") & timely, "withdrawn").when(~F.col("raised") & ~timely & (due < clock), "raised")
    # The row without a position carries the clock.
    ticks = each.where(F.col("partition").isNotNull()).withColumn("change", change).where(~timely | F.col("raised"))
    ticks = ticks.withColumn("raised", F.col("raised") | F.coalesce(F.col("change") == "raised", F.lit(False)))
    now = arrivals.sparkSession.range(0, 1, 1, 1).select(clock.alias("published_at"), F.lit(False).alias("raised"))
    return ticks.unionByName(now, allowMissingColumns=True)


def start_overdue_alerts(
    spark: SparkSession,
    src: TopicSource,
    receipts_path: str,
    dest: str,
    checkpoint: str,
    wait_s: float = 3600,
    base_path: str | None = None,
    trigger: str | None = "1 minute",
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
):
    """Follow the topic and the archive's receipts and keep the alerts under ``dest``
    (``standing_alerts`` reads them)."""
    session = state_session(spark, state_partitions)
    reader = session.readStream.schema(RECEIPTS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    wire = stream_topic(session, src, "earliest", None, max_files_per_trigger)
    arrivals = _arrivals(wire, reader.parquet(receipts_path))
    arrivals = first_seen(arrivals, [*POSITION, "published_at", "written_at"])
    versions, alerts = f"{dest}/open", f"{dest}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, batch = batch.sparkSession, batch.persist()
        try:
            before = session.read.schema(OPEN).parquet(f"{versions}/batch_id={batch_id - 1}") if batch_id else session.createDataFrame([], OPEN)
            overwrite_batch(judged(before, batch, wait_s), versions, batch_id)
        finally:
            batch.unpersist()
        changed = session.read.schema(OPEN).parquet(f"{versions}/batch_id={batch_id}").where("change IS NOT NULL")
        if batch_id == 0 or not changed.isEmpty():
            overwrite_batch(changed.select(*POSITION, "ticker", "published_at", "change"), alerts, batch_id)
        # A replay of this micro-batch still needs the version before it.
        remove_batch(session, versions, batch_id - 2)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def standing_alerts(spark: SparkSession, dest: str) -> DataFrame:
    """The overdue ticks: alerts raised and not withdrawn."""
    changes = spark.read.schema(ALERTS).parquet(f"{dest}/alerts")
    withdrawn = changes.where("change = 'withdrawn'").select(*POSITION)
    raised = changes.where("change = 'raised'").select(*POSITION, "ticker", "published_at")
    return raised.join(withdrawn, POSITION, "left_anti")
