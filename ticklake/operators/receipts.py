"""The topic against the archive's receipts: what is not archived yet, and archiving it.

A receipt names the (partition, offset) of a record whose row was written. Receipts can
repeat, and rows loaded by hand have receipts without a position, which match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.plans.ordered import positions, running_total

OFFSET_BLOCK = 1 << 16
RECORD = ["partition", "offset"]


def written_positions(receipts: DataFrame) -> DataFrame:
    return receipts.select(*RECORD).where(F.col("partition").isNotNull() & F.col("offset").isNotNull()).distinct()


def unarchived(ticks: DataFrame, receipts: DataFrame) -> DataFrame:
    """The accepted ticks without a receipt."""
    return ticks.join(written_positions(receipts), RECORD, "left_anti")


def gaps(ticks: DataFrame, receipts: DataFrame, materialize=None) -> DataFrame:
    """Per partition, the unbroken runs of accepted ticks without a receipt.

    Every archived tick ends a run, so the missing ticks between two of them share the
    number of archived ticks before them.
    """
    marked = ticks.select("topic", *RECORD).join(written_positions(receipts).withColumn("_archived", F.lit(1)), RECORD, "left")
    marked = marked.withColumn("_archived", F.coalesce("_archived", F.lit(0)))
    if materialize:
        marked = materialize(marked)
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    counted = running_total(marked, ["partition"], ["offset", "topic"], block, "_archived", name="_run")
    runs = counted.where("_archived = 0").groupBy("partition", "_run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records")
    )
    return runs.drop("_run")


def in_batches(rows: DataFrame, size: int, materialize=None) -> DataFrame:
    """``rows`` with ``batch_no``: consecutive batches of ``size`` rows per partition, the
    last one shorter, each batch in one task."""
    if materialize:
        rows = materialize(rows)
    numbered = positions(rows, ["partition"], ["offset"], F.floor(F.col("offset") / OFFSET_BLOCK), name="_position")
    numbered = numbered.withColumn("batch_no", F.floor((F.col("_position") - 1) / size).cast("long")).drop("_position")
    return numbered.repartition("partition", "batch_no").sortWithinPartitions("partition", "offset")
