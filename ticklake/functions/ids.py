"""Identifiers derived from a record's position in the topic.

The stores of the original feed assign ids on insert, so a replayed write gets a new id.
Deriving them from the (partition, offset) of the source record instead makes them
unique, stable across runs and restarts, and independent of how micro-batches split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Low bits that hold the partition number; a topic may have up to 4096 partitions.
PARTITION_BITS = 12
# Offsets must fit in the remaining bits of a signed 64-bit id.
MAX_OFFSET = 1 << (63 - PARTITION_BITS)


def archive_id(partition: Column, offset: Column) -> Column:
    """``offset * 4096 + partition``: unique per (partition, offset) within one topic."""
    packed = F.shiftleft(offset.cast("long"), PARTITION_BITS).bitwiseOR(partition.cast("long"))
    in_range = (partition >= 0) & (partition < (1 << PARTITION_BITS)) & (offset >= 0) & (offset < MAX_OFFSET)
    return F.when(in_range, packed).otherwise(
        F.raise_error(F.lit("partition or offset out of range for a packed archive id"))
    )


def entry_id(processed_at: Column, partition: Column, offset: Column) -> Column:
    """``<ms>-<n>``: processing time in epoch milliseconds, then the packed record position.

    Two entries of one key never share the position part, so the id is unique within the
    key; the position is stable, and the processing time of a replayed micro-batch is the
    one recorded for it, so the whole id is stable too.
    """
    return F.concat_ws("-", F.unix_millis(processed_at).cast("string"), archive_id(partition, offset).cast("string"))


def split_entry_id(col: Column) -> tuple[Column, Column]:
    """(ms, seq) of a ``<ms>-<seq>`` id as numbers; both null unless the id is well formed."""
    ok = col.rlike(r"^[0-9]+-[0-9]+$")
    ms = F.when(ok, F.split_part(col, F.lit("-"), F.lit(1)).try_cast("long"))
    seq = F.when(ok, F.split_part(col, F.lit("-"), F.lit(2)).try_cast("long"))
    both = ms.isNotNull() & seq.isNotNull()
    return F.when(both, ms), F.when(both, seq)


def packed_order(first: Column, second: Column) -> Column:
    """One number that orders like the pair (first, second) of non-negative 64-bit numbers.
    Spark can hash-aggregate a maximum over it, which it cannot over a struct."""
    return first.cast("decimal(19,0)") * F.lit(str(1 << 63)).cast("decimal(19,0)") + second.cast("decimal(19,0)")


def parse_cursor(cursor: str) -> tuple[int, int]:
    """(ms, seq) of a reader's cursor: ``<ms>-<seq>``, or ``<ms>`` meaning seq 0."""
    text = str(cursor).strip()
    if "-" in text:
        ms, seq = text.split("-", 1)
        return int(ms), int(seq)
    return int(text), 0


def after_cursor(ms: Column, seq: Column, cursor: str) -> Column:
    """Entries strictly after the cursor in (ms, seq) order."""
    c_ms, c_seq = parse_cursor(cursor)
    return (ms > F.lit(c_ms)) | ((ms == F.lit(c_ms)) & (seq > F.lit(c_seq)))
