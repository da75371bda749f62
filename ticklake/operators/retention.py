"""Retention of ticker logs: length trim, age trim, idle expiry and the store's view.

All bounds use arrival time, the ``ms`` part of the entry id, never the tick time.
Entries arriving after ``as_of`` are not there yet and are ignored.

The length trim never ranks a whole log. Entries are counted per (log, minute of
arrival); a running count from the newest block says which blocks are wholly kept,
wholly dropped, or hold the cut, and only the block holding the cut is ranked row by
row. Idle expiry finds each log's last long gap with the block-wise ``previous_row``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.ids import split_entry_id
from ticklake.operators.logs import ENTRY, TEXT_FIELDS, entries
from ticklake.plans.ordered import previous_row

BLOCK_MS = 3_600_000
DEFAULT_MAX_LEN = 1_000_000
DEFAULT_MAX_AGE_S = 86_400
DEFAULT_TTL_S = 86_400
# The store's default stream node holds 100 entries; approximate trimming frees whole nodes.
STORE_NODE_ENTRIES = 100


def epoch_ms(moment: dt.datetime | str) -> int:
    """Epoch milliseconds (truncated) of a UTC moment given as a datetime or ISO text."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def now_ms() -> int:
    return epoch_ms(dt.datetime.now(dt.timezone.utc))


def log_as_of(log: DataFrame, as_of_ms: int) -> DataFrame:
    """Distinct, well-formed entries of ticker logs that had arrived by ``as_of``."""
    rows = entries(log)
    return rows.where(F.col("ms").isNotNull() & F.col("seq").isNotNull() & (F.col("ms") <= F.lit(as_of_ms)))


def _block() -> Column:
    return F.floor(F.col("ms") / BLOCK_MS)


# Width of the arrival-time blocks the length trim counts by: one minute. The cut falls
# inside one block per log, and only that block's entries are ranked.
LENGTH_TRIM_BLOCK_MS = 60_000


def keep_newest(rows: DataFrame, max_len: int, width_ms: int = LENGTH_TRIM_BLOCK_MS) -> DataFrame:
    """The ``max_len`` entries with the greatest ids in each log.

    No log is ranked as a whole: entries are counted per (log, minute of arrival), a
    running count from the newest block says which blocks are wholly kept, wholly dropped
    or hold the cut, and only the block holding the cut (at most one per log) is ranked.
    The block table has one row per log and minute, far fewer than entries.
    """
    staged = rows.withColumn("_block", F.floor(F.col("ms") / width_ms))
    counts = staged.groupBy("stream_key", "_block").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy("stream_key").orderBy(F.col("_block").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    plan = counts.select(
        "stream_key", "_block", "_n", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_newer")
    ).where(F.col("_newer") < max_len)
    marked = staged.join(plan, ["stream_key", "_block"])
    whole = marked.where(F.col("_newer") + F.col("_n") <= max_len)
    boundary = marked.where(F.col("_newer") + F.col("_n") > max_len)
    rank = Window.partitionBy("stream_key", "_block").orderBy(F.col("ms").desc(), F.col("seq").desc())
    cut = boundary.withColumn("_rank", F.row_number().over(rank)).where(F.col("_newer") + F.col("_rank") <= max_len)
    cols = rows.columns
    return whole.select(*cols).unionByName(cut.select(*cols))


def keep_recent(rows: DataFrame, max_age_s: float, as_of_ms: int) -> DataFrame:
    """Entries arriving at or after ``as_of - max_age``; one exactly at the cutoff stays."""
    cutoff = as_of_ms - int(round(max_age_s * 1000))
    return rows.where(F.col("ms") >= F.lit(cutoff))


def trim(rows: DataFrame, max_len: int | None, max_age_s: float | None, as_of_ms: int) -> DataFrame:
    """Length trim, then age trim; ``None`` turns a bound off.

    While arrival never decreases along a log the two trims commute, so the cheap age
    filter runs first and shrinks what the length trim has to count.
    """
    out = rows
    if max_age_s is not None:
        out = keep_recent(out, max_age_s, as_of_ms)
    if max_len is not None:
        out = keep_newest(out, max_len)
    return out


def expire_idle(rows: DataFrame, ttl_s: float, as_of_ms: int) -> DataFrame:
    """Apply the per-key expiry: each append resets a key's TTL.

    A gap between consecutive arrivals longer than the TTL means the key expired, so only
    entries from the last such gap on survive; a key idle longer than the TTL at ``as_of``
    is gone entirely. A gap of exactly the TTL removes nothing.
    """
    ttl_ms = int(round(ttl_s * 1000))
    gaps = previous_row(rows.select("stream_key", "entry_id", "ms", "seq"), ["stream_key"], ["ms", "seq"], _block(), ["ms"])
    per_key = gaps.groupBy("stream_key").agg(
        F.max(F.when(F.col("ms") - F.col("prev_ms") > ttl_ms, F.struct("ms", "seq"))).alias("_restart"),
        F.max("ms").alias("_last"),
    )
    alive = per_key.where(F.lit(as_of_ms) - F.col("_last") <= ttl_ms)
    kept = rows.join(alive, "stream_key")
    since = F.col("_restart").isNull() | (F.struct("ms", "seq") >= F.col("_restart"))
    return kept.where(since).drop("_restart", "_last")


def store_state(
    rows: DataFrame, as_of_ms: int, ttl_s: float | None, max_len: int | None, max_age_s: float | None
) -> DataFrame:
    """What the store holds at ``as_of``: idle expiry first, then length and age trims."""
    out = rows if ttl_s is None else expire_idle(rows, ttl_s, as_of_ms)
    return trim(out, max_len, max_age_s, as_of_ms)


def approx_trim_sizes(rows: DataFrame, max_len: int) -> DataFrame:
    """Sizes after the store's near-exact length trim, which frees whole nodes of the
    oldest entries and so keeps between ``max_len`` and ``max_len + 99`` of a long log."""
    sizes = rows.groupBy("stream_key").agg(F.count(F.lit(1)).alias("n"))
    excess = F.greatest(F.col("n") - F.lit(max_len), F.lit(0))
    freed = F.floor(excess / STORE_NODE_ENTRIES) * STORE_NODE_ENTRIES
    return sizes.select("stream_key", (F.col("n") - freed).cast("long").alias("size"))


def sizes_with_empty(all_rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Remaining entries per log, with logs trimmed to nothing reported as 0."""
    logs = all_rows.select("stream_key").distinct()
    counts = kept.groupBy("stream_key").agg(F.count(F.lit(1)).alias("size"))
    return logs.join(counts, "stream_key", "left").select(
        "stream_key", F.coalesce("size", F.lit(0)).cast("long").alias("size")
    )


def high_water_marks(kept: DataFrame) -> DataFrame:
    """Each log's highest kept entry id: where readers of the snapshot resume."""
    return kept.groupBy("stream_key").agg(F.max_by("entry_id", F.struct("ms", "seq")).alias("last_entry_id"))


def cleanup(
    log: DataFrame,
    dest: str,
    as_of_ms: int,
    max_len: int | None = DEFAULT_MAX_LEN,
    max_age_s: float | None = DEFAULT_MAX_AGE_S,
    materialize=None,
) -> DataFrame:
    """Trim every ticker log, write the trimmed log as a new snapshot under ``dest`` (with
    each log's highest kept id beside it) and return each log's remaining size.

    The snapshot is a new folder; the source log is never rewritten in place. The entries
    are read by the trim and by the size report; ``materialize`` (for example a
    checkpoint) computes them once.
    """
    rows = log_as_of(log, as_of_ms)
    if materialize:
        rows = materialize(rows)
    kept = trim(rows, max_len, max_age_s, as_of_ms)
    kept.select(*ENTRY, *TEXT_FIELDS).write.mode("errorifexists").parquet(f"{dest}/entries")
    written = log.sparkSession.read.parquet(f"{dest}/entries")
    ms, seq = split_entry_id(F.col("entry_id"))
    written_rows = written.withColumns({"ms": ms, "seq": seq})
    high_water_marks(written_rows).write.mode("errorifexists").parquet(f"{dest}/high_water_marks")
    return sizes_with_empty(rows, written_rows)
