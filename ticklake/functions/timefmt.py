"""Tick-time conversions. Sessions run in UTC (see ``ticklake.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The live log's time format: whole seconds, no zone.
LIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_to_live_text(seconds: Column) -> Column:
    """Epoch seconds to ``yyyy-MM-dd HH:mm:ss`` with the fraction dropped."""
    return F.date_format(F.timestamp_seconds(F.floor(seconds)), LIVE_TIME_FORMAT)


def epoch_to_micros(seconds: Column) -> Column:
    """Epoch seconds (double) to microseconds, the fraction rounded half to even."""
    whole = F.floor(seconds)
    return (whole * F.lit(1_000_000) + F.bround((seconds - whole) * F.lit(1e6), 0)).cast("long")


def epoch_to_archive_time(seconds: Column) -> Column:
    """Epoch seconds to a zoneless timestamp (UTC wall clock) at microsecond precision."""
    return F.timestamp_micros(epoch_to_micros(seconds)).cast("timestamp_ntz")


def archive_time_to_epoch(ts: Column) -> Column:
    """A zoneless UTC timestamp back to exact epoch seconds, as DECIMAL(24,6)."""
    micros = F.unix_micros(ts.cast("timestamp")).cast("decimal(24,0)")
    return (micros / F.lit(1_000_000)).cast("decimal(24,6)")
