"""Viewer socket sessions against the ticker logs: who is watching, and what they got.

A session asks for a symbol as sent in the request path; its log key is ``stock:`` plus
the percent-decoded symbol, otherwise unchanged. Counting what sessions received never
pairs every entry with every session: entries and session boundaries are merged into one
ordered sweep per log, and running totals over that sweep (computed block-wise, see
``ticklake.plans.ordered``) give each entry or session its count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.logs import PREFIX, entries
from ticklake.plans.ordered import positions, previous_row, running_total, running_totals

BLOCK_MS = 3_600_000


def decoded_symbol(symbol: Column) -> Column:
    """Percent-decode a requested symbol as UTF-8; ``+`` stays ``+``, and text with a
    broken escape is kept as sent."""
    protected = F.regexp_replace(symbol, r"\+", "%2B")
    return F.coalesce(F.try_url_decode(protected), symbol)


def session_key(symbol: Column) -> Column:
    return F.concat(F.lit(PREFIX), decoded_symbol(symbol))


def active_sessions(sessions: DataFrame, as_of: str) -> DataFrame:
    """Sessions open at ``as_of`` per decoded symbol."""
    moment = F.lit(as_of).cast("timestamp")
    open_now = (F.col("connected_at") <= moment) & (
        F.col("disconnected_at").isNull() | (F.col("disconnected_at") > moment)
    )
    return (
        sessions.where(open_now)
        .groupBy(decoded_symbol(F.col("symbol")).alias("symbol"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def empty_history_sessions(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """Sessions whose key names no log at all: they get an empty history and no data."""
    keys = log.select(F.col("stream_key").alias("_key")).distinct()
    return sessions.join(keys, session_key(F.col("symbol")) == F.col("_key"), "left_anti").select(
        "session_id", "symbol"
    )


def arrivals(log: DataFrame) -> DataFrame:
    """Distinct entries of ticker logs as (stream_key, ms, seq): the input of the sweeps."""
    rows = entries(log).where(F.col("ms").isNotNull() & F.col("seq").isNotNull())
    return rows.select("stream_key", "ms", "seq")


def session_deliveries(
    sessions: DataFrame, log: DataFrame, as_of: str, ttl_s: float = 86_400, materialize=None
) -> DataFrame:
    """Per session, history entries received on connect and live entries while connected.

    History is the key's entries arriving at or before connect, after the last gap longer
    than the TTL (the store expired everything before it); nothing if the key was idle
    longer than the TTL at connect. Live entries arrive after connect and at or before the
    disconnect (``as_of`` while open).
    """
    end = F.coalesce(F.col("disconnected_at"), F.lit(as_of).cast("timestamp"))
    base = sessions.select(
        "session_id", session_key(F.col("symbol")).alias("stream_key"), F.unix_millis("connected_at").alias("_from"), F.unix_millis(end).alias("_to")
    )
    live = F.greatest(F.col("end")["_count"] - F.col("connect")["_count"], F.lit(0)).cast("long").alias("live_entries")
    return _with_history(base, log, ttl_s, materialize).select("session_id", "stream_key", "history_entries", live)


def _with_history(base: DataFrame, log: DataFrame, ttl_s: float, materialize=None) -> DataFrame:
    """Add to ``base`` (session_id, stream_key, and two moments _from and _to in ms)
    ``history_entries``, what a viewer connecting at _from receives, and the state of the
    log at both moments, ``connect`` and ``end``."""
    ttl_ms = int(round(ttl_s * 1000))
    entries_in = arrivals(log)
    if materialize:
        entries_in = materialize(entries_in)
    block = F.floor(F.col("ms") / BLOCK_MS)
    # Each entry's position in its log, and whether it starts a run (first entry, or the
    # first after a gap longer than the TTL, when the store had expired the key).
    gaps = previous_row(entries_in, ["stream_key"], ["ms", "seq"], block, ["ms"])
    ranked = positions(gaps, ["stream_key"], ["ms", "seq"], block, name="_pos")
    entry_rows = ranked.select(
        "stream_key",
        "ms",
        F.lit(0).alias("_kind"),
        "seq",
        F.lit(1).alias("_one"),
        F.when(F.col("prev_ms").isNull() | (F.col("ms") - F.col("prev_ms") > ttl_ms), F.col("_pos")).alias("_start_pos"),
        F.col("ms").alias("_entry_ms"),
        F.lit(None).cast("long").alias("session_id"),
        F.lit(None).cast("string").alias("_probe"),
    )
    # A sweep per log: entries, and one probe at each session's connect and end moment.
    # Entries sort before probes at the same millisecond ("at or before").
    probes = base.select(
        "stream_key",
        F.explode(
            F.array(
                F.struct(F.col("_from").alias("ms"), F.lit("connect").alias("_probe")),
                F.struct(F.col("_to").alias("ms"), F.lit("end").alias("_probe")),
            )
        ).alias("p"),
        "session_id",
    ).select(
        "stream_key",
        F.col("p.ms").alias("ms"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(0).alias("_one"),
        F.lit(None).cast("long").alias("_start_pos"),
        F.lit(None).cast("long").alias("_entry_ms"),
        "session_id",
        F.col("p._probe").alias("_probe"),
    )
    # One pass gives, at every probe: entries so far, the last arrival so far, and where
    # the run holding that last arrival started.
    sweep = running_totals(
        entry_rows.unionByName(probes),
        ["stream_key"],
        ["ms", "_kind", "seq"],
        block,
        [("_one", "sum", "_count"), ("_entry_ms", "max", "_last_ms"), ("_start_pos", "max", "_run_start")],
    )
    at = sweep.where(F.col("_kind") == 1).groupBy("session_id").pivot("_probe", ["connect", "end"]).agg(
        F.first(F.struct("ms", "_count", "_run_start", "_last_ms")).alias("s")
    )
    c = F.col("connect")
    history = F.when(
        c["_last_ms"].isNull() | (c["ms"] - c["_last_ms"] > ttl_ms), F.lit(0)
    ).otherwise(c["_count"] - c["_run_start"] + 1)
    return base.join(at, "session_id").withColumn("history_entries", history.cast("long"))


def reconnects(sockets: DataFrame, log: DataFrame, gap_s: float = 60, ttl_s: float = 86_400, materialize=None) -> DataFrame:
    """Sockets by which a viewer came back to a symbol within ``gap_s`` of leaving it, with
    the history received, and how much of it an earlier socket had already delivered.

    A viewer's connections to one symbol are few, so a plain window orders them; the log
    is only read through the sweep.
    """
    mine = Window.partitionBy("viewer_id", "stream_key").orderBy("_from", "socket_id")
    earlier, so_far = mine.rowsBetween(Window.unboundedPreceding, -1), mine.rowsBetween(Window.unboundedPreceding, 0)
    never = F.lit(2**62)
    seen = sockets.select(
        "socket_id",
        "viewer_id",
        session_key(F.col("symbol")).alias("stream_key"),
        F.unix_millis("connected_at").alias("_from"),
        F.coalesce(F.unix_millis("disconnected_at"), never).alias("_left"),
    )
    seen = seen.withColumns({"_to": F.max("_left").over(earlier), "_no": F.row_number().over(mine)})
    first = F.coalesce(F.col("_from") - F.col("_to") > int(round(gap_s * 1000)), F.lit(True))
    start = F.last(F.when(first, F.struct("socket_id", "_no")), ignorenulls=True).over(so_far)
    back = seen.withColumn("_start", start).where(F.col("_start")["_no"] < F.col("_no"))
    back = back.select(
        F.col("socket_id").alias("session_id"),
        "stream_key",
        "_from",
        F.least("_from", "_to").alias("_to"),
        F.col("_start")["socket_id"].alias("_first"),
        (F.col("_no") - F.col("_start")["_no"]).cast("long").alias("reconnect_no"),
    )
    if materialize:
        back = materialize(back)
    again = F.greatest(F.col("end")["_count"] - F.col("connect")["_run_start"] + 1, F.lit(0))
    return _with_history(back, log, ttl_s, materialize).select(
        F.col("session_id").alias("socket_id"),
        F.col("_first").alias("session_id"),
        "reconnect_no",
        "history_entries",
        F.when(F.col("history_entries") > 0, again).otherwise(0).cast("long").alias("repeated_entries"),
    )


def live_frame_fanout(sessions: DataFrame, log: DataFrame, materialize=None) -> DataFrame:
    """Live frames sent per UTC hour: each entry once per session watching its key, for
    sessions connected before the entry arrived and not disconnected before it.

    Each session adds +1 to its key's watcher count from its connect and -1 from its
    disconnect (never before its connect); an entry sees the count of events strictly
    before its arrival. A running sum over that sweep replaces the (entry, session) pairs.
    """
    entries_in = arrivals(log)
    if materialize:
        entries_in = materialize(entries_in)
    entry_rows = entries_in.select(
        "stream_key", "ms", F.lit(0).alias("_kind"), "seq", F.lit(0).alias("_delta"), F.lit(True).alias("_entry")
    )
    base = sessions.select(
        session_key(F.col("symbol")).alias("stream_key"),
        F.unix_millis("connected_at").alias("c"),
        F.unix_millis("disconnected_at").alias("d"),
    )
    events = base.select(
        "stream_key",
        F.explode(
            F.array(
                F.struct(F.col("c").alias("ms"), F.lit(1).alias("_delta")),
                F.struct(F.when(F.col("d").isNotNull(), F.greatest("c", "d")).alias("ms"), F.lit(-1).alias("_delta")),
            )
        ).alias("e"),
    ).select(
        "stream_key",
        F.col("e.ms").alias("ms"),
        F.lit(-1).alias("_kind"),
        F.lit(None).cast("long").alias("seq"),
        F.col("e._delta").alias("_delta"),
        F.lit(False).alias("_entry"),
    ).where(F.col("ms").isNotNull())
    # An entry counts only events strictly before its arrival, so at an equal millisecond
    # entries sort first: ``_tie`` is 0 for entries and 1 for session events.
    sweep = entry_rows.unionByName(events).withColumn("_tie", -F.col("_kind"))
    sweep = running_total(
        sweep, ["stream_key"], ["ms", "_tie", "seq"], F.floor(F.col("ms") / BLOCK_MS), "_delta", "sum", name="_watchers"
    )
    frames = sweep.where(F.col("_entry")).select(
        F.date_trunc("hour", F.timestamp_millis("ms")).alias("hour"), F.col("_watchers").alias("n")
    )
    return frames.groupBy("hour").agg(F.sum("n").cast("long").alias("frames")).where(F.col("frames") > 0)
