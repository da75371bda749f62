"""Operators over topic records: de-duplication, validation, decoding and shaping.

A record is one (topic, partition, offset). The landed topic can hold a record more than
once (an identical copy at the same position); every operator here counts it once.
Producer retries, the same key and value at a new offset, are separate records.

Classification uses built-in expressions only. De-duplication is a
hash aggregate over whole records, which spreads evenly even when one ticker or partition
dominates; it runs before classification, so its shuffle also spreads the parsing of a
landing of few large files over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.ids import archive_id, entry_id
from ticklake.functions.payload import TICK_FIELDS, json_string, starts_with_json, with_tick_fields
from ticklake.functions.timefmt import epoch_to_archive_time, epoch_to_live_text

POSITION = ["topic", "partition", "offset"]


def distinct_records(wire: DataFrame) -> DataFrame:
    """One row per topic position. Landed copies are identical in every column, so a plain
    ``distinct`` removes them with a hash aggregate and no sort."""
    return wire.distinct()


def live_reason(reason: Column | str = "reason") -> Column:
    """The live path's reason from the archive path's: one more rule, null_field, last."""
    reason = F.col(reason) if isinstance(reason, str) else reason
    return F.coalesce(
        reason,
        F.when(F.col("ticker").isNull() | F.col("price").isNull() | F.col("volume").isNull(), F.lit("null_field")),
    )


def classified(wire: DataFrame, live: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct record with ``reason`` and the four tick fields.

    Rejected records carry nulls in the tick fields. ``keep`` names extra record columns
    to carry along (the raw ``value`` for a quarantine table, the ``key``, ...).
    """
    cols = list(dict.fromkeys([*POSITION, "value", *keep]))
    decoded = with_tick_fields(distinct_records(wire.select(*cols)), live=live)
    rejected = F.col("reason").isNotNull()
    return decoded.select(
        *POSITION,
        "reason",
        *[F.when(~rejected, F.col(f)).alias(f) for f in TICK_FIELDS],
        *[c for c in keep if c not in POSITION],
    )


def both_paths(wire: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct record with ``archive_reason``, ``live_reason`` and the decoded
    fields (filled whenever the archive path accepts), from one parse."""
    cols = list(dict.fromkeys([*POSITION, "value", *keep]))
    decoded = with_tick_fields(distinct_records(wire.select(*cols)), live=False)
    accepted = F.col("reason").isNull()
    return decoded.select(
        *POSITION,
        F.col("reason").alias("archive_reason"),
        live_reason().alias("live_reason"),
        *[F.when(accepted, F.col(f)).alias(f) for f in TICK_FIELDS],
        *[c for c in keep if c not in POSITION],
    )


def validate(wire: DataFrame, live: bool) -> DataFrame:
    """Classification in the published shape: position, reason and the four fields."""
    return classified(wire, live).select("partition", "offset", "reason", *TICK_FIELDS)


def accepted(wire: DataFrame, live: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records with their decoded fields (one row per record)."""
    return classified(wire, live, keep).where(F.col("reason").isNull()).drop("reason")


def decode(wire: DataFrame) -> DataFrame:
    """The four tick fields of every record; nulls for anything unreadable.

    A field is filled when the payload is a readable JSON object and the field is present,
    non-null and of its required type; no record is dropped.
    """
    decoded = with_tick_fields(distinct_records(wire.select(*POSITION, "value")), live=False)
    readable = F.col("readable_object")
    return decoded.select("partition", "offset", *[F.when(readable, F.col(f)).alias(f) for f in TICK_FIELDS])


def drop_empty(wire: DataFrame) -> DataFrame:
    """Records whose payload is present and non-empty (white space counts as content)."""
    kept = wire.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return distinct_records(kept.select(*POSITION, "value")).select("partition", "offset", "value")


def drop_malformed(wire: DataFrame) -> DataFrame:
    """Records whose payload is non-empty UTF-8 starting with a strict JSON value."""
    text = F.col("value").cast("string")
    kept = wire.where(
        (F.octet_length("value") > 0) & F.is_valid_utf8(text) & starts_with_json(text)
    )
    return distinct_records(kept.select(*POSITION, "value")).select("partition", "offset", "value")


def reason_counts(wire: DataFrame) -> DataFrame:
    """Rejected records per (path, reason) for both ingest paths, from one parse.

    The per-record reasons are first counted per (archive reason, live reason) pair, a
    table of at most a few dozen rows, and only that table is unpivoted into paths.
    """
    pairs = both_paths(wire).groupBy("archive_reason", "live_reason").agg(F.count(F.lit(1)).alias("n"))
    per_path = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit("archive").alias("path"), F.col("archive_reason").alias("reason"), "n"),
                F.struct(F.lit("live").alias("path"), F.col("live_reason").alias("reason"), "n"),
            )
        ).alias("r")
    ).select("r.*")
    return (
        per_path.where(F.col("reason").isNotNull())
        .groupBy("path", "reason")
        .agg(F.sum("n").cast("long").alias("records"))
    )


def project_live(ticks: DataFrame) -> DataFrame:
    """Live-accepted ticks with the time rendered as whole-second UTC text."""
    return ticks.select(
        "partition", "offset", "ticker", "price", "volume", epoch_to_live_text(F.col("created_at")).alias("created_at")
    )


def project_archive(ticks: DataFrame) -> DataFrame:
    """Archive-accepted ticks with a zoneless timestamp rounded to the microsecond."""
    return ticks.select(
        "partition", "offset", "ticker", "price", "volume", epoch_to_archive_time(F.col("created_at")).alias("created_at")
    )


def assign_archive_ids(ticks: DataFrame) -> DataFrame:
    """A stable 64-bit id per record, packed from its partition and offset."""
    return ticks.withColumn("id", archive_id(F.col("partition"), F.col("offset")))


def enrich_log_entry(ticks: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add the store key ``stock:<ticker>`` and the processing time.

    ``processed_at`` defaults to the query's current time (one value per micro-batch in a
    stream, reused if the batch is replayed).
    """
    clock = processed_at if processed_at is not None else F.current_timestamp()
    return ticks.withColumns(
        {"stream_key": F.concat(F.lit("stock:"), F.col("ticker")), "processed_at": clock.cast("timestamp")}
    )


def assign_entry_ids(entries: DataFrame) -> DataFrame:
    """A store-style ``<ms>-<n>`` id, unique within its key and stable on replay."""
    return entries.withColumn("entry_id", entry_id(F.col("processed_at"), F.col("partition"), F.col("offset")))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks as topic messages: the ticker as a JSON string key, the tick as a JSON value."""
    value = F.to_json(
        F.struct("ticker", "price", "volume", "created_at"), {"ignoreNullFields": "false"}
    )
    # JSON has no infinity; a number beyond the range of doubles is read back as one. The
    # price follows the ticker, whose own quotes are escaped, so only it is found.
    for infinite, number in (("Infinity", "1e999"), ("-Infinity", "-1e999")):
        value = F.replace(value, F.lit(f'","price":"{infinite}"'), F.lit(f'","price":{number}'))
    return ticks.select(
        "partition",
        "offset",
        json_string(F.col("ticker")).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def latest_by_arrival(ticks: DataFrame) -> DataFrame:
    """Per ticker, the record with the greatest offset (ties across partitions: the higher
    partition), however old its tick time.

    The order is one packed number per record (``offset * 4096 + partition``, unique per
    record), and each field takes its own ``max_by`` over it: fixed-width buffers let
    Spark hash-aggregate partially on the map side, so a hot ticker is reduced to one row
    per task before the shuffle without sorting the input.
    """
    order = archive_id(F.col("partition"), F.col("offset"))
    latest = ticks.groupBy("ticker").agg(
        F.max_by("price", order).alias("price"),
        F.max_by("volume", order).alias("volume"),
        F.max_by("created_at", order).alias("created_at"),
    )
    return latest.select("ticker", "price", "volume", epoch_to_live_text(F.col("created_at")).alias("created_at"))


# A JSON string or number with optional surrounding JSON white space, and nothing else.
_JSON_SCALAR_KEY = (
    r'^[ \t\n\r]*("(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
    r"|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\r]*$"
)


def key_ticker(key: Column) -> tuple[Column, Column]:
    """(key text, named ticker) for a message key.

    The key names a ticker when it is UTF-8 text holding exactly one JSON string or number;
    the ticker is the decoded string or the number's JSON text.
    """
    text = key.cast("string")
    key_text = F.when(key.isNotNull() & F.is_valid_utf8(text), text)
    scalar = key_text.rlike(_JSON_SCALAR_KEY)
    trimmed = F.regexp_replace(key_text, r"^[ \t\n\r]+|[ \t\n\r]+$", "")
    named = F.when(
        scalar,
        F.when(trimmed.startswith('"'), F.variant_get(F.try_parse_json(trimmed), "$", "string")).otherwise(trimmed),
    )
    return key_text, named


def key_mismatch(ticks: DataFrame) -> DataFrame:
    """Accepted records whose key is missing, names no ticker, or names another one."""
    key_text, named = key_ticker(F.col("key"))
    out = ticks.select("partition", "offset", key_text.alias("key_text"), "ticker", named.alias("_named"))
    return out.where(
        F.col("_named").isNull() | F.col("ticker").isNull() | (F.col("_named") != F.col("ticker"))
    ).drop("_named")


def repeated_payloads(wire: DataFrame) -> DataFrame:
    """Producer retries: byte-identical key and value at two or more offsets of a partition."""
    records = distinct_records(
        wire.where(F.octet_length("value") > 0).select(*POSITION, "key", "value")
    )
    groups = records.groupBy("partition", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return groups.where(F.col("records") > 1).select("partition", "first_offset", "last_offset", "records")
