"""Quarantined ticks whose only fault is how a number was written.

Some producers sent a price or volume as text, a volume as ``300.0``, or a time in
milliseconds. Such a payload is written anew with its numbers mended, and then has to pass
the same validation as any other; nothing else about a record is changed or guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.payload import MAX_EPOCH_SECONDS, TICK_FIELDS, ticker_as_written, with_tick_fields
from ticklake.functions.timefmt import epoch_to_archive_time

#: Rejection reasons that a wrongly written number can cause.
MENDABLE = ("bad_type", "bad_time")

# One JSON number in quotes, and nothing else.
_QUOTED_NUMBER = r'^"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"$'


def _unquoted(json: Column) -> Column:
    """The JSON text of a value; a number given as text becomes that number."""
    number = F.substring(json, 2, F.length(json) - 2)
    in_range = F.abs(number.try_cast("double")) < F.lit(float("inf"))
    return F.when(json.rlike(_QUOTED_NUMBER) & in_range, number).otherwise(json)


def _whole(json: Column) -> Column:
    """A number equal to a whole one, such as 300.0 or 3e2, as that integer."""
    number = json.try_cast("double")
    return F.when((number == F.rint(number)) & (F.abs(number) < 2.0**53), number.cast("long").cast("string")).otherwise(json)


def _in_seconds(json: Column) -> Column:
    """A time too late to be in seconds, but not in milliseconds, divided by 1000."""
    number = json.try_cast("double")
    in_ms = (number >= F.lit(float(MAX_EPOCH_SECONDS))) & (number < F.lit(1000.0 * MAX_EPOCH_SECONDS))
    return F.when(in_ms, (number / 1000).cast("string")).otherwise(json)


def mend(rejected: DataFrame) -> DataFrame:
    """Records rejected for a ``MENDABLE`` reason (topic, partition, offset, reason, value),
    with ``recovered`` and, where that is true, the fields of an archive row."""
    text = F.col("value").cast("string")
    # The parsed document comes out of a generator, so that it is parsed once per record.
    parsed = rejected.select("topic", "partition", "offset", F.col("reason").alias("rejected_as"), "value", F.inline(F.array(F.struct(F.try_parse_json(text).alias("doc")))))
    field = {name: F.to_json(F.variant_get("doc", f"$.{name}", "variant")) for name in TICK_FIELDS}
    price = F.variant_get("doc", "$.price", "variant")
    beyond = (F.schema_of_variant(price) == "DOUBLE") & (F.abs(F.try_variant_get("doc", "$.price", "double")) == F.lit(float("inf")))
    mended = {
        # A numeric ticker keeps its digits.
        "ticker": F.when(field["ticker"].rlike("^[-0-9]"), ticker_as_written(text)).otherwise(field["ticker"]),
        # JSON has no infinity; a price beyond the range of doubles stays one.
        "price": F.when(beyond, F.when(field["price"].contains("-"), "-1e999").otherwise("1e999")).otherwise(_unquoted(field["price"])),
        "volume": _whole(_unquoted(field["volume"])),
        "created_at": _in_seconds(_unquoted(field["created_at"])),
    }
    members = F.concat_ws(",", *[F.concat(F.lit(f'"{name}":'), json) for name, json in mended.items()])
    payload = F.concat(F.lit("{"), members, F.lit("}")).cast("binary")
    checked = with_tick_fields(parsed.withColumn("payload", payload).drop("doc"), value="payload")
    recovered = F.col("reason").isNull()
    values = {**{name: F.col(name) for name in TICK_FIELDS}, "created_at": epoch_to_archive_time(F.col("created_at"))}
    return checked.select(
        "topic",
        "partition",
        "offset",
        F.col("rejected_as").alias("reason"),
        "value",
        recovered.alias("recovered"),
        *[F.when(recovered, column).alias(name) for name, column in values.items()],
    )
