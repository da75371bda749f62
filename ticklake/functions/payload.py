"""Column expressions that decode and classify tick payloads.

A payload is accepted only when it is non-empty UTF-8 whose text starts with one complete
strict JSON value (text after that value is ignored), that value is an object holding the
four tick fields, each field has a usable type, and the tick time is a real epoch second.
The first rule that fails names the rejection reason.

Everything here is a built-in Spark expression: the text is parsed once into a VARIANT
(``try_parse_json`` is strict about NaN, Infinity, single quotes and bare names) and the
fields are read from it by path, so classification stays inside the JVM and runs in the
same scan stage as the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection reasons, in the order the rules are checked.
REASONS = (
    "empty",
    "bad_utf8",
    "bad_json",
    "not_object",
    "missing_field",
    "bad_type",
    "bad_time",
    "null_field",
)
ARCHIVE_REASONS = REASONS[:-1]

TICK_FIELDS = ("ticker", "price", "volume", "created_at")

# Tick times must fall in [0, 253402300800): the epoch up to 10000-01-01T00:00:00Z.
MAX_EPOCH_SECONDS = 253402300800

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


# A complete number, true, false or null at the start of a text; what follows is ignored.
_LEADING_SCALAR = r"^[ \t\n\r]*(?:-?(?:0|[1-9][0-9]*+)|true|false|null)"
# The name ticker with its number, each letter plain or as an escape; any other string; a bracket.
_TICKER_NAME = "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in "ticker")
_TICKER_TOKENS = rf'"{_TICKER_NAME}"[ \t\n\r]*+:[ \t\n\r]*+-?[0-9][0-9.eE+-]*+|"[^"]*+"|[{{}}\[\]]'


def starts_with_json(text: Column) -> Column:
    """Whether ``text`` starts with one complete strict JSON value."""
    return F.try_parse_json(text).isNotNull() | text.rlike(_LEADING_SCALAR)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | kind.startswith("DECIMAL")


def ticker_as_written(text: Column) -> Column:
    """The number named ticker in the object that ``text`` starts with, in its own digits,
    such as 7.50 or 1e5. Numbers of that name in nested or later objects don't count; of
    several in the object itself the last does."""
    # Without escaped quotes and backslashes, a string ends at the next quote.
    tokens = F.regexp_extract_all(F.regexp_replace(text, r'\\["\\]', "??"), F.lit(_TICKER_TOKENS), F.lit(0))

    def read(state: Column, token: Column) -> Column:
        step = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        # Depth 1 is inside the first object; once that ends, depth stays at -1.
        depth = F.when((state["depth"] < 0) | (state["depth"] + step == 0), -1).otherwise(state["depth"] + step)
        named = (state["depth"] == 1) & ~token.endswith('"') & (step == 0)
        return F.struct(depth.alias("depth"), F.when(named, token).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("found"))
    return F.aggregate(tokens, start, read, lambda state: F.regexp_extract(state["found"], r"([0-9.eE+-]+)$", 1))


def with_tick_fields(df: DataFrame, value: str = "value", live: bool = False) -> DataFrame:
    """Add ``reason`` (null when accepted) and the four decoded tick fields to ``df``.

    ``live`` adds the rule that ticker, price and volume must be non-null. Decoded fields
    are filled for every readable object (a field is null when absent, null or of the wrong
    type), whatever the reason; callers null them out for rejected rows where needed.

    The work is split into steps so the parsed document and the field types are columns
    the next step reads, rather than expressions Catalyst would repeat.
    """
    v = F.col(value)
    text = v.cast("string")
    empty = v.isNull() | (F.octet_length(v) == 0)
    utf8 = F.is_valid_utf8(text)
    # The parsed document comes out of a generator (``inline`` of a one-element array), so
    # it is an attribute of its own: a later filter on ``reason`` cannot be pushed below it
    # with the parse expression copied into the predicate, and projections cannot inline it.
    # Each payload is parsed exactly once per row, whatever the caller does next.
    parsed = F.struct(empty.alias("_empty"), utf8.alias("_utf8"), F.when(~empty & utf8, F.try_parse_json(text)).alias("_doc"))
    staged = df.select("*", F.inline(F.array(parsed)))
    doc = F.col("_doc")
    kinds = {f"_kind_{name}": F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant")) for name in TICK_FIELDS}
    # The type probes come out of a generator too, for the same reason as the document.
    probes = F.struct(
        # Once the text parsed, its first value is an object exactly when the first
        # character after JSON white space is "{": cheaper than typing the whole document.
        text.rlike(r"^[ \t\n\r]*\{").alias("_is_object"),
        *[k.alias(name) for name, k in kinds.items()],
        F.try_variant_get(doc, "$.volume", "int").alias("_volume_int"),
    )
    staged = staged.select("*", F.inline(F.array(probes)))
    kind = {name: F.col(f"_kind_{name}") for name in TICK_FIELDS}
    is_null = {name: kind[name] == F.lit("VOID") for name in TICK_FIELDS}
    missing = F.lit(False)
    for name in TICK_FIELDS:
        missing = missing | kind[name].isNull()
    volume_int = F.col("_volume_int")
    ok = {
        "ticker": is_null["ticker"] | (kind["ticker"] == "STRING") | _is_number(kind["ticker"]),
        "price": is_null["price"] | _is_number(kind["price"]),
        "volume": is_null["volume"] | (kind["volume"].isin(*_INTEGER_TYPES) & volume_int.isNotNull()),
        "created_at": is_null["created_at"] | _is_number(kind["created_at"]),
    }
    staged = staged.withColumns(
        {
            "ticker": F.when(
                # A number keeps the digits it was written with, such as 7.50 or 1e5.
                _is_number(kind["ticker"]),
                ticker_as_written(text),
            ).when(~is_null["ticker"] & ok["ticker"], F.variant_get(doc, "$.ticker", "string")),
            "price": F.when(~is_null["price"] & ok["price"], F.variant_get(doc, "$.price", "double")),
            "volume": F.when(~is_null["volume"] & ok["volume"], volume_int),
            "created_at": F.when(
                ~is_null["created_at"] & ok["created_at"], F.variant_get(doc, "$.created_at", "double")
            ),
            "_missing": missing,
            "_types_ok": ok["ticker"] & ok["price"] & ok["volume"] & ok["created_at"],
        }
    )
    created_at = F.col("created_at")
    bad_time = created_at.isNull() | (created_at < 0) | (created_at >= F.lit(MAX_EPOCH_SECONDS))
    reason = (
        F.when(F.col("_empty"), "empty")
        .when(~F.col("_utf8"), "bad_utf8")
        .when(doc.isNull() & ~text.rlike(_LEADING_SCALAR), "bad_json")
        .when(doc.isNull() | ~F.col("_is_object"), "not_object")
        .when(F.col("_missing"), "missing_field")
        .when(~F.col("_types_ok"), "bad_type")
        .when(bad_time, "bad_time")
    )
    if live:
        reason = reason.when(
            F.col("ticker").isNull() | F.col("price").isNull() | F.col("volume").isNull(), "null_field"
        )
    staged = staged.withColumn("reason", reason).withColumn("readable_object", doc.isNotNull() & F.col("_is_object"))
    return staged.drop(*[c for c in staged.columns if c.startswith("_")])


def json_string(text: Column) -> Column:
    """A JSON string literal (quotes included) holding ``text``; null stays null."""
    return F.when(text.isNotNull(), F.to_json(text.cast("variant")))
