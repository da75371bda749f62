"""Mix a corpus to target weights of several properties at once.

Documents fall into cells (source, language, topic). Iterative proportional fitting scales
the cells' token weights to one property's targets after another until all marginals hold.
The ratio of a cell's fitted to its present weight gives the probability with which its
documents are drawn; where a cell would need more than it has, all of it is taken and the
others make up for it.

Defined results: nulls in a property form a cell of their own; a null text has no tokens and
can be drawn like others of its cell; repeated rows share one draw; targets for values that
no document has are left out and the rest scaled up; where a property has given targets,
documents whose value has none are not drawn; an empty table gives no rows. A
table without any token is drawn with the plain ``keep`` share.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ticklake.llm.files import written

#: Target share of a value where none is given: its present share to this power, scaled to sum 1. Below 1, small sources and languages gain.
FLATTENING = {"source": 0.7, "lang": 0.7, "topic": 1.0}
KEEP = 0.5
TOLERANCE = 1e-4
ROUNDS_PER_TABLE = 4
MAX_TABLES = 25


#: One match for about each token of the ASCII part of a text, taking the other characters before it along.
PIECE = r"[^\x00-\x7F]*+(?:\x20?(?:[A-Za-z]{1,3}|[0-9]{1,3}|[^\sA-Za-z0-9\x80-\x{10FFFF}]{1,8})|\s{1,8})|[^\x00-\x7F]++"


def token_estimate(text: Column) -> Column:
    """About the tokens of a text under a byte-level vocabulary: short runs of ASCII letters,
    digits or marks, and one token less than it has bytes for every other character. It
    grows with the length of a text in any script, with or without spaces."""
    pieces = F.length(F.regexp_replace(text, F.lit(PIECE), F.lit("x")))
    return F.when(F.length(text) > 0, pieces + F.octet_length(text) - F.length(text)).otherwise(0).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic from marks that a text holds: licence notices, tables or prose."""
    notice = F.contains(text, F.lit("icense")) | F.contains(text, F.lit("opyright"))
    return F.when(notice, "notices").when(F.contains(text, F.lit(" | ")), "tables").otherwise("prose")


def target_shares(docs: DataFrame, name: str, shares: Mapping | DataFrame) -> DataFrame:
    """(_value, _share) with the positive shares given for a property, as a mapping or as a
    table with the columns value and share."""
    if not isinstance(shares, DataFrame):
        schema = StructType().add("value", docs.schema[name].dataType).add("share", DoubleType())
        shares = docs.sparkSession.createDataFrame([(value, float(share)) for value, share in shares.items()], schema)
    return shares.groupBy(F.col("value").alias("_value")).agg(F.sum("share").cast("double").alias("_share")).where(F.col("_share") > 0)


def cell_weights(docs: DataFrame, powers: Mapping[str, float], targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row for each cell: its tokens, and for each property its target share
    ``target_<name>``, from ``targets`` or else from the present shares."""
    names = list(powers)
    cells = docs.groupBy(*names).agg(F.sum("n_tokens").cast("double").alias("tokens"))
    cells = written(cells.where(F.col("tokens") > 0), "mixing-cells")
    for name, power in powers.items():
        shares = cells.groupBy(F.col(name).alias("_value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_share"))
        if targets and name in targets:
            given = targets[name].withColumnRenamed("_value", "_given")
            shares = shares.select("_value").join(given, F.col("_value").eqNullSafe(F.col("_given"))).drop("_given")
        total = shares.agg(F.sum("_share")).first()[0] or 1.0
        shares = shares.select("_value", (F.col("_share") / total).alias(f"target_{name}"))
        cells = cells.join(shares, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
    return cells


def rake(cells: DataFrame, names: list[str], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``weight``: cell shares whose marginals equal every ``target_<name>`` within
    ``tolerance`` of 1, or come as near as the cells that exist allow."""
    fitted = cells.withColumn("weight", F.col("tokens"))
    last = None
    for _ in range(MAX_TABLES):
        for _ in range(ROUNDS_PER_TABLE):
            for name in names:
                marginal = F.sum("weight").over(Window.partitionBy(name))
                fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"target_{name}") / marginal)
        fitted = written(fitted, "mixing-weights")
        gaps = fitted.select(*[F.abs(F.sum("weight").over(Window.partitionBy(n)) - F.col(f"target_{n}")).alias(n) for n in names])
        worst = gaps.agg(F.max(F.greatest(*names, F.lit(0.0)))).first()[0] or 0.0
        if worst <= tolerance or (last is not None and worst > 0.99 * last):
            break
        last = worst
    return fitted


def draw_probabilities(fitted: DataFrame, keep: float) -> DataFrame:
    """Add ``probability`` so that the expected sample has ``keep`` of all tokens, each cell
    in proportion to its weight as far as it has tokens."""
    ratio = F.col("weight") / F.col("tokens")
    total = fitted.agg(F.sum("tokens")).first()[0] or 0.0
    scale, before = 0.0, -1.0
    while scale > before:
        before = scale
        full = ratio * scale >= 1
        taken, free = fitted.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        scale = max(before, (keep * total - (taken or 0.0)) / free)
    return fitted.withColumn("probability", F.least(F.lit(1.0), ratio * scale))


def mix(
    docs: DataFrame,
    powers: Mapping[str, float] = FLATTENING,
    keep: float = KEEP,
    seed: int = 0,
    tokens: str | None = None,
    targets: Mapping[str, Mapping | DataFrame] | None = None,
) -> DataFrame:
    """The drawn documents: columns of ``docs`` and ``probability``, which replaces a
    column of that name. ``docs`` has doc_id, text and every property in ``powers``;
    ``topic`` is derived where it is missing. ``tokens`` names a column with the documents'
    token counts; without it, or where it is null, they are estimated from the text. ``targets`` has by
    property the target shares of its values, as a mapping or as a table (value, share);
    ``keep`` then is the share of the tokens of all documents that have a target."""
    full = docs if "topic" in docs.columns else docs.withColumn("topic", topic_of(F.col("text")))
    names = list(powers)
    if unknown := set(targets or ()) - set(names):
        raise ValueError(f"targets for properties that are not mixed: {sorted(unknown)}")
    given = {name: target_shares(full, name, shares) for name, shares in (targets or {}).items()}
    for name, shares in given.items():
        full = full.alias("doc").join(shares.alias("given"), F.col(f"doc.{name}").eqNullSafe(F.col("given._value")), "left_semi")
    estimate = token_estimate(F.col("text"))
    weighed = full.select(*names, (F.coalesce(F.col(tokens), estimate) if tokens else estimate).alias("n_tokens"))
    chances = draw_probabilities(rake(cell_weights(weighed, powers, given), names), keep).select(*names, "probability")
    same_cell = F.lit(True)
    for n in names:
        same_cell = same_cell & F.col(f"doc.{n}").eqNullSafe(F.col(f"cell.{n}"))
    # The same row always draws the same number, whichever task works on it.
    number = F.xxhash64(F.coalesce(F.col("doc.doc_id").cast("string"), F.col("doc.text")), F.lit(seed))
    draw = F.shiftrightunsigned(number, 11) / F.lit(float(2**53))
    chance = F.coalesce("cell.probability", F.lit(keep))
    drawn = full.alias("doc").join(chances.alias("cell"), same_cell, "left").where(draw < chance)
    return drawn.select(*[F.col(f"doc.`{c}`") for c in full.columns if c != "probability"], chance.alias("probability"))
