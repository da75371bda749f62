"""Per-key order statistics that stay parallel when one key holds most of the rows.

A window ``partitionBy(key).orderBy(...)`` sorts each key inside a single task, so a key
holding a third of the data becomes one straggler. These helpers split each key's order
into blocks (ranges of an ordering column: offsets, or arrival time), work inside each
block in parallel, and stitch the blocks together with a per-block summary table whose
size is the number of non-empty blocks, not the number of rows.

- ``positions``: 1-based position of each row in its key's order.
- ``previous_row``: the values of the row just before each row in its key's order.

The block width is a tuning knob, not a semantic one: any width gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``keys`` by ``order`` (ascending).

    ``order`` must be unique within a key and ``block`` must be non-decreasing in
    ``order`` (for example ``floor(offset / width)``).
    """
    keys = list(keys)
    staged = df.withColumn(BLOCK, block)
    counts = staged.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    ranked = staged.withColumn("_local", F.row_number().over(local))
    return (
        ranked.join(starts, [*keys, BLOCK])
        .withColumn(name, (F.col("_start") + F.col("_local")).cast("long"))
        .drop(BLOCK, "_start", "_local")
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: that column of the previous row
    in the key's order (null for the first row of a key).

    Rows are ordered by ``order`` (unique within a key); ``block`` must be non-decreasing
    in that order. Inside a block a plain ``lag`` finds the previous row; the first row of
    a block takes the last row of the nearest earlier non-empty block, found from a table
    with one row per block.
    """
    keys = list(keys)
    order = list(order)
    values = list(values)
    staged = df.withColumn(BLOCK, block)
    last_of_block = staged.groupBy(*keys, BLOCK).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy(BLOCK)
    carried = last_of_block.select(*keys, BLOCK, F.lag("_last").over(earlier).alias("_carry"))
    local = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    lagged = staged.withColumns({f"{prefix}{v}": F.lag(v).over(local) for v in values}).withColumn(
        "_first", F.row_number().over(local) == 1
    )
    joined = lagged.join(carried, [*keys, BLOCK])
    return joined.withColumns(
        {f"{prefix}{v}": F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col(f"{prefix}{v}")) for v in values}
    ).drop(BLOCK, "_carry", "_first")


def count_at_or_above(
    rows: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    value: str,
    threshold: str,
    width: int,
    name: str = "count",
) -> DataFrame:
    """For each probe row, count ``rows`` of the same key whose ``value`` >= the probe's
    ``threshold``, without joining every probe with every row of its key.

    Rows and thresholds form one ordered sweep per key, each threshold before the rows
    equal to it; the running count there is what lies below it.
    """
    keys = list(keys)
    counted = rows.select(*keys, F.col(value).alias("_v"), F.lit(1).alias("_one"))
    # Many probes may share a threshold; each (key, threshold) is counted once.
    asked = probes.select(*keys, F.col(threshold).alias("_v"), F.lit(0).alias("_one")).distinct()
    sweep = running_total(counted.unionByName(asked), keys, ["_v", "_one"], F.floor(F.col("_v") / width), "_one", name="_below")
    below = sweep.where("_one = 0").select(*keys, F.col("_v").alias(threshold), "_below")
    totals = counted.groupBy(*keys).agg(F.count("*").alias("_all"))
    return (
        probes.join(below, [*keys, threshold], "left")
        .join(totals, keys, "left")
        .withColumn(name, F.coalesce(F.col("_all") - F.col("_below"), F.lit(0)).cast("long"))
        .drop("_below", "_all")
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    how: str = "sum",
    name: str | None = None,
) -> DataFrame:
    """Add ``name``: the sum (or max) of ``value`` over the key's rows up to and
    including each row in ``order``. See ``running_totals``."""
    return running_totals(df, keys, order, block, [(value, how, name or f"{how}_{value}")])


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    totals: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Add several running totals in one pass; ``totals`` holds (value, "sum"|"max", name).

    Within a block a window runs over the block's rows only; earlier blocks contribute
    one carried total each, from a per-block table. ``block`` must be non-decreasing in
    ``order``. Rows that tie on ``order`` see each other only in the order Spark gives
    them, so make ``order`` total where ties matter.
    """
    keys = list(keys)
    aggs = {"sum": F.sum, "max": F.max}
    staged = df.withColumn(BLOCK, block)
    per_block = staged.groupBy(*keys, BLOCK).agg(
        *[aggs[how](value).alias(f"_b_{name}") for value, how, name in totals]
    )
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        *keys, BLOCK, *[aggs[how](f"_b_{name}").over(earlier).alias(f"_c_{name}") for _, how, name in totals]
    )
    local = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = staged.withColumns(
        {f"_l_{name}": aggs[how](value).over(local) for value, how, name in totals}
    ).join(carried, [*keys, BLOCK])
    out = {}
    for _, how, name in totals:
        carry, here = F.col(f"_c_{name}"), F.col(f"_l_{name}")
        if how == "sum":
            out[name] = F.coalesce(carry, F.lit(0)) + F.coalesce(here, F.lit(0))
        else:
            out[name] = F.greatest(carry, here)
    drop = [BLOCK, *[f"_c_{n}" for _, _, n in totals], *[f"_l_{n}" for _, _, n in totals]]
    return summed.withColumns(out).drop(*drop)
