"""Which tickers' prices move together.

Every pair of tickers is compared over the days on which both have a change. Joining the
changes by day would make a row for each pair and day. Instead each ticker becomes one
series, tickers are dealt out in blocks, and a task compares two blocks with array
arithmetic, so what is shuffled are series and what comes out is one row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tickers in a block, about.
BLOCK = 128
#: Changes that differ by less are equal: logarithms of prices are rounded at about this size.
ROUNDING = 1e-12
PAIRS = "ticker_a string, ticker_b string, days long, correlation double"


def daily_changes(bars: DataFrame) -> DataFrame:
    """The change of each ticker's closing price, as a logarithm, from one calendar day to
    the next; none where either day has no usable close."""
    closes = bars.where((F.col("close") > 0) & (F.col("close") < F.lit(float("inf")))).select("ticker", "day", F.ln("close").alias("log_close"))
    # One row per day, so a ticker's window is short however often it trades.
    days = Window.partitionBy("ticker").orderBy("day")
    before = closes.select("*", F.lag("day").over(days).alias("day_before"), F.lag("log_close").over(days).alias("log_before"))
    return before.where(F.date_diff("day", "day_before") == 1).select("ticker", "day", (F.col("log_close") - F.col("log_before")).alias("change"))


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """One row per ticker and one column per day, NaN where it has no change."""
    changes = np.full((len(rows), len(days)), np.nan)
    for row, (at, values) in enumerate(zip(rows["days"], rows["changes"])):
        changes[row, np.searchsorted(days, at)] = values
    return changes


def _compared(name: str, change: np.ndarray, names: np.ndarray, changes: np.ndarray, min_days: int) -> Iterator[tuple]:
    """One ticker against many, over the days that each pair has in common."""
    common = ~np.isnan(change) & ~np.isnan(changes)
    enough = common.sum(axis=1) >= min_days
    names, changes, common = names[enough], changes[enough], common[enough]
    days = common.sum(axis=1)

    def centred(values: np.ndarray) -> np.ndarray:
        mean = np.where(common, values, 0).sum(axis=1) / days
        return np.where(common, values - mean[:, None], 0)

    one, other = centred(change), centred(changes)
    moved = (np.ptp(one, axis=1) > ROUNDING) & (np.ptp(other, axis=1) > ROUNDING)
    one, other = one[moved], other[moved]
    correlation = (one * other).sum(axis=1) / np.sqrt((one**2).sum(axis=1) * (other**2).sum(axis=1))
    for partner, n, value in zip(names[moved], days[moved], correlation):
        yield min(name, partner), max(name, partner), n, value


def correlations(bars: DataFrame, min_days: int, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pearson correlation of the daily changes of each pair of tickers with at least
    ``min_days`` common days. A ticker that never changes its pace on those days has none."""
    if min_days < 2:
        raise ValueError("a correlation needs at least two days")
    series = daily_changes(bars).groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "change"))).alias("series"))
    series = materialize(series.where(F.size("series") >= min_days).select("ticker", F.col("series.day").alias("days"), F.col("series.change").alias("changes")))
    blocks = -(-series.count() // BLOCK) or 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = (group[group["block"] == group[side].iloc[0]] for side in ("low", "high"))
        days = np.unique(np.concatenate(group["days"].to_list()))
        names, changes = high["ticker"].to_numpy(), _matrix(high, days)
        within = group["low"].iloc[0] == group["high"].iloc[0]
        pairs = []
        for row, (name, change) in enumerate(zip(low["ticker"], _matrix(low, days))):
            # Within a block, each ticker meets those after it.
            start = row + 1 if within else 0
            pairs.extend(_compared(name, change, names[start:], changes[start:], min_days))
        return pd.DataFrame(pairs, columns=["ticker_a", "ticker_b", "days", "correlation"])

    return dealt.groupBy("low", "high").applyInPandas(compare, PAIRS)
