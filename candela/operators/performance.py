"""How symbols did over a whole period, and how they move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.calendar import yyyymm
from candela.operators.daily import daily_open_close


def period_performance(bars: DataFrame) -> DataFrame:
    """Total return and deepest fall from a peak of each symbol, over all its bars.

    Overnight moves count.  ``trough_time`` is the first bar of the deepest fall,
    and null where the price never fell.  Closes of 0 or less are left out.

    A peak may lie years back.  So the highest close of each month is found first
    and carried from month to month, and within a month each bar only needs the
    month's own bars.  No symbol's history lies in one task.
    """
    priced = bars.where(F.col("close") > 0).select("symbol", "timestamp", "close", yyyymm("timestamp").alias("month"))
    months = priced.groupBy("symbol", "month").agg(F.max("close").alias("highest"))
    earlier = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("symbol", "month", F.max("highest").over(earlier).alias("earlier_peak"))
    so_far = Window.partitionBy("symbol", "month").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    falls = priced.withColumn("peak", F.max("close").over(so_far)).join(months, ["symbol", "month"])
    peak = F.greatest("peak", "earlier_peak")
    falls = falls.withColumn("fall", (peak - F.col("close")) / peak * 100)
    found = falls.groupBy("symbol").agg(
        F.min_by("close", "timestamp").alias("first_close"),
        F.max_by("close", "timestamp").alias("last_close"),
        F.min(F.struct((-F.col("fall")).alias("rise"), "timestamp")).alias("deepest"),
    )
    change = (F.col("last_close") - F.col("first_close")) / F.col("first_close") * 100
    fell = F.col("deepest.rise") < 0
    return found.select(
        "symbol",
        "first_close",
        "last_close",
        change.alias("total_return"),
        F.when(fell, -F.col("deepest.rise")).otherwise(0.0).alias("max_drawdown"),
        F.when(fell, F.col("deepest.timestamp")).alias("trough_time"),
    )


SYMBOLS_PER_BLOCK = 256
# Below this share of the squares, the spread on common days is computed anew from differences.
CANCELLED = 1e-3
EQUAL_WITHIN = 1e-12


def _correlated(returns: pd.Series, others: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every row of one block with every row of another.

    A row is an array of day numbers and one of returns.  Missing days are
    zeros under a mask, so all sums over common days are matrix products.
    """
    first = min(int(d[0]) for side in (returns, others) for d, _ in side)
    width = max(int(d[-1]) for side in (returns, others) for d, _ in side) - first + 1

    def dense(side: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        values, mask = np.zeros((len(side), width)), np.zeros((len(side), width))
        for i, (days, x) in enumerate(side):
            # A common shift changes no correlation and keeps the squares small.
            values[i, days - first], mask[i, days - first] = x - x.mean(), 1
        return values, mask

    (x, has_x), (y, has_y) = dense(returns), dense(others)
    n = has_x @ has_y.T
    sum_x, sum_y, squares_x, squares_y = x @ has_y.T, has_x @ y.T, x**2 @ has_y.T, has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    lost = (spread_x <= CANCELLED * squares_x) | (spread_y <= CANCELLED * squares_y)
    lost |= np.minimum(spread_x, spread_y) <= width * EQUAL_WITHIN**2
    for i, j in zip(*np.nonzero(lost & (n >= 2))):
        common = (has_x[i] * has_y[j]).astype(bool)
        a, b = x[i, common], y[j, common]
        if min(np.ptp(a), np.ptp(b)) <= EQUAL_WITHIN:
            found[i, j] = np.nan
        else:
            a, b = a - a.mean(), b - b.mean()
            found[i, j] = a @ b / np.sqrt((a @ a) * (b @ b))
    return n, np.clip(found, -1, 1)


def _block_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs between the symbols of two blocks, or within one."""
    sides = [rows[rows["block"] == block] for block in key]
    series = [pd.Series(list(zip(side["days"], side["returns"]))) for side in sides]
    names = [side["symbol"].to_numpy() for side in sides]
    # Symbols are dealt by hash, so a block may be empty.
    n, found = _correlated(*series) if all(map(len, series)) else [np.zeros([len(side) for side in sides])] * 2
    i, j = np.nonzero(n >= 2)
    if key[0] == key[1]:
        i, j = i[names[0][i] < names[1][j]], j[names[0][i] < names[1][j]]
    a, b, n, found = names[0][i], names[1][j], n[i, j], found[i, j]
    swap = a > b
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    return pd.DataFrame({"symbol_a": a, "symbol_b": b, "n_days": n.astype(int), "correlation": found})


def return_correlations(bars: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK) -> DataFrame:
    """Pearson's correlation of the daily returns of all pairs of symbols.

    A pair counts the ``n_days`` on which both have a return, two at least.
    ``correlation`` is null where either's returns are all equal on them.

    Each symbol becomes one row with its returns by day, and symbols are dealt into
    blocks.  A task multiplies two blocks as matrices, so symbols are sent once for each
    other block, not for each other symbol, and a task's memory depends on the
    block size and the calendar alone.
    """
    change = (F.col("close_price") - F.col("open_price")) / F.col("open_price")
    returns = daily_open_close(bars).where("open_price <> 0").select("symbol", F.unix_date("date").alias("day"), change.alias("change"))
    days = F.sort_array(F.collect_list(F.struct("day", "change")))
    symbols = returns.groupBy("symbol").agg(days.alias("d")).select("symbol", F.col("d.day").alias("days"), F.col("d.change").alias("returns"))
    symbols = symbols.checkpoint()
    n_blocks = -(-symbols.count() // symbols_per_block)
    every = F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0)))
    dealt = symbols.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(max(n_blocks, 1))).cast("int"))
    sent = dealt.withColumn("other", F.explode(every))
    ends = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    schema = "symbol_a string, symbol_b string, n_days long, correlation double"
    return sent.groupBy(*ends).applyInPandas(_block_pairs, schema)
