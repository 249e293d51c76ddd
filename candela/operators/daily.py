"""Per symbol and trading day: first and last bar, return and volatility.

All three read deduplicated bars (one row per ``(symbol, timestamp)``) and
aggregate by ``(symbol, date)`` with partial (map-side) aggregation, so a
ticker that trades every minute costs one small group per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.calendar import trade_date
from candela.functions.numeric import ratio_percent


def with_date(bars: DataFrame) -> DataFrame:
    """Add ``date``, the calendar date of the bar's wall time, if missing."""
    return bars if "date" in bars.columns else bars.withColumn("date", trade_date("timestamp"))


def daily_open_close(bars: DataFrame, series: Sequence[str] = ("symbol",)) -> DataFrame:
    """``symbol, date, first_bar, last_bar, open_price, close_price, n_bars``.

    ``open_price`` is the close of the day's first bar, not its open.  ``series``
    names what sets one price series apart: a futures contract's symbol and expiry.
    """
    return (
        with_date(bars)
        .groupBy(*series, "date")
        .agg(
            F.min("timestamp").alias("first_bar"),
            F.max("timestamp").alias("last_bar"),
            F.min_by("close", "timestamp").alias("open_price"),
            F.max_by("close", "timestamp").alias("close_price"),
            F.count(F.lit(1)).alias("n_bars"),
        )
    )


def daily_returns(bars: DataFrame, ordered: bool = True, series: Sequence[str] = ("symbol",)) -> DataFrame:
    """``symbol, date, open_price, close_price, daily_return``.

    The return runs from the first bar's close to the last bar's close in
    percent, rounded half to even to two decimals; null when the first close
    is 0.  With ``ordered`` the rows are sorted by symbol, then date; leave it
    off when the result feeds another aggregation or join.
    """
    oc = daily_open_close(bars, series)
    ret = ratio_percent(F.col("close_price") - F.col("open_price"), F.col("open_price"))
    out = oc.select(*series, "date", "open_price", "close_price", ret.alias("daily_return"))
    return out.orderBy(*series, "date") if ordered else out


def daily_volatility(bars: DataFrame, ordered: bool = True) -> DataFrame:
    """``symbol, date, volatility``: population std-dev of closes over their mean.

    In percent, rounded half to even to two decimals; null for a zero mean.
    It measures the dispersion of prices, not of returns.
    """
    agg = (
        with_date(bars)
        .groupBy("symbol", "date")
        .agg(F.stddev_pop("close").alias("sd"), F.avg("close").alias("mean"))
    )
    out = agg.select("symbol", "date", ratio_percent(F.col("sd"), F.col("mean")).alias("volatility"))
    return out.orderBy("symbol", "date") if ordered else out


def daily_measures(bars: DataFrame) -> DataFrame:
    """``symbol, date, open_price, close_price, daily_return, volatility`` in one pass.

    The columns of :func:`daily_returns` and :func:`daily_volatility`, unordered.
    """
    day = with_date(bars).groupBy("symbol", "date")
    found = day.agg(
        F.min_by("close", "timestamp").alias("open_price"),
        F.max_by("close", "timestamp").alias("close_price"),
        F.stddev_pop("close").alias("sd"),
        F.avg("close").alias("mean"),
    )
    change = F.col("close_price") - F.col("open_price")
    return found.select(
        "symbol",
        "date",
        "open_price",
        "close_price",
        ratio_percent(change, F.col("open_price")).alias("daily_return"),
        ratio_percent(F.col("sd"), F.col("mean")).alias("volatility"),
    )


def in_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Rows whose ``column`` lies from ``start`` to ``end`` inclusive."""
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def latest_day(df: DataFrame) -> DataFrame:
    """Rows on the largest ``date`` of the whole input; empty for empty input."""
    last = df.select(F.max("date")).scalar()
    return df.where(F.col("date") == last)
