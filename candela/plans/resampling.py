"""Coarser bars from the deduplicated one-minute equity bars."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.resample import INTERVAL_SECONDS, resample_all, resample_bars
from candela.plans.equity import equity_bars_at
from candela.session import work_root

SOURCE_BAR_SECONDS = 60


def resampled_at(spark: SparkSession, root: str, interval: str) -> DataFrame:
    """``interval`` bars of every symbol from the backfilled minute bars."""
    return resample_bars(equity_bars_at(spark, root), interval)


def sub_minute_bars_at(spark: SparkSession, root: str) -> DataFrame:
    """The declared sub-minute intervals ``s`` and ``30s`` over minute bars.

    Minute bars hold no detail inside the minute, so each of these windows
    contains at most the one bar starting in it: the result is every minute
    bar labelled with the finer window that contains its start time, tagged
    with ``interval``.  Nothing is interpolated.
    """
    bars = equity_bars_at(spark, root)
    parts = [
        resample_bars(bars, name).select(F.lit(name).alias("interval"), "*")
        for name, secs in INTERVAL_SECONDS.items()
        if secs < SOURCE_BAR_SECONDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


bars_3m_at = partial(resampled_at, interval="3m")
bars_5m_at = partial(resampled_at, interval="5m")
bars_10m_at = partial(resampled_at, interval="10m")
bars_15m_at = partial(resampled_at, interval="15m")
bars_30m_at = partial(resampled_at, interval="30m")
bars_hour_at = partial(resampled_at, interval="h")
bars_4h_at = partial(resampled_at, interval="4h")
bars_day_at = partial(resampled_at, interval="d")
bars_week_at = partial(resampled_at, interval="w")
bars_month_at = partial(resampled_at, interval="mo")


def all_intervals_at(spark: SparkSession, root: str) -> DataFrame:
    """Bars of every declared interval of a minute or more, tagged by interval."""
    work_root(spark)
    return resample_all(equity_bars_at(spark, root), SOURCE_BAR_SECONDS)
