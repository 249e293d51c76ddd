"""Coarser bars from one-minute bars over fixed-width, epoch-aligned windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bar interval names and their widths in seconds.  'w' and 'mo' are fixed
# durations of 5 and 21 days, not calendar weeks or months.
INTERVAL_SECONDS = {
    "s": 1,
    "30s": 30,
    "m": 60,
    "3m": 3 * 60,
    "5m": 5 * 60,
    "10m": 10 * 60,
    "15m": 15 * 60,
    "30m": 30 * 60,
    "h": 60 * 60,
    "4h": 4 * 60 * 60,
    "d": 24 * 60 * 60,
    "w": 5 * 24 * 60 * 60,
    "mo": 21 * 24 * 60 * 60,
}


def resample_bars(bars: DataFrame, interval: str) -> DataFrame:
    """``symbol, window_start, window_end, open, high, low, close, volume, n_bars``.

    Windows are ``[start, start + width)`` tiling wall-clock time from
    1970-01-01 00:00:00; only windows holding a bar appear.  ``open`` comes
    from the earliest bar, ``close`` from the latest, ``volume`` sums the
    non-null volumes (null when all are null).  The window is computed on
    ``timestamp_ntz`` values, so the session time zone plays no part.

    ``bars`` are minute bars, or resampled bars of a width that divides this one:
    then each stands for the ``n_bars`` in it.
    """
    width = INTERVAL_SECONDS[interval]
    finer = "n_bars" in bars.columns
    time = "window_start" if finer else "timestamp"
    w = F.window(time, f"{width} seconds")
    return (
        bars.groupBy("symbol", w.alias("w"))
        .agg(
            F.min_by("open", time).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", time).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("n_bars" if finer else F.lit(1)).alias("n_bars"),
        )
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open", "high", "low", "close", "volume", "n_bars",
        )
    )


def resample_all(bars: DataFrame, narrowest: int = 60) -> DataFrame:
    """Bars of every interval of ``narrowest`` seconds or more, tagged by ``interval``.

    Minute bars are read once.  Each interval is made from the widest finer one
    that divides it, so most of them only see a few bars for each day.  Every
    interval is checkpointed, as others are made from it.
    """
    made: dict[str, DataFrame] = {}
    for name, width in sorted(INTERVAL_SECONDS.items(), key=lambda x: x[1]):
        if width >= narrowest:
            finer = [x for x in made if width % INTERVAL_SECONDS[x] == 0]
            made[name] = resample_bars(made[finer[-1]] if finer else bars, name).checkpoint()
    parts = [rows.select(F.lit(name).alias("interval"), "*") for name, rows in made.items()]
    return reduce(DataFrame.unionByName, parts)
