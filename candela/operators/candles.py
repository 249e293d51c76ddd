"""Landed vendor candles: time parsing, defects, and conforming to bar rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.calendar import (
    CANDLE_TIME_PATTERN,
    date_label,
    epoch_minutes,
    trade_date,
    wall_time,
    yyyymm,
)

CANDLE_VALUES = ("open", "high", "low", "close", "volume")


def candle_timestamps(candles: DataFrame) -> DataFrame:
    """One row per distinct candle time string with its derived calendar keys."""
    times = candles.select("date").distinct()
    ts = wall_time("date")
    return times.select(
        "date",
        ts.alias("timestamp"),
        trade_date(ts).alias("trade_date"),
        yyyymm(ts).alias("yyyymm"),
        date_label(trade_date(ts)).alias("date_label"),
    )


def candle_anomalies(candles: DataFrame) -> DataFrame:
    """Candles that cannot be stored cleanly, with the first defect found.

    ``bad_date``: the time is not ``yyyy-MM-dd HH:mm:ss`` plus an offset, or
    names no real instant; ``nonpositive_price``: a price is at most 0;
    ``null_volume``: the volume is missing.  Repeated rows are all reported.
    """
    bad_date = ~F.coalesce(F.col("date").rlike(CANDLE_TIME_PATTERN), F.lit(False)) | wall_time(
        "date"
    ).isNull()
    nonpositive = F.least("open", "high", "low", "close") <= 0
    reason = (
        F.when(bad_date, F.lit("bad_date"))
        .when(nonpositive, F.lit("nonpositive_price"))
        .when(F.col("volume").isNull(), F.lit("null_volume"))
    )
    return (
        candles.select(
            "instrument_token", "date", "open", "high", "low", "close", "volume", "fetched_at",
            reason.alias("reason"),
        ).where(F.col("reason").isNotNull())
    )


def with_wall_time(candles: DataFrame) -> DataFrame:
    """Add ``timestamp`` (local wall time) and ``day`` (its date) to candles."""
    ts = wall_time("date")
    return candles.withColumn("timestamp", ts).withColumn("day", trade_date(ts))


def covered_candles(coverage: DataFrame, candles: DataFrame) -> DataFrame:
    """Candles of each covering ``(symbol, exchange, instrument_token, day)``.

    This is the landed-file form of fetching a token's candles for a set of
    days: a hash join on ``(instrument_token, day)``, so even a ticker that
    trades every minute spreads over one join key per day.  Each candle keeps
    its ``fetched_at`` as its version.
    """
    c = with_wall_time(candles).where(F.col("timestamp").isNotNull())
    joined = c.join(coverage, ["instrument_token", "day"], "inner")
    return joined.select(
        "symbol", "instrument_token", "exchange", "timestamp",
        *CANDLE_VALUES, "fetched_at", "day",
    )


def fetch_minute_keys(requests: DataFrame) -> DataFrame:
    """Both whole minutes a request's one-minute fetch window can touch.

    A fetch of a request made at ``t`` lands in ``[t, t + 1 minute)``, which
    overlaps the minute of ``t`` and the next one; joining on these minute
    keys turns the time-window match into an equi-join.
    """
    m = epoch_minutes("requested_at")
    return requests.withColumn("fetch_minute", F.explode(F.array(m, m + F.lit(1))))


def fetched_by_requests(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Candles each request fetched: its token, within a minute of ``requested_at``.

    ``requests`` carries ``request_id, symbol, exchange, instrument_token,
    requested_at``.  The result keeps the candle's ``date`` string and its
    wall-time ``day``.
    """
    keyed = fetch_minute_keys(requests)
    c = with_wall_time(candles).where(F.col("timestamp").isNotNull()).withColumn(
        "fetch_minute", epoch_minutes("fetched_at")
    )
    return (
        c.join(keyed, ["instrument_token", "fetch_minute"], "inner")
        .where(
            (F.col("fetched_at") >= F.col("requested_at"))
            & (F.col("fetched_at") < F.col("requested_at") + F.expr("INTERVAL 1 MINUTE"))
        )
        .select(
            "request_id", "symbol", "instrument_token", "exchange", "timestamp", "day", "date",
            *CANDLE_VALUES,
        )
    )


def request_fetch(requests: DataFrame, days: DataFrame, candles: DataFrame) -> DataFrame:
    """Each loading request's own fetch, conformed, exact repeats removed.

    ``days`` is ``request_id, day``: a candle belongs to a request when the
    request fetched it and its wall time falls on one of the request's days.
    Candles equal in time string and all values collapse, whatever their
    fetch time.
    """
    hit = fetched_by_requests(requests, candles).join(days, ["request_id", "day"], "left_semi")
    # ticker, token and exchange are fixed per request and the wall time is a
    # function of the time string, so a plain distinct drops exactly the
    # repeats and stays a hash aggregation
    return (
        hit.select(
            "request_id", "symbol", "instrument_token", "exchange", "date", "timestamp", *CANDLE_VALUES
        )
        .distinct()
        .drop("date")
    )


def candle_day_range(start, end) -> Column:
    """A filter on raw candle time strings for the days ``start..end``.

    Well-formed time strings sort like their dates, so this string range keeps
    every candle of those days; it reaches the Parquet scan, unlike a filter
    on the parsed wall time.  Rows it lets through are still checked exactly.
    """
    lo = dt.date.fromisoformat(str(start))
    hi = dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)
    return (F.col("date") >= F.lit(lo.isoformat())) & (F.col("date") < F.lit(hi.isoformat()))
