"""Futures against the stock price, and one price series across contracts.

All functions read deduplicated bars: one row for each contract and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.asof import with_latest
from candela.operators.daily import with_date


def spot_basis(futures: DataFrame, spot: DataFrame) -> DataFrame:
    """Every futures bar with the latest stock price of its symbol and day.

    ``basis`` is the futures close less ``spot_close``, ``basis_pct`` the same in
    percent of it.  Stock bars with a close of 0 or less don't count.  Before the
    day's first stock bar all four columns are null.
    """
    known = with_date(spot).where(F.col("close") > 0)
    bar = F.struct("timestamp", "close")
    joined = with_latest(with_date(futures), known, ("symbol", "date"), bar, "spot")
    basis = F.col("close") - F.col("spot.close")
    return joined.select(
        "symbol",
        "expiry",
        "timestamp",
        "close",
        F.col("spot.timestamp").alias("spot_time"),
        F.col("spot.close").alias("spot_close"),
        basis.alias("basis"),
        (basis / F.col("spot.close") * 100).alias("basis_pct"),
    )


def continuous_series(futures: DataFrame) -> DataFrame:
    """One daily price series for each symbol, from its front contracts.

    The front contract of a day is the next one to expire of all that the symbol
    trades at any time.  Where the series moves on to another contract it is
    ``rolled``, and ``adjusted_close`` scales all earlier prices by the new
    contract's price over the old one's, both as of the last day before the roll.

    Bars are summed up by contract and day first.  What follows works on those
    few rows, so no symbol's minutes meet in one task.
    """
    days = (
        with_date(futures)
        .groupBy("symbol", "expiry", "date")
        .agg(
            F.max_by("close", "timestamp").alias("close"),
            F.sum("volume").alias("volume"),
            F.max_by("oi", "timestamp").alias("oi"),
        )
    )
    expiries = days.groupBy("symbol").agg(F.collect_set("expiry").alias("expiries"))
    next_expiry = F.array_min(F.filter("expiries", lambda e: e >= F.col("date")))
    front = days.join(expiries, "symbol").where(F.col("expiry") == next_expiry).drop("expiries")

    by_date = Window.partitionBy("symbol").orderBy("date")
    last = F.lag(F.struct("date", "expiry", "close")).over(by_date)
    series = front.withColumn("last", last).withColumn("rolled", F.coalesce(F.col("expiry") != F.col("last.expiry"), F.lit(False)))

    rolls = series.where("rolled").select("symbol", "expiry", F.col("date").alias("rolled_on"), "last")
    # At most a row for each day that the new contract has traded.
    earlier = days.select("symbol", "expiry", "date", F.col("close").alias("new_close"))
    priced = rolls.join(earlier, ["symbol", "expiry"]).where(F.col("date") <= F.col("last.date"))
    priced = priced.groupBy("symbol", "rolled_on").agg(
        F.max_by("new_close", "date").alias("new_close"), F.first("last.close").alias("old_close")
    )
    ratio = F.when((F.col("new_close") != 0) & (F.col("old_close") != 0), F.col("new_close") / F.col("old_close"))
    steps = priced.withColumn("ratio", F.coalesce(ratio, F.lit(1.0))).groupBy("symbol")
    steps = steps.agg(F.sort_array(F.collect_list(F.struct("rolled_on", "ratio"))).alias("rolls"))
    later = F.filter(F.coalesce("rolls", F.array()), lambda r: r["rolled_on"] > F.col("date"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, r: product * r["ratio"])
    return series.join(steps, "symbol", "left").select(
        "symbol", "date", "expiry", "close", "volume", "oi", "rolled", (F.col("close") * factor).alias("adjusted_close")
    )
