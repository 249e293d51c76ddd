"""Option chains at the end of each day: open interest and implied volatility.

All functions read deduplicated bars: one row for each contract and minute.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from candela.operators.asof import with_latest
from candela.operators.daily import with_date

CHAIN = ("exchange", "symbol", "expiry")
CONTRACT = (*CHAIN, "strike", "opt_type")

# A price this close to what the option is worth at no or at endless volatility tells nothing.
PRICE_MARGIN = 0.001


def chain_open_interest(options: DataFrame) -> DataFrame:
    """The open interest of every contract on every day that its chain trades.

    A contract that does not trade on a day keeps its last open interest, and
    ``oi_time`` says when that was.  ``put_call_ratio`` is that of the whole
    chain on the day, null while no call has open interest.

    Each day of a contract is valid until its next one, and is repeated for the
    chain's days in between; the chain's days are a short list.
    """
    days = with_date(options).groupBy(*CONTRACT, "date").agg(
        F.max_by("oi", "timestamp").alias("oi"), F.max("timestamp").alias("oi_time")
    )
    until = F.lead("date").over(Window.partitionBy(*CONTRACT).orderBy("date"))
    traded = days.groupBy(*CHAIN).agg(F.collect_set("date").alias("dates"))
    held = days.withColumn("until", until).withColumnRenamed("date", "since").join(traded, list(CHAIN))
    valid = F.filter("dates", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    rows = held.select(*CONTRACT, F.explode(valid).alias("date"), "oi", "oi_time")
    chain_day = Window.partitionBy(*CHAIN, "date")
    side = lambda kind: F.sum(F.when(F.col("opt_type") == kind, F.col("oi")).otherwise(0)).over(chain_day)
    return rows.select(
        *CHAIN, "date", "strike", "opt_type", "oi", "oi_time", F.try_divide(side("PE"), side("CE")).alias("put_call_ratio")
    )


_erfc = np.frompyfunc(math.erfc, 1, 1)


def _out_of_money_price(low: np.ndarray, high: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Black's price of the option that is worth nothing now.

    ``low`` and ``high`` are the lower and the higher of forward and strike,
    ``spread`` is volatility times the root of time.
    """
    normal = lambda x: _erfc(-x / math.sqrt(2)).astype(float) / 2
    middle = np.log(low / high) / spread
    return low * normal(middle + spread / 2) - high * normal(middle - spread / 2)


def implied_spread(low: np.ndarray, high: np.ndarray, price: np.ndarray) -> np.ndarray:
    """The ``spread`` at which :func:`_out_of_money_price` is ``price``, for whole arrays.

    The price grows with the spread.  Newton's steps are taken while they stay inside
    the bracket known so far, else the bracket is halved.
    """
    below, above = np.zeros_like(price), np.ones_like(price)
    while (short := _out_of_money_price(low, high, above) < price).any():
        above = np.where(short, 2 * above, above)
    spread = above / 2
    for _ in range(200):
        off = _out_of_money_price(low, high, spread) - price
        below, above = np.where(off < 0, spread, below), np.where(off < 0, above, spread)
        d1 = np.log(low / high) / spread + spread / 2
        slope = low * np.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            step = spread - off / slope
        following = np.where((step > below) & (step < above), step, (below + above) / 2)
        done = np.abs(following - spread) <= 1e-9 * spread
        spread = following
        if done.all():
            break
    return spread


@F.pandas_udf(DoubleType())
def _volatility(forward: pd.Series, strike: pd.Series, years: pd.Series, time_value: pd.Series) -> pd.Series:
    known = time_value.notna().to_numpy()
    out = np.full(len(forward), np.nan)
    if known.any():
        f, k, t, value = (x.to_numpy(float)[known] for x in (forward, strike, years, time_value))
        out[known] = implied_spread(np.minimum(f, k), np.maximum(f, k), value) / np.sqrt(t)
    return pd.Series(out)  # NaN becomes null


def implied_volatility(options: DataFrame, futures: DataFrame) -> DataFrame:
    """The volatility that each contract's last price of the day implies, by Black's formula.

    ``forward`` is the latest futures price of the same expiry at that time.
    ``iv`` is a fraction a year (0.25 for 25 %), and null without a forward, at
    expiry, and for prices at their lower or upper bound.

    A call and a put of one strike share their time value, so the solver always
    works on the side that is out of the money, where no digits cancel.
    """
    last = with_date(options).groupBy(*CONTRACT, "date").agg(
        F.max_by("close", "timestamp").alias("close"), F.max("timestamp").alias("timestamp")
    )
    priced = with_latest(last, with_date(futures), ("symbol", "expiry", "date"), F.struct("close"), "future")
    forward, strike, close = F.col("future.close"), F.col("strike").cast("double"), F.col("close")
    by_type = lambda call, put: F.when(F.col("opt_type") == "CE", call).when(F.col("opt_type") == "PE", put)
    gain, most = by_type(forward - strike, strike - forward), by_type(forward, strike)
    worth_now = F.greatest(gain, F.lit(0.0))
    years = F.date_diff("expiry", "date") / 365
    solvable = (
        (forward > 0) & (strike > 0) & (years > 0) & gain.isNotNull()
        & (close > worth_now + PRICE_MARGIN) & (close < most - PRICE_MARGIN)
    )
    value = F.when(solvable, close - worth_now)
    return priced.select(*CONTRACT, "date", "close", forward.alias("forward"), _volatility(forward, strike, years, value).alias("iv"))


INDEX_DAYS = 30


def volatility_index(options: DataFrame) -> DataFrame:
    """The volatility that each underlying's whole chain expects over the next 30 days.

    Every chain gives the expected variance up to its expiry, from the prices of
    all options that are out of the money, weighted by the distance of their
    strikes.  The last expiry within 30 days and the first one beyond are interpolated.
    Days without both have no row; ``volatility`` is in percent a year, and null
    where the interpolated variance is negative.

    Strikes and prices are compared as whole hundredths, so ties are exact.
    """
    cents = lambda c: F.round(F.col(c) * 100).cast("long")
    last = with_date(options).where("strike > 0").groupBy(*CONTRACT, "date").agg(F.max_by("close", "timestamp").alias("close"))
    priced = last.withColumns({"price": cents("close"), "k": cents("strike")}).where("price > 0 and date < expiry")
    side = lambda kind: F.max(F.when(F.col("opt_type") == kind, F.col("price")))
    strikes = priced.groupBy(*CHAIN, "date", "k").agg(side("CE").alias("call"), side("PE").alias("put"))

    chain = Window.partitionBy(*CHAIN, "date")
    gap = F.col("call") - F.col("put")
    closest = F.min(F.when(gap.isNotNull(), F.struct(F.abs(gap), "k", gap.alias("gap")))).over(chain)
    strikes = strikes.withColumn("closest", closest).withColumn("forward", F.col("closest.k") + F.col("closest.gap"))
    middle = F.max(F.when(gap.isNotNull() & (F.col("k") <= F.col("forward")), F.col("k"))).over(chain)
    strikes = strikes.withColumn("middle", middle)
    price = (
        F.when(F.col("k") == F.col("middle"), (F.col("call") + F.col("put")) / 2)
        .when(F.col("k") < F.col("middle"), F.col("put"))
        .when(F.col("k") > F.col("middle"), F.col("call"))
    )
    used = strikes.withColumn("price", price).where("price is not null")
    by_strike = chain.orderBy("k")
    below, above = F.lag("k").over(by_strike), F.lead("k").over(by_strike)
    both = below.isNotNull() & above.isNotNull()
    width = F.coalesce(above, F.col("k")) - F.coalesce(below, F.col("k"))
    used = used.withColumn("width", F.when(both, width / 2).otherwise(width.cast("double")))
    variance = 2 * F.sum(F.col("width") * F.col("price") / F.col("k") / F.col("k")) - F.pow(F.first("forward") / F.first("middle") - 1, F.lit(2))
    chains = used.groupBy(*CHAIN, "date").agg(variance.alias("variance"), F.count("*").alias("n")).where("n >= 2")

    ahead = F.date_diff("expiry", "date")
    found = F.struct("expiry", ahead.alias("days"), "variance")
    days = chains.groupBy("exchange", "symbol", "date").agg(
        F.max(F.when(ahead <= INDEX_DAYS, found)).alias("near"), F.min(F.when(ahead > INDEX_DAYS, found)).alias("next")
    )
    share = (INDEX_DAYS - F.col("near.days")) / (F.col("next.days") - F.col("near.days"))
    expected = F.col("near.variance") + share * (F.col("next.variance") - F.col("near.variance"))
    volatility = F.when(expected >= 0, 100 * F.sqrt(expected * 365 / INDEX_DAYS))
    return days.where("near is not null and next is not null").select(
        "exchange",
        "symbol",
        "date",
        F.col("near.expiry").alias("near_expiry"),
        F.col("next.expiry").alias("next_expiry"),
        volatility.alias("volatility"),
    )
