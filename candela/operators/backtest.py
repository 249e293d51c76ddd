"""Backtests of moving-average crossovers over whole price histories."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.daily import with_date

AVERAGES = (5, 10, 20, 50, 100, 200)
BLOCK = 20_000  # bars of one symbol that a window sorts together


def crossover_backtest(bars: DataFrame, averages: Sequence[int] = AVERAGES, block: int = BLOCK) -> DataFrame:
    """What holding each symbol while its fast average is above the slow one would have paid.

    One row for each symbol and pair of ``averages``, given in bars, if it has more
    bars than the slow one.  ``strategy_factor`` multiplies the moves of all steps
    held, ``hold_factor`` is the move of the whole time.  ``trades`` counts the
    purchases.  Averages compare as whole hundredths; there are no costs.

    A bar's place in its symbol's history comes from the numbers of bars of each
    day.  Histories are then cut into blocks that begin with the last bars of the
    block before, as many as the slowest average needs, so no task holds a whole one.
    """
    priced = with_date(bars).where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("symbol", "date", "timestamp", "close")
    earlier = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = priced.groupBy("symbol", "date").agg(F.count("*").alias("n"))
    days = days.select("symbol", "date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("symbol", "date").orderBy("timestamp"))
    placed = priced.withColumn("place", in_day).join(days, ["symbol", "date"]).withColumn("place", F.col("place") + F.col("before"))

    lookback = max(averages) + 2
    own = F.floor((F.col("place") - 1) / block)
    lent = F.when((F.col("place") - 1) % block >= block - lookback, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = placed.select("symbol", "place", "close", own.alias("own"), F.explode(lent).alias("block"))
    order = Window.partitionBy("symbol", "block").orderBy("place")
    cents = F.round(F.col("close") * 100).cast("long")
    sums = F.struct(*[F.sum(cents).over(order.rowsBetween(1 - n, 0)).alias(f"s{n}") for n in averages])
    known = dealt.withColumn("sums", sums)
    known = known.withColumns(
        {"last": F.lag("sums", 1).over(order), "previous": F.lag("sums", 2).over(order), "from": F.lag("close").over(order)}
    ).where("block = own")

    pairs = list(combinations(sorted(averages), 2))
    totals = []
    for fast, slow in pairs:
        above = lambda at: F.col(at)[f"s{fast}"] * slow > F.col(at)[f"s{slow}"] * fast
        held = (F.col("place") > slow) & above("last")
        bought = held & ~((F.col("place") > slow + 1) & above("previous"))
        totals += [
            F.coalesce(F.product(F.when(held, F.col("close") / F.col("from"))), F.lit(1.0)).alias(f"f{fast}_{slow}"),
            F.count_if(held).alias(f"h{fast}_{slow}"),
            F.count_if(bought).alias(f"t{fast}_{slow}"),
        ]
    starts = [F.max(F.when(F.col("place") == n, F.col("close"))).alias(f"c{n}") for n in averages]
    found = known.groupBy("symbol").agg(F.max("place").alias("n"), F.max_by("close", "place").alias("end"), *starts, *totals)
    rows = [
        F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            F.col(f"f{fast}_{slow}").alias("strategy_factor"),
            (F.col("end") / F.col(f"c{slow}")).alias("hold_factor"),
            F.col(f"h{fast}_{slow}").alias("bars_held"),
            F.col(f"t{fast}_{slow}").alias("trades"),
        )
        for fast, slow in pairs
    ]
    return found.select("symbol", "n", F.inline(F.array(*rows))).where("n > slow").drop("n")
