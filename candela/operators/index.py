"""An equal-weight index over a list of symbols, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.daily import with_date

BASE_LEVEL = 1000.0


def equal_weight_index(bars: DataFrame, members: DataFrame) -> DataFrame:
    """``timestamp, level, change, members, advancing, declining`` at every minute with a bar.

    A member takes part from its second day on.  Its change is measured from its
    last close before the day, and until it trades it stands there.  ``change`` is the
    plain mean over all members taking part, ``level`` carries it on from the day before.

    Members are never laid over minutes.  Each bar only gives the step by which it
    moves the mean and the counts, and steps are summed up within the day.
    """
    priced = with_date(bars).where((F.col("close") > 0) & (F.col("close") < float("inf")))
    priced = priced.join(members.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "date", "timestamp", "close")
    closes = priced.groupBy("symbol", "date").agg(F.max_by("close", "timestamp").alias("last_close"))
    base = F.lag("last_close").over(Window.partitionBy("symbol").orderBy("date")).alias("base")
    based = priced.join(closes.select("symbol", "date", base), ["symbol", "date"])

    # One row for each day: the calendar bounds these windows.
    dates = Window.orderBy("date")
    joined = closes.groupBy("symbol").agg(F.min("date").alias("date")).groupBy("date").agg(F.count("*").alias("n"))
    earlier = dates.rowsBetween(Window.unboundedPreceding, -1)
    days = closes.select("date").distinct().join(joined, "date", "left")
    days = days.select("date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("members"))

    before = F.lag("close").over(Window.partitionBy("symbol", "date").orderBy("timestamp"))
    based = based.withColumn("before", F.coalesce(before, "base"))
    up = lambda c: (F.col(c) > F.col("base")).cast("long")
    down = lambda c: (F.col(c) < F.col("base")).cast("long")
    steps = based.groupBy("date", "timestamp").agg(
        F.sum((F.col("close") - F.col("before")) / F.col("base")).alias("moved"),
        F.sum(up("close") - up("before")).alias("up"),
        F.sum(down("close") - down("before")).alias("down"),
    )
    so_far = Window.partitionBy("date").orderBy("timestamp")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    minutes = steps.join(days, "date").select(
        "date",
        "timestamp",
        (1 + F.coalesce(F.try_divide(total("moved"), F.col("members")), F.lit(0.0))).alias("change"),
        "members",
        total("up").alias("advancing"),
        total("down").alias("declining"),
    )
    closing = minutes.groupBy("date").agg(F.max_by("change", "timestamp").alias("closing"))
    start = F.coalesce(F.product("closing").over(earlier), F.lit(1.0)) * BASE_LEVEL
    started = minutes.join(closing.select("date", start.alias("start")), "date")
    return started.select("timestamp", (F.col("start") * F.col("change")).alias("level"), "change", "members", "advancing", "declining")
