"""Gaps in the stored minutes of trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_START = "09:15"
SESSION_MINUTES = 375  # the last one starts at 15:29


def session_gaps(covered: DataFrame, bars: DataFrame) -> DataFrame:
    """The stretches of session minutes without a bar, for each ``covered(symbol, day)``.

    Only days on which any symbol has a bar are checked.  A covered day without bars is
    one gap of the whole session.

    Gaps lie between neighbouring bars.  Marks just before and after the session
    close the day, so its first and last gap need no case of their own, and no
    list of minutes is ever made.
    """
    minutes, hour = SESSION_START.split(":")[::-1]
    opening = int(hour) * 60 + int(minutes)
    at = F.hour("timestamp") * 60 + F.minute("timestamp") - opening
    present = bars.select("symbol", F.to_date("timestamp").alias("date"), at.alias("minute"))
    days = covered.select("symbol", F.col("day").alias("date")).distinct().join(present.select("date").distinct(), "date", "left_semi")
    marks = days.select("symbol", "date", F.explode(F.array(F.lit(-1), F.lit(SESSION_MINUTES))).alias("minute"))
    inside = present.where(F.col("minute").between(0, SESSION_MINUTES - 1))
    following = F.lead("minute").over(Window.partitionBy("symbol", "date").orderBy("minute"))
    gaps = inside.unionByName(marks).withColumn("missing", following - F.col("minute") - 1).where("missing > 0")
    start = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.lit(opening + 1) + F.col("minute"))
    return gaps.select(
        "symbol",
        "date",
        start.alias("gap_start"),
        (start + F.make_dt_interval(mins=F.col("missing") - 1)).alias("gap_end"),
        F.col("missing").cast("long").alias("missing_minutes"),
    )
