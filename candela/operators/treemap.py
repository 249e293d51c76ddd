"""Treemap node tables: symbols under sectors or industries, with parent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.numeric import mean_of_hundredths
from candela.functions.tickers import return_label


def sector_treemap_nodes(
    averages: DataFrame, sectors: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """``[*by], node_type, id, label, parent, value, avg_return``.

    ``averages`` holds ``[*by], symbol, avg_return``; ``sectors`` maps
    ``symbol`` to ``sector`` (a symbol without one goes under ``Other``).
    Every symbol becomes a node under its sector with value 1; every sector
    with a member becomes a root node whose value is its member count and
    whose ``avg_return`` is the mean of the members' non-null averages.  Both
    levels come out of one grouping-sets aggregation, so the averages are
    computed once.
    """
    tagged = averages.join(sectors, "symbol", "left").withColumn(
        "sector", F.coalesce("sector", F.lit("Other"))
    )
    keys = [*by, "sector", "symbol"]
    rolled = tagged.rollup(*keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("value"),
        F.avg("avg_return").alias("avg_return"),
    )
    is_symbol = F.col("gid") == 0
    return rolled.where(F.col("gid") <= 1).select(
        *by,
        F.when(is_symbol, F.lit("symbol")).otherwise(F.lit("sector")).alias("node_type"),
        F.when(is_symbol, F.col("symbol")).otherwise(F.col("sector")).alias("id"),
        F.when(is_symbol, return_label(F.col("symbol"), F.col("avg_return")))
        .otherwise(F.col("sector"))
        .alias("label"),
        F.when(is_symbol, F.col("sector")).otherwise(F.lit("")).alias("parent"),
        F.col("value").cast("bigint").alias("value"),
        "avg_return",
    )


def sector_average_returns(averages: DataFrame, sectors: DataFrame) -> DataFrame:
    """``sector, n_symbols, n_with_return, mean_return`` over all symbols."""
    return (
        averages.join(sectors, "symbol", "left")
        .withColumn("sector", F.coalesce("sector", F.lit("Other")))
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("n_symbols"),
            F.count("avg_return").alias("n_with_return"),
            F.avg("avg_return").alias("mean_return"),
        )
    )


def industry_rollup(snapshot: DataFrame, industries: DataFrame) -> DataFrame:
    """``date, level, industry, symbol, weight, daily_return`` for one day.

    ``snapshot`` holds the daily returns of a single date; ``industries``
    holds ``symbol, industry`` with null shown as ``Other``.  A rollup over
    ``(industry, symbol)`` gives the symbol rows (weight 1, their return) and
    the industry rows (member count, mean of non-null member returns) in one
    aggregation; the grand total is dropped.
    """
    df = snapshot.join(industries, "symbol", "left").withColumn(
        "industry", F.coalesce("industry", F.lit("Other"))
    )
    rolled = df.rollup("industry", "symbol").agg(
        F.grouping_id().alias("gid"),
        F.max("date").alias("date"),
        F.count(F.lit(1)).alias("weight"),
        mean_of_hundredths(F.col("daily_return")).alias("daily_return"),
    )
    return rolled.where(F.col("gid") < 3).select(
        "date",
        F.when(F.col("gid") == 0, F.lit("symbol")).otherwise(F.lit("industry")).alias("level"),
        "industry",
        F.when(F.col("gid") == 0, F.col("symbol")).alias("symbol"),
        "weight",
        "daily_return",
    )
