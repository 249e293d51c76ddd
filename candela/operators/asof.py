"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, others: DataFrame, on: Sequence[str], found: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the value ``found`` of the latest row of ``others``.

    That row has the same ``on`` columns and a ``timestamp`` at or before the
    row's own.  Without one, ``name`` is null; no row is lost or doubled.

    Both tables are laid into one, sorted by time within ``on``, and the latest
    value is carried forward.  So the join costs one shuffle and one sort, and never
    compares times pair by pair.  ``on`` should hold the date, which keeps every
    group to one day.
    """
    mine = rows.select(*on, "timestamp", F.struct(*rows.columns).alias("_row"), F.lit(1).alias("_side"))
    theirs = others.select(*on, "timestamp", found.alias("_found"), F.lit(0).alias("_side"))
    upto = Window.partitionBy(*on).orderBy("timestamp", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = mine.unionByName(theirs, allowMissingColumns=True).withColumn(name, F.last("_found", ignorenulls=True).over(upto))
    return carried.where(F.col("_side") == 1).select("_row.*", name)
