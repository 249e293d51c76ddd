"""Latest-version selection: one row per key, the best stored version wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(version: Sequence[str]) -> list[Column]:
    """Sort expressions that put the winning version first.

    Each version column is compared descending, and a null is lower than any
    value.
    """
    return [F.col(c).desc_nulls_last() for c in version]


def latest_version(
    df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the best version of every ``key``.

    Rows are ranked inside each key by ``version``; the remaining columns break
    any leftover tie so that the result is deterministic.  ``cluster_by`` names
    columns that are functions of the key (the trading date of a bar, say):
    the rows are hash-partitioned on them first and the window also partitions
    on them, so a following aggregation on those columns reuses the same
    shuffle instead of adding one.  Spark plans the filter on ``row_number``
    as a group limit, which trims candidates before the sort finishes.
    """
    rest = [c for c in df.columns if c not in key and c not in version]
    order = version_order(version) + [F.col(c).asc_nulls_first() for c in rest]
    parts = list(cluster_by) + [k for k in key if k not in cluster_by]
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*parts).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
