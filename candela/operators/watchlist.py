"""Typed dashboard ticker lists turned into clean tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.text import is_blank, strip_unicode_space


def watchlist_resolve(requests: DataFrame, universe: DataFrame) -> DataFrame:
    """``request_id, symbol, source`` with no repeats.

    A null, empty or whitespace-only list selects every ``universe`` ticker as
    stored (``default``).  Otherwise the list is split on commas, each item is
    stripped of Unicode whitespace and upper-cased, and empty items are
    dropped (``typed``); unknown tickers are kept.  ``universe`` is a fixed
    constituent list, so its ticker array is a bounded scalar.
    """
    default = universe.select(F.array_sort(F.collect_set("symbol"))).scalar()
    typed = F.transform(
        F.split(F.col("symbols_raw"), ","), lambda s: F.upper(strip_unicode_space(s))
    )
    blank = is_blank(F.col("symbols_raw"))
    items = requests.select(
        "request_id",
        F.when(blank, F.lit("default")).otherwise(F.lit("typed")).alias("source"),
        F.when(blank, F.coalesce(default, F.array())).otherwise(typed).alias("items"),
    )
    return (
        items.select("request_id", F.explode("items").alias("symbol"), "source")
        .where(F.col("symbol") != F.lit(""))
        .distinct()
    )
