"""Symbol-by-date volatility grids, long and wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.calendar import date_label


def volatility_grid_cells(daily: DataFrame, by: tuple[str, ...] = (), dates: DataFrame | None = None) -> DataFrame:
    """``[*by], symbol, date_label, volatility`` for every symbol x date.

    Symbols and dates are those present in ``daily`` (within each ``by``
    group); ``daily`` holds one row per ``[*by], symbol, date``.  One
    aggregation gathers each symbol's values into a date-keyed map, whose size
    is bounded by the trading calendar, and each symbol is expanded over its
    group's sorted date list with a lookup in that map, so no join on
    ``(symbol, date)`` is needed.  A missing pair gets a null.

    A group's dates are gathered on the way, over the same shuffle.  Without
    ``by`` that would take all rows into one task, so the list comes from
    ``dates(date)``, repeats allowed, where the caller knows a cheaper way than ``daily``.
    """
    if by:
        daily = daily.withColumn("dates", F.collect_set("date").over(Window.partitionBy(*by)))
        listed = F.array_sort(F.first("dates"))
    else:
        listed = (daily if dates is None else dates).select(F.array_sort(F.collect_set("date"))).scalar()
    values = F.map_from_entries(F.collect_list(F.struct("date", "volatility")))
    symbols = daily.groupBy(*by, "symbol")
    if by:
        cells = symbols.agg(values.alias("vals"), listed.alias("dates"))
    else:
        cells = symbols.agg(values.alias("vals")).withColumn("dates", listed)
    return cells.select(*by, "symbol", F.explode("dates").alias("date"), "vals").select(
        *by,
        "symbol",
        date_label("date").alias("date_label"),
        F.try_element_at("vals", F.col("date")).alias("volatility"),
    )


def volatility_matrix(daily: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """One row per symbol and one ``yyyy-MM-dd`` column per date, gaps null.

    The column names are the sorted distinct ``dates(date)``, by default those of
    ``daily``, collected to the driver; their number is bounded by the trading
    calendar, not by the data size.
    """
    named = (daily if dates is None else dates).select(date_label("date").alias("date_label")).distinct()
    labels = [r[0] for r in named.orderBy("date_label").collect()]
    return (
        daily.select("symbol", date_label("date").alias("date_label"), "volatility")
        .groupBy("symbol")
        .pivot("date_label", labels)
        .agg(F.first("volatility"))
        .orderBy("symbol")
    )
