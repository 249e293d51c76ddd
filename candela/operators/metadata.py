"""Constituent-list metadata: company, sector and industry per listed ticker.

The lists are small, fixed-size dimension tables (about 150 rows in all), so
the joins here broadcast them.  When a ticker is listed twice, the row that
comes later in the file (highest ``row_pos``) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SECTOR = "Other"


def latest_list_rows(lists: DataFrame, list_name: str | None = None) -> DataFrame:
    """One row per ``(list_name, symbol)``: the one with the highest ``row_pos``."""
    df = lists if list_name is None else lists.where(F.col("list_name") == F.lit(list_name))
    return df.groupBy("list_name", "symbol").agg(
        F.max_by(F.struct("company_name", "industry"), "row_pos").alias("r")
    ).select("list_name", "symbol", "r.company_name", "r.industry")


def symbol_metadata(lists: DataFrame) -> DataFrame:
    """``list_name, symbol, company, sector, industry`` per listed ticker.

    Symbols are kept exactly as stored.  The lists carry no sector column, so
    the sector is always ``Other``; an empty industry becomes null.
    """
    return latest_list_rows(lists).select(
        "list_name",
        "symbol",
        F.col("company_name").alias("company"),
        F.lit(DEFAULT_SECTOR).alias("sector"),
        F.nullif(F.col("industry"), F.lit("")).alias("industry"),
    )


def list_symbols(lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct ``symbol`` values of one list, exactly as stored."""
    return lists.where(F.col("list_name") == F.lit(list_name)).select("symbol").distinct()


def list_industry(lists: DataFrame, list_name: str) -> DataFrame:
    """``symbol, industry`` from one list; an empty industry becomes null."""
    return latest_list_rows(lists, list_name).select(
        "symbol", F.nullif(F.col("industry"), F.lit("")).alias("industry")
    )


def industry_enrich(symbols: DataFrame, lists: DataFrame, list_name: str = "VX100") -> DataFrame:
    """``symbol, industry`` from ``list_name``; unknown tickers stay null."""
    ind = F.broadcast(list_industry(lists, list_name))
    return symbols.select("symbol").distinct().join(ind, "symbol", "left")


def list_sectors(lists: DataFrame, list_name: str = "VX50") -> DataFrame:
    """``symbol, sector`` for every ticker of ``list_name`` with a known industry."""
    return list_industry(lists, list_name).where(F.col("industry").isNotNull()).select(
        "symbol", F.col("industry").alias("sector")
    )


def sector_enrich(symbols: DataFrame, lists: DataFrame, list_name: str = "VX50") -> DataFrame:
    """``symbol, sector`` from the industry column of ``list_name``.

    Unknown tickers and missing industries get ``Other``.
    """
    ind = F.broadcast(list_industry(lists, list_name))
    return (
        symbols.select("symbol")
        .distinct()
        .join(ind, "symbol", "left")
        .select("symbol", F.coalesce("industry", F.lit(DEFAULT_SECTOR)).alias("sector"))
    )
