"""The dashboard's data: daily measures, return treemaps and volatility grids.

Functions taking DataFrames hold the logic; the ``*_at(spark, root)`` forms run
them over the landed tables in ``root`` using the deduplicated equity bars of
a full backfill (:func:`candela.plans.equity.equity_bars`) as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.daily import (
    daily_measures,
    daily_open_close,
    daily_returns,
    daily_volatility,
)
from candela.operators.grid import volatility_grid_cells, volatility_matrix
from candela.operators.metadata import industry_enrich, list_industry, list_sectors, list_symbols, sector_enrich
from candela.operators.summary import average_return, return_labels, return_scale_bounds, scale_bound
from candela.operators.treemap import industry_rollup, sector_average_returns, sector_treemap_nodes
from candela.operators.watchlist import watchlist_resolve
from candela.plans.equity import equity_backfill_into, equity_bars_at, traded_days_at
from candela.schemas import EQUITY_BARS
from candela.session import new_run_dir
from candela.sources import bar_tables
from candela.sources.records import read_json_records, write_json_records
from candela.sources.tables import read_input

# The two constituent lists: the broad one supplies industries for the
# one-shot snapshot, the narrow one is the dashboard's default universe and
# supplies its sectors.
BROAD_LIST = "VX100"
DEFAULT_LIST = "VX50"
# The dashboard's default date range.
DEFAULT_START, DEFAULT_END = "2024-01-01", "2024-12-31"
# The range used by the fixed-range dashboard views.
RANGE_START, RANGE_END = "2024-01-03", "2024-02-15"


def _bars(spark: SparkSession, root: str, **limits) -> DataFrame:
    return equity_bars_at(spark, root, keep_date=True, **limits)


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "index_lists")


# --- daily measures -------------------------------------------------------


def daily_open_close_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_open_close(_bars(spark, root))


def daily_returns_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(_bars(spark, root))


def daily_volatility_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_volatility(_bars(spark, root))


def stored_measures(spark: SparkSession, table: str, symbols: DataFrame, start, end) -> DataFrame:
    """Daily return and volatility of ``symbols`` from a stored equity bars table."""
    bars = bar_tables.read_latest(
        spark, EQUITY_BARS, table, start, end, cluster_by=("symbol", "date"), keep_date=True, symbols=symbols
    )
    return daily_measures(bars).orderBy("symbol", "date")


def stored_daily_measures_at(spark: SparkSession, root: str) -> DataFrame:
    """Both daily measures of the default list, read from freshly stored bars."""
    table = equity_backfill_into(spark, root, new_run_dir(spark, "stored-measures")).table
    return stored_measures(spark, table, list_symbols(_lists(spark, root), DEFAULT_LIST), RANGE_START, RANGE_END)


def daily_returns_range_at(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of the default list's tickers over the fixed range."""
    syms = list_symbols(_lists(spark, root), DEFAULT_LIST)
    return daily_returns(_bars(spark, root, start=RANGE_START, end=RANGE_END, symbols=syms))


def daily_volatility_range_at(spark: SparkSession, root: str) -> DataFrame:
    """Daily volatility of the default list's tickers over the fixed range."""
    syms = list_symbols(_lists(spark, root), DEFAULT_LIST)
    return daily_volatility(_bars(spark, root, start=RANGE_START, end=RANGE_END, symbols=syms))


# --- returns summaries and treemap ------------------------------------------


def average_return_at(spark: SparkSession, root: str) -> DataFrame:
    return average_return(daily_returns(_bars(spark, root), ordered=False))


def return_scale_bounds_at(spark: SparkSession, root: str) -> DataFrame:
    return return_scale_bounds(average_return_at(spark, root))


def return_labels_at(spark: SparkSession, root: str) -> DataFrame:
    return return_labels(average_return_at(spark, root))


def sector_enrich_at(spark: SparkSession, root: str) -> DataFrame:
    return sector_enrich(_bars(spark, root).select("symbol"), _lists(spark, root), DEFAULT_LIST)


def industry_enrich_at(spark: SparkSession, root: str) -> DataFrame:
    return industry_enrich(_bars(spark, root).select("symbol"), _lists(spark, root), BROAD_LIST)


def sector_treemap_nodes_at(spark: SparkSession, root: str) -> DataFrame:
    avg = average_return_at(spark, root)
    return sector_treemap_nodes(avg, F.broadcast(list_sectors(_lists(spark, root), DEFAULT_LIST)))


def sector_average_returns_at(spark: SparkSession, root: str) -> DataFrame:
    avg = average_return_at(spark, root)
    return sector_average_returns(avg, F.broadcast(list_sectors(_lists(spark, root), DEFAULT_LIST)))


# --- volatility grid --------------------------------------------------------


def volatility_grid_cells_at(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_volatility(_bars(spark, root), ordered=False)
    return volatility_grid_cells(daily, dates=traded_days_at(spark, root)).orderBy("symbol", "date_label")


def volatility_matrix_at(spark: SparkSession, root: str) -> DataFrame:
    return volatility_matrix(daily_volatility(_bars(spark, root), ordered=False), traded_days_at(spark, root))


# --- latest-day snapshot ----------------------------------------------------


def _last_day_returns(spark: SparkSession, root: str, **limits) -> DataFrame:
    """Daily returns of the last day with a bar; only that day's versions are ranked."""
    last = traded_days_at(spark, root, **limits).select(F.max("date")).first()[0]
    return daily_returns(_bars(spark, root, **limits | {"start": last, "end": last}), ordered=False)


def latest_day_snapshot_at(spark: SparkSession, root: str) -> DataFrame:
    return _last_day_returns(spark, root)


def industry_rollup_at(spark: SparkSession, root: str) -> DataFrame:
    industries = F.broadcast(list_industry(_lists(spark, root), BROAD_LIST))
    return industry_rollup(_last_day_returns(spark, root), industries)


def industry_snapshot_treemap_at(spark: SparkSession, root: str) -> DataFrame:
    """Default-list tickers on their latest day in the default range, by industry."""
    lists = _lists(spark, root)
    syms = list_symbols(lists, DEFAULT_LIST)
    snap = _last_day_returns(spark, root, start=DEFAULT_START, end=DEFAULT_END, symbols=syms)
    return industry_rollup(snap, F.broadcast(list_industry(lists, BROAD_LIST)))


# --- dashboard requests -----------------------------------------------------


def watchlist_resolve_at(spark: SparkSession, root: str) -> DataFrame:
    lists = _lists(spark, root)
    return watchlist_resolve(read_input(spark, root, "heatmap_requests"), list_symbols(lists, DEFAULT_LIST))


def _month(c: str):
    return F.trunc(F.col(c), "MM")


def request_subset(daily: DataFrame, requests: DataFrame, watch: DataFrame) -> DataFrame:
    """The daily rows each request asks for: its tickers on its days.

    Each request's ticker list is expanded over the calendar months its range
    touches and matched with ``daily`` by an equi-join on ``(symbol, month)``;
    the exact day range is then a filter.  A hot ticker spreads over its
    months, a range far beyond the data costs one row per month, and a
    reversed range asks for nothing.
    """
    asked = (
        watch.select("request_id", "symbol")
        .join(requests.select("request_id", "start_date", "end_date"), "request_id")
        .where(F.col("start_date") <= F.col("end_date"))
        .select(
            "request_id", "symbol", "start_date", "end_date",
            F.explode(
                F.sequence(_month("start_date"), _month("end_date"), F.expr("INTERVAL 1 MONTH"))
            ).alias("month"),
        )
    )
    by_month = daily.withColumn("month", _month("date"))
    return (
        asked.join(by_month, ["symbol", "month"], "inner")
        .where(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .drop("month", "start_date", "end_date")
    )


def _requests_of(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("heatmap_type") == F.lit(kind))


def returns_request_nodes(
    daily: DataFrame, requests: DataFrame, watch: DataFrame, lists: DataFrame
) -> DataFrame:
    """Treemap nodes per returns request, each carrying its ``request_id``."""
    subset = request_subset(daily, _requests_of(requests, "returns"), watch)
    avg = average_return(subset, by=("request_id",))
    return sector_treemap_nodes(avg, F.broadcast(list_sectors(lists, DEFAULT_LIST)), by=("request_id",))


def _dashboard_inputs(spark: SparkSession, root: str):
    lists = _lists(spark, root)
    requests = read_input(spark, root, "heatmap_requests")
    watch = watchlist_resolve(requests, list_symbols(lists, DEFAULT_LIST))
    return lists, requests, watch


def _requested_bars(spark: SparkSession, root: str, requests: DataFrame, watch: DataFrame) -> DataFrame:
    """Bars of all symbols and days that any of ``requests`` asks for.

    The days are one span from the first start to the last end.
    """
    asked = requests.where("start_date <= end_date")
    start, end = asked.agg(F.min("start_date"), F.max("end_date")).first()
    return _bars(spark, root, start=start, end=end, symbols=watch.join(asked, "request_id", "left_semi"))


def returns_heatmap_requests_at(spark: SparkSession, root: str) -> DataFrame:
    lists, requests, watch = _dashboard_inputs(spark, root)
    bars = _requested_bars(spark, root, _requests_of(requests, "returns"), watch)
    daily = daily_returns(bars, ordered=False)
    return returns_request_nodes(daily, requests, watch, lists)


def returns_heatmap_bounds_at(spark: SparkSession, root: str) -> DataFrame:
    nodes = returns_heatmap_requests_at(spark, root).where(F.col("node_type") == F.lit("symbol"))
    return return_scale_bounds(nodes, by=("request_id",))


def volatility_heatmap_requests_at(spark: SparkSession, root: str) -> DataFrame:
    lists, requests, watch = _dashboard_inputs(spark, root)
    requests = _requests_of(requests, "volatility")
    daily = daily_volatility(_requested_bars(spark, root, requests, watch), ordered=False)
    subset = request_subset(daily, requests, watch)
    return volatility_grid_cells(subset, by=("request_id",))


def heatmap_request_status_at(spark: SparkSession, root: str) -> DataFrame:
    """Per request: tickers asked for, tickers with data, and ``ok``/``no_data``."""
    lists, requests, watch = _dashboard_inputs(spark, root)
    subset = request_subset(traded_days_at(spark, root), requests, watch)
    n_sym = watch.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_symbols"))
    n_data = subset.groupBy("request_id").agg(F.countDistinct("symbol").alias("n_with_data"))
    out = (
        requests.select("request_id", "heatmap_type")
        .join(n_sym, "request_id", "left")
        .join(n_data, "request_id", "left")
        .select(
            "request_id",
            "heatmap_type",
            F.coalesce("n_symbols", F.lit(0)).cast("bigint").alias("n_symbols"),
            F.coalesce("n_with_data", F.lit(0)).cast("bigint").alias("n_with_data"),
        )
    )
    return out.withColumn(
        "status", F.when(F.col("n_with_data") == 0, F.lit("no_data")).otherwise(F.lit("ok"))
    )


def dashboard_initial_view_at(spark: SparkSession, root: str) -> DataFrame:
    """The first page: default-list returns treemap over the default range."""
    lists = _lists(spark, root)
    syms = list_symbols(lists, DEFAULT_LIST)
    bars = _bars(spark, root, start=DEFAULT_START, end=DEFAULT_END, symbols=syms)
    daily = daily_returns(bars, ordered=False)
    avg = average_return(daily.withColumn("request_id", F.lit(0).cast("bigint")), by=("request_id",))
    nodes = sector_treemap_nodes(avg, F.broadcast(list_sectors(lists, DEFAULT_LIST)), by=("request_id",))
    # One row for each listed symbol and sector, so they fit in one window.
    symbols = F.when(F.col("node_type") == F.lit("symbol"), F.col("avg_return"))
    return nodes.withColumn("color_max", scale_bound(symbols, over=Window.partitionBy()))


# --- published records -------------------------------------------------------

DAILY_RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("daily_return", T.DoubleType()),
    ]
)


def result_records_json_at(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily returns as JSON records and read them back."""
    path = f"{new_run_dir(spark, 'daily-returns-json')}/daily_returns"
    write_json_records(daily_returns(_bars(spark, root)), path)
    return read_json_records(spark, DAILY_RETURNS_SCHEMA, path)


# --- bar filters ---------------------------------------------------------------


def default_list_bars_at(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bars of the default list's tickers, every day."""
    return equity_bars_at(spark, root, symbols=list_symbols(_lists(spark, root), DEFAULT_LIST))


def range_bars_at(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bars on the days of the fixed dashboard range, whole days."""
    return equity_bars_at(spark, root, start=RANGE_START, end=RANGE_END)
