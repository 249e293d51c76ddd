"""Physical plans: no Python evaluation, partial aggregation, one shuffle per daily measure."""

import os
import re

import pytest

from candela.plans import dashboard, derivatives, equity
from compare import diff_rows

PLANS = {
    "daily_returns": dashboard.daily_returns_at,
    "daily_volatility": dashboard.daily_volatility_at,
    "returns_heatmap_requests": dashboard.returns_heatmap_requests_at,
    "volatility_heatmap_requests": dashboard.volatility_heatmap_requests_at,
    "request_candles": equity.request_candles_at,
    "derivative_load_reconciliation": derivatives.derivative_load_reconciliation_at,
}


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_in_plans(spark, data_dir, name):
    plan = physical(PLANS[name](spark, os.path.join(data_dir, "sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_daily_measure_reuses_the_dedup_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(dashboard.daily_volatility_at(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # the window that keeps the latest version and the daily aggregation share
    # one hash partitioning on (symbol, date); the other exchange is the final sort
    hashed = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(symbol#\d+, date#\d+", line)]
    assert len(hashed) == 1
    agg_to_window = plan.split("partial_stddev_pop")[1].split("Window [row_number()")[0]
    assert "Exchange" not in agg_to_window
    assert "partial_avg" in plan and "partial_stddev_pop" in plan


def test_results_do_not_depend_on_partitions_or_zone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    base = dashboard.daily_returns_at(spark, root).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = dashboard.daily_returns_at(spark, root).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    a, b = diff_rows(other, base, list(base.columns), tol=0.0)
    assert not a and not b


def test_ranged_queries_push_the_day_range_to_the_candle_scan(spark, data_dir):
    df = dashboard.daily_returns_range_at(spark, os.path.join(data_dir, "sf0.001"))
    plan = physical(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "fetched_at" in line]
    assert scans and all("GreaterThanOrEqual(date,2024-01-03)" in line for line in scans)
    assert all("LessThan(date,2024-02-16)" in line for line in scans)


SINGLE_PASS = {
    "latest_day_snapshot": dashboard.latest_day_snapshot_at,
    "industry_rollup": dashboard.industry_rollup_at,
    "industry_snapshot_treemap": dashboard.industry_snapshot_treemap_at,
    "volatility_grid_cells": dashboard.volatility_grid_cells_at,
    "volatility_matrix": dashboard.volatility_matrix_at,
    "volatility_heatmap_requests": dashboard.volatility_heatmap_requests_at,
    "returns_heatmap_requests": dashboard.returns_heatmap_requests_at,
    "dashboard_initial_view": dashboard.dashboard_initial_view_at,
    "sector_average_returns": dashboard.sector_average_returns_at,
}


@pytest.mark.parametrize("name", sorted(SINGLE_PASS))
def test_candles_are_scanned_and_ranked_once(spark, data_dir, name):
    plan = physical(SINGLE_PASS[name](spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "fetched_at" in line]
    assert len(scans) == 1
    assert plan.count("_version_rank") and len(re.findall(r"Window \[row_number\(\)", plan)) == 1


def test_symbols_are_filtered_before_the_ranking(spark, data_dir):
    plan = physical(dashboard.default_list_bars_at(spark, os.path.join(data_dir, "sf0.001")))
    assert "LeftSemi" not in plan.split("Window [row_number()")[0]
