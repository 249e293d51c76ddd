"""One store of equity, futures and options bars whose tables change together.

Each release replaces the months that have new bars, in all three tables.  The new
months are written beside the old ones, and one entry in the store's log moves the
readers of all tables at once (:mod:`candela.sources.generations`).  A run that
stops before that leaves the earlier release whole, and the next run starts over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.latest import latest_version
from candela.plans.derivatives import with_month
from candela.plans.equity import delivered_days, plan_equity_load, read_equity_inputs, rows_of_days
from candela.schemas import EQUITY_BARS, FUTURES_BARS, OPTIONS_BARS, BarTable
from candela.session import new_run_dir, work_root
from candela.sources import bar_tables, generations
from candela.sources.generations import GENERATION, read_parquet_or_empty
from candela.sources.tables import read_input

TABLES = {"equity": EQUITY_BARS, "futures": FUTURES_BARS, "options": OPTIONS_BARS}
SOURCES = {"futures": "future_bars", "options": "option_bars"}


def read_released(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The bars of table ``name`` in the store's current release, one row for each."""
    spec = TABLES[name]
    stored = read_parquet_or_empty(spark, spec.schema().add(GENERATION, T.StringType()), f"{store}/{name}")
    month = F.concat(F.lit(f"{name}/"), F.col("yyyymm"))
    return stored.where(F.col(GENERATION) == generations.followed(spark, f"{store}/{generations.LOG}", month)).drop(GENERATION)


def _new_equity_rows(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, DataFrame | None]:
    requests, dump, candles = read_equity_inputs(spark, root)
    days = bar_tables.not_recorded(delivered_days(plan_equity_load(requests, dump), candles), EQUITY_BARS, table).checkpoint()
    return days, None if days.isEmpty() else rows_of_days(days, candles)


def _new_derivative_rows(spark: SparkSession, root: str, name: str, table: str) -> tuple[DataFrame, DataFrame | None]:
    spec = TABLES[name]
    rows = with_month(read_input(spark, root, SOURCES[name])).withColumn("day", F.to_date("timestamp"))
    digests = bar_tables.day_digests(rows, spec.load_unit, spec.stored_columns)
    days = bar_tables.not_recorded(digests, spec, table).checkpoint()
    return days, None if days.isEmpty() else rows.join(days.select("load_id", "day"), ["load_id", "day"], "left_semi")


def _write_months(spark: SparkSession, store: str, name: str, rows: DataFrame, spec: BarTable, generation: str) -> list[str]:
    """Write the months of ``rows`` anew: their released bars and the new ones, latest versions only."""
    months = [r[0] for r in rows.select("yyyymm").distinct().collect()]
    released = read_released(spark, store, name).where(F.col("yyyymm").isin(months))
    both = released.unionByName(rows.select(*released.columns))
    bar_tables.write_generation(latest_version(both, spec.key, spec.version), spec, f"{store}/{name}", F.lit(generation))
    return [f"{name}/{month}" for month in months]


def release(spark: SparkSession, root: str, store: str) -> bool:
    """Take up everything landed in ``root`` since the last release; False if nothing is new.

    What is new is told by contents (see :func:`candela.sources.bar_tables.day_digests`),
    so more rows under a known load count too.  Loads are recorded after the switch:
    a run that stops in between takes the same rows up again, which changes no bar.
    """
    work_root(spark)
    generation = generations.fresh()
    replaced: list[str] = []
    loaded = []
    for name, spec in TABLES.items():
        table = f"{store}/{name}"
        days, rows = _new_equity_rows(spark, root, table) if name == "equity" else _new_derivative_rows(spark, root, name, table)
        if rows is not None:
            replaced += _write_months(spark, store, name, rows, spec, generation)
            loaded.append((days, spec, table))
    if replaced:
        generations.follow(spark, f"{store}/{generations.LOG}", replaced, generation)
    for days, spec, table in loaded:
        bar_tables.record_days(days, spec, generation, table)
    return bool(replaced)


def manifest(spark: SparkSession, store: str) -> DataFrame:
    """Bars, symbols, times and volume of every released table and month."""
    parts = [
        read_released(spark, store, name)
        .groupBy(F.lit(name).alias("table"), "yyyymm")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.countDistinct("symbol").alias("n_symbols"),
            F.min("timestamp").alias("first_bar"),
            F.max("timestamp").alias("last_bar"),
            F.sum("volume").alias("volume"),
        )
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def market_store_release_at(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of a fresh store after its first release."""
    store = new_run_dir(spark, "market-store")
    release(spark, root, store)
    return manifest(spark, store)
