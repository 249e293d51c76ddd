"""Futures and options minute bars: versioned loads, restarts, compaction.

Each delivery of bars carries a ``load_id``; a bar may arrive late, twice in
one load, or again in a later load with another close.  Loads are appended to
a month-partitioned table (futures also by expiry) and the latest version of
each key wins on read: the latest ``fetched_at``, then the greatest
``load_id``, then the greatest close, volume, open interest, open, high and
low.  Nothing is dropped for arriving late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.calendar import yyyymm
from candela.operators.latest import latest_version
from candela.schemas import FUTURES_BARS, OPTIONS_BARS, BarTable
from candela.session import new_run_dir, work_root
from candela.sources import bar_tables
from candela.sources.tables import read_input

SOURCES = {"future_bars": FUTURES_BARS, "option_bars": OPTIONS_BARS}


@dataclass
class LoadRun:
    table: str
    batches_written: int
    finished: bool


def with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("yyyymm", yyyymm("timestamp"))


def run_bar_loads(
    spark: SparkSession,
    bars: DataFrame,
    spec: BarTable,
    table: str,
    *,
    loads_per_batch: int | None = None,
    max_batches: int | None = None,
) -> LoadRun:
    """Append everything in ``bars`` that ``table`` has not stored yet, oldest load first.

    The table's load log holds a digest of each load's bars of each day.  Days
    with other contents are appended, whatever was delivered under their load
    before, and equal ones are skipped.  So a rerun resumes at the first unfinished
    load, and a load may arrive in parts, at different times, in any order.

    ``loads_per_batch`` loads go into one write (``None``: all pending loads at
    once) and are then recorded; ``max_batches`` stops after that many writes.
    Several batches are first dealt out by :func:`dealt_batches`.
    """
    work_root(spark)
    rows = with_month(bars).withColumn("day", F.to_date("timestamp"))
    delivered = bar_tables.day_digests(rows, spec.load_unit, spec.stored_columns)
    pending = bar_tables.not_recorded(delivered, spec, table)
    batch = F.lit(0)
    if loads_per_batch:
        # One row for each load and day, never for each bar.
        batch = F.floor((F.dense_rank().over(Window.orderBy("load_id")) - 1) / loads_per_batch)
    pending = pending.withColumn("batch_no", batch).checkpoint()
    last = pending.select(F.max("batch_no")).first()[0]
    n_batches = 0 if last is None else last + 1
    stop = n_batches if max_batches is None else min(max_batches, n_batches)
    # The days are few beside the bars, so they go to the bars.
    wanted = F.broadcast(pending.where(F.col("batch_no") < stop).select("load_id", "day", "batch_no"))
    rows = rows.join(wanted, ["load_id", "day"])
    if stop > 1:
        rows = dealt_batches(rows, new_run_dir(spark, spec.name + "-batches"))
    for i in range(stop):
        days = pending.where(F.col("batch_no") == i)
        bar_tables.append_rows(rows.where(F.col("batch_no") == i), spec, table)
        bar_tables.record_days(days, spec, str(i), table)
    return LoadRun(table, stop, stop == n_batches)


def dealt_batches(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written once to ``path`` with a folder for each ``batch_no``.

    A batch then reads its own folder, where it would otherwise search all rows
    again.  Like checkpoints, the folders are left to the clean-up of the working folder.
    """
    rows.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def latest_bars(bars: DataFrame, spec: BarTable) -> DataFrame:
    """The winning version of every key of ``bars``, without storing anything."""
    return latest_version(with_month(bars).select(*spec.stored_columns), spec.key, spec.version).select(
        *spec.columns
    )


def load_reconciliation(bars: DataFrame, spec: BarTable, table_name: str) -> DataFrame:
    """``table, load_id, fetched_at, delivered, distinct_keys, surviving, superseded``.

    ``surviving`` counts the load's keys whose winning version came from
    this load.  Keys are first reduced per load, so each count is a two-level
    aggregation with map-side combining rather than a distinct over raw rows.
    """
    per_key = bars.groupBy("load_id", *spec.key).agg(F.count(F.lit(1)).alias("n"))
    per_load = per_key.groupBy("load_id").agg(
        F.sum("n").alias("delivered"), F.count(F.lit(1)).alias("distinct_keys")
    )
    fetched = bars.groupBy("load_id").agg(F.max("fetched_at").alias("fetched_at"))
    winners = latest_version(bars, spec.key, spec.version)
    surviving = winners.groupBy("load_id").agg(F.count(F.lit(1)).alias("surviving"))
    out = per_load.join(fetched, "load_id").join(surviving, "load_id", "left")
    return out.select(
        F.lit(table_name).alias("table"),
        "load_id",
        "fetched_at",
        F.col("delivered").cast("bigint").alias("delivered"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.coalesce("surviving", F.lit(0)).cast("bigint").alias("surviving"),
        (F.col("distinct_keys") - F.coalesce("surviving", F.lit(0))).cast("bigint").alias("superseded"),
    )


# --- runs over the landed tables --------------------------------------------


def _load_at(spark: SparkSession, root: str, source: str, name: str, **kwargs) -> tuple[str, BarTable]:
    spec = SOURCES[source]
    table = f"{new_run_dir(spark, name)}/{spec.name}"
    run_bar_loads(spark, read_input(spark, root, source), spec, table, **kwargs)
    return table, spec


def futures_bars_load_at(spark: SparkSession, root: str) -> DataFrame:
    table, spec = _load_at(spark, root, "future_bars", "futures-load")
    return bar_tables.read_latest(spark, spec, table)


def options_bars_load_at(spark: SparkSession, root: str) -> DataFrame:
    table, spec = _load_at(spark, root, "option_bars", "options-load")
    return bar_tables.read_latest(spark, spec, table)


def _restart_at(spark: SparkSession, root: str, source: str, stop_after: int) -> DataFrame:
    spec = SOURCES[source]
    table = f"{new_run_dir(spark, source + '-restart')}/{spec.name}"
    bars = read_input(spark, root, source)
    run_bar_loads(spark, bars, spec, table, loads_per_batch=10, max_batches=stop_after)
    run_bar_loads(spark, bars, spec, table, loads_per_batch=10)
    return bar_tables.read_latest(spark, spec, table)


def futures_bars_load_restart_at(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    return _restart_at(spark, root, "future_bars", stop_after)


def options_bars_load_restart_at(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    return _restart_at(spark, root, "option_bars", stop_after)


def _compaction_at(spark: SparkSession, root: str, source: str) -> DataFrame:
    table, spec = _load_at(spark, root, source, source + "-compaction")
    bar_tables.compact(spark, spec, table)
    return bar_tables.read_stored(spark, spec, table).select(*spec.columns)


def futures_bars_compaction_at(spark: SparkSession, root: str) -> DataFrame:
    return _compaction_at(spark, root, "future_bars")


def options_bars_compaction_at(spark: SparkSession, root: str) -> DataFrame:
    return _compaction_at(spark, root, "option_bars")


def derivative_load_reconciliation_at(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        load_reconciliation(read_input(spark, root, src), spec, src) for src, spec in SOURCES.items()
    ]
    return parts[0].unionByName(parts[1])
