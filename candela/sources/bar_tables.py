"""Month-partitioned Parquet bar tables that keep every delivered version.

Loads only ever append.  Each stored row carries the columns that rank its
versions (``fetched_at``, and ``load_id`` for derivatives), so readers pick
the latest version of every key with one window, and compaction can later
replace a month by only those rows (:mod:`candela.sources.generations`).

What a load has stored is recorded in the table's ``_loads`` folder once its rows are
written: for each unit of the load (a ticker, a delivery) and day the number of
rows and a digest of their contents.  A later load appends only the days whose
contents are not recorded.  A load that stopped half-way stores identical rows again; they
rank equal, so every read and every compaction gives the same result as a
single clean load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.calendar import yyyymm
from candela.operators.latest import latest_version
from candela.schemas import BarTable
from candela.sources import generations
from candela.sources.generations import GENERATION, read_parquet_or_empty

LOAD_LOG = "_loads"


def _generation_log(path: str) -> str:
    return f"{path}/{generations.LOG}"


def read_stored(
    spark: SparkSession,
    spec: BarTable,
    path: str,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Every stored row, versions included, optionally limited to ``months``."""
    schema = spec.schema().add(GENERATION, T.StringType())
    df = read_parquet_or_empty(spark, schema, path)
    if months is not None:
        df = df.where(F.col("yyyymm").isin(*[int(m) for m in months]))
    now = generations.followed(spark, _generation_log(path), F.col("yyyymm"))
    return df.where(F.col(GENERATION) == now).select(*spec.stored_columns)


def month_bounds(start, end) -> Column:
    """Partition filter: the ``yyyymm`` values from ``start`` to ``end``."""
    lo = yyyymm(F.lit(start).cast("date"))
    hi = yyyymm(F.lit(end).cast("date"))
    return F.col("yyyymm").between(lo, hi)


def read_latest(
    spark: SparkSession,
    spec: BarTable,
    path: str,
    start=None,
    end=None,
    cluster_by: Sequence[str] = (),
    keep_date: bool = False,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """The latest version of every bar, optionally for days ``start..end``.

    ``symbols(symbol)`` limits the read to its symbols, repeats and unknown
    ones allowed; they too are dropped before the ranking.

    The day range becomes a ``yyyymm`` partition filter plus a timestamp range
    on the key, so only the overlapping months are listed and the rest of the
    filter reaches the Parquet row groups.  Both filters are on key columns,
    so they may run before the version ranking.  ``cluster_by`` is passed to
    :func:`latest_version`; ``date`` may appear in it.  Without it the rows are dealt
    out by key before they are sorted, as a split of well packed files holds too many.
    """
    df = read_stored(spark, spec, path)
    if start is not None and end is not None:
        s = F.lit(start).cast("date")
        e = F.lit(end).cast("date")
        df = df.where(month_bounds(start, end)).where(
            (F.col("timestamp") >= s.cast("timestamp_ntz"))
            & (F.col("timestamp") < F.date_add(e, 1).cast("timestamp_ntz"))
        )
    if symbols is not None:
        df = df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    if "date" in cluster_by:
        df = df.withColumn("date", F.to_date("timestamp"))
    latest = latest_version(df, spec.key, spec.version, cluster_by=cluster_by or spec.key)
    cols = list(spec.columns) + (["date"] if keep_date and "date" in cluster_by else [])
    return latest.select(*cols)


def write_generation(rows: DataFrame, spec: BarTable, path: str, generation: Column) -> None:
    """Write distinct rows grouped by ``spec.write_cluster`` and sorted by key in each file.

    One shuffle on the cluster columns serves both: equal rows meet in one task,
    and a task writes only a few month partitions.  A cluster is one ticker's
    month (for derivatives, of one expiry, for options of one strike), so even a
    ticker that trades every minute stays small.  The sort serves both too: it brings
    equal rows together and can spill, so a task holds its rows once at most.
    """
    # As the window sorts by these columns in this order, the files' sort adds no second one.
    order = list(dict.fromkeys([*spec.partition_by, GENERATION, *spec.sort_columns]))
    every = list(dict.fromkeys([*order, *spec.stored_columns]))
    equal = Window.partitionBy(*every).orderBy(every[-1])
    (
        rows.select(*spec.stored_columns)
        .withColumn(GENERATION, generation)
        .repartition(*spec.write_cluster)
        .withColumn("_repeat", F.row_number().over(equal))
        .where(F.col("_repeat") == 1)
        .drop("_repeat")
        .sortWithinPartitions(*order)
        .write.mode("append")
        .partitionBy(*spec.partition_by, GENERATION)
        .parquet(path)
    )


def append_rows(rows: DataFrame, spec: BarTable, path: str) -> None:
    """Append rows to the table, every version kept and exact repeats dropped."""
    spark = rows.sparkSession
    write_generation(rows, spec, path, generations.followed(spark, _generation_log(path), F.col("yyyymm")))


def day_digests(rows: DataFrame, unit: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``(*unit, day, rows, digest)``: what ``rows`` hold for each unit and day.

    The digest adds up hashes of the ``values``, so it does not depend on the
    order of the rows.  Both halves of a hash are summed apart, which cannot overflow.
    """
    # Hashing skips nulls, so their places are hashed too.
    hashed = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    low, high = hashed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(hashed, 32)
    return rows.groupBy(*unit, "day").agg(
        F.count(F.lit(1)).alias("rows"), F.xxhash64(F.sum(low), F.sum(high)).alias("digest")
    )


def recorded_days(spark: SparkSession, spec: BarTable, path: str) -> DataFrame:
    """``(batch, *unit, day, rows, digest)`` for everything recorded as stored."""
    return read_parquet_or_empty(spark, spec.load_log_schema(), f"{path}/{LOAD_LOG}")


def not_recorded(days: DataFrame, spec: BarTable, path: str) -> DataFrame:
    """Those of ``days`` whose contents no load has stored yet."""
    done = recorded_days(days.sparkSession, spec, path).drop("batch").distinct()
    return days.join(done, [*spec.load_unit, "day", "rows", "digest"], "left_anti")


def record_days(days: DataFrame, spec: BarTable, batch: str, path: str) -> None:
    """Record ``days`` as stored by ``batch``."""
    log = days.withColumn("batch", F.lit(batch)).select(*spec.load_log_schema().names)
    log.coalesce(1).write.mode("append").parquet(f"{path}/{LOAD_LOG}")


def months_with_superseded_rows(
    spark: SparkSession, spec: BarTable, path: str, months: Sequence[int] | None = None
) -> list[int]:
    """Months that store more than one row for some key.

    Only ``months`` are inspected when given (the months a load just wrote,
    say), so the check costs what was loaded rather than the whole table.
    The result is a list of month numbers, bounded by the calendar.
    """
    stored = read_stored(spark, spec, path, months)
    dup = stored.groupBy("yyyymm", *spec.key).count().where(F.col("count") > 1)
    return sorted(r[0] for r in dup.select("yyyymm").distinct().collect())


def compact(
    spark: SparkSession, spec: BarTable, path: str, months: Sequence[int] | None = None
) -> list[int]:
    """Replace every month that holds superseded rows by its latest versions only.

    The new rows are written beside the old ones, and readers move to all
    replaced months in one step, so a compaction that stops at any point changes
    no read.  Months without superseded rows are not touched, and a second run
    finds nothing to do.  ``months`` limits the check to those months.  Returns
    the replaced months.
    """
    months = months_with_superseded_rows(spark, spec, path, months)
    if not months:
        return []
    stored = read_stored(spark, spec, path, months)
    generation = generations.fresh()
    latest = latest_version(stored, spec.key, spec.version, cluster_by=spec.key)
    write_generation(latest, spec, path, F.lit(generation))
    generations.follow(spark, _generation_log(path), months, generation)
    return months
