"""Replacing whole partitions of a Parquet table in one step.

Every partition (a month of bars, a day of statistics) has generations, each in a
folder of its own.  Readers follow one generation of each partition.  To replace
partitions, a job writes their new rows under a fresh generation, which nobody reads yet,
and then adds one file to the table's log that names it for all of them.  That
file appears whole or not at all, so a job that stops at any point leaves either the
old rows or the new ones.

Folders that are no longer followed stay for readers that still use them.
:func:`retired` lists them for the storage's own clean-up.  One job at a time may
write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENERATION = "generation"
FIRST = "0"
LOG = "_generations"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.StringType(), True),
        T.StructField("generation", T.StringType(), True),
        T.StructField("step", T.LongType(), True),
    ]
)


def read_parquet_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The Parquet folder at ``path``, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            # The limit lets Spark see that there is nothing to run.
            return spark.createDataFrame([], schema).limit(0)
        raise


def followed(spark: SparkSession, log: str, partition: Column) -> Column:
    """The generation that readers of ``partition`` follow now.

    The log is read once, here; it has one entry for each replaced month or day.
    As an expression of the partition columns alone, a filter on it prunes folders.
    """
    latest = read_parquet_or_empty(spark, LOG_SCHEMA, log).groupBy("partition").agg(F.max_by("generation", "step"))
    entries = latest.collect()
    if not entries:
        return F.lit(FIRST)
    known = F.create_map(*[F.lit(x) for entry in entries for x in entry])
    return F.coalesce(F.try_element_at(known, partition.cast("string")), F.lit(FIRST))


def fresh() -> str:
    """A name for a generation that no earlier job, stopped ones included, has used."""
    return uuid.uuid4().hex


def follow(spark: SparkSession, log: str, partitions: Iterable[object], generation: str) -> None:
    """Let readers follow ``generation`` in all of ``partitions`` from now on."""
    last = read_parquet_or_empty(spark, LOG_SCHEMA, log).select(F.max("step")).first()[0] or 0
    entries = [(str(p), generation, last + 1) for p in partitions]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def retired(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """``(partition, generation)`` of the stored folders that no new reader follows."""
    stored = spark.read.parquet(path).select(F.col(partition).cast("string").alias("partition"), F.col(GENERATION).cast("string"))
    now = followed(spark, f"{path}/{LOG}", F.col("partition"))
    return stored.distinct().where(F.col(GENERATION) != now)
