"""Reading the corpus tables and writing work tables between steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candela.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` (documents, pages, benchmark, ...) in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet in the shared work folder and read it back.

    Cuts the lineage at a point that several later steps read, and survives
    the loss of executors.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
