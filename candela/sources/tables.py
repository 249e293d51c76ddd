"""Readers for the landed input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.schemas import INPUTS


def input_path(root: str, name: str) -> str:
    """Location of input ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed input table with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(input_path(root, name))


def read_inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, root, n) for n in names]
