"""File exchange formats: JSON result records and CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, named by column, nulls written as null.

    Dates are written as ``yyyy-MM-dd``; doubles keep every digit needed to
    read back the same value.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json_records(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Read JSON records back with an explicit schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").json(path)


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Replace the CSV snapshot at ``path``; the first line is the header."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


# Nulls are written as empty unquoted fields and empty strings as "".  Reading
# with a null marker that cannot occur in the text (NUL) keeps the two apart.
_NO_NULL_MARKER = "\u0000"


def read_csv_snapshot(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Read a CSV snapshot with its header and an explicit schema.

    Empty unquoted fields read as null and quoted empty strings as empty
    strings, so a snapshot reads back exactly as it was written.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", _NO_NULL_MARKER)
        .option("escape", '"')
        .option("multiLine", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("mode", "FAILFAST")
        .csv(path)
    )
