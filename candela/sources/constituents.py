"""Index constituent lists as published: CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names of a published constituent file, mapped to table columns.
CSV_COLUMNS = {
    "Company Name": "company_name",
    "Industry": "industry",
    "Symbol": "symbol",
    "Series": "series",
    "ISIN Code": "isin_code",
}


def read_constituent_csv(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read one constituent file into the ``index_lists`` layout.

    Every column is read as a string and selected by header name; a missing
    optional column becomes null.  ``row_pos`` grows with the position in
    the file: generated ids increase within a split and from one split to
    the next, so the last row of a repeated ticker has the highest one.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = [
        (F.col(f"`{src}`") if src in raw.columns else F.lit(None).cast(T.StringType())).alias(dst)
        for src, dst in CSV_COLUMNS.items()
    ]
    return raw.select(
        F.lit(list_name).alias("list_name"),
        F.monotonically_increasing_id().alias("row_pos"),
        *cols,
    ).select("list_name", "row_pos", "symbol", "company_name", "industry", "series", "isin_code")
