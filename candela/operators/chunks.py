"""Fetch-window planning: split a request's date range into vendor-sized chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days the vendor serves per candle request, by candle interval.
FETCH_STEP_DAYS = {
    "minute": 30,
    "hour": 400,
    "day": 2000,
    "3minute": 90,
    "5minute": 90,
    "10minute": 90,
    "15minute": 180,
    "30minute": 180,
    "60minute": 400,
}


def fetch_step_days(interval):
    """Chunk length in days for an interval column; null for unknown intervals."""
    pairs = [F.lit(x) for kv in FETCH_STEP_DAYS.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), interval)


def date_chunk_plan(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fetch chunk: ``request_id, chunk_no, chunk_start, chunk_end``.

    Chunks start every ``b`` days from ``from_date`` while inside the range and
    end at ``min(start + b, to_date)``, so neighbours share their boundary day.
    A reversed range or an unknown interval gives no chunks.  Columns named in
    ``keep`` are carried along.
    """
    step = fetch_step_days(F.col("interval"))
    n_days = F.datediff("to_date", "from_date") + F.lit(1)
    offsets = F.when(
        step.isNotNull() & (F.col("from_date") <= F.col("to_date")),
        F.sequence(F.lit(0), n_days - F.lit(1), step),
    )
    exploded = requests.select(
        "request_id", *keep, "from_date", "to_date", step.alias("step"),
        F.posexplode(offsets).alias("chunk_no", "offset"),
    )
    start = F.date_add("from_date", F.col("offset"))
    return exploded.select(
        "request_id",
        *keep,
        F.col("chunk_no").cast("int").alias("chunk_no"),
        start.alias("chunk_start"),
        F.least(F.date_add(start, F.col("step")), F.col("to_date")).alias("chunk_end"),
    )


def chunk_days(chunks: DataFrame) -> DataFrame:
    """``request_id, [kept columns], day`` for every day a request's chunks cover.

    Boundary days that two chunks share are produced twice and collapsed.
    """
    kept = [c for c in chunks.columns if c not in ("request_id", "chunk_no", "chunk_start", "chunk_end")]
    return chunks.select(
        "request_id", *kept, F.explode(F.sequence("chunk_start", "chunk_end")).alias("day")
    ).distinct()
