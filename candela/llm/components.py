"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.corpus import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``.

    ``component`` is the smallest id reachable.  Each round hangs every id's
    larger neighbours on its smallest one, then its smaller ones, so chains
    shorten by half or more; the rounds stop when no link changes.  Each round
    is a written table and works on links only, never on all pairs of a group.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(ordered.distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        large = both.withColumn("m", least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = F.min("b").over(Window.partitionBy("a"))
        small = large.distinct().withColumn("m", least)
        hung = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = written(hung.where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
