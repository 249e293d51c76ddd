"""Mixing sources to target weights: how often each document enters a training mix.

The sizes of all documents are shared out to the sources by weight.  A source may be
repeated a few times at most; what it cannot fill goes to the others.  Whole
repeats take every document.  For the part of a repeat that is left, a document is taken when
its hash lies under its source's threshold.

Thresholds come from histograms instead of a sort: sizes are summed by source and
bucket of the hash, the bucket in which the budget runs out is divided into finer
buckets, and so on, while all other documents are left alone.  The same hashes
serve every budget, so a smaller mix is always part of a larger one.

Everything runs as DataFrame expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.corpus import read_table, written

MAX_REPEATS = 3
LEVELS = 3
BITS = 12  # of the hash for each level; 36 bits part even billions of documents

SPACES = " \t\n\x0b\x0c\r"


def n_words(text: Column) -> Column:
    """Number of words; each becomes one character, so long texts need no array."""
    marks = F.regexp_replace(F.btrim(text, F.lit(SPACES)), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources(source_size, weight, ...)`` with ``target``, its share of ``budget``.

    Without a budget, the sum of all sizes is shared.  No target exceeds
    ``max_repeats`` times the source's size; the rest is shared again by weight
    until every source is under its limit.  That raises all other targets to one
    common level for each unit of weight, and the level is the greatest that any
    set of full sources gives.  The window holds one row per source.
    """
    most = max_repeats * F.col("source_size")
    by_need = Window.orderBy(F.try_divide(most.cast("double"), F.col("weight")).asc_nulls_last(), "weight")
    full = F.sum(most).over(by_need.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) if budget is None else F.lit(budget)
    level = F.try_divide((total - F.coalesce(full, F.lit(0))).cast("double"), open_weight)
    leveled = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return leveled.withColumn("target", F.least(most.cast("double"), F.col("level") * F.col("weight"))).drop("level")


def hash_thresholds(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(key, threshold)``: documents with a smaller ``place`` fill ``wanted(key, rest)``.

    Only sources that want a part of their documents have a row.  The document at
    the limit is taken when that comes closer to what is wanted.
    """
    bounds = wanted.where("rest > 0").select("key", "rest", F.lit(0).cast("long").alias("bucket"))
    for level in range(LEVELS - 1, -1, -1):
        inside = sizes.withColumn("bucket", F.shiftright("place", BITS * (level + 1))).join(bounds, ["key", "bucket"])
        finer = F.shiftright("place", BITS * level).alias("bucket")
        sums = inside.groupBy("key", "rest", finer).agg(F.sum("size").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("key").orderBy("bucket"))
        cut = sums.withColumn("before", upto - F.col("n")).where("before < rest and before + n >= rest")
        bounds = cut.select("key", (F.col("rest") - F.col("before")).alias("rest"), "bucket", "n")
        last, bounds = bounds, bounds.drop("n")
    return last.select("key", (F.col("bucket") + F.when(2 * F.col("rest") >= F.col("n"), 1).otherwise(0)).alias("threshold"))


def mixed(docs: DataFrame, weights: DataFrame, budget: float | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` counts the words, ``taken`` those that the mix takes, repeats
    included: a whole multiple of ``size``, ``max_repeats`` at most.  The sum for a
    source misses its ``target`` by half a document at most.  ``weights`` has a
    ``weight`` for each ``source``; one without it gives nothing.

    Null texts have no words, and a null source is a source of its own.  Rows
    with equal ids and texts are taken or left together.  The choice depends on
    ids and texts alone, so reruns agree.  Other columns are left out.
    """
    width = 64 - BITS * LEVELS
    key = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias("key")
    sizes = docs.select(
        "doc_id",
        "source",
        key("source"),
        n_words(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), width).alias("place"),
    )
    sizes = written(sizes, "document-sizes")
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weights = weights.select(key("source"), "weight")
    sources = sources.join(weights, "key", "left").fillna(0, "weight")
    targets = source_targets(sources, budget, max_repeats)
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("repeats", repeats).withColumn("rest", F.expr("target - repeats * source_size"))
    targets = written(targets, "source-targets")
    plan = targets.join(hash_thresholds(sizes, targets), "key", "left").fillna(0, "threshold")
    # Its size is known once written: a short plan goes to the documents, not they to it.
    plan = written(plan, "source-plan")
    times = F.col("repeats") + (F.col("place") < F.col("threshold")).cast("long")
    taken = (F.col("size") * times).alias("taken")
    return sizes.join(plan, "key").select("doc_id", "source", "size", "source_size", "target", taken)


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)


def source_mix_at(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all ``documents``, as large as the table, at rotating weights."""
    docs = read_table(spark, folder, "documents")
    return mixed(docs, rotating_weights(docs))
