"""A training corpus from raw documents: clean, deduplicate, protect and encode.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before kept.  ``run`` writes every stage's result to the shared work
folder, so a stage never recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import byte_bpe, decontaminate, near_copies, quality, secrets
from candela.llm.corpus import read_table, tokenizer_path, written


def _row_key(docs: DataFrame) -> Column:
    """A 64-bit key of a row's contents; ids may be null or repeated."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "lang", "text") if c in docs.columns]
    return F.xxhash64(*columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's key in place of ``doc_id``."""
    return docs.withColumn("doc_id", _row_key(docs))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose row key is not in ``rejected(doc_id)``."""
    gone = rejected.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, _row_key(docs) == gone["gone"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, quality.quality_verdicts(_keyed(docs)).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and it once."""
    groups = near_copies.near_copy_groups(_keyed(docs), size=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id", "component_id")
    members = written(others.union(others.select("component_id", "component_id")).distinct(), "copies")
    ids = docs.select(_row_key(docs).alias("row_key"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "row_key")
    first = members.join(ids, members["doc_id"] == ids["row_key"]).groupBy("component_id").agg(F.min(order)["row_key"].alias("kept"))
    rejected = members.join(first, members["doc_id"] == first["kept"], "left_anti")
    return _without(docs, rejected).dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontaminate.benchmark_hits(_keyed(docs), read_table(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text as little-endian uint32, with their number."""
    encoded = byte_bpe.encode(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``: ``(doc_id, n_tokens, ids)``.

    Ids may be null or repeat, as every verdict holds for its own row.  Null, empty
    and other short texts fail the quality rules, very long ones are judged whole,
    and of equal rows one stays.  An empty table gives no rows.  Other columns
    reach the last stage unchanged.
    """
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
