"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is first split by a pattern into pre-tokens, and each is encoded alone.
Texts longer than a chunk are cut into overlapping chunks that are split in
parallel.  Where a pre-token starts at the same place in two neighbouring
chunks, both go on alike from there, so the chunks are stitched at that place.
Chunks without such a place in their overlap, as in one endless word, are put
together again.  The stitched pieces are then encoded in parallel.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.corpus import read_table, tokenizer_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16  # characters
OVERLAP = 1 << 10
LOOKAHEAD = 3  # characters that the pattern may read past a pre-token


@lru_cache(maxsize=4)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a file of ``base64-token rank`` lines, without special tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _mapped(column: str, name: str, change: Callable) -> Callable:
    """An Arrow function that replaces ``column`` by ``name``, value by value."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [c for c in batch.schema.names if c != column]
            values = pa.array([change(x) for x in batch[column].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), values], [*kept, name])

    return apply


def _encoder(ranks_file: str) -> Callable:
    def encode(text: str | None) -> bytes:
        return np.array(encoding(ranks_file).encode_ordinary(text or ""), "<u4").tobytes()

    return _mapped("text", "ids", encode)


def _chunks(size: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                for start in range(0, len(text), size):
                    part = text[start : start + size + overlap]
                    yield pa.RecordBatch.from_pylist(
                        [{"key": key, "start": start, "last": start + size >= len(text), "text": part}]
                    )

    return cut


def _split(size: int, overlap: int):
    """Add the pre-token starts inside the overlap with the chunk before and after.

    A place after white space is left out: there, a piece that ends would make
    one pre-token of what are two in the whole text.
    """
    pattern = regex.compile(PATTERN)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
                at = [m.start() for m in pattern.finditer(text)]
                at = [i for i in at if i and not text[i - 1].isspace()]
                heads.append([start + i for i in at if i < overlap])
                tails.append([start + i for i in at if size < i < size + overlap - LOOKAHEAD])
            places = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *places], [*batch.schema.names, "heads", "tails"])

    return split


def _stitched(chunks: DataFrame) -> DataFrame:
    """Pieces ``(key, piece, text)`` whose ends are true pre-token ends."""
    order = Window.partitionBy("key").orderBy("start")
    common = F.array_min(F.array_intersect(F.lag("tails").over(order), "heads"))
    cuts = chunks.withColumn("cut", F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(common))
    begin = F.coalesce("cut", "start")
    placed = (
        cuts.withColumn("begin", begin)
        .withColumn("piece", F.count("cut").over(order))
        .withColumn("end", F.lead("begin").over(order))
    )
    length = F.coalesce(F.col("end") - F.col("begin"), F.length("text")).cast("int")
    part = F.substring("text", (F.col("begin") - F.col("start") + 1).cast("int"), length)
    parts = F.sort_array(F.collect_list(F.struct("start", part.alias("part"))))
    return placed.groupBy("key", "piece").agg(F.array_join(F.transform(parts, lambda x: x["part"]), "").alias("text"))


def encode(docs: DataFrame, ranks_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text as little-endian uint32.

    A null text counts as empty and has no ids.  Repeated rows stay; columns
    other than ``doc_id`` and ``text`` are left out.
    """
    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short_ids = docs.where(~long).mapInArrow(_encoder(ranks_file), "doc_id long, ids binary")

    # Long texts are known by their digest, so copies are encoded once.
    keyed = docs.where(long).withColumn("key", F.sha2("text", 256))
    texts = keyed.groupBy("key").agg(F.first("text").alias("text"))
    fields = "key string, start long, last boolean, text string"
    chunks = texts.mapInArrow(_chunks(chunk, overlap), fields).repartition("key", "start")
    split = chunks.mapInArrow(_split(chunk, overlap), fields + ", heads array<long>, tails array<long>")
    pieces = _stitched(split).repartition("key", "piece")
    encoded = pieces.mapInArrow(_encoder(ranks_file), "key string, piece long, ids binary")
    parts = F.sort_array(F.collect_list(F.struct("piece", "ids")))
    whole = encoded.groupBy("key").agg(F.transform(parts, lambda x: x["ids"]).alias("parts"))
    whole = whole.mapInArrow(_mapped("parts", "ids", b"".join), "key string, ids binary")
    return short_ids.union(keyed.select("doc_id", "key").join(whole, "key").select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Replace ``ids`` by ``decoded``, the tokens' bytes put together."""

    def decoded(ids: bytes | None) -> bytes:
        return encoding(ranks_file).decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())

    rest = [f for f in encoded.schema if f.name != "ids"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "decoded binary"])
    return encoded.mapInArrow(_mapped("ids", "decoded", decoded), schema)


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and decoded bytes."""
    encoded = encode(docs, ranks_file)
    ids = encoded.select("doc_id", F.col("ids").alias("id_bytes"), "ids")
    return decode(ids, ranks_file).select(
        "doc_id",
        (F.octet_length("id_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def round_trip_at(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode ``documents`` with the many-language vocabulary.

    ``tokenizers`` is the folder of tokenizer files, by default that in the
    environment variable ``TOKENIZER_DIR``.
    """
    return round_trip(
        read_table(spark, folder, "documents"),
        tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers),
    )
