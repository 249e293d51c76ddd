"""Token ids in compressed files with quick access to single documents.

A store is a folder with two Parquet tables:

* ``dictionary``: the shared zstandard dictionary and its hash.
* ``blocks``: runs of documents in ascending ``doc_id``.  ``payload`` holds one
  zstandard frame per document, ``offsets`` where each begins, ``doc_ids`` and
  ``lengths`` (ids in each) what it holds.  ``part`` and ``block`` give the
  order of blocks, ``dictionary`` the hash of the dictionary they need.

One document is read by finding its block by ``first_id`` and ``last_id``, which
Parquet keeps statistics on, and decompressing its frame alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm.corpus import read_table, tokenizer_path
from candela.session import new_run_dir

END_ID = 1
SAMPLE_DOCS = 2000  # bound of the sample that trains the dictionary
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 22
BLOCK_DOCS = 4096
CACHED_WORDS = 1 << 20
BLOCKS = (
    "part int, block int, first_id long, last_id long, n_tokens long, dictionary string, "
    "doc_ids array<long>, lengths array<long>, offsets array<long>, payload binary"
)


# Byte-level models write each byte as a letter: printable ones as themselves,
# the others as the letters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Ids (little-endian uint32) of each white-space separated word.

    The tokenizer drops white space and ignores case, so a text's ids are those
    of its words, and most words are a known one with a mark or a capital.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode(word)
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        simple = text[:-1].isalpha() and max(text) < "\u0100"
        if simple and text[-1] in ".,":
            return self[word[:-1]] + self[word[-1:]]
        if simple and text[-1].isalpha():
            if text != text.lower():
                return self[text.lower().encode()]
            # One pre-token of normal letters: the model alone is five times faster.
            tokens = self.tokenizer.model.tokenize(word.decode("latin-1").translate(_BYTE_LETTERS))
            return np.array([t.id for t in tokens], "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def text_ids(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The ids of words, kept from task to task of one worker."""
    return WordIds(tokenizer_file)


def _id_bytes(tokenizer_file: str, end_id: int) -> Callable[[], Callable]:
    """A factory of functions from text to ids, the end id included."""

    def build() -> Callable[[bytes | None], bytes]:
        words, end = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        return lambda text: words.text_ids(text) + end

    return build


def train_dictionary(docs: DataFrame, encoder: Callable[[], Callable]) -> bytes:
    """A dictionary from the ids of at most ``SAMPLE_DOCS`` short documents.

    The sample is fixed by the documents' ids.  Too few documents to train on
    give an empty dictionary, which zstandard takes as none.
    """
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS))
    chosen = [r[0] for r in docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS).collect()]
    sample = short.where(F.col("doc_id").isin(chosen)).limit(SAMPLE_DOCS).select("text").collect()
    encode = encoder()
    frames = [encode(r["text"].encode()) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, frames).as_bytes()
    except zstandard.ZstdError:
        return b""


def _blocks(encoder: Callable[[], Callable], dictionary: bytes):
    digest = sha256(dictionary).hexdigest()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        press = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, number = TaskContext.get().partitionId(), 0
        ids, lengths, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            row = {
                "part": part,
                "block": number,
                "first_id": min((i for i in ids if i is not None), default=None),
                "last_id": max((i for i in ids if i is not None), default=None),
                "n_tokens": sum(lengths),
                "dictionary": digest,
                "doc_ids": ids,
                "lengths": lengths,
                "offsets": [0, *np.cumsum([len(f) for f in frames]).tolist()],
                "payload": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                data = encode(text)
                ids.append(doc_id)
                lengths.append(len(data) // 4)
                frames.append(press.compress(data))
                size += len(frames[-1])
                if size >= BLOCK_BYTES or len(ids) >= BLOCK_DOCS:
                    yield block()
                    number, ids, lengths, frames, size = number + 1, [], [], [], 0
        if ids:
            yield block()

    return pack


_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64())]
    + [("n_tokens", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64()))]
    + [("lengths", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("payload", pa.binary())]
)


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending ``doc_id``.

    A null text counts as empty: it has the end id alone.  Null ids come first
    and repeated rows stay; columns other than ``doc_id`` and ``text`` are left
    out.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    encoder = _id_bytes(tokenizer_file, end_id)
    dictionary = train_dictionary(docs, encoder)
    row = [(sha256(dictionary).hexdigest(), bytearray(dictionary))]
    spark.createDataFrame(row, "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(encoder, dictionary), BLOCKS).write.parquet(f"{path}/blocks")


def _unpacked(dictionaries: dict[str, bytes], with_ids: bool):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                shared = zstandard.ZstdCompressionDict(dictionaries[block["dictionary"]])
                open_frame = zstandard.ZstdDecompressor(dict_data=shared).decompress
                cuts, payload = block["offsets"], memoryview(block["payload"])
                starts = block["start"] + np.cumsum([0, *block["lengths"][:-1]])
                ids = (open_frame(payload[a:b]) for a, b in zip(cuts, cuts[1:]))
                for at in range(0, len(starts), 256):
                    some = [x for _, x in zip(range(256), ids)]
                    span = slice(at, at + len(some))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(block["doc_ids"][span], pa.int64()),
                            pa.array(starts[span], pa.int64()),
                            pa.array(block["lengths"][span], pa.int64()),
                            pa.array([zlib.crc32(x) for x in some], pa.int64()),
                            pa.array(some if with_ids else [None] * len(some), pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                    )

    return unpack


def read_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of every document in a store.

    ``start`` counts the ids of all documents before it.  ``with_ids`` false
    leaves ``ids`` null, for reports that need no more than sums.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    dictionaries = {r["hash"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    # One row for each part, so the running total over parts stays small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = (
        blocks.select("part", "block", within.alias("within"))
        .join(parts.select("part", before.alias("before")), "part")
        .select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    return blocks.join(starts, ["part", "block"]).mapInArrow(_unpacked(dictionaries, with_ids), schema)


def stored_tokens_at(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write ``documents`` to a token store and list what the files hold."""
    path = new_run_dir(spark, "tokens")
    write_store(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json", tokenizers))
    return read_store(spark, path, with_ids=False).drop("ids")
