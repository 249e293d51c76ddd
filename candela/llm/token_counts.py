"""Token counts of whole texts, for packing and length limits.

A byte-level tokenizer never joins the end of a word with the space after it.
So a text's tokens are those of its words, and each distinct word is encoded
once per task.  Huge texts are encoded in overlapping chunks with offsets and
spliced at a place where both chunks end a token between a word and a space;
the overlap doubles until there is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm.corpus import read_table, tokenizer_path

HUGE = 1 << 16  # characters
OVERLAP = 1 << 10
CACHED_WORDS = 1 << 20
LIMIT = 1024


class _Apart(Exception):
    """A word can't be encoded apart from the white space next to it."""


class _Counts(dict):
    """Tokens of each word, after a prefix."""

    def __init__(self, tokenizer: Tokenizer, prefix: str):
        self.tokenizer, self.prefix = tokenizer, prefix

    def __missing__(self, word: str) -> int:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Apart
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self[word] = len(self.tokenizer.encode(self.prefix + word, add_special_tokens=False))
        return n


class TokenCounter:
    """Counts the tokens that a byte-level tokenizer makes of a text."""

    def __init__(self, tokenizer_file: str, huge: int = HUGE, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.huge, self.overlap = huge, overlap
        self.spaced, self.bare = _Counts(self.tokenizer, " "), _Counts(self.tokenizer, "")

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(text) > self.huge:
            return self._spliced(text)
        try:
            total = text.count("\n")  # a token each between two words
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                total += self.bare[first] + sum(map(self.spaced.__getitem__, rest))
            return total
        except _Apart:  # runs of white space
            return len(self.tokenizer.encode(text, add_special_tokens=False))

    def _ends(self, text: str, start: int, stop: int) -> np.ndarray:
        offsets = self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return np.array([end for _, end in offsets], np.int64) + start

    def _spliced(self, text: str) -> int:
        total, begin, start = 0, 0, 0  # tokens before `begin` are counted
        ends = self._ends(text, 0, self.huge + self.overlap)
        while start + self.huge < len(text):
            follow, overlap = start + self.huge, self.overlap
            while True:
                stop = follow + overlap
                ahead = self._ends(text, follow, stop + self.huge)
                if stop >= len(text):  # the chunk before reaches the end
                    ends = self._ends(text, start, len(text))
                    return total + len(ends) - int(np.searchsorted(ends, begin, "right")) * (begin > 0)
                both = np.intersect1d(ends[ends > follow], ahead)
                both = [p for p in both if p < stop - 1 and not text[p - 1].isspace() and text[p] in " \n"]
                if both:
                    break
                overlap *= 2
                ends = self._ends(text, start, follow + overlap)
            cut = both[0]
            total += int(np.searchsorted(ends, cut, "right") - np.searchsorted(ends, begin, "right") * (begin > 0))
            begin, start, ends = cut, follow, ahead
        return total + len(ends) - int(np.searchsorted(ends, begin, "right")) * (begin > 0)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    A null or empty text has no bytes and no tokens.  Repeated rows stay;
    columns other than ``doc_id`` and ``text`` are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file)
        for batch in batches:
            counts = [counter.count(x or "") for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_at(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of ``documents``; ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers))
