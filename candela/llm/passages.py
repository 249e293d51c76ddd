"""Repeated passages: remove what an earlier document says word for word.

A window is ``WINDOW`` consecutive words of one document.  Words in a window
that also starts in a document with a smaller id are removed.

A document has about as many windows as words, so windows are compared in bulk:

1. Every window chooses its least-hashed phrase of eight words.  Neighbours
   mostly choose the same one, and together they make a passage of up to 92
   words.  Equal windows choose the same phrase, wherever they are.
2. Most repeats are whole passages.  The document with the smallest id keeps
   such a passage and all others lose it, for one row each.
3. A phrase may stand in different passages, where texts were edited or begin
   and end.  Only those need their windows compared one by one, and of each such
   passage only in the document that keeps it.

Passages and windows are compared by 128 bits of hashes, never by fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.corpus import read_table, written
from candela.llm.words import each_words, mixed, window_hashes

WINDOW = 50
PHRASE = 8

# A row is known by its id and a hash of its text, as ids may repeat.
ROW = ("doc_id", "body")
_ROW_FIELDS = "doc_id long, body long"


def passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, hash, first and last window of every passage of a document."""
    if len(words) < WINDOW:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    phrases, windows = window_hashes(words, PHRASE), window_hashes(words, WINDOW)
    in_window = np.lib.stride_tricks.sliding_window_view(phrases, WINDOW - PHRASE + 1)
    chosen = in_window.argmin(1) + np.arange(len(in_window))
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    # The first and the last window overlap, so together they hold every word.
    span = (last - first).astype(np.uint64)
    return phrases[chosen[first]], mixed(mixed(windows[first] + span) ^ windows[last]), first, last


def _arrow(batch: pa.RecordBatch, columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    """The rows' keys with one list for each row in every column."""
    lists = {name: pa.array(values, pa.list_(kind)) for name, (values, kind) in columns.items()}
    return pa.RecordBatch.from_arrays([*(batch[c] for c in ROW), *lists.values()], [*ROW, *lists])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [passages(w) for w in each_words(batch["text"].cast(pa.binary()).to_pylist())]
        phrase, passage, first, last = zip(*found) if found else ((),) * 4
        hashes = {"phrase": phrase, "passage": passage}
        columns = {name: ([x.view(np.int64) for x in values], pa.int64()) for name, values in hashes.items()}
        yield _arrow(batch, columns | {"first": (first, pa.int32()), "last": (last, pa.int32())})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start and two hashes of every window of the passages in ``spans``."""
    for batch in batches:
        starts, hashes, checks = [], [], []
        for w, spans in zip(each_words(batch["text"].cast(pa.binary()).to_pylist()), batch["spans"].to_pylist()):
            at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
            starts.append(at)
            hashes.append(window_hashes(w, WINDOW)[at].view(np.int64))
            checks.append(window_hashes(mixed(~w), WINDOW)[at].view(np.int64))
        yield _arrow(batch, {"start": (starts, pa.int32()), "window": (hashes, pa.int64()), "check": (checks, pa.int64())})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
            words = (text or "").encode().split()
            if spans:
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, [s["first"] for s in spans], 1)
                np.add.at(steps, [s["last"] + WINDOW for s in spans], -1)
                stays = np.cumsum(steps)[:-1] == 0
                out.append((doc_id, len(words), int((~stays).sum()), b" ".join(w for w, s in zip(words, stays.tolist()) if s)))
            else:
                out.append((doc_id, len(words), 0, b" ".join(words)))
        names = ["doc_id", "n_words", "n_removed", "kept"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)]
        yield pa.RecordBatch.from_arrays([*columns[:3], columns[3].cast(pa.string())], names)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    ``kept`` joins the words that stay by single spaces.  A null text has no
    words.  Rows with the same ``doc_id`` keep what they share, and each loses what
    a smaller id has; a row without an id keeps everything.  Very long texts are
    compared whole, and an empty table gives no rows.  Columns other than
    ``doc_id`` and ``text`` are left out.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("body"), "text")
    known = docs.where("doc_id is not null")
    lists = f"{_ROW_FIELDS}, phrase array<long>, passage array<long>, first array<int>, last array<int>"
    found = written(known.mapInArrow(_passages, lists), "passages")
    each = found.select(*ROW, F.inline(F.arrays_zip("phrase", "passage", "first", "last")))

    keepers = each.groupBy("phrase", "passage").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last_id"))
    keepers = written(keepers, "passage-keepers")
    varied = keepers.groupBy("phrase").agg(F.min("keeper").alias("a"), F.max("keeper").alias("b")).where("a < b")
    # Passages that one document has, with a phrase that no other passage has, are settled.
    open_ = keepers.join(varied.select("phrase", F.lit(True).alias("varied")), "phrase", "left")
    open_ = open_.where("varied or keeper < last_id").drop("last_id")
    judged = written(each.join(open_, ["phrase", "passage"]).drop("phrase", "passage"), "repeated-passages")
    copies = judged.where("doc_id > keeper").select(*ROW, "first", "last")

    span = F.struct("first", "last")
    varying = judged.where("varied and doc_id = keeper").groupBy(*ROW).agg(F.collect_set(span).alias("spans"))
    fields = f"{_ROW_FIELDS}, start array<int>, window array<long>, check array<long>"
    windows = written(known.join(varying, list(ROW)).mapInArrow(_windows, fields), "windows")
    windows = windows.select(*ROW, F.inline(F.arrays_zip("start", "window", "check")))
    first = windows.groupBy("window", "check").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last_id"))
    first = first.where("keeper < last_id").drop("last_id")
    repeats = windows.join(first, ["window", "check"]).where("doc_id > keeper")
    repeats = repeats.select(*ROW, F.col("start").alias("first"), F.col("start").alias("last"))

    removed = copies.union(repeats).groupBy(*ROW).agg(F.collect_set(span).alias("spans"))
    return docs.join(removed, list(ROW), "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string"
    )


def repeated_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` repeats, and a digest of the rest."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
