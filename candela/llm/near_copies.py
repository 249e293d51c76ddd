"""Near copies: groups of documents whose word shingles overlap enough.

Two documents link when the Jaccard similarity of their shingle sets reaches a
limit.  Equal sets are one class, so copies are joined once, as a class.

1. Each set is cut into parts by hash, about one part for each shingle by which
   two linked sets may differ.  Linked sets agree on some part.  Forty parts
   are looked at; over a third of them agree, so a link at the very limit is
   missed with a probability under one in a hundred million.
2. The classes that agree on a part are joined with one another over a
   signature tree.  A node holds the OR-combined bitmap and the size range of
   the sets below it.  The traversal goes down two nodes at once and drops a
   pair of nodes when their largest possible overlap is too small, or when all
   below is connected already.  Sets that may link form candidate groups.
3. Each candidate group is joined over such a tree again, now with its texts at
   hand, and the sets that are left are compared exactly.

Groups too large for one task are cut into blocks, and pairs of blocks joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.corpus import read_table, written
from candela.llm.words import each_words, mixed, window_hashes

PARTS = 40
BLOCK_SHINGLES = 1 << 21  # shingles of one block: 16 MB
BITS = 4  # least bits for each shingle in the bitmaps that are shuffled
WIDE_BITS = 64  # and in those made from texts at hand
FANOUT = 8


def shingle_sets(texts: Iterable[bytes | None], size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct ``size``-word shingles; A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    return [
        np.unique(window_hashes(words, min(size, len(words)) or 1))
        for words in each_words(texts, lower=True)
    ]


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts that a linked set shares at least one of.

    Sizes fall into classes one limit apart, so linked sets have the same
    class or neighbouring ones: a set signs for its own class and the next.
    """
    n, t = len(shingles), percent / 100
    if not n:
        return np.empty(0, np.int64)
    own, out = int(np.floor(np.log(n) / -np.log(t) + 1e-9)) if t < 1 else n, []
    for size_class in (own, own + 1):
        largest = t ** -(size_class + 1) if t < 1 else n
        parts = int((1 - t) / (1 + t) * 2 * largest) + 1
        for turn in range(max(1, ceil(PARTS / 2 / parts))):
            values = shingles if not turn else np.sort(mixed(shingles + np.uint64(turn)))
            shown = min(parts, PARTS)
            edges = np.arange(shown + 1, dtype=np.float64) * (2.0**64 / parts)
            cuts = np.searchsorted(values, np.minimum(edges, 2.0**64 - 2048).astype(np.uint64))
            if shown == parts:
                cuts[-1] = n
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            if len(full):
                sums = np.add.reduceat(values[: cuts[-1]], cuts[full])
                label = (size_class << 16) + (turn << 8)
                out.append(mixed(sums + mixed(full.astype(np.uint64) + np.uint64(label))))
    return np.unique(np.concatenate(out)).view(np.int64) if out else np.empty(0, np.int64)


def bitmap(shingles: np.ndarray, width: int) -> np.ndarray:
    """Bits of the shingles' hashes, packed; ``width`` is a power of two."""
    row = np.zeros(width, bool)
    row[(shingles >> np.uint64(8)) % np.uint64(width)] = True
    return np.packbits(row)


def _width(n_shingles: float, bits: int) -> int:
    return 1 << max(6, ceil(np.log2(bits * max(n_shingles, 1))))


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(1, dtype=np.int64)


def _even(bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps brought to one width, and how many bits each set has of its own.

    Wider ones are folded.  Narrower ones are repeated, and so have every bit
    that their shingles could set.
    """
    width = sorted(len(x) for x in bitmaps)[len(bitmaps) // 2]
    out = np.empty((len(bitmaps), width), np.uint8)
    for row, x in zip(out, bitmaps):
        row[:] = np.bitwise_or.reduce(x.reshape(-1, width)) if len(x) > width else np.tile(x, width // len(x))
    repeated = np.array([max(1, width // len(x)) for x in bitmaps])
    return out, _ones(out) // repeated


def _signed(size: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    pa.array([part_signatures(x, percent) for x in sets], pa.list_(pa.int64())),
                    pa.array([bitmap(x, _width(len(x), BITS)).tobytes() for x in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "parts", "bits"],
            )

    return sign


class _Tree:
    """Signature tree over sets, best ordered so that similar ones are neighbours.

    ``own`` is the number of bits that each set's shingles fall on.  ``similar``
    decides on two sets whose bitmaps allow a link.
    """

    def __init__(
        self, bits: np.ndarray, own: np.ndarray, sizes: np.ndarray, percent: int, similar: Callable[[int, int], bool]
    ):
        self.percent, self.similar = percent, similar
        self.root = np.arange(len(sizes))
        # A shared shingle sits on a shared bit, or is one of those beyond a set's own bits.
        beyond = sizes - own
        self.levels = [(bits, sizes, sizes, beyond)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, beyond = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(beyond, at),
                )
            )

    def _may_link(self, level: int, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that can hold a set linked with one below ``i``."""
        bits, low, high, beyond = self.levels[level]
        shared = np.bitwise_count(bits[others] & bits[i]).sum(1, dtype=np.int64)
        most = np.minimum(shared + np.minimum(beyond[others], beyond[i]), np.minimum(high[others], high[i]))
        # overlap / (a + b - overlap) >= percent / 100, for the smallest a and b
        return others[(100 + self.percent) * most >= self.percent * (low[others] + low[i])]

    def _linked(self, level: int, i: int, j: int) -> bool:
        """Whether all sets below both nodes are in one component already."""
        span = FANOUT**level
        a, b = self.root[i * span : (i + 1) * span], self.root[j * span : (j + 1) * span]
        return bool((a == a[0]).all() and (b == a[0]).all())

    def join(self) -> np.ndarray:
        """The component of each set, by dual traversal from the root."""
        pairs = [(len(self.levels) - 1, 0, 0)]
        while pairs:
            level, i, j = pairs.pop()
            if level == 0:
                if i != j and self.root[i] != self.root[j] and self.similar(i, j):
                    self.root[self.root == self.root[j]] = self.root[i]
                continue
            if self._linked(level, i, j):
                continue
            count = len(self.levels[level - 1][0])
            right = np.arange(j * FANOUT, min(count, (j + 1) * FANOUT))
            inner = []
            for a in range(i * FANOUT, min(count, (i + 1) * FANOUT)):
                for b in self._may_link(level - 1, a, right[right >= a] if i == j else right):
                    inner.append((level - 1, a, int(b)))
            pairs += sorted(inner, key=lambda x: x[1] == x[2])  # a node with itself comes first
        return self.root


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, by which the batches are sorted."""
    held, last = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _maybe_linked(percent: int):
    """Connect the sets of each run whose bitmaps allow a link."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "run"):
            run = run.sort_by("n_shingles") if len(run) > FANOUT else run
            ids, sizes = run["id"].to_numpy(), run["n_shingles"].to_numpy()
            bits, own = _even([np.frombuffer(x, np.uint8) for x in run["bits"].to_pylist()])
            root = _Tree(bits, own, sizes, percent, lambda i, j: True).join()
            tied = np.flatnonzero(root != np.arange(len(root)))
            if len(tied):
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])

    return join


def _joined(size: int, percent: int):
    """Connect the documents of a group whose sets link."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        if len(group) < 2:
            return pd.DataFrame({"a": group["doc_id"], "b": group["doc_id"]})
        sets = shingle_sets([x.encode() if x else None for x in group["text"]], size)
        full = (i for i, x in enumerate(sets) if len(x))
        order = sorted(full, key=lambda i: (int(5 * np.log(len(sets[i]))), int(sets[i][0])))
        sets = [sets[i] for i in order]

        def similar(i: int, j: int) -> bool:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared)

        if not sets:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        # By the mean, so that one long set doesn't widen all.
        sizes = np.array([len(x) for x in sets])
        bits = np.stack([bitmap(x, _width(sizes.mean(), WIDE_BITS)) for x in sets])
        root = _Tree(bits, _ones(bits), sizes, percent, similar).join()
        ids = group["doc_id"].to_numpy()[order]
        return pd.DataFrame({"a": ids, "b": ids[root]})

    return join


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and
    blank texts have no shingles and link with nothing.  Repeated rows are
    copies of one document; a null ``doc_id`` keeps a null component.  Columns
    other than ``doc_id`` and ``text`` are left out.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_key binary, parts array<long>, bits binary"
    signed = written(docs.mapInArrow(_signed(size, percent), schema), "near-copies")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    classes = written(
        known.groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"),
            F.max("n_shingles").alias("n_shingles"),
            F.any_value("parts").alias("parts"),
            F.any_value("bits").alias("bits"),
        ),
        "near-copies",
    )

    candidates = connected_components(_possible(classes, percent))
    links = connected_components(_verified(docs, classes, candidates, size, percent))

    labelled = classes.join(links, classes["first_id"] == links["id"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    found = known.select("doc_id", "n_shingles", "set_key").join(labelled, "set_key").drop("set_key")
    alone = signed.where("n_shingles = 0 or doc_id is null")
    return found.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``members(id, n_blocks, group)`` placed in one run for each pair of blocks.

    A member goes to all pairs with its block, so any two of a group meet.
    """
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return (
        members.withColumn("block", block)
        .withColumn("other", other)
        .select("id", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("run"))
    )


def _n_blocks() -> Column:
    return F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks")


def _possible(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all classes which agree on a part and may link."""
    shared = classes.select(F.col("first_id").alias("id"), "n_shingles", F.explode("parts").alias("part"))
    # Parts with the same members are one group.
    groups = shared.groupBy("part").agg(
        F.count("*").alias("n_sets"), F.bit_xor(F.xxhash64("id")).alias("members"), _n_blocks()
    )
    placed = shared.join(groups.where("n_sets > 1"), "part").select("id", "members", "n_blocks").distinct()
    sets = classes.select(F.col("first_id").alias("id"), "n_shingles", "bits")
    runs = _in_blocks(placed, "members").join(sets, "id").repartition("run").sortWithinPartitions("run")
    return runs.mapInArrow(_maybe_linked(percent), "a long, b long")


def _verified(docs: DataFrame, classes: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that hold, enough to connect all that are linked."""
    members = candidates.join(classes.select(F.col("first_id").alias("id"), "n_shingles"), "id")
    blocks = members.groupBy("component").agg(_n_blocks())
    placed = _in_blocks(members.join(blocks, "component"), "component")
    grouped = docs.join(placed, docs["doc_id"] == placed["id"]).groupBy("run")
    return grouped.applyInPandas(_joined(size, percent), "a long, b long")


def word_triple_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 90 % of their 3-word shingles."""
    return near_copy_groups(read_table(spark, folder, "documents"), size=3, percent=90)
