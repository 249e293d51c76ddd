"""Source divergence audit: how differently the sources of a language use its words.

Every source of a language gets a smoothed share for each of the language's
common terms, in billionths, and two shares ``p`` and ``q`` diverge by
``(p - q)² / (p + q)``.  The audit adds this up over all terms for each pair of
sources, and lists the terms that a source overuses against its language.

A term that a source never uses still has a small share there, its zero baseline.
Adding up all terms for all pairs would visit mostly such terms, so the sum is
split:

1. The baselines alone give the sum of two sources that have no term in common.
   For this a source's terms are needed only by distinct share, not one by one.
2. The terms that both use correct it.  Each task holds a block of the
   term-major index (for each term, the sources that use it).  It takes the
   sources row by row, as Gustavson's matrix product does: a source scatters its
   terms through the index into one dense array with a cell for each peer.  Only
   the filled cells leave the task, never a row for each shared term.

All arithmetic is on integers, so the results are exact in any order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.corpus import read_table, written

MIN_DOCS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000  # shares are in parts of this

_SEGMENT = 1 << 22  # bytes of text split into words at a time
_ENTRIES = 400_000  # counted terms held by a task before they are passed on
_BLOCK = 1_000_000  # index entries scattered at a time

# ASCII letters count as lower case and all other ASCII characters part terms.
_PLAIN = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _segments(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some megabytes at a time."""
    start = 0
    while start < len(text):
        stop = start + _SEGMENT
        while stop < len(text) and _PLAIN[text[stop]] != 0x20:
            stop += 1
        yield text[start:stop].translate(_PLAIN).split()
        start = stop


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, summed within the task."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
    held = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array([source] * n, pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(terms.values(), pa.int64()),
                    pa.array([docs[lang, source][t] for t in terms], pa.int64()),
                ],
                ["lang", "source", "term", "n", "n_docs"],
            )

    for batch in batches:
        for lang, source, text in zip(
            batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        ):
            group, seen = counts[lang, source], set()
            before = len(group)
            for terms in _segments(text):
                group.update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
            held += len(group) - before
            if held >= _ENTRIES:
                yield from passed_on()
                counts.clear()
                docs.clear()
                held = 0
    yield from passed_on()


def _apart(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray:
    """``(p - q)² / (p + q)``, rounded down."""
    return (p - q) ** 2 // (p + q)


def _scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the terms that two sources share, block by block."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += len(batch["users"].flatten())
        if size >= _BLOCK:
            yield from _scattered_block(pa.Table.from_batches(block).combine_chunks().to_batches()[0])
            block, size = [], 0
    if size:
        yield from _scattered_block(pa.Table.from_batches(block).combine_chunks().to_batches()[0])


def _scattered_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    users = block["users"].flatten()
    term = np.repeat(np.arange(len(block)), block["users"].value_lengths().to_numpy())
    lang_of_term = block["lang"].dictionary_encode()
    langs = lang_of_term.indices.to_numpy()[term]
    for code, lang in enumerate(lang_of_term.dictionary.to_pylist()):
        rows = np.flatnonzero(langs == code)
        names = users.field("source").take(pa.array(rows)).dictionary_encode()
        source = names.indices.to_numpy()
        order = np.lexsort((source, term[rows]))
        source, rows = source[order], rows[order]
        share, zero = (users.field(c).to_numpy()[rows] for c in ("share", "zero_share"))
        # Peers of an entry are those after it in its term, so each pair counts once.
        stop = np.searchsorted(term[rows], term[rows], "right")
        own_rows = np.split(np.argsort(source, kind="stable"), np.cumsum(np.bincount(source))[:-1])
        for group, own in enumerate(own_rows):
            n_peers = stop[own] - own - 1
            first = np.cumsum(n_peers) - n_peers
            peer = np.repeat(own + 1 - first, n_peers) + np.arange(n_peers.sum())
            if not len(peer):
                continue
            p, p0, q, q0 = np.repeat(share[own], n_peers), zero[own[0]], share[peer], zero[peer]
            sums = np.zeros(len(names.dictionary), np.int64)
            np.add.at(sums, source[peer], _apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0))
            filled = np.flatnonzero(sums)
            yield _pair_rows(lang, names.dictionary[group].as_py(), names.dictionary.take(pa.array(filled)), sums[filled])


def _pair_rows(lang: str, source: str, peers: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    n = len(peers)
    columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), peers, pa.array(values, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def _baselines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each source's terms add against the zero baselines of all its peers."""
    for batch in batches:
        for i in range(len(batch)):
            lang, source, n_terms, zero = (batch[c][i].as_py() for c in ("lang", "source", "n_terms", "zero_share"))
            peers, shares = batch["peers"][i].values, batch["shares"][i].values
            others = peers.field("source")
            q0 = peers.field("zero_share").to_numpy()
            both_zero = _apart(zero, q0)
            # The terms that neither uses belong to the pair, so only one of the two adds them.
            first = np.array([source < x for x in others.to_pylist()], bool)
            sums = np.where(first, n_terms * both_zero, 0)
            for share, n in zip(*(shares.field(c).to_pylist() for c in ("share", "n"))) if shares is not None else ():
                sums += n * (_apart(share, q0) - both_zero)
            yield _pair_rows(lang, source, others, sums)


def _share(count: str, total: str) -> F.Column:
    """A term's smoothed share; decimals keep the product exact for any count."""
    return F.expr(f"1 + coalesce({UNIT}bd * ({count} + 2) div nullif({total} + 2 * n_terms, 0), 0)").cast("long")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by how far their word
    use lies from the source's.  Part ``term`` ranks the terms, at most
    ``top_terms``, that the source overuses most against the whole language.
    Terms are runs of letters and non-ASCII characters found in at least
    ``min_docs`` documents of the language.

    Null texts, languages and sources count as empty strings, repeated rows as
    further documents, and equal values rank by item.  A language without
    common terms has pairs of value 0.  Very long texts are counted piece by
    piece.  An empty table gives no rows; other columns are left out.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = named.mapInArrow(_counted, "lang string, source string, term string, n long, n_docs long")
    uses = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    term = Window.partitionBy("lang", "term")
    common = uses.select(
        "lang", "term", "source", "n",
        F.sum("n").over(term).alias("lang_n"),
        F.sum("n_docs").over(term).alias("lang_docs"),
        (F.min("source").over(term) == F.col("source")).cast("long").alias("is_first"),
    )
    common = written(common.where(F.col("lang_docs") >= min_docs), "common-terms")

    sums = common.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("is_first").alias("n_first"))
    groups = named.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
    groups = groups.fillna(0, ["total", "n_first"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("n_first").alias("n_terms"))
    groups = groups.join(langs, "lang").withColumn("zero_share", _share("0L", "total"))
    groups = written(groups.drop("n_first"), "divergence-groups")

    used = common.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    over = used.withColumn("usual", _share("lang_n", "lang_total")).where("share > usual")
    over = over.select("lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = over.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    index = used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "zero_share")).alias("users"))
    schema = "lang string, source string, item string, value long"
    shared = index.select("lang", "users").mapInArrow(_scattered, schema)
    shares = used.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    shares = shares.groupBy("lang", "source").agg(F.collect_list(F.struct("share", "n")).alias("shares"))
    peers = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "zero_share")).alias("peers"))
    alone = groups.join(shares, ["lang", "source"], "left").join(peers, "lang").mapInArrow(_baselines, schema)
    ends = (F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b"))
    pairs = shared.union(alone).where("source <> item").groupBy("lang", *ends).agg(F.sum("value").alias("value"))
    side = lambda source, item: F.struct(F.col(source).alias("source"), F.col(item).alias("item"))
    both = F.inline(F.array(side("a", "b"), side("b", "a")))
    pairs = pairs.select("lang", "value", both).withColumn("rank", F.row_number().over(by_value))

    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.select(*columns("pair")).union(terms.select(*columns("term")))


def source_divergence_at(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
