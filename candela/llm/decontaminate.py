"""Benchmark decontamination: documents that hold a benchmark item, edits included.

Items and documents are compared as words, A-Z in lower case.  A document holds
an item when some passage turns into it by edits of at most ``edits`` percent of
its words.

1. Up to k edits leave one of any k + 1 separate three-word runs whole.  So
   k + 1 such runs of each item place item-sized windows in the documents.
2. Windows and items take the same random walk (the CGK embedding): at every
   step a word is put out, and a random function of step and word decides
   whether to go on to the next.  A few edits then change few of the places.
3. Places are sampled, several times over.  A window that agrees with its item
   on all places of one sample is a candidate.  ``REPEATS`` samples find nine of
   ten passages at the limit, and every unchanged copy.
4. The edit distance of each candidate decides.

In scripts without spaces, such as Chinese and Thai, every character is a word.
Items with fewer than ``MIN_WORDS`` words count when they occur unchanged, apart
from punctuation.  Those under ``MIN_LETTERS`` too are no evidence.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.corpus import read_table
from candela.llm.words import each_words, mixed, window_hashes, word_bounds, word_hashes

EDITS = 20  # percent of an item's words
RUN = 3
MIN_WORDS = 2 * RUN  # the least that has k + 1 runs
MIN_LETTERS = 12
REPEATS = 32
SAMPLED = 2
BLOCK_ITEMS = 20_000  # items that one pass over the documents looks for
HITS = "doc_id long, item_id string, first_word long, edits long"

# UTF-8 of Thai, Lao, Burmese, Khmer, kana, Han and their punctuation.
UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3[\x80-\x83\x90-\xbf][\x80-\xbf]"
    rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab\xbc-\xbf][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf]{2}"
)
WIDE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
PUNCTUATION = bytes.maketrans(b"\"'`.,;:!?()[]{}<>*_", b" " * 19)


def spaced(text: bytes | None) -> bytes:
    """The text with spaces around each character of a script without them."""
    text = text or b""
    return text if text.isascii() else UNSPACED.sub(rb" \g<0> ", text)


def too_short(text: str) -> bool:
    """Whether an item is no evidence; a Han character or kana counts as two letters."""
    letters = sum(c.isalnum() for c in text) + len(WIDE.findall(text))
    return letters < MIN_LETTERS and len(word_bounds(text.encode())[0]) < MIN_WORDS


def edit_distance(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Least edits from ``item`` to any part of ``passage``, and that part's end."""
    row = np.zeros(len(passage) + 1, np.int64)
    steps = np.arange(len(passage) + 1)
    for i, word in enumerate(item, 1):
        new = np.concatenate(([i], np.minimum(row[:-1] + (passage != word), row[1:] + 1)))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


class ItemFinder:
    """Finds the items of one block in documents."""

    def __init__(self, items: list[tuple[str, str]], edits: int = EDITS, seed: int = 1):
        items = [x for x in items if not too_short(x[1])]
        words = list(each_words((spaced(text.encode()) for _, text in items), lower=True))
        self.short: dict[int, dict[int, list[str]]] = {}  # ids by number of words and hash
        for (item, text), w in zip(items, words):
            if len(w) < MIN_WORDS:
                plain = word_hashes(spaced(text.encode()).translate(PUNCTUATION), lower=True)
                key = int(window_hashes(plain, len(plain))[0])
                self.short.setdefault(len(plain), {}).setdefault(key, []).append(item)
        known = [i for i, w in enumerate(words) if len(w) >= MIN_WORDS]
        self.ids = [items[i][0] for i in known]
        self.words = [words[i] for i in known]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.limits = self.sizes * edits // 100
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.concatenate([*self.words, np.zeros(1, np.uint64)])
        anchors = []
        for i, item in enumerate(self.words):
            runs = window_hashes(item, RUN)
            anchors += [(runs[p], i, p) for p in range(0, RUN * (self.limits[i] + 1), RUN)]
        anchors.sort()
        self.anchor = np.array([a for a, _, _ in anchors], np.uint64)
        self.anchor_item = np.array([i for _, i, _ in anchors], np.int64)
        self.anchor_place = np.array([p for _, _, p in anchors], np.int64)
        rng = np.random.default_rng(seed)
        self.salts = rng.integers(1, 2**63, (REPEATS, 1)).astype(np.uint64)
        # Edits add up along a walk, so early places find more passages of long items.
        self.samples = rng.random((REPEATS, SAMPLED)) ** 2

    def _windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start word and item of every window that a run places."""
        words = window_hashes(words, RUN)
        low = np.searchsorted(self.anchor, words, "left")
        counts = np.zeros(len(words), np.int64)
        there = np.flatnonzero(self.anchor[np.minimum(low, len(self.anchor) - 1)] == words)
        counts[there] = np.searchsorted(self.anchor, words[there], "right") - low[there]
        at = np.repeat(np.arange(len(words)), counts)
        rank = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        pairs = np.stack([at - self.anchor_place[rank], self.anchor_item[rank]], 1)
        pairs = np.unique(pairs, axis=0)
        return pairs[:, 0], pairs[:, 1]

    def _agree(self, words: np.ndarray, first: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether window and item agree on all places of some sample."""
        size, base = self.sizes[item], self.starts[item]
        # A walk of as many steps as the item has words ends about half-way through
        # it, so both walks are still inside their texts at every sampled place.
        sampled = (self.samples[:, :, None] * size).astype(np.int64)
        a = np.zeros((REPEATS, len(item)), np.int64)
        b, same = a.copy(), np.ones(a.shape, bool)
        for step in range(int(sampled.max(initial=-1)) + 1):
            place = first + a
            inside = (a < size) & (place >= 0) & (place < len(words))
            x = np.where(inside, words[np.clip(place, 0, len(words) - 1)], 0).astype(np.uint64)
            y = np.where(b < size, self.flat[np.minimum(base + b, len(self.flat) - 1)], 0).astype(np.uint64)
            same &= (x == y) | ~(sampled == step).any(1)
            salt = self.salts + np.uint64(step)
            a += (mixed(x ^ salt) & np.uint64(1)).astype(np.int64)
            b += (mixed(y ^ salt) & np.uint64(1)).astype(np.int64)
        return same.any(0)

    def _short_items(self, texts: list[bytes]) -> Iterator[tuple[int, str, int, int]]:
        """Unchanged copies of the items with few words."""
        for number, text in enumerate(texts if self.short else []):
            plain = text.translate(PUNCTUATION)
            words = word_hashes(plain, lower=True)
            for size, items in self.short.items():
                runs = window_hashes(words, size)
                there = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
                for key, at in zip(*np.unique(runs[there], return_index=True)):
                    begin = word_bounds(plain)[0][there[at]]
                    first = int(np.searchsorted(word_bounds(text)[0], begin, "right")) - 1
                    yield from ((number, item, first, 0) for item in items[int(key)])

    def find(self, texts: list[bytes | None]) -> Iterator[tuple[int, str, int, int]]:
        """``(text number, item id, first word, edits)``, once per text and item."""
        texts = [spaced(x) for x in texts]
        yield from self._short_items(texts)
        if not self.ids:
            return
        each = list(each_words(texts, lower=True))
        ends = np.cumsum([len(w) + 1 for w in each])  # a zero parts the texts
        words = np.concatenate([x for w in each for x in (w, np.zeros(1, np.uint64))]) if each else self.flat[:0]
        first, item = self._windows(words)
        keep = np.concatenate(
            [self._agree(words, first[i : i + 8192], item[i : i + 8192]) for i in range(0, len(first), 8192)]
            or [np.zeros(0, bool)]
        )
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for start, i in zip(first[keep].tolist(), item[keep].tolist()):
            size, limit = int(self.sizes[i]), int(self.limits[i])
            text = int(np.searchsorted(ends, min(max(start + size // 2, 0), len(words) - 1), "right"))
            begin = int(ends[text] - len(each[text]) - 1)
            low = max(begin, start - limit)
            edits, end = edit_distance(self.words[i], words[low : min(int(ends[text]) - 1, start + size + limit)])
            if edits <= limit:
                found = (edits, max(0, low + end - size - begin))
                best[text, i] = min(found, best.get((text, i), found))
        for (text, i), (edits, place) in best.items():
            yield text, self.ids[i], place, edits


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, edits: int = EDITS) -> DataFrame:
    """``(doc_id, item_id, first_word, edits)`` for each item that a document holds.

    Null items and those :func:`too_short` to be evidence are left out, the
    latter with a warning that names them; null texts hold nothing.  Repeated rows
    give repeated hits, and repeated items one.  Very long texts are searched whole.
    Other columns are left out.  The items are the query set: they go to the
    documents in blocks of about ``BLOCK_ITEMS``.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    n_blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(n_blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        block_items = [tuple(r) for r in mine.collect()]
        if short := [str(item) for item, text in block_items if too_short(text)]:
            warnings.warn(f"benchmark items too short to be evidence: {', '.join(short)}", stacklevel=2)
        hits = docs.mapInArrow(_search(block_items, edits), HITS)
        found = hits if found is None else found.union(hits)
    return found


def _search(items: list[tuple[str, str]], edits: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, edits)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            hits = finder.find(batch["text"].cast(pa.binary()).to_pylist())
            rows = [(ids[i], item, place, n) for i, item, place, n in hits]
            if rows:
                names = ["doc_id", "item_id", "first_word", "edits"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return search


def benchmark_hits_at(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` items that ``documents`` hold."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
