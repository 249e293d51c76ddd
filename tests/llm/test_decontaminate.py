"""Benchmark decontamination: what the random walks find and rule out, and hits against brute force."""

import numpy as np
import pytest

from candela.llm import decontaminate

# Made-up vocabulary with a few very common words.
VOCABULARY = [f"w{i}" for i in range(4000)]
COMMON = 1 / (np.arange(len(VOCABULARY)) + 8)
COMMON /= COMMON.sum()


def edited(words, n, rng):
    """``n`` random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n):
        at, word = rng.integers(len(words)), rng.choice(VOCABULARY, p=COMMON)
        words[at : at + rng.integers(2)] = [word] if rng.random() < 0.7 else []
    return words


@pytest.mark.parametrize("size", [12, 40, 150, 600])
def test_walks_find_edited_passages_and_little_else(size):
    rng = np.random.default_rng(size)
    items = [rng.choice(VOCABULARY, size, p=COMMON) for _ in range(120)]
    finder = decontaminate.ItemFinder([(str(i), " ".join(x)) for i, x in enumerate(items)])
    windows = [edited(x, size * decontaminate.EDITS // 100, rng) + ["|"] * 40 for x in items]
    words = np.concatenate(list(decontaminate.each_words([" ".join(w).encode() for w in windows])))
    starts, every = np.cumsum([0] + [len(w) for w in windows[:-1]]), np.arange(len(items))
    assert finder._agree(words, starts, every).mean() >= 0.9
    unrelated = [finder._agree(words, np.roll(starts, shift), every).mean() for shift in range(1, 9)]
    assert np.mean(unrelated) < 0.05


def distance(item, text):
    """Least edits from ``item`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_hits_match_brute_force(spark):
    rng = np.random.default_rng(1)
    items = [list(rng.choice(VOCABULARY, rng.integers(8, 40), p=COMMON)) for _ in range(12)]
    texts = []
    for i in range(60):
        text = list(rng.choice(VOCABULARY, 30, p=COMMON))
        if i % 2:
            item = items[i % len(items)]
            text[10:10] = edited(item, rng.integers(len(item) // 4 + 1), rng)
        texts.append(text)
    texts.append(texts[1] * 1 + list(rng.choice(VOCABULARY, 60_000, p=COMMON)))
    expected = {
        (i, str(j), d)
        for i, text in enumerate(texts[:-1])
        for j, item in enumerate(items)
        if (d := distance(item, text)) <= len(item) // 5
    }
    frames = [spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], schema) for rows, schema in ((texts, "doc_id long, text string"), (items, "item_id long, text string"))]
    found = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.benchmark_hits(*frames).collect()}
    long_hits = {hit for hit in found if hit[0] == 60}
    assert found - long_hits <= expected and len(found - long_hits) >= 0.9 * len(expected) > 20
    assert long_hits >= {(60, j, d) for i, j, d in found if i == 1}
    assert decontaminate.benchmark_hits(frames[0].where("false"), frames[1]).collect() == []
