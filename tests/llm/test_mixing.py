"""Source mixes on made-up documents: targets by repeated sharing, and what is taken."""

import random
import re
from collections import Counter

import pytest

from candela.llm import mixing

SCHEMA = "doc_id long, text string, source string, weight int, size string"


def shared_out(sizes, weights, limit=3):
    """Share by weight, hold full sources at their limit, share the rest again."""
    full, total = {}, sum(sizes.values())
    while True:
        rest = total - sum(full.values())
        free = sum(w for s, w in weights.items() if s not in full)
        share = {s: rest * w / free for s, w in weights.items() if s not in full}
        over = {s: limit * sizes[s] for s in share if share[s] > limit * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    names = ["a"] * 30 + ["B", "c", "é", "", None, "big"] * 4 + ["big"] * 30 + ["tiny"]
    text = lambda: rng.choice(["", None, " \n", *(" ".join(["wörd"] * rng.randint(1, 60)) + "\t" for _ in range(12))])
    rows = [(i, text(), rng.choice(names), 9, "x") for i in range(6000)]
    return rows + [(6000, "just one", "tiny", 9, "x"), (6001, None, "none", 9, "x")] + rows[:20]


def test_targets_and_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mixing.mixed(docs, mixing.rotating_weights(docs)).collect()
    assert len(got) == len(rows)
    n_words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, taken = Counter(), Counter()
    for _, text, source, _, _ in rows:
        sizes[source] += n_words(text)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared_out(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert r.size == n_words(texts[r.doc_id]) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = mixing.mixed(docs.repartition(2), mixing.rotating_weights(docs)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_smaller_mixes_are_part_of_larger_ones(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = [
        {r.doc_id: r.taken for r in mixing.mixed(docs, mixing.rotating_weights(docs), budget=b).collect()}
        for b in (20_000, 60_000)
    ]
    assert 0 < sum(taken[0].values()) < sum(taken[1].values())
    assert all(n <= taken[1][doc] for doc, n in taken[0].items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mixed(docs, mixing.rotating_weights(docs)).collect() == []


def test_no_python_in_the_plan(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.mixed(docs, mixing.rotating_weights(docs))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
