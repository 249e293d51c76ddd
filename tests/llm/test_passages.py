"""Removal of repeated passages against a comparison of all windows."""

import random
from collections import Counter, defaultdict

from candela.llm import passages

SCHEMA = "doc_id long, text string, body string, keeper int"


def brute(rows):
    """What stays of each row when every window is looked up by its words."""
    smallest = {}
    for doc_id, text, *_ in rows:
        w = (text or "").encode().split()
        for k in range(len(w) - 49):
            window = tuple(w[k : k + 50])
            smallest[window] = min(smallest.get(window, doc_id), doc_id)
    out = Counter()
    for doc_id, text, *_ in rows:
        w = (text or "").encode().split()
        gone = {k + j for k in range(len(w) - 49) if smallest[tuple(w[k : k + 50])] < doc_id for j in range(50)}
        out[doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    return out


def test_matches_a_comparison_of_all_windows(spark):
    """Copies, edited copies, shared passages in different places, and ids that repeat."""
    rng = random.Random(6)
    prose = lambda n: [f"{rng.choice('abcdefgh')}{rng.randint(0, 60)}é" for _ in range(n)]
    shared = [prose(n) for n in (50, 51, 60, 120, 400)]
    texts = []
    for _ in range(150):
        words = prose(rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            at, passage = rng.randint(0, len(words)), rng.choice(shared)
            begin = rng.randint(0, len(passage) // 3)
            words[at:at] = passage[begin : rng.randint(begin, len(passage)) + 1]
        texts.append(words)
    for words in rng.sample(texts, 40):
        copy = list(words)
        for _ in range(rng.randint(0, 2)):
            copy[rng.randint(0, len(copy)) :][:1] = ["changed"]
            copy.insert(rng.randint(0, len(copy)), "added")
        texts.append(copy)
    texts += [["same"] * 300, ["same"] * 120, ["one", "two"] * 90]
    rows = [(rng.randint(0, 120), rng.choice([" ", "\n"]).join(words), "x", 1) for words in texts]
    rows += [(3, None, "x", 1), (4, "", "x", 1), rows[5], rows[5]]
    got = passages.without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert Counter(map(tuple, got)) == brute(rows)
    assert sum(r.n_removed for r in got) > 3000


def test_rows_that_share_an_id_keep_their_own_text(spark):
    copied, own = (" ".join(f"{x}{i}" for i in range(200)) for x in "ab")
    rows = [(1, copied), (7, copied), (7, own), (7, "short"), (None, copied)]
    got = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = defaultdict(set)
    for r in got:
        found[r.doc_id].add(r.kept)
    assert found == {1: {copied}, 7: {"", own, "short"}, None: {copied}}


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
