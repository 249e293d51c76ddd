"""The audit of sources against a plain sum over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from candela.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank int"


def brute(rows, min_docs, top):
    groups, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own, usual = shares(counts), shares(langs[lang])
        pairs = []
        for (other_lang, other), c in groups.items():
            if other_lang == lang and other != source:
                q = shares(c)
                pairs.append((-sum(apart(own[t], q[t]) for t in kept), other))
        terms = [(-apart(own[t], usual[t]), t) for t in kept if counts[t] and own[t] > usual[t]]
        out |= {(lang, source, "pair", x, -v, i) for i, (v, x) in enumerate(sorted(pairs), 1)}
        out |= {(lang, source, "term", x, -v, i) for i, (v, x) in enumerate(sorted(terms)[:top], 1)}
    return out


def made_up_rows(n, seed):
    rng = random.Random(seed)
    words = ["Über", "the", "THE", "été", "a1b", "mañana", "x", "Q", "été été", *(f"w{c}" for c in "abcdefgh")]
    rows = []
    for i in range(n):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["s1", "S1", "é", None, "", "rare"])
        text = rng.choice([None, "", " ".join(rng.choices(words, k=rng.randint(1, 40)))])
        rows.append((i, text, lang, source, 1))
    return rows + [(0, "\n\t 12 ", "only", "s1", 1), (0, None, "only", None, 1)] + rows[:5]


def test_matches_sums_over_all_terms(spark):
    rows = made_up_rows(300, 5)
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=6, top_terms=4).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute(rows, 6, 4)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_terms_are_counted_across_segments(monkeypatch):
    monkeypatch.setattr(divergence, "_SEGMENT", 7)
    text = ("Déjà vu, " * 50).encode()
    assert [t for s in divergence._segments(text) for t in s] == [x.encode() for x in ("déjà", "vu")] * 50


def test_blocks_of_the_index_add_up(monkeypatch):
    rng = random.Random(2)
    users = lambda: [{"source": s, "share": rng.randint(5, 90), "zero_share": 4} for s in rng.sample("abcde", rng.randint(1, 5))]
    rows = [{"lang": rng.choice(["x", "y"]), "users": users()} for _ in range(40)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=3)

    def sums():
        found = Counter()
        for batch in divergence._scattered(iter(batches)):
            for row in batch.to_pylist():
                found[row["lang"], *sorted((row["source"], row["item"]))] += row["value"]
        return found

    whole = sums()
    monkeypatch.setattr(divergence, "_BLOCK", 1)
    assert whole and sums() == whole
