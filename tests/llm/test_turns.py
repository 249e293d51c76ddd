"""Conversation repair against a search of all edits.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby, product

from candela.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults(rows):
    seen, found = set(), []
    for _, _, role, text, _ in rows:
        said = (text or "").strip(turns.SPACES)
        key = (role or "", text or "")
        found.append("blank" if not said else "duplicate" if key in seen else None if said[-1] in ".!?" else "truncated")
        seen.add(key)
    return found


def cheapest(rows):
    """Cost, edits and repaired lines by trying everything."""
    best = None
    found = faults(rows)
    inserts = ["", "I", "II"]
    for steps in product([i + e for i in inserts for e in "KRD"], repeat=len(rows)):
        for closing in inserts:
            cost, lines, last = 0, [], ""
            for (_, _, role, text, _), fault, step in zip([*rows, (0, 0, "", "", "")], [*found, None], [*steps, closing]):
                for edit in step:
                    other = "assistant" if last == "u" else "user"
                    cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit]
                    if edit == "D":
                        continue
                    if edit != "I" and fault in ("blank", "duplicate"):
                        cost += 1000
                    cost += 3 if edit != "I" and fault == "truncated" else 0
                    lines.append(f"{role or ''}:{text or ''}" if edit == "K" else f"{other}:{'' if edit == 'I' else text or ''}")
                    last = lines[-1][0]
            if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines)):
                best = min(best or (1000, "", []), (cost, "".join(steps) + closing, lines))
    return best


def made_up_turns(n, seed):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(n):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None])
            text = rng.choice(["Hi.", f"Is it {turn}?", "cut off", None, " \n", "Well! \n"])
            rows.append((conv_id, rng.choice([turn, turn, turn * 2, None]), role, text, "x"))
    return rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or ""))


def test_matches_a_search_of_all_edits(spark):
    rows = made_up_turns(60, 3)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.conv_id: r for r in turns.repair_reports(frame).collect()}
    assert len(got) == 60
    for conv_id, own in groupby(in_order(rows), lambda r: r[0]):
        own = list(own)
        cost, audit, lines = cheapest(own)
        row, found = got[conv_id], faults(own)
        assert (row.cost, row.audit) == (cost, audit), own
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {r[1] for r in own} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(r[2] or "")[:1] for r in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Why?", ""), (1, 1, "user", "Why not?", ""), (1, 2, "assistant", "A" * 200_000 + ".", "")]
    edits = turns.repair_edits(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(e.edit, e.role, len(e.text)) for e in edits] == [
        ("K", "user", 4), ("I", "assistant", 0), ("K", "user", 8), ("K", "assistant", 200_001)
    ]


def test_a_giant_conversation_spills(spark, monkeypatch):
    """A long run of turns gives the same edits from memory, from files and over many batches."""
    rows = [(i, ("user", "assistant")[(i + i // 997) % 2], f"Turn {i}.", None) for i in range(30_000)]
    whole = list(turns._repaired(rows))
    monkeypatch.setattr(turns, "_IN_MEMORY", 4096)
    monkeypatch.setattr(turns, "_BLOCK", 4096)
    assert list(turns._repaired(rows)) == whole
    frame = spark.createDataFrame([(5, *row) for row in rows], SCHEMA)
    report = turns.repair_reports(frame).first()
    assert report.illegal == 30 and report.cost == 90 and report.audit == "".join(e[0] for e in whole)


def test_no_turns(spark):
    assert turns.repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []
