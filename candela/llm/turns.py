"""Conversation structure repair: the cheapest edits that make turns alternate.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant.  Every turn is kept, given another role
or deleted, and empty turns may be inserted anywhere.  Each edit has a price and
the cheapest sequence wins.

Turns are dealt out by conversation and sorted, so a task sees each conversation
as one run of rows, which may span many Arrow batches.  From row to row it carries
only the cheapest way to each of four states.  What led there goes to a file of four
bytes a turn; the file and the turns read stay in memory while small and spill to the task's own
scratch space in a giant conversation.  At its end the file is read backwards to
settle the edits, and then forwards to pass the repaired turns on.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 3, 4, 3
TRUNCATED_COST = 3  # of a truncated turn that stays
SPACES = " \t\n\x0b\x0c\r"

# The state is the last role so far.  An inserted or rerolled turn takes the one role that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
OTHER_TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# From any state, two inserts and a deletion allow all that another state allows.
MAX_LEAD = 2 * INSERT_COST + DELETE_COST

# What can happen at one turn, after up to two inserts; more only repeat a state.
STEPS = [INSERT * n + edit for n in range(3) for edit in (DELETE, KEEP, REROLE)]
_WAYS = 4  # bytes a turn, one for each state
_BLOCK = _WAYS << 16
_IN_MEMORY = 8 << 20
_ROWS, _CHARS = 10_000, 8_000_000  # of one batch passed on

Ways = tuple[tuple[int, int], ...]


@cache
def _after(ways: Ways, initial: str, fault: str | None) -> tuple[Ways, int, bytes]:
    """The cheapest ways past a turn, their common cost, and how each came about.

    ``ways`` holds a state and its extra cost for each way, in ASCII order of
    their edits.  Two ways past the same turns never begin alike to the end, so
    that order stays whatever follows.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for rank, (state, cost) in enumerate(ways):
        for n in range(3):
            choices = [(DELETE, DELETE_COST, state)]
            if fault not in ("blank", "duplicate"):
                stays = TRUNCATED_COST if fault else 0
                choices.append((REROLE, REROLE_COST + stays, OTHER_TURN[state]))
                if (state, initial) in FOLLOWS:
                    choices.append((KEEP, stays, FOLLOWS[state, initial]))
            for edit, price, to in choices:
                way = (cost + price, rank, INSERT * n + edit)
                best[to] = min(best.get(to, way), way)
            state, cost = OTHER_TURN[state], cost + INSERT_COST
    least = min(best.values())[0]
    found = sorted((rank, step, to, cost - least) for to, (cost, rank, step) in best.items() if cost - least <= MAX_LEAD)
    came = bytes(rank * len(STEPS) + STEPS.index(step) for rank, step, _, _ in found)
    return tuple((to, cost) for _, _, to, cost in found), least, came.ljust(_WAYS, b"\0")


def _ending(ways: Ways) -> tuple[int, int, str]:
    """Cost, way and closing inserts of the cheapest sound end."""
    ends = []
    for rank, (state, cost) in enumerate(ways):
        for n in range(3):
            if state in (START, ASSISTANT):
                ends.append((cost + n * INSERT_COST, rank, INSERT * n))
            state = OTHER_TURN[state]
    return min(ends)


def _settled(steps: SpooledTemporaryFile, way: int) -> None:
    """Follow the cheapest way back; the first byte of each turn becomes its step."""
    stop = steps.tell()
    while stop:
        start = (stop - 1) // _BLOCK * _BLOCK
        steps.seek(start)
        block = bytearray(steps.read(stop - start))
        for at in range(len(block) - _WAYS, -1, -_WAYS):
            way, block[at] = divmod(block[at + way], len(STEPS))
        steps.seek(start)
        steps.write(block)
        stop = start
    steps.seek(0)


def _repaired(turns: Iterable[tuple]) -> Iterator[tuple]:
    """One row for each edit of a conversation: edit, turn, old role, role, text, fault."""
    with SpooledTemporaryFile(_IN_MEMORY) as steps, SpooledTemporaryFile(_IN_MEMORY) as read:
        ways: Ways = ((START, 0),)
        for n_turns, turn in enumerate(turns, 1):
            pickle.dump(turn, read)
            ways, _, came = _after(ways, turn[1][:1], turn[3])
            steps.write(came)
        _, way, closing = _ending(ways)
        _settled(steps, way)
        read.seek(0)
        state = START
        for i in range(n_turns + 1):
            if i < n_turns:
                turn, role, text, fault = pickle.load(read)
                edits = STEPS[steps.read(_WAYS)[0]]
            else:
                edits = closing
            for edit in edits:
                if edit == INSERT:
                    state = OTHER_TURN[state]
                    yield edit, None, None, ROLES[state], "", None
                elif edit == REROLE:
                    state = OTHER_TURN[state]
                    yield edit, turn, role, ROLES[state], text, fault
                else:
                    state = FOLLOWS[state, role[:1]] if edit == KEEP else state
                    yield edit, turn, role, role, text, fault


def _batched(rows: Iterable[tuple], names: list[str], text_at: int) -> Iterator[pd.DataFrame]:
    """Frames of some thousand rows, fewer where texts are long."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at])
        if len(held) >= _ROWS or chars >= _CHARS:
            yield pd.DataFrame(held, columns=names)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def _rows(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(*(frame[c] for c in frame.columns))


EDITS = "conv_id string, place long, edit string, turn string, old_role string, role string, text string, fault string"


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def edits() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(frames), lambda row: row[0]):
            for place, edit in enumerate(_repaired(row[1:] for row in rows)):
                yield conv_id, place, *edit

    return _batched(edits(), [c.split()[0] for c in EDITS.split(", ")], text_at=6)


def repair_edits(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in ``turns(conv_id, turn, role, text)``, in order.

    A row has the conversation, its ``place`` there, the ``edit`` (``K``\\ eep,
    ``R``\\ erole, ``D``\\ elete or ``I``\\ nsert), the turn's number, its role
    before and after, its text and its ``fault``: ``blank``, ``duplicate`` (role
    and text occur earlier) or ``truncated`` (no closing mark).  The repaired
    conversations are the rows without ``D``.  Blank turns and duplicates are always
    deleted; of equally cheap repairs the first in ASCII order is taken.

    Each partition holds whole conversations, and their rows in order.  Turns
    without a number come first and equal numbers go by role and text.  Null
    roles and texts count as empty, and rows without ``conv_id`` as one
    conversation.  Other columns are left out, and an empty table gives no rows.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    said = F.btrim("text", F.lit(SPACES))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    # The window needs no shuffle of its own, as its groups lie within conversations.
    judged = rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault)
    ordered = judged.sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    # As strings, null numbers stay null in pandas and long ones exact.
    strings = ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")
    kinds = {c: turns.schema[c].dataType for c in ("conv_id", "turn")}
    edits = strings.mapInPandas(_repair, EDITS)
    return edits.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})


REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
_LEGAL = ("su", "ua", "au")
_COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}


def _report(edits: Iterable[tuple]) -> tuple:
    """Counts, audit and digest of one conversation's edits."""
    faults = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    n_turns = illegal = cost = 0
    audit, digest, gap = bytearray(), hashlib.sha256(), b""
    for _, _, edit, turn, old_role, role, text, fault in edits:
        audit += edit.encode()
        cost += _COSTS[edit]
        if edit != INSERT:
            faults[fault] += 1
            if before is not None and before + old_role[:1] not in _LEGAL:
                illegal += 1
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, n_turns = first or turn, turn, n_turns + 1
        if edit != DELETE:
            cost += TRUNCATED_COST if fault else 0
            digest.update(gap + f"{role}:{text}".encode())
            gap = b"\n"
    gaps = int(last) - int(first) + 1 - n_turns if n_turns else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit.decode(), digest.hexdigest()


def _reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = ((conv_id, *_report(rows)) for conv_id, rows in groupby(_rows(frames), lambda row: row[0]))
    return _batched(found, [c.split()[0] for c in REPORT.split(", ")], text_at=7)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the price and kind of its edits, a digest.

    ``gaps`` counts missing turn numbers between the first and the last,
    ``illegal`` neighbouring turns whose roles may not follow each other.
    ``audit`` lists the edits' initials in order, and ``repaired_sha256`` covers
    the repaired turns as lines of ``role:text``.  See :func:`repair_edits` for
    nulls, ties and repeated rows.
    """
    edits = repair_edits(turns)
    # The edits come in order and whole conversations at a time, so this adds no shuffle.
    strings = edits.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})
    kind = turns.schema["conv_id"].dataType
    return strings.mapInPandas(_reports, REPORT).withColumn("conv_id", F.col("conv_id").cast(kind))
