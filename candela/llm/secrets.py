"""Secret scans: credential patterns, and a linear-chain CRF for what they miss.

Patterns find assignments to password-like names, cloud access keys and long
hexadecimal runs.  A conditional random field tags the other words as the
beginning, the inside or the outside of a secret from their shape, their
neighbours and the file they are in, decoded by Viterbi.  It learns from
generated lines, so no real secret is needed.

Most words are short, have no digits and no capitals inside and follow no
password-like word.  The model puts such words outside whatever stands around
them, so a sequence reaches from one of them to the next.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.corpus import read_table

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("passw", "secret", "token", "api")  # one of them is in every assignment
KINDS = ("assign", "access", "hex", "model")
Span = tuple[str, int, int]

OUTSIDE, BEGIN, INSIDE = range(3)
NAME = re.compile(r"(?ai:passw|pwd|secret|token|api_?key|credential|access_?key|auth|bearer)")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = "\"'`,;:.()[]{}<>#*$%&|!="
PERSONAL = re.compile(r"[+(]?[\d() -]+|[^@]+@[^@]+|[\d.]+|https?:.*|\d{1,4}([/.:-]\d{1,4})+")
INNER_CAPITAL = re.compile(r"\w[A-Z]")
CASE_STEP = re.compile(r"[a-z][A-Z]")
FEATURES = (
    "any",
    "short",
    "long",
    "longer",
    "mixed",
    "cases",
    "jumbled",
    "varied",
    "personal",
    "after_name",
    "near_name",
    "before_digits",
    "after_digits",
    "named_file",
)


def base_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of pattern matches, by start and then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def features(words: list[str], named_file: bool) -> np.ndarray:
    """One row of :data:`FEATURES` for each word of a sequence."""
    core = [w.strip(MARKS) for w in words]
    digits = [any(c.isdigit() for c in w) for w in core]
    names = [bool(NAME.search(w)) for w in words]
    rows = []
    for i, w in enumerate(core):
        letters = any(c.isalpha() for c in w)
        rows.append(
            (
                True,
                len(w) < 8,
                len(w) >= 12,
                len(w) >= 20,
                digits[i] and letters,
                bool(INNER_CAPITAL.search(w)) and w != w.upper(),
                len(w) >= 12 and 5 * len(CASE_STEP.findall(w)) >= len(w),
                len(set(w)) >= 9,
                bool(PERSONAL.fullmatch(w)),
                i > 0 and names[i - 1],
                any(names[max(0, i - 3) : i]),
                i + 1 < len(core) and digits[i + 1],
                i > 0 and digits[i - 1],
                named_file,
            )
        )
    return np.array(rows, float)


class Crf:
    """Linear-chain conditional random field over :data:`FEATURES`."""

    def __init__(self) -> None:
        self.emit = np.zeros((len(FEATURES), 3))
        self.move = np.zeros((3, 3))

    def fit(self, lines: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.5) -> Crf:
        """Raise the likelihood of the labels by gradient steps with momentum."""
        n, longest = len(lines), max(len(y) for _, y in lines)
        x = np.zeros((n, longest, len(FEATURES)))
        gold = np.zeros((n, longest, 3))
        real = np.zeros((n, longest))
        for i, (rows, labels) in enumerate(lines):
            x[i, : len(labels)], real[i, : len(labels)] = rows, 1
            gold[i, np.arange(len(labels)), labels] = 1
        pairs = gold[:, :-1, :, None] * gold[:, 1:, None, :]
        speed = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for _ in range(rounds):
            single, double = self._marginals(x @ self.emit, real)
            steps = (
                np.einsum("ntf,nty->fy", x, gold - single) / n - 0.001 * self.emit,
                (pairs - double).sum((0, 1)) / n - 0.001 * self.move,
            )
            speed = [0.9 * v + rate * g for v, g in zip(speed, steps)]
            self.emit += speed[0]
            self.move += speed[1]
        return self

    def _marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each label and of each pair of neighbouring labels."""

        def total(values: np.ndarray, axis: int) -> np.ndarray:
            top = values.max(axis, keepdims=True)
            return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)

        n, length, _ = scores.shape
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            step = total(ahead[:, t - 1, :, None] + self.move, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = total(self.move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(real[:, t + 1, None] > 0, step, 0)
        whole = total(ahead[:, -1], 1)[:, None, None]
        single = np.exp(ahead + back - whole) * real[:, :, None]
        double = ahead[:, :-1, :, None] + self.move + (scores + back)[:, 1:, None, :] - whole[..., None]
        return single, np.exp(np.where(real[:, 1:, None, None] > 0, double, -np.inf))

    def decode(self, rows: np.ndarray) -> list[int]:
        """The likeliest labels, by Viterbi."""
        scores = (rows @ self.emit).tolist()
        move, best, came = self.move.tolist(), scores[0], []
        for score in scores[1:]:
            step = [max((best[a] + move[a][b], a) for a in range(3)) for b in range(3)]
            best = [s + v for (s, _), v in zip(step, score)]
            came.append([a for _, a in step])
        labels = [max(range(3), key=best.__getitem__)]
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return labels[::-1]


def generated_lines(n: int, seed: int) -> list[tuple[list[str], list[int], bool]]:
    """Words, labels and file kind of ``n`` made-up lines; every secret is random."""
    rng = random.Random(seed)
    pick = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    low, up, num = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    word = lambda: pick(low, 3, 8).capitalize()
    secrets = (
        lambda: [pick(low + up + num, 16, 44) + rng.choice(num) + rng.choice(low)],
        lambda: [pick(low + up, 20, 44)],
        lambda: [pick(low[:6] + num, 24, 64) + "1a"],
        lambda: [pick(low + up + num + "!_-+/", 10, 16) + rng.choice(num) + rng.choice(up) + rng.choice(low)],
        lambda: [pick(low + num, 4, 5) + rng.choice(num) + rng.choice(low) for _ in range(rng.randint(3, 5))],
    )
    harmless = (
        lambda: pick(num, 1, 16),
        lambda: f"+{pick(num, 1, 2)} ({pick(num, 3, 3)}) {pick(num, 3, 3)}-{pick(num, 4, 4)}",
        lambda: f"{pick(low, 4, 12)}.{pick(num, 1, 3)}@{pick(low, 4, 9)}.example.com",
        lambda: ".".join(pick(num, 1, 3) for _ in range(4)),
        lambda: f"20{pick(num, 2, 2)}-{pick(num, 2, 2)}-{pick(num, 2, 2)}",
        lambda: f"https://{pick(low, 4, 9)}.example.com/{pick(low + num, 3, 20)}",
        lambda: f"{pick(low, 1, 7)}{pick(num, 1, 3)}",
        lambda: f"{pick(low, 1, 2)}{pick(num, 1, 1)}",
        lambda: pick(low, 12, 34),
        lambda: pick(low, 2, 7) + "".join(word() for _ in range(rng.randint(1, 5))),
        lambda: "".join(word() for _ in range(rng.randint(2, 5))),
        lambda: f"{pick(low, 4, 9)}-{pick(low, 4, 9)}/{pick(low, 4, 9)}_{pick(low, 3, 9)}",
    )
    names = ("password", "secret", "token", "api_key", "Authorization: Bearer", "auth", "credential", "pwd", "access_key")
    lines = []
    for _ in range(n):
        words, labels, kind = [pick(low, 1, 9) for _ in range(rng.randint(0, 4))], [], rng.random()
        labels = [OUTSIDE] * len(words)
        if kind < 0.5:
            shape = rng.randrange(5)
            if shape > 1 or rng.random() < 0.7:
                name = f"{rng.choice(names)}{rng.choice([' =', ':', '', ' is'])}".split()
                words += name if shape > 2 or rng.random() < 0.7 else []
                labels += [OUTSIDE] * (len(words) - len(labels))
            secret = secrets[shape]()
            quote = rng.choice(["", "", '"', "'"])
            words += [quote + secret[0], *secret[1:]]
            words[-1] += quote
            labels += [BEGIN] + [INSIDE] * (len(secret) - 1)
        elif kind < 0.9:
            if rng.random() < 0.1:
                words.append(rng.choice(names[:4]))
            words += rng.choice(harmless)().split()
        words += [pick(low, 1, 9) + rng.choice(["", ".", ","]) for _ in range(rng.randint(0, 4))]
        labels += [OUTSIDE] * (len(words) - len(labels))
        if words:
            lines.append((words, labels, bool(NAME.search(" ".join(words)))))
    return lines


def trained_model(n_lines: int = 600, seed: int = 7) -> Crf:
    lines = generated_lines(n_lines, seed)
    return Crf().fit([(features(words, named), np.array(labels)) for words, labels, named in lines])


# Words with none of these are outside unless a password-like word is near.
SUSPECT = [re.compile(x) for x in (r"[0-9]", r"\w[A-Z]", r"[^\x20\x09-\x0D]{20}")]


def _suspect(text: str) -> bool:
    return any(mark.search(text) for mark in SUSPECT)


def _tagged(run: list[re.Match], model: Crf, named_file: bool) -> Iterator[Span]:
    """Spans of the labelled words of one sequence."""
    open_span = None
    for m, label in zip(run, model.decode(features([m[0] for m in run], named_file))):
        core = m[0].strip(MARKS)
        start = m.start() + m[0].find(core)
        if open_span and (label != INSIDE or not core):
            yield ("model", *open_span)
            open_span = None
        if label != OUTSIDE and core:
            open_span = (open_span[0] if open_span else start, start + len(core))
    if open_span:
        yield ("model", *open_span)


def model_spans(text: str, model: Crf) -> list[Span]:
    """Secrets that the model tags, without the marks around them."""
    named_file = bool(NAME.search(text))
    found: list[Span] = []
    end = -1
    for line in text.split("\n"):
        begin, end = end + 1, end + 1 + len(line)
        if not (_suspect(line) or named_file and NAME.search(line)):
            continue
        run, before, since = [], [], 9  # words since the last password-like one
        for m in WORD.finditer(text, begin, end):
            since = 0 if named_file and NAME.search(m[0]) else since + 1
            if since <= 3 or _suspect(m[0]):
                run += [m] if run else [*before, m]
            elif run:
                found += _tagged([*run, m], model, named_file)
                run = []
            before = [m]
        if run:
            found += _tagged(run, model, named_file)
    return found


def secret_spans(text: str | None, model: Crf) -> list[Span]:
    """Pattern matches, and the model's spans that overlap none of them."""
    base = base_spans(text or "")
    starts = [start for _, start, _ in base]
    reach = [-1, *accumulate((end for _, _, end in base), max)]  # of the first n pattern matches
    more = [s for s in model_spans(text or "", model) if reach[bisect_left(starts, s[2])] <= s[1]]
    return sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, model: Crf | None = None) -> DataFrame:
    """``(doc_id, spans)``: each span's kind, start and end in code points.

    A null or empty text has no spans, and very long ones are scanned whole.
    Repeated rows stay, and an empty table gives no rows.  Columns other than
    ``doc_id`` and ``text`` are left out.
    """
    model = model or trained_model()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text, model)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _SPANS)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def redact(docs: DataFrame, mark: str = "[SECRET]", model: Crf | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay."""
    model, schema = model or trained_model(), docs.schema

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for _, start, end in secret_spans(text, model):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(x) for x in batch["text"].to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(change, schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each kind it has and where."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    base = F.filter("spans", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(docs).select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def secret_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in ``documents``."""
    return secret_report(read_table(spark, folder, "documents"))
