"""Hashes of words and of word windows for whole texts, computed with numpy.

A word is a run of characters other than the ASCII spaces ``\\x20\\x09-\\x0D``.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

_SEGMENT = 1 << 20  # bytes hashed at a time, to bound memory on very long texts
_LONG_WORD = 1 << 12  # longer words are hashed whole
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_LONG_WORD, _MULTIPLIER, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_BYTE_VALUES[_SPACE] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    space = np.concatenate(([True], _SPACE[np.frombuffer(text, np.uint8)], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash for each word; ``lower`` ignores the case of A-Z."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.empty(0, np.uint64)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    data = np.frombuffer(text, np.uint8)
    out = np.empty(len(starts), np.uint64)
    long = np.flatnonzero(ends - starts > _LONG_WORD)
    first = 0
    for stop in [*long, len(starts)]:
        while first < stop:
            last = max(first + 1, min(stop, int(np.searchsorted(ends, starts[first] + _SEGMENT))))
            begin, firsts = starts[first], (starts[first:last] - starts[first]).astype(np.int32)
            size = int(ends[last - 1] - begin)
            # Spaces count as zero, so each word may run up to the next one.
            place = np.arange(size, dtype=np.int32) - np.repeat(firsts, np.diff(firsts, append=size))
            codes = values[data[begin : begin + size]] * np.take(_POWERS, place, mode="clip")
            out[first:last] = np.add.reduceat(codes, firsts)
            first = last
        if stop < len(starts):
            word = text[starts[stop] : ends[stop]]
            digest = hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest()
            out[stop] = int.from_bytes(digest, "little")
            first = stop + 1
    return mixed(out)


def each_words(texts: Iterable[bytes | None], lower: bool = False) -> Iterator[np.ndarray]:
    """:func:`word_hashes` of every text; a null text has no words.

    Short texts are hashed together, which is several times faster.
    """
    batch, size = [], 0
    for text in texts:
        batch.append(text or b"")
        size += len(batch[-1]) + 1
        if size >= _SEGMENT:
            yield from _together(batch, lower)
            batch, size = [], 0
    yield from _together(batch, lower)


def _together(batch: list[bytes], lower: bool) -> list[np.ndarray]:
    joined = b" ".join(batch)
    ends = np.cumsum([len(x) + 1 for x in batch])
    cuts = np.searchsorted(word_bounds(joined)[0], ends)
    return np.split(word_hashes(joined, lower), cuts)[: len(batch)] if batch else []


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, by start word.

    Runs of 1, 2, 4, ... words are built by doubling and joined to ``size``.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, run, width, factor = np.zeros(n, np.uint64), 0, words, 1, int(_MULTIPLIER)
    while True:
        if size & width:
            out = out * np.uint64(factor) + run[done : done + n]
            done += width
        if 2 * width > size:
            return mixed(out)
        run = run[:-width] * np.uint64(factor) + run[width:]
        width, factor = 2 * width, factor * factor % 2**64
