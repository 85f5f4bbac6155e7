"""Words and five-word shingles.

A word is a run of characters other than space and the control characters tab
to carriage return. The SQL helpers serve column expressions; the numpy ones
hash the words of one UTF-8 text without building Python strings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = "\t\n\x0b\f\r "
SHINGLE = 5


def text_of(col: Column | str) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    spaced = F.translate(text, BLANKS, " " * len(BLANKS))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


_rng = np.random.default_rng(20260301)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[ord(c) for c in BLANKS]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BYTE[_BLANK] = 0
_BASE = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text; A-Z count as a-z."""
    data = np.frombuffer(text, np.uint8)
    inside = ~_BLANK[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers_to(len(data))
    return _mix(np.add.reduceat(_BYTE[data] * power[: len(data)], starts) * inverse[starts])


def shingles(text: bytes) -> np.ndarray:
    """The sorted distinct five-word shingles of a text, as 64-bit hashes.

    A text of one to four words has its whole sequence as its one shingle; a
    text without words has none.
    """
    h = word_hashes(text)
    n = len(h)
    if n == 0:
        return h
    if n < SHINGLE:
        return _mix(np.array([(h * _PLACE[:n]).sum() + np.uint64(n)], np.uint64))
    total = np.zeros(n - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        total += h[i : n - SHINGLE + 1 + i] * _PLACE[i]
    return np.unique(_mix(total))
