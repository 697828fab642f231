"""NumPy views of Arrow text columns: words and hashes of a whole batch without a Python loop."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that end a word: space and the controls from tab to carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

#: Bytes that no alphanumeric word holds: everything in ASCII but letters and digits.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[128:] = False
for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
    PUNCTUATION[ord(first) : ord(last) + 1] = False

_random = np.random.default_rng(20240601)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = int(_random.integers(1, 2**62)) * 8 + 5


class Words(NamedTuple):
    """Words of a batch in order: byte range, and the row that each belongs to."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows joined, and where each row starts (one offset more than rows). Null is empty."""
    column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = BLANK) -> Words:
    """Maximal runs of bytes that aren't in ``outside``; no word crosses the end of a row."""
    inside = ~outside[data]
    first = np.ones(len(data) + 1, dtype=bool)
    first[1:-1] = ~inside[:-1]
    first[offsets] = True
    start = np.flatnonzero(inside & first[:-1])
    last = np.ones(len(data) + 1, dtype=bool)
    last[1:-1] = ~inside[1:]
    last[offsets] = True
    end = np.flatnonzero(inside & last[1:]) + 1
    return Words(start, end, np.searchsorted(offsets, start, side="right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of a common 64-bit hash)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash's step and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for k, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(size, base % 2**64, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def hash_words(data: np.ndarray, words: Words, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word's bytes. Works through the bytes in blocks to keep memory small."""
    out = np.zeros(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        base = words.start[at]
        upto = max(at + 1, int(np.searchsorted(words.end, base + block, side="right")))
        stop = words.end[upto - 1]
        power, inverse = _power_tables(int(stop - base) + 1)
        sums = np.zeros(int(stop - base) + 1, np.uint64)
        np.cumsum(_BYTE[data[base:stop]] * power[: stop - base], out=sums[1:])
        s, e = words.start[at:upto] - base, words.end[at:upto] - base
        out[at:upto] = (sums[e] - sums[s]) * inverse[s]
        at = upto
    return mix(out)


def hash_shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words within one row, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += hashes[k : k + n]
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    return mix(out[at]), at
