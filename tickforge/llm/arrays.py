"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Every function takes whole texts; ``pieces`` bounds the memory of one
step by the bytes of text in it, and a longer text forms a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, n of each at least."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + (PIECE_BYTES >> 2))
        made = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * PIECE_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


class Words(NamedTuple):
    """Words of several texts in order; ``first[d]:first[d + 1]`` are those of text d."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    raw: np.ndarray
    text_start: np.ndarray


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins (one more entry for the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offset[0] : offset[-1]], offset - offset[0]


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, and at most ``rows`` rows."""
    if batch.num_rows == 0:
        return
    _, at = raw_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(at, at[low] + size, "right")) - 1
        high = min(max(high, low + 1), batch.num_rows, low + (rows or batch.num_rows))
        yield batch.slice(low, high - low)
        low = high


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Find and hash the words of every text; A-Z count as a-z if ``lower``."""
    raw, at = raw_bytes(texts)
    if len(raw) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64), raw, at)
    solid = _SOLID[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, at)
    if len(start) == 0:
        return Words(np.zeros(0, np.uint64), start, end, first, raw, at)
    up, down = _powers_to(len(raw))
    value = _BYTE[_LOWER[raw] if lower else raw]
    value *= up[: len(raw)]
    value[~solid] = 0
    total = np.add.reduceat(value, start)
    total *= down[start]
    return Words(mix(total), start, end, first, raw, at)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries (order counts)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)


def shingle_set(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct shingles of one text's words; a shorter text is one shingle."""
    if len(hashes) == 0:
        return np.zeros(0, np.uint64)
    return np.unique(runs(hashes, min(size, len(hashes))))
