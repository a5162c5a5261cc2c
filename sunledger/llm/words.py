"""The words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. The functions work on Arrow string columns inside
tasks, a few megabytes at a time, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = LETTERS.copy()
_FOLDED[65:91] = LETTERS[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) for runs of rows of about `limit` bytes; NULL counts as empty.

    offsets has one more entry than the run has rows and starts at 0.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if len(chunk) == 0:
            continue
        if chunk.null_count:
            chunk = pc.fill_null(chunk, "" if pa.types.is_string(chunk.type) or pa.types.is_large_string(chunk.type) else b"")
        wide = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
            yield row + first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
            first = last
        row += len(chunk)


@dataclass
class Words:
    """Words in reading order: hash, text row (within the block), first byte and the byte after the last."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def words(offsets: np.ndarray, data: np.ndarray, fold_case: bool = False) -> Words:
    """All words of one block of texts. fold_case: A-Z count as a-z."""
    n = len(data)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, empty)
    edge = _SPACE[data]
    letter = ~edge
    before = np.empty(n + 1, bool)  # a word cannot continue across this point
    before[0] = before[n] = True
    before[1:n] = edge[:-1]
    before[offsets] = True
    start = np.flatnonzero(letter & before[:n])
    after = np.empty(n + 1, bool)
    after[n] = True
    after[:n] = edge
    after[offsets] = True
    end = np.flatnonzero(letter & after[1:]) + 1
    up, down = power_tables(n)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum((_FOLDED if fold_case else LETTERS)[data] * up[:n], out=total[1:])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(mix((total[end] - total[start]) * down[start]), row, start, end)


def grams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text row) of every run of `size` words that lies in one text."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = found.hash[:n].copy()
    for i in range(1, size):
        h = mix(h) + found.hash[i : i + n]
    whole = found.row[:n] == found.row[size - 1 :]
    return mix(h[whole]), found.row[:n][whole]
