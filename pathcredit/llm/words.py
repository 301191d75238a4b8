"""Vectorised words and word-sequence hashes of Arrow text columns.

Words are the longest runs of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
All functions work on a few megabytes of text at a time, so a task's memory
does not depend on how many rows its batches hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of a factor modulo 2^64, grown on demand."""

    def __init__(self, factor: int):
        self.factor = np.uint64(factor)
        self.known = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(n, self.factor)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def byte_prefix(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` gets the hash of any span of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP.upto(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal bytes have equal hashes wherever they stand."""
    raw = (prefix[end] - prefix[start]) * _DOWN.upto(len(prefix))[start]
    return mixed(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Texts:
    """Some rows of a text column: their bytes one after the other, and where each row starts."""

    first_row: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than rows

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def texts(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's rows in order, a few megabytes at a time; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Word bounds in the bytes of some texts; words of row r are [offsets[r], offsets[r + 1])."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words(rows: Texts) -> Words:
    inside = np.zeros(len(rows.data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[rows.data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    edges = rows.offsets[:-1][np.diff(rows.offsets) > 0]
    before[edges] = False
    after[edges[1:] - 1] = False
    start, end = np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1
    return Words(start, end, np.searchsorted(start, rows.offsets))


def word_hashes(rows: Texts, found: Words) -> np.ndarray:
    return span_hashes(byte_prefix(rows.data), found.start, found.end)


def sequence_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each word on, without regard to row ends."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    m = len(hashes) - n + 1
    out = np.full(m, seed + n, np.uint64)
    for i in range(n):
        out *= np.uint64(0xD1342543DE82EF95)
        out += hashes[i : i + m]
        out ^= out >> np.uint64(32)
    return mixed(out)


def sequence_starts(found: Words, n: int) -> np.ndarray:
    """Words from which ``n`` consecutive words of the same row start."""
    counts = np.diff(found.offsets)
    fits = np.maximum(counts - n + 1, 0)
    return spread(found.offsets[:-1], fits)


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... (counts[i] values), for all i one after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(first - before, counts)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of ``length`` units that begins at one of ``starts``."""
    steps = np.zeros(total + length + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps)[:total] > 0


def spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def columns(table: pa.RecordBatch | pa.Table, names: Iterable[str]) -> list[pa.Array]:
    return [table.column(name) for name in names]
