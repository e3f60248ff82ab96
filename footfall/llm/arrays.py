"""Whole Arrow batches of texts as numpy arrays: bytes, words and hashes of word windows.

All hashes are polynomials modulo 2**64 over random per-byte values,
followed by a mixing step, so a window's hash follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

CHUNK_BYTES = 1 << 20
POWER_STEP = 1 << 17  # tables of powers stay in memory, and grow in steps of this many entries
_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE, _WINDOW_BASE, _WINDOW_BASE2 = 0x9E3779B97F4A7C15 | 1, 0xC2B2AE3D27D4EB4F | 1, 0xD6E8FEB86659FD93 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base``**i and its inverse modulo 2**64 for i < n."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = -(-n // POWER_STEP) * POWER_STEP
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * CHUNK_BYTES:  # one very long text: don't keep its table
            return pair[0], pair[1]
        _POWERS[base] = (pair[0], pair[1])
    return _POWERS[base]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_chunks(batch: pa.RecordBatch, column: str, chunk: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) over pieces of about ``chunk`` bytes; null texts are empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end)."""
    up, down = powers(_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(items: np.ndarray, size: int, second: bool = False) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive items; ``second`` gives an independent family."""
    if len(items) < size:
        return np.zeros(0, np.uint64)
    if second:
        items = mix(items + np.uint64(0x632BE59BD9B4E019))
    up, down = powers(_WINDOW_BASE2 if second else _WINDOW_BASE, len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[: len(items)], out=sums[1:])
    n = len(items) - size + 1
    return mix((sums[size:] - sums[:n]) * down[:n])


def window_starts(first_words: np.ndarray, size: int) -> np.ndarray:
    """Which windows of a chunk (by first word) lie in one text."""
    n = int(first_words[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    within = np.ones(int(first_words[-1]), bool)
    for back in range(1, size):
        at = first_words[1:] - back
        within[at[at >= 0]] = False
    return np.flatnonzero(within[:n])


def row_keys(column: pa.Array) -> np.ndarray:
    """A column of 16-byte keys as fixed-size items, which can be indexed, joined and stored as plain bytes."""
    return np.array(column.to_pylist(), "V16")


def block_ids() -> Iterator[int]:
    """Numbers for the blocks that this task sends, different from those of all other tasks, whatever rows they read."""
    return count(TaskContext.get().partitionId() << 32)


def row_slices(batch: pa.RecordBatch, column: int, rows: int = 256, most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of up to ``rows`` rows and about ``most`` bytes of a text column; one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + most, "right"))))
        yield batch.slice(at, end - at)
        at = end
