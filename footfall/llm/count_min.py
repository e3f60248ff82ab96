"""A count-min sketch of hashed items, built from partition sketches and merged slice by slice.

Counters stop at two, because only "seen more than once" matters.  Tasks
send the counters that they touched as small gaps, a slice of the table at a
time; each slice is summed where it lands.  What goes to every task is one
bit a counter, at most ``2 * 2**MAX_BITS / 8`` bytes however large the
corpus; a fuller table only lets more single items through, it never loses
a repeated one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_BITS = 28
DEPTH = 2
_ROW = [np.uint64(1), np.uint64(0xA24BAED4963EE407)]


def table_bits(items: int) -> int:
    """Counters a row, as a power of two: about two for every expected item, within fixed bounds."""
    return int(min(MAX_BITS, max(16, np.ceil(np.log2(2 * items + 1)))))


def _places(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((keys * _ROW[row]) >> np.uint64(64 - bits)).astype(np.uint32)


def to_gaps(ordered: np.ndarray) -> bytes:
    """Sorted whole numbers as one byte a gap; a byte of 255 adds 255 and goes on."""
    gaps = np.diff(ordered.astype(np.int64), prepend=0)
    more = gaps // 255
    at = np.cumsum(more + 1) - 1
    out = np.full(int(at[-1]) + 1 if len(at) else 0, 255, np.uint8)
    out[at] = gaps % 255
    return out.tobytes()


def from_gaps(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


class RepeatedKeys:
    """Answers whether a key was estimated to occur more than once."""

    def __init__(self, bits: int, rows: list[np.ndarray]):
        self.bits, self.rows = bits, rows

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        hit = np.ones(len(keys), bool)
        for row, flags in enumerate(self.rows):
            at = _places(keys, row, self.bits)
            hit &= (flags[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        return hit


def estimate_repeated(docs: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
                      expected: int) -> RepeatedKeys:
    """Sketch the keys that ``keys`` derives from the batches of ``docs``."""
    bits = table_bits(expected)
    slice_bits = min(bits - 4, max(8, bits - int(np.ceil(np.log2(max(expected >> 21, 32))))))

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in keys(batches):
            out = []
            for row in range(DEPTH):
                at = np.sort(_places(found, row, bits))
                if len(at) > 2:  # two of a kind say as much as more
                    at = at[np.concatenate([[True, True], at[2:] != at[:-2]])]
                cuts = np.searchsorted(at, np.arange((1 << (bits - slice_bits)) + 1, dtype=np.int64) << slice_bits)
                for k in np.flatnonzero(np.diff(cuts)):
                    part = at[cuts[k]: cuts[k + 1]] - np.uint32(int(k) << slice_bits)
                    out.append((row, int(k), to_gaps(part)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int32(), pa.int32(), pa.binary()))], ["row", "slice", "gaps"])

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << slice_bits, np.uint8)
        for gaps in rows["gaps"]:
            at = from_gaps(gaps)
            twice = at[1:][at[1:] == at[:-1]]
            counts[at] = np.minimum(counts[at] + 1, 2)
            counts[twice] = 2
        flags = np.packbits(counts >= 2).tobytes()
        return pd.DataFrame({"row": rows["row"].iloc[:1], "slice": rows["slice"].iloc[:1], "flags": [flags]})

    sketch = (docs.mapInArrow(touched, "row int, slice int, gaps binary").groupBy("row", "slice")
              .applyInPandas(merged, "row int, slice int, flags binary"))
    tables = [np.zeros(1 << (bits - 3), np.uint8) for _ in range(DEPTH)]
    width = 1 << (slice_bits - 3)
    for r in sketch.toLocalIterator():
        tables[r["row"]][r["slice"] * width: (r["slice"] + 1) * width] = np.frombuffer(r["flags"], np.uint8)
    return RepeatedKeys(bits, tables)
