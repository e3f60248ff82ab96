"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of a small codebook.

Codebooks are fitted by ball k-means.  An entry with the parts assigned to it
is a ball; only entries nearer than twice its radius are its neighbours.  A
part that lies nearer to its own entry than half the way to the nearest
neighbour is in the ball's stable core and stays without a search.  Any other
lies in a ring, which says how many of the nearest neighbours can beat its own
entry; only those are tried.  All of it is exact integer arithmetic, so equal
input gives equal codes however the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import broadcast_checked, stored

ROWS_AT_ONCE = 4096
# Scaled components beyond this count as this, so that summed squares fit into 64 bits.
LARGEST = 1 << 24


@dataclass(frozen=True)
class Balls:
    """Codebooks [part, entry, component] with, for every entry, the others by distance as far as its ball reaches.

    ``order`` and ``squared`` [part, entry, rank] hold their numbers and
    squared distances; past the last neighbour the distance is the largest
    number there is.
    """

    entries: np.ndarray
    order: np.ndarray
    squared: np.ndarray


def balls(entries: np.ndarray, radius: np.ndarray | None = None) -> Balls:
    """Neighbours of all entries; ``radius`` [part, entry] is an upper bound, without one everything is a neighbour."""
    squared = ((entries[:, :, None] - entries[:, None]) ** 2).sum(-1)
    own = np.arange(entries.shape[1])
    squared[:, own, own] = -1  # first in the order, then left out
    order = np.argsort(squared, axis=2, kind="stable")[:, :, 1:]
    squared = np.take_along_axis(squared, order, 2)
    if radius is not None:
        # a whole unit of slack covers the rounding of the root
        squared[np.sqrt(squared) > 2 * radius[:, :, None] + 1] = np.iinfo(np.int64).max
    return Balls(entries, order, squared)


def nearest_entries(parts: np.ndarray, own: np.ndarray, found: Balls) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties: the lower number) and squared distance of all ``parts`` [row, part, component].

    ``own`` [row, part] is the entry each belonged to, any at first.
    """
    code, error = own.copy(), np.empty(own.shape, np.int64)
    for p, entries in enumerate(found.entries):
        x, mine = parts[:, p], own[:, p]
        best = ((x - entries[mine]) ** 2).sum(1)
        error[:, p] = best
        # an entry can only be as near as the own one if it lies within twice the own distance
        reach = 4 * best
        rows, rank = np.arange(len(x)), 0
        while rank < found.order.shape[2]:
            rows = rows[found.squared[p, mine[rows], rank] <= reach[rows]]
            if not len(rows):
                break
            other = found.order[p, mine[rows], rank]
            distance = ((x[rows] - entries[other]) ** 2).sum(1)
            nearer = (distance < error[rows, p]) | ((distance == error[rows, p]) & (other < code[rows, p]))
            error[rows[nearer], p], code[rows[nearer], p] = distance[nearer], other[nearer]
            rank += 1
    return code, error


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers, short lists filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    n = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(n), width), flat.dtype)
    out[np.arange(width) < n[:, None]] = flat
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _assigned(vectors: DataFrame, found: Balls) -> DataFrame:
    """``vectors`` (vec_id, label, parts, code) with new codes and the summed squared distance as ``error``."""
    n_parts, _, width = found.entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = _numbers(batch.column(2), n_parts * width).astype(np.int64).reshape(-1, n_parts, width)
            own = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, n_parts).astype(np.int64)
            code, error = nearest_entries(parts, own, found)
            codes = pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], codes, pa.array(error.sum(1))],
                                             ["vec_id", "label", "parts", "code", "error"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema if f.name != "error")
    return vectors.select("vec_id", "label", "parts", "code").mapInArrow(assign, schema + ", error long")


def _moved(vectors: DataFrame, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of every entry's parts, rounded down, and a bound on the new balls' radii.

    Tasks send one row for each entry they met, whatever their number of rows.
    """
    n_parts, n_entries, width = entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
        far = np.zeros(n_parts * n_entries, np.int64)
        for batch in _slices(batches):
            parts = _numbers(batch.column(0), n_parts * width).astype(np.int64).reshape(-1, n_parts, width)
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, n_parts).astype(np.int64)
            ball = (code + np.arange(n_parts) * n_entries).ravel()
            parts = parts.reshape(-1, width)
            np.add.at(sums, ball, parts)
            np.add.at(counts, ball, 1)
            np.maximum.at(far, ball, ((parts - entries.reshape(-1, width)[ball]) ** 2).sum(1))
        met = np.flatnonzero(counts)
        lists = pa.ListArray.from_arrays(np.arange(0, width * len(met) + 1, width, dtype=np.int32), sums[met].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(met), lists, pa.array(counts[met]), pa.array(far[met])],
                                         ["ball", "sums", "members", "far"])

    each = vectors.select("parts", "code").mapInArrow(add_up, "ball long, sums array<long>, members long, far long")
    total = each.groupBy("ball").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(width))).alias("sums"),
                                     F.sum("members").alias("members"), F.max("far").alias("far"))
    moved, far = entries.reshape(-1, width).copy(), np.zeros(n_parts * n_entries)
    for row in total.collect():  # one row an entry
        moved[row["ball"]] = np.array(row["sums"]) // row["members"]
        far[row["ball"]] = np.sqrt(row["far"])
    # a member is at most as far from the new entry as it was from the old one plus the way between them
    far += np.sqrt(((moved - entries.reshape(-1, width)) ** 2).sum(1))
    return moved.reshape(entries.shape), far.reshape(n_parts, n_entries)


def vector_codes(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2, scale: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Code every vector and return the codes with the codebooks [part, entry, component].

    Components are multiplied by ``scale`` and rounded down; beyond 2**24
    either way they count as that.  Codebooks start from the vectors with the
    ``n_entries`` (at most 256) smallest ids and are refitted ``rounds``
    times; entries without a part stay.  Returns vec_id, label, code (one byte
    a part) and error (summed squared distance of the parts), one row for each
    row with a vector, repeated ones included.  Rows whose vector is null or
    holds a null, NaN or infinity are left out.  Vectors shorter than the
    longest, or than a multiple of ``n_parts``, are filled up with zeros.
    Null ids come last in the order of ids, equal ids are ordered by their
    vectors.  An empty table gives no rows and empty codebooks.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("n_entries must lie between 1 and 256, as a code holds one byte a part")
    usable = "vector IS NOT NULL AND forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    scaled = (vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector")).where(usable)
              .select("vec_id", "label", F.transform(
                  "vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int")).alias("parts"),
                  F.lit(bytes(n_parts)).alias("code")))
    longest = scaled.agg(F.max(F.size("parts"))).first()[0]
    width = max(1, -(-(longest or 0) // n_parts))
    first = [r["parts"] for r in scaled.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(n_entries).collect()]
    entries = np.zeros((len(first), n_parts * width), np.int64)
    for row, parts in zip(entries, first):
        row[: len(parts)] = parts
    entries = np.ascontiguousarray(entries.reshape(-1, n_parts, width).swapaxes(0, 1))
    if not first:
        return scaled.select("vec_id", "label", "code", F.lit(0).cast("long").alias("error")), entries
    assigned, found = scaled, balls(entries)
    for _ in range(rounds):
        assigned = stored(_assigned(assigned, found), "vector-codes")
        entries, radius = _moved(assigned, entries)
        found = balls(entries, radius)
    return _assigned(assigned, found).select("vec_id", "label", "code", "error"), entries


def codebook_digest(entries: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with the summed error of all rows of the same label as ``label_error``; null labels count as equal."""
    coded = stored(coded, "coded-vectors")
    sums = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(broadcast_checked(sums, 24), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
