"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are cut into twice as many blocks as bits may differ.  Two close
ones then agree on half of the blocks at least, so every choice of half the
blocks is a bucket key of about 32 bits, and each close pair meets in some
bucket.  Within a bucket the Hamming distance decides.  All of this works on
distinct fingerprints, so copies cost one row, and a bucket returns one row a
member, never one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm.arrays import text_chunks, words
from footfall.llm.tables import broadcast_checked, stored
from footfall.operators.components import connected_components

HASHED_AT_ONCE = 1 << 16
BUCKET_ROWS = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with one space behind each, their starts and ends, and each text's first word."""
    starts, ends, first = words(data, offsets)
    length = ends - starts
    new_ends = np.cumsum(length + 1) - 1
    new_starts = new_ends - length
    out = np.full(int(length.sum()) + len(length), 0x20, np.uint8)
    within = np.ones(len(out), bool)
    within[new_ends] = False
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    out[within] = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    return out.tobytes(), new_starts, new_ends, first


def fingerprints(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every text over its ``size``-word shingles, repeats included."""
    text, starts, ends, first = single_spaced(_LOWER[data], offsets)
    n_words = np.diff(first)
    # a text with fewer words than a shingle has one shingle, all its words
    n = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    last = np.cumsum(n)
    ones = np.zeros((len(n), 64), np.int64)
    for at in range(0, int(last[-1]) if len(last) else 0, HASHED_AT_ONCE):
        shingle = np.arange(at, min(at + HASHED_AT_ONCE, last[-1]))
        owner = np.searchsorted(last, shingle, "right")
        word = first[owner] + shingle - (last - n)[owner]
        until = ends[np.minimum(word + size, first[owner + 1]) - 1]
        hashes = np.array([xxh64_intdigest(text[a:b], 42) for a, b in zip(starts[word].tolist(), until.tolist())], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        cut = np.flatnonzero(np.diff(owner, prepend=-1))
        ones[owner[cut]] += np.add.reduceat(bits, cut, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def block_masks(distance: int) -> list[int]:
    """Masks over 64 bits such that any two numbers at most ``distance`` bits apart agree under one of them."""
    edges = [round(64 * k / (2 * distance)) for k in range(2 * distance + 1)] if distance else [0, 64]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, max(distance, 1))]


def connected_heads(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """For each of ``left`` and ``right`` in a row, the position of the first one it is connected to by close pairs."""
    both = np.concatenate([left, right])
    head = np.arange(len(both))
    start = len(left) if len(right) else 0
    for i in range(len(left)):
        close = np.flatnonzero(np.bitwise_count(both[start:] ^ both[i]) <= distance) + start
        joined = np.unique(head[np.append(close, i)])
        if len(joined) > 1:
            head[np.isin(head, joined)] = joined[0]
    return head


def close_fingerprints(found: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``distance`` bits apart."""
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(distance)]
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "bits")
    members = found.select("fingerprint", keys)
    shared = stored(members.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "simhash-buckets")
    members = members.join(broadcast_checked(shared, 20), ["mask", "bits"])
    # A large bucket is dealt into slices, and every two slices meet in a row of their own.
    slices = F.ceil(F.col("members") / BUCKET_ROWS).cast("int")
    members = members.withColumn("slice", F.pmod(F.xxhash64("fingerprint"), slices).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
    met = members.groupBy("mask", "bits", F.least("slice", "other").alias("one"), F.greatest("slice", "other").alias("two")).agg(
        F.collect_list(F.when(F.col("slice") <= F.col("other"), F.col("fingerprint"))).alias("left"),
        F.collect_list(F.when(F.col("slice") > F.col("other"), F.col("fingerprint"))).alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for left, right in zip(batch.column(0), batch.column(1)):
                left, right = (np.asarray(side.values).astype(np.int64) for side in (left, right))
                both = np.concatenate([left, right])
                head = connected_heads(left, right, distance)
                linked = head != np.arange(len(both))
                a.append(both[linked])
                b.append(both[head[linked]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return met.where(F.size("left") + F.size("right") > 1).select("left", "right").mapInArrow(compare, "a long, b long")


def similar_fingerprints(docs: DataFrame, distance: int = 3, size: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Texts are lower-cased (A-Z only) and cut into words at ASCII white space.
    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest id that a row reaches over links, its own
    included.  Returns doc_id, fingerprint (16 hex digits) and component_id,
    one row per input row, repeated rows and null ids included; a component of
    null ids only has a null component_id.  Null texts and texts without words
    have fingerprint zero and are linked like any other.  An empty table gives
    no rows.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                found = fingerprints(data, offsets, size).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(found)],
                                                 ["doc_id", "fingerprint"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    sketched = stored(texts.mapInArrow(sketch, f"doc_id {kind}, fingerprint long"), "simhash-fingerprints")
    found = stored(sketched.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    groups = connected_components(close_fingerprints(found, distance)).withColumnRenamed("node", "fingerprint")
    # fingerprints without a link are their own group and need no further lookup
    least = found.join(groups, "fingerprint").groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = stored(found.join(groups, "fingerprint", "left").join(least, "root", "left")
                     .select("fingerprint", F.coalesce("component_id", "least").alias("component_id")), "simhash-groups")
    result = sketched.join(broadcast_checked(grouped, 24), "fingerprint")
    return result.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
