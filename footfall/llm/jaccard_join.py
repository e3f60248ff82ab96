"""Similarity join of documents on their sets of five-word shingles.

Texts with the same set form one node.  Bands of MinHash values propose
which nodes to compare.  Within each connected group of proposals, pairs are
compared a few MinHash values at a time: once the posterior probability that
their similarity reaches the threshold falls below a tolerance they are
dropped, and those that remain are verified on the shingle sets themselves.
Groups are compared in blocks of bounded size and return one row a node,
never one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import CHUNK_BYTES, mix, range_hashes, text_chunks, window_hashes, window_starts, words
from footfall.llm.components import components
from footfall.llm.tables import broadcast_checked, stored
from footfall.llm.window_dedup import keyed

HASHES, BANDS, BAND_ROWS = 128, 48, 6
BLOCK_NODES = 1024
_RNG = np.random.default_rng(20231109)
_FACTORS = _RNG.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_PICKS = np.array([_RNG.choice(HASHES, BAND_ROWS, replace=False) for _ in range(BANDS)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and how many each text has.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    starts, ends, first = words(data, offsets)
    items = range_hashes(data, starts, ends)
    at = window_starts(first, size)
    text = np.searchsorted(first, at, "right") - 1
    hashes = window_hashes(items, size)[at] if len(at) else np.zeros(0, np.uint64)
    n = np.diff(first)
    short = np.flatnonzero(n < size)
    whole = np.full(len(short), 0x1D8E4E27C47D124F, np.uint64)
    for k in range(size - 1):
        has = n[short] > k
        whole[has] = mix(whole[has] * np.uint64(3) + items[first[short[has]] + k])
    text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])]) if len(text) else np.zeros(0, bool)
    return hashes[new], np.bincount(text[new], minlength=len(n))


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values [text, hash] as 32-bit numbers."""
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), HASHES), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(((hashes * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def least_matches(threshold: float, tolerance: float, step: int = 16) -> dict[int, int]:
    """For each number of compared values, the fewest matches worth going on with.

    With a flat prior, m matches of n leave a Beta(m + 1, n - m + 1)
    posterior for the similarity; below the returned m its mass above
    ``threshold`` is under ``tolerance``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(step, HASHES + 1, step):
        for m in range(n + 1):
            like = m * np.log(s) + (n - m) * np.log1p(-s)
            like = np.exp(like - like.max())
            if like[s >= threshold].sum() >= tolerance * like.sum():
                out[n] = m
                break
    return out


def linked_pairs(sigs: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float,
                 fewest: dict[int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each node of ``left`` the later nodes of ``right`` whose similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(local.max() + 1, bool)
    for i in left.tolist():
        others = right[right > i] if left is right else right
        # a set can't reach the threshold with one that is too small or too large
        others = others[(sizes[others] >= threshold * sizes[i] - 1e-9) & (sizes[others] * threshold <= sizes[i] + 1e-9)]
        matches, before = np.zeros(len(others), int), 0
        for n, least in fewest.items():
            matches += (sigs[others, before:n] == sigs[i, before:n]).sum(1)
            alive = matches >= least
            others, matches, before = others[alive], matches[alive], n
        if not len(others):
            continue
        own = local[starts[i]: starts[i] + sizes[i]]
        marked[own] = True
        n = sizes[others]
        at = np.repeat(starts[others] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        common = np.add.reduceat(marked[local[at]].astype(np.int64), np.cumsum(n) - n)
        marked[own] = False
        yield i, others[common >= threshold * (n + sizes[i] - common) - 1e-9]


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-6,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and number of links of every document.

    Two rows are linked if the Jaccard similarity of their shingle sets is at
    least ``threshold``; a class is a connected component of links.  Returns
    doc_id, class_id (smallest id of the class), n_links (linked rows, copies
    included), copy_id (smallest id with the same set) and kept (one row of
    each class, the one with the smallest id).  Empty and null texts are
    copies of each other.  A class of null ids only has a null class_id.
    """
    docs = keyed(docs, id_col, text_col)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text", CHUNK_BYTES // 2):
                hashes, counts = shingle_sets(data, offsets, size)
                sigs, starts = signatures(hashes, counts), np.cumsum(counts) - counts
                node = mix(np.add.reduceat(mix(hashes), starts) + counts.astype(np.uint64)).view(np.int64)
                bands = np.stack([mix(window_hashes(sigs[:, p].astype(np.uint64).ravel(), BAND_ROWS)[::BAND_ROWS] + np.uint64(b))
                                  for b, p in enumerate(_PICKS)], 1).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, end - row) for c in (0, 1)), pa.array(node), lists],
                    ["doc_id", "row_key", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sketched = stored(docs.select("doc_id", "row_key", "text").mapInArrow(
        sketch, f"doc_id {kind}, row_key binary, node long, bands array<long>"), "minhash-bands")
    nodes = stored(sketched.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"),
                                                F.min("doc_id").alias("copy_id")), "shingle-nodes")
    # Members of a bucket are joined to its smallest node: as many proposals as members.
    member = sketched.select("node", "row_key", "bands").join(nodes.select("row_key"), "row_key", "left_semi")
    member = member.select("node", F.explode("bands").alias("band"))
    heads = member.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    proposed = member.join(heads.select("band", "head"), "band").where("node <> head")
    groups = components(proposed.select(F.col("node").alias("a"), F.col("head").alias("b")))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    dealt = groups.join(sizes, "root").join(nodes, "node").withColumn(
        "blocks", F.ceil(F.col("members") / BLOCK_NODES).cast("int"))
    dealt = stored(dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "compared-nodes")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text", CHUNK_BYTES // 2):
                hashes, counts = shingle_sets(data, offsets, size)
                ends = np.cumsum(counts)
                sigs = signatures(hashes, counts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, end - row) for c in range(5)),
                     pa.array([hashes[b - n: b].tobytes() for b, n in zip(ends, counts)], pa.binary()),
                     pa.array([s.tobytes() for s in sigs], pa.binary())],
                    ["node", "copies", "root", "block", "blocks", "shingles", "sig"])

    chosen = docs.select("row_key", "text").join(
        broadcast_checked(dealt.select("row_key", "node", "copies", "root", "block", "blocks"), 64), "row_key")
    fields = "node long, copies long, root long, block int, blocks int, shingles binary, sig binary"
    loaded = chosen.select("node", "copies", "root", "block", "blocks", "text").mapInArrow(sets, fields)
    # Every pair of blocks of a group meets in one task.
    paired = loaded.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select("node", "copies", "root", "block", "shingles", "sig", F.least("block", "other").alias("one"),
                           F.greatest("block", "other").alias("two"))
    fewest = least_matches(threshold, tolerance)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        found = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sigs = np.stack([np.frombuffer(s, np.uint32) for s in rows["sig"]])
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        left = np.flatnonzero(block == key[1])
        right = left if key[1] == key[2] else np.flatnonzero(block == key[2])
        links, head = np.zeros(len(rows), np.int64), np.arange(len(rows))
        if len(left) and len(right):
            for i, others in linked_pairs(sigs, found, left, right, threshold, fewest):
                links[i] += copies[others].sum()
                links[others] += copies[i]
                if len(others):
                    joined = np.unique(head[np.append(others, i)])
                    head[np.isin(head, joined)] = joined[0]
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": links, "head": node[head]})[links > 0]

    compared = stored(paired.groupBy("root", "one", "two").applyInPandas(compare, "node long, links long, head long"),
                      "compared-links")
    classes = components(compared.select(F.col("node").alias("a"), F.col("head").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(classes, "node", "left").join(links, "node", "left")
             .select("node", "copy_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("class")))
    known = stored(known, "document-classes")
    smallest = known.groupBy("class").agg(F.min("copy_id").alias("class_id"))
    known = known.join(smallest, "class").drop("class")
    result = sketched.select("doc_id", "node").join(broadcast_checked(known, 40), "node")
    return result.select("doc_id", "class_id", "n_links", "copy_id",
                         F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
