"""Removal of passages that repeat anywhere in the corpus, by windows of consecutive words.

A count-min sketch first estimates how often every window occurs.  It can
only overestimate, so the windows that it calls single are single, and only
the others are grouped exactly.  A task sends each of its windows once, as a
96-bit hash; the groups answer with one bit a window, and the answers are
put together into the word ranges to remove from each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import block_ids, range_hashes, row_keys, text_chunks, window_hashes, window_starts, words
from footfall.llm.count_min import estimate_repeated
from footfall.llm.tables import broadcast_checked, stored

SKETCH_WINDOWS, BLOCK_WINDOWS = 2_000_000, 1_000_000


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text and a 16-byte key that only rows with the same id and text share."""
    text, name = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col).cast("string")
    halves = (F.lpad(F.hex(F.xxhash64(*parts)), 16, "0") for parts in ((name, text), (text, F.lit(1), name)))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.unhex(F.concat(*halves)).alias("row_key"))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Union of ranges sorted by start, as rows of (start, end); touching ranges become one."""
    if len(starts) == 0:
        return np.zeros((0, 2), np.int64)
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])
    return np.column_stack([starts[new], reach[last]])


def _hashes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Hashes of all windows, ``SKETCH_WINDOWS`` or more at a time."""
    held, n = [], 0
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch, "text"):
            starts, ends, first = words(data, offsets)
            held.append(window_hashes(range_hashes(data, starts, ends), size)[window_starts(first, size)])
            n += len(held[-1])
            if n >= SKETCH_WINDOWS:
                yield np.concatenate(held)
                held, n = [], 0
    if held:
        yield np.concatenate(held)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Window hashes of two families, their text in the block, their first word and the row keys, by blocks."""
    held, n, texts = [], 0, 0
    for batch in batches:
        keys = row_keys(batch.column(batch.schema.get_field_index("row_key")))
        for row, end, data, offsets in text_chunks(batch, "text"):
            starts, ends, first = words(data, offsets)
            items = range_hashes(data, starts, ends)
            at = window_starts(first, size)
            text = np.searchsorted(first, at, "right") - 1
            more = (window_hashes(items, size, True)[at] >> np.uint64(32)).astype(np.uint32)
            held.append((window_hashes(items, size)[at], more, (texts + text).astype(np.int32), (at - first[text]).astype(np.uint32),
                         keys[row:end]))
            n, texts = n + len(at), texts + end - row
            if n >= BLOCK_WINDOWS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, n, texts = [], 0, 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def repeated_ranges(docs: DataFrame, size: int = 35) -> DataFrame:
    """row_key and ``ranges`` (pairs of 32-bit word positions) of the words covered by repeated windows.

    ``docs`` comes from :func:`keyed`.  Texts without such words are left out.
    """
    docs = docs.select("row_key", "text")
    expected = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6)
    estimated = estimate_repeated(docs, lambda batches: _hashes(batches, size), expected)
    shared = docs.sparkSession.sparkContext.broadcast(estimated)
    buckets = min(1 << 16, max(64, expected >> 19))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (hashes, more, text, at, keys) in zip(block_ids(), _blocks(batches, size)):
            asked = np.flatnonzero(shared.value(hashes))
            one, index, inverse, counts = np.unique(hashes[asked], return_index=True, return_inverse=True, return_counts=True)
            if not len(one):
                continue
            other = more[asked][index]
            cuts = np.searchsorted((one >> np.uint64(40)).astype(np.int64) * buckets >> 24, np.arange(buckets + 1))
            rows = [(block, int(k), one[a:b].tobytes(), other[a:b].tobytes(), None, None)
                    for k, a, b in zip(range(buckets), cuts[:-1], cuts[1:]) if b > a]
            found = pd.unique(text[asked])
            where = (np.searchsorted(found, text[asked]).astype(np.int64) << 32) + at[asked]  # mostly steps of one
            where = np.diff(where, prepend=0).astype(np.int64)
            rows.append((block, -1, np.packbits(counts > 1).tobytes(), inverse.astype(np.uint32).tobytes(),
                         pa.compress(where, "zstd", asbytes=True), keys[found].tobytes()))
            for k in range(0, len(rows), 256):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows[k: k + 256]), (pa.int64(), pa.int32(), *[pa.binary()] * 4))],
                    ["block", "bucket", "a", "b", "places", "keys"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = (np.concatenate([np.frombuffer(x, t) for x in rows[c]]) for c, t in (("a", np.uint64), ("b", np.uint32)))
        order = np.lexsort((other, one))
        same = (one[order][1:] == one[order][:-1]) & (other[order][1:] == other[order][:-1])
        repeated = np.zeros(len(one), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        ends = np.cumsum([len(x) // 8 for x in rows["a"]])
        rows = rows[["block", "bucket"]].copy()
        rows["a"] = [np.packbits(repeated[a:b]).tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        rows["b"] = [int(n).to_bytes(4, "little") for n in np.diff(ends, prepend=0)]
        return rows.assign(places=None, keys=None)

    def ranges(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        directory, answers = rows.iloc[0], rows.iloc[1:]
        hit = np.concatenate([np.unpackbits(np.frombuffer(a, np.uint8), count=int.from_bytes(b, "little"))
                              for a, b in zip(answers["a"], answers["b"])]).astype(bool)
        hit |= np.unpackbits(np.frombuffer(directory["a"], np.uint8), count=len(hit)).astype(bool)
        asked = np.frombuffer(directory["b"], np.uint32)
        places = np.cumsum(np.frombuffer(pa.decompress(directory["places"], 8 * len(asked), "zstd", asbytes=True), np.int64))
        text, at = np.divmod(places[hit[asked]], np.int64(1) << 32)
        keys = np.frombuffer(directory["keys"], "V16")
        gap = np.int64(1) << 33  # texts lie this far apart, so one union serves the whole block
        joined = merge_ranges(text * gap + at, text * gap + at + size)
        text, local = joined[:, 0] // gap, (joined % gap).astype(np.uint32)
        cuts = np.flatnonzero(np.diff(text, prepend=-1))
        return pd.DataFrame({"row_key": [k.tobytes() for k in keys[text[cuts]]], "ranges": [local[a:b].tobytes() for a, b in
                                                                    zip(cuts, [*cuts[1:], len(text)])]})

    fields = "block long, bucket int, a binary, b binary, places binary, keys binary"
    sent = stored(docs.mapInArrow(send, fields), "word-windows")
    answers = sent.where("bucket >= 0").groupBy("bucket").applyInPandas(answer, fields)
    both = answers.unionByName(sent.where("bucket < 0"))
    found = both.groupBy("block").applyInPandas(ranges, "row_key binary, ranges binary")
    return stored(found.dropDuplicates(["row_key"]), "repeated-ranges")


def without_repeats(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text",
                    keep_text: bool = False) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that starts anywhere else too.

    Words are runs of bytes other than ASCII white space; the words left are
    joined by one space.  Returns doc_id, n_words, n_removed, kept_sha256 and,
    if asked for, the kept text, one row per input row.  Null texts have no
    words.  Rows repeated with id and text repeat each other's windows.  An
    empty table gives no rows.  Other columns are not read.
    """
    docs = keyed(docs, id_col, text_col)
    found = repeated_ranges(docs, size)
    joined = docs.join(broadcast_checked(found, F.octet_length("ranges") + 32), "row_key", "left").drop("row_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digests, texts = [], [], [], []
            for text, ranges in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                parts = text.as_py().split()
                total.append(len(parts))
                if ranges.is_valid:
                    keep, at = [], 0
                    for a, b in np.frombuffer(ranges.as_py(), np.uint32).reshape(-1, 2).tolist():
                        keep += parts[at:a]
                        at = b
                    parts = keep + parts[at:]
                kept = b" ".join(parts)
                removed.append(total[-1] - len(parts))
                digests.append(hashlib.sha256(kept).hexdigest())
                texts.append(kept.decode() if keep_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = joined.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return result if keep_text else result.drop("kept_text")
