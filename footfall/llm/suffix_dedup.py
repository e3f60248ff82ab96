"""Removal of byte strings that occurred earlier in the corpus, by merging sorted suffix runs.

Suffixes are compared at anchors only: the places whose 32-byte gram has the
smallest hash in some 100-byte string.  Equal strings have equal anchors, so
no repeat is missed, at a few hundredths of all suffixes.  A count-min sketch
drops anchors whose gram occurs once.  Tasks sort the suffixes that are left
and send them front-coded, as shared prefix and rest.  The runs that meet in
a bucket are merged by a loser tree that knows how far each suffix agrees
with the last one out and looks at bytes only beyond that.  The common
prefixes of the merged order then tell which strings around an anchor also
start earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import block_ids, range_hashes, row_keys, text_chunks
from footfall.llm.count_min import estimate_repeated
from footfall.llm.tables import broadcast_checked, stored
from footfall.llm.window_dedup import keyed, merge_ranges

GRAM = 32
BLOCK_BYTES = 12 << 20
Run = tuple[list[bytes], list[int]]


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[: len(x) - step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of anchors and the hashes of their grams, in all texts of a chunk."""
    n = len(data) - GRAM + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = range_hashes(data, np.arange(n), np.arange(GRAM, n + GRAM))
    # ranks start at one; zero marks strings that are not in one text
    rank, width = np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype(np.uint32), length - GRAM + 1
    low = _slide(rank, width, np.minimum)
    inside = np.ones(len(low), bool)  # strings that lie in one text
    for cut in offsets[1:-1]:
        inside[max(0, cut - length + 1): cut] = False
    low[~inside] = 0
    pad = np.zeros(width - 1, np.uint32)
    high = _slide(np.concatenate([pad, low, pad]), width, np.maximum)
    at = np.flatnonzero(high == rank)
    return at, hashes[at]


def front_coded(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows of bytes as lengths shared with the row before and the bytes after them."""
    shared = np.zeros(len(suffixes), np.uint8)
    differ = suffixes[1:] != suffixes[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), suffixes.shape[1])
    return shared.tobytes(), suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes, width: int) -> Run:
    out, last, at = [], b"", 0
    for n in shared:
        last = last[:n] + rest[at: at + width - n]
        at += width - n
        out.append(last)
    return out, list(shared)


def merge_runs(runs: list[Run], width: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs: (run, place in it) in order, and the prefix each shares with the one before.

    Each suffix in the tree carries the length it shares with the last one
    out.  Of two suffixes the one that shares more is smaller; only if both
    share the same are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    texts = [r[0] for r in runs] + [[]] * (size - len(runs))
    place, shares = [0] * size, [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length becomes that with the winner."""
        if place[a] >= len(texts[a]):
            return b, a
        if place[b] >= len(texts[b]):
            return a, b
        known = shares[a]
        if known != shares[b]:
            return (a, b) if known > shares[b] else (b, a)
        x, y = texts[a][place[a]][known:], texts[b][place[b]][known:]
        if x == y:
            first, second, same = (a, b, width) if a < b else (b, a, width)
        else:
            gap = (int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length()
            same = width - (gap + 7) // 8
            first, second = (a, b) if x < y else (b, a)
        shares[second] = same
        return first, second

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    order, common = [], []
    top = build(1) if size > 1 else 0
    while place[top] < len(texts[top]):
        order.append((top, place[top]))
        common.append(shares[top])
        place[top] += 1
        if place[top] < len(texts[top]):
            shares[top] = runs[top][1][place[top]]
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2
    return order, common


def earlier_strings(common: np.ndarray, left: np.ndarray, right_size: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in merged order, the first and last offset before the anchor at which a repeated string starts.

    ``left`` holds the bytes before each anchor, nearest first.  Offsets are
    tried one by one: strings are equal if the suffixes share enough and the
    bytes before them hash alike.  Of equal strings the lowest rank is the
    first; rows without a later copy of anything get (1, 0).
    """
    n, reach = len(common), left.shape[1]
    found = np.tile(np.array([1, 0], np.int16), (n, 1))
    alone = np.concatenate([common < GRAM, [True]])
    live = np.flatnonzero(~(alone[:-1] & alone[1:]))
    if not len(live):
        return found
    before, none = np.zeros(len(live), np.uint64), np.zeros(len(live), bool)
    starts_new = common[live]
    for back in range(reach + 1):
        if back:
            byte = left[live, back - 1]
            none |= byte == 0
            before = (before + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            before ^= before >> np.uint64(29)
        group = np.cumsum(starts_new < length - back)
        ok = np.flatnonzero(~none & (right_size[live] >= length - back))
        if len(ok) < 2:
            continue
        order = ok[np.lexsort((rank[live[ok]], before[ok], group[ok]))]
        same = (group[order][1:] == group[order][:-1]) & (before[order][1:] == before[order][:-1])
        head = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
        later = live[order[rank[live[order]] > rank[live[order[head]]]]]
        found[later, 0] = np.where(found[later, 1] < found[later, 0], back, found[later, 0])
        found[later, 1] = back
    return found


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple]]:
    """Lists of (bytes, offsets, anchors, gram hashes, row keys, doc ids) of about BLOCK_BYTES."""
    held, n = [], 0
    for batch in batches:
        keys = row_keys(batch.column(batch.schema.get_field_index("row_key")))
        ids = batch.column(batch.schema.get_field_index("rank")).to_numpy(zero_copy_only=False)
        for row, end, data, offsets in text_chunks(batch, "text"):
            held.append((data, offsets, *anchors(data, offsets, length), keys[row:end], ids[row:end]))
            n += len(data)
            if n >= BLOCK_BYTES:
                yield held
                held, n = [], 0
    if held:
        yield held


def _around(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes from each anchor on, and those before it from the nearest; all one higher, so that 0 is beyond the text."""
    padded = np.concatenate([np.zeros(length, np.uint8), data + np.uint8(1), np.zeros(length, np.uint8)])
    on, back = np.arange(length), np.arange(1, length - GRAM + 1)
    right, left = padded[at[:, None] + length + on], padded[at[:, None] + length - back]
    right[on >= (offsets[text + 1] - at)[:, None]] = 0
    left[back > (at - offsets[text])[:, None]] = 0
    return right, left


def earlier_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """row_key and ``ranges`` (pairs of 32-bit byte positions) covered by strings that also start earlier."""
    docs = docs.select("row_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("rank"), "text")
    size = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    expected = size * 2 // (length - GRAM + 2)
    estimated = estimate_repeated(
        docs, lambda batches: (np.concatenate([h[3] for h in b]) for b in _blocks(batches, length)), 2 * expected)
    shared = docs.sparkSession.sparkContext.broadcast(estimated)
    buckets = min(1 << 16, max(32, expected >> 17))
    reach = length - GRAM

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, held in zip(block_ids(), _blocks(batches, length)):
            parts, texts = [], 0
            for data, offsets, at, grams, _, ids in held:
                hit = shared.value(grams)
                at, text = at[hit], np.searchsorted(offsets, at[hit], "right") - 1
                parts.append((*_around(data, offsets, at, text, length), grams[hit], texts + text, at - offsets[text], ids[text]))
                texts += len(ids)
            right, left, grams, text, at, ids = map(np.concatenate, zip(*parts))
            if not len(at):
                continue
            bucket = ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            whole = np.ascontiguousarray(np.concatenate([right, left], 1)).view(f"S{length + reach}").ravel()
            order = np.lexsort((at, ids))  # earliest first, then by suffix, then by bucket: stable sorts keep what is before
            order = order[np.argsort(whole[order], kind="stable")]
            order = order[np.argsort(bucket[order], kind="stable")]
            new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
            one, of = order[new], np.cumsum(new) - 1
            keys = np.concatenate([h[4] for h in held])
            later = (ids[order] != ids[one[of]]) | (at[order] != at[one[of]])
            rows = []
            cuts = np.searchsorted(bucket[one], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                some = one[cuts[k]: cuts[k + 1]]
                prefixes, rest = front_coded(right[some])
                raw = rest + left[some].tobytes()
                rows.append((block, int(k), prefixes, pa.compress(raw, "zstd", asbytes=True), len(raw).to_bytes(8, "little"),
                             pa.compress(np.concatenate([ids[some], at[some]]).astype(np.int64), "zstd", asbytes=True)))
            extent = np.column_stack([(right[order] > 0).sum(1), (left[order] > 0).sum(1)]).astype(np.uint8)
            found = np.unique(text)
            where = np.column_stack([np.searchsorted(found, text[order]), at[order]]).astype(np.uint32)
            rows.append((block, -1, np.column_stack([extent, later]).astype(np.uint8).tobytes(), of.astype(np.uint32).tobytes(),
                         where.tobytes(), keys[found].tobytes()))
            for k in range(0, len(rows), 64):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows[k: k + 64]), (pa.int64(), pa.int32(), *[pa.binary()] * 4))],
                    ["block", "bucket", "a", "b", "places", "keys"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        runs, lefts, ids, places = [], [], [], []
        for a, b, size, order in rows[["a", "b", "places", "keys"]].itertuples(index=False):
            n, raw = len(a), pa.decompress(b, int.from_bytes(size, "little"), "zstd", asbytes=True)
            runs.append(decoded(a, raw[: len(raw) - n * reach], length))
            lefts.append(np.frombuffer(raw, np.uint8)[len(raw) - n * reach:].reshape(n, reach))
            both = np.frombuffer(pa.decompress(order, 16 * n, "zstd", asbytes=True), np.int64)
            ids.append(both[:n])
            places.append(both[n:])
        order, common = merge_runs(runs, length)
        starts = np.cumsum([0, *(len(r[0]) for r in runs)])
        order = np.array([starts[r] + p for r, p in order])
        by_place = np.lexsort((np.concatenate(places), np.concatenate(ids)))
        ids, places = np.concatenate(ids)[by_place], np.concatenate(places)[by_place]
        rank = np.empty(len(order), np.int64)
        rank[by_place] = np.cumsum(np.concatenate([[0], (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])]))
        suffixes = np.frombuffer(b"".join(t for r in runs for t in r[0]), np.uint8).reshape(-1, length)
        found = np.empty((len(order), 2), np.int16)
        found[order] = earlier_strings(np.array(common), np.concatenate(lefts)[order], (suffixes > 0).sum(1)[order],
                                       rank[order], length)
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"],
                             "a": [found[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])],
                             "b": None, "places": None, "keys": None})

    def ranges(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        directory = rows.iloc[0]
        answer = np.frombuffer(b"".join(rows["a"].iloc[1:]), np.int16).reshape(-1, 2).astype(np.int64)
        answer = answer[np.frombuffer(directory["b"], np.uint32)]
        right, left, later = np.frombuffer(directory["a"], np.uint8).reshape(-1, 3).T.astype(np.int64)
        near, far = answer.T.copy()
        near[later > 0], far[later > 0] = np.maximum(0, length - right)[later > 0], left[later > 0]
        hit = near <= far
        text, at = np.frombuffer(directory["places"], np.uint32).reshape(-1, 2).astype(np.int64)[hit].T
        gap = np.int64(1) << 33
        start, end = text * gap + at - far[hit], text * gap + at - near[hit] + length
        order = np.argsort(start, kind="stable")
        joined = merge_ranges(start[order], end[order])
        text, local = joined[:, 0] // gap, (joined % gap).astype(np.uint32)
        cuts = np.flatnonzero(np.diff(text, prepend=-1))
        keys = np.frombuffer(directory["keys"], "V16")
        return pd.DataFrame({"row_key": [k.tobytes() for k in keys[text[cuts]]], "ranges": [local[a:b].tobytes() for a, b in
                                                                    zip(cuts, [*cuts[1:], len(text)])]})

    fields = "block long, bucket int, a binary, b binary, places binary, keys binary"
    sent = stored(docs.mapInArrow(send, fields), "suffix-runs")
    answers = sent.where("bucket >= 0").groupBy("bucket").applyInPandas(merge, fields)
    found = answers.unionByName(sent.where("bucket < 0")).groupBy("block").applyInPandas(ranges, "row_key binary, ranges binary")
    return stored(found.dropDuplicates(["row_key"]), "earlier-ranges")


def without_earlier_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                            keep_bytes: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller whole-number id, or an earlier start in the same
    text; null ids come first.  Returns doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and, if asked for, the kept bytes, one row per input row.
    Null texts are empty.  Rows that repeat id and text are one document and
    are treated alike.  Of different texts under one id, or without an id,
    the place in the text decides; a string at the same place in both stays
    in both.  An empty table gives no rows.
    """
    docs = keyed(docs, id_col, text_col)
    found = earlier_ranges(docs, length)
    joined = docs.join(broadcast_checked(found, F.octet_length("ranges") + 32), "row_key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
                kept = text = text.as_py()
                spans = np.frombuffer(ranges.as_py(), np.uint32).reshape(-1, 2).tolist() if ranges.is_valid else []
                if spans:
                    kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)]))
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept if keep_bytes else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), *(pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.string(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = joined.select("text", "ranges", "doc_id").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result if keep_bytes else result.drop("kept")
