"""Best-fit packing of tokenized documents into training sequences.

Tokenizing runs on the executors and returns only lengths and checksums.
Pieces are then dealt by hash into groups of bounded size that are packed
independently, so no task ever sees more than a group, and each group loses
less than one sequence against packing everything together.  In a group,
large pieces are rounded up to a few sizes (linear grouping), full
configurations of those sizes are searched, the actual pieces take the
places of their rounded sizes, and small pieces fill what is left by best fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored
from footfall.llm.word_tokens import WordTokens

GROUP_ROWS = 16_000
_TOKENIZERS: dict[str, WordTokens] = {}


def _tokens(tokenizer_file: str) -> WordTokens:
    """One encoder per file and Python worker, so its words are encoded once."""
    if tokenizer_file not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_file] = WordTokens(tokenizer_file)
    return _TOKENIZERS[tokenizer_file]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Cut every tokenized text, closed by ``end_id``, into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32.  Null texts are empty:
    one piece that holds the end id.
    """
    close = np.array([end_id], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                ids = _tokens(tokenizer_file).ids([t or "" for t in part.column(1).to_pylist()])
                for doc, found in zip(part.column(0).to_pylist(), ids):
                    found = np.concatenate([found, close]).astype("<u4", copy=False)
                    for k, start in enumerate(range(0, len(found), capacity)):
                        piece = found[start: start + capacity]
                        rows.append((doc, k, start, len(piece), zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    part.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """Counts by size of the fullest configuration that holds one of the largest size left."""
    top = next(i for i, n in enumerate(left) if n)
    room, reach, steps = capacity - sizes[top], 1, []
    mask = (1 << (room + 1)) - 1
    for i in range(top, len(sizes)):
        for _ in range(min(left[i] - (i == top), room // sizes[i])):
            grown = reach | (reach << sizes[i]) & mask
            if grown == reach:
                break
            steps.append((i, reach))
            reach = grown
    total, chosen = reach.bit_length() - 1, {top: 1}
    for i, before in reversed(steps):
        if not before >> total & 1:
            chosen[i] = chosen.get(i, 0) + 1
            total -= sizes[i]
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int = 4096, groups: int = 96, small_share: int = 8) -> np.ndarray:
    """The bin of every length, in as few bins of ``capacity`` as the scheme finds."""
    order = np.argsort(-lengths, kind="stable")
    large = int(np.searchsorted(-lengths[order], -(capacity // small_share), "left"))
    bins = np.full(len(lengths), -1, np.int64)
    room: list[int] = []
    if large:
        edges = np.unique(np.linspace(0, large, min(groups, large) + 1).astype(int))
        members = [order[a:b][::-1].tolist() for a, b in zip(edges[:-1], edges[1:])]  # pop() takes the longest
        sizes = [int(lengths[order[a]]) for a in edges[:-1]]
        left = [len(m) for m in members]
        while any(left):
            chosen = _fullest(sizes, left, capacity)
            for _ in range(min(left[i] // n for i, n in chosen.items())):
                free = capacity
                for i, n in chosen.items():
                    for _ in range(n):
                        item = members[i].pop()
                        bins[item] = len(room)
                        free -= int(lengths[item])
                room.append(free)
            left = [len(m) for m in members]
    by_room: dict[int, list[int]] = {}
    open_rooms = 0
    for b, free in enumerate(room):
        by_room.setdefault(free, []).append(b)
        open_rooms |= 1 << free
    for item in order[large:].tolist():
        size = int(lengths[item])
        fits = open_rooms >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            b = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free, b = capacity, len(room)
            room.append(capacity)
        bins[item] = b
        by_room.setdefault(free - size, []).append(b)
        open_rooms |= 1 << (free - size)
    return bins


def packed_sequences(pieces: DataFrame, capacity: int = 4096, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (a row needs a length between 1 and ``capacity``).

    Offsets in a sequence are gapless from 0.  Equal or repeated rows are
    packed one by one; an empty table gives no rows.
    """
    pieces = stored(pieces, "token-pieces")
    deals = max(1, -(-pieces.count() // group_rows))
    keys = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(deals)))
    columns = pieces.columns

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *keys[:2]], ascending=False, kind="stable")
        bins = pack_lengths(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = (int(key[0]) << 32) + bins
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[[*columns, "sequence_id", "offset"]]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")
