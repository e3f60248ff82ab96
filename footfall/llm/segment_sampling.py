"""Several distinct segmentations of every text, sampled without replacement.

A text's segmentations form a lattice of vocabulary pieces.  Every
segmentation gets its log-probability plus Gumbel noise, and the k largest
are a sample without replacement.  They are found by best-first search
without drawing noise for all of them: the best segmentation of a whole set
is drawn first, walking down the lattice; every step leaves behind the set of
segmentations that turn off there, with the noise of its best member drawn
below what was already found.  The best set left behind is opened next.

All texts of a batch are walked together.  Noise is a hash of a row's key and
a counter, so a row's samples never depend on its neighbours or on reruns.

Decoding joins the bytes of a list's pieces, so every segmentation gives its
text back.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.llm.arrays import mix, row_slices

SPACE = "▁"
LITERAL = "\ud800"  # stands for a SPACE that the text itself holds, which is spelt in bytes; no text has this code
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
MAX_EDGES = 4_000_000
WORDS_AT_ONCE = 2000  # new words whose lattices are built together
_LATTICES: dict[str, PieceLattice] = {}
_PIECES: dict[str, pa.Array] = {}


def _appended(held: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``held`` with ``more`` written from ``used`` on, grown by doubling and later in equal steps."""
    need = used + len(more)
    if need > len(held):
        grown = np.zeros(max(need, len(held) + min(len(held), MAX_EDGES // 8)), held.dtype)
        grown[:used] = held[:used]
        held = grown
    held[used:need] = more
    return held


class PieceLattice:
    """Lattices of all words seen so far, joined in flat arrays.

    A state is a place in a word.  Its edges are the pieces that may follow,
    likeliest first, with their probability given that place.  Piece weights
    follow Zipf's law over the vocabulary's order, which is all that a
    byte-pair model knows, flattened by ``smoothing``.
    """

    def __init__(self, model_file: str, smoothing: float = 0.5):
        from sentencepiece import SentencePieceProcessor

        self.model = sp = SentencePieceProcessor(model_file=model_file)
        usable = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        weight = {i: -smoothing * math.log(i + 10) for i in usable}
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): (i, weight[i]) for i in usable if sp.is_byte(i)}
        pieces = {sp.id_to_piece(i): i for i in usable if not sp.is_byte(i)}
        self.single = np.sort(np.array([ord(p) for p in pieces if len(p) == 1], np.uint32))
        self.tables = []  # by length: sorted hashes of all beginnings of pieces, and the ids of those that are pieces
        for size in range(1, max(map(len, pieces)) + 1):
            some = sorted({p[:size] for p in pieces if len(p) >= size})
            chars = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).reshape(-1, size)
            hashes, ids = np.zeros(len(some), np.uint64), np.array([pieces.get(p, -1) for p in some], np.int64)
            for k in range(size):
                hashes = self._longer(hashes, chars[:, k])
            order = np.argsort(hashes)
            self.tables.append((hashes[order], ids[order], np.array([weight.get(i, 0.0) for i in ids[order].tolist()])))
        self.first = np.zeros(1, np.int64)
        self.sum, self.log, self.rest = (np.zeros(0, np.float32) for _ in range(3))
        self.id, self.next = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.clear()

    @staticmethod
    def _longer(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Hashes of strings after one more character."""
        out = (hashes + chars + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return out ^ out >> np.uint64(32)

    def clear(self) -> None:
        """Forget all words; their arrays are filled anew."""
        self.words: dict[str, int] = {}
        self.states = self.edges = 0

    def _add(self, words: list[str]) -> None:
        """Append the states and edges of new words."""
        sizes = np.array([len(w) for w in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        end = np.repeat(np.cumsum(sizes), sizes)
        here, base, live = np.arange(len(chars)), self.states, np.arange(len(chars))
        ends = np.zeros(len(chars) + 1, bool)
        ends[np.cumsum(sizes)] = True
        parts = []
        at = np.zeros(len(chars), np.uint64)
        for size, (known, ids, weights) in enumerate(self.tables, 1):
            inside = live + size <= end[live]
            live = live[inside]
            at = self._longer(at[inside], chars[live + size - 1])
            place = np.minimum(np.searchsorted(known, at), len(known) - 1)
            begun = known[place] == at
            live, at, place = live[begun], at[begun], place[begun]
            whole = ids[place] >= 0
            parts.append((live[whole], live[whole] + size, ids[place[whole]], weights[place[whole]], ends[live[whole] + size]))
        # characters without a piece are spelt in bytes; further bytes get states of their own
        extra = len(chars)
        odd = np.flatnonzero(~np.isin(chars, self.single))
        one = odd[chars[odd] < 128]
        codes, which = np.unique(chars[one], return_inverse=True)
        spelt = [self.bytes[b] for b in codes.tolist()]
        parts.append((one, one + 1, np.array([i for i, _ in spelt], np.int64)[which],
                      np.array([w for _, w in spelt], float)[which], ends[one + 1]))
        for i in odd[chars[odd] >= 128].tolist():
            raw = chr(chars[i]).replace(LITERAL, SPACE).encode("utf-8", "replace")
            stops = [i, *range(extra, extra + len(raw) - 1), i + 1]
            cost = [sum(self.bytes[b][1] for b in raw)] + [0.0] * (len(raw) - 1)
            parts.append((np.array(stops[:-1]), np.array(stops[1:]), np.array([self.bytes[b][0] for b in raw]), np.array(cost),
                          np.array([False] * (len(raw) - 1) + [ends[i + 1]])))
            extra += len(raw) - 1
        source, target, ids, weight, final = (np.concatenate(c) for c in zip(*parts))
        # inner byte states lie as far from the end as the character after them, just before it
        left = np.concatenate([(end - here) * 8.0, np.zeros(extra - len(chars))])
        for s, *_ in parts[len(self.tables) + 1:] if extra > len(chars) else []:
            for n, state in enumerate(s[1:]):
                left[state] = left[s[0]] - 1 - n
        below = np.zeros(extra + 1)
        order = np.argsort(left[source].astype(np.int64) * extra + source, kind="stable")
        source, target, ids, weight, final = source[order], target[order], ids[order], weight[order], final[order]
        cuts = np.flatnonzero(np.diff(left[source], prepend=-1.0))
        for a, b in zip(cuts, [*cuts[1:], len(source)]):
            score = weight[a:b] + np.where(final[a:b], 0.0, below[target[a:b]])
            new = np.flatnonzero(np.diff(source[a:b], prepend=-1))
            top = np.maximum.reduceat(score, new)
            total = np.add.reduceat(np.exp(score - np.repeat(top, np.diff(np.append(new, b - a)))), new)
            below[source[a:b][new]] = top + np.log(total)
        log = np.minimum(weight + np.where(final, 0.0, below[target]) - below[source], 0.0)
        order = np.argsort(source * (2.0 - np.floor(log.min())) - log, kind="stable")  # by source, likeliest first
        source, log = source[order], log[order]
        count = np.bincount(source, minlength=extra)
        p = np.exp(log)
        run = np.cumsum(p)
        starts = np.cumsum(count) - count
        run -= np.repeat(run[starts] - p[starts], count)
        run[starts + count - 1] = 2.0
        with np.errstate(divide="ignore"):
            rest = np.where(count[source] == 1, -np.inf, np.log(np.maximum(-np.expm1(log), 1e-300)))
        n = self.edges
        self.first = _appended(self.first, self.states + 1, n + np.cumsum(count))
        self.sum, self.log, self.rest = _appended(self.sum, n, run), _appended(self.log, n, log), _appended(self.rest, n, rest)
        self.id = _appended(self.id, n, ids[order])
        self.next = _appended(self.next, n, np.where(final[order], -1, base + target[order]))
        self.states, self.edges = base + extra, n + len(source)

    def starts(self, words: list[str]) -> np.ndarray:
        """First state of every word; words not seen before are added."""
        known = list(map(self.words.get, words))
        if None in known:
            new = list(dict.fromkeys(w for w, at in zip(words, known) if at is None))
            for first in range(0, len(new), WORDS_AT_ONCE):
                some, at = new[first: first + WORDS_AT_ONCE], self.states
                for w in some:
                    self.words[w] = at
                    at += len(w)
                self._add(some)
            known = list(map(self.words.__getitem__, words))
        return np.array(known, np.int64)

    def walk(self, states: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each state to its word's end: (edges in path order, edges of each path)."""
        live, state, steps, picked = np.arange(len(states)), states, [], []
        length = np.zeros(len(states), np.int64)
        while len(live):
            u = (mix(noise[live] + np.uint64(len(steps) * 2 + 1)) >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
            edge = self.first[state]
            on = np.flatnonzero(u >= self.sum[edge])
            while len(on):
                edge[on] += 1
                on = on[u[on] >= self.sum[edge[on]]]
            steps.append(live)
            picked.append(edge)
            length[live] += 1
            state = self.next[edge]
            on = state >= 0
            live, state = live[on], state[on]
        out, start = np.zeros(int(length.sum()), np.int64), np.cumsum(length) - length
        for n, (owner, edge) in enumerate(zip(steps, picked)):
            out[start[owner] + n] = edge
        return out, length


def _salt(n: int) -> np.uint64:
    return np.uint64((n + 1) * 0x9E3779B97F4A7C15 % 2**64)


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((mix(keys) >> np.uint64(11)) + 0.5) / 2.0**53


def _below(mass: np.ndarray, limit: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The largest of Gumbel noises with joint log-mass ``mass``, given that it is below ``limit``."""
    return mass - np.log(np.exp(np.minimum(mass - limit, 700)) - np.log(u))


def lattice_words(text: str) -> list[str]:
    """The text with its leading mark, cut before every run of spaces: no piece crosses such a cut."""
    return _WORD.findall((" " + text.replace(SPACE, LITERAL)).replace(" ", SPACE))


def sample_segmentations(texts: list[str], keys: np.ndarray, lattice: PieceLattice, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct (ids, log-probability, inclusion probability), best perturbed score first."""
    if lattice.edges > MAX_EDGES:
        lattice.clear()
    words = [lattice_words(t) if t else [] for t in texts]
    flat = lattice.starts([w for ws in words for w in ws])
    cuts = np.cumsum([0, *map(len, words)])
    keys = mix(keys.astype(np.uint64))
    score = -np.log(-np.log(_uniform(keys)))
    found: list[list[tuple]] = [[] for _ in texts]  # (edges, word of each edge, log-probability, score)
    open_: list[list[tuple]] = [[] for _ in texts]  # (score, mass, sample, step, edges already taken there)
    plan = [(np.zeros(0, np.int64), np.zeros(0, np.int64), 0, -1, ()) if w else None for w in words]
    for turn in range(k):
        # the words still to walk: the rest of the word that turns off, then all later ones
        states, docs, places = [], [], []
        for d, todo in enumerate(plan):
            if todo is None:
                continue
            edges, at, word, state, _ = todo
            rest = flat[cuts[d] + word + (len(edges) > 0): cuts[d + 1]]
            head = [state] if len(edges) and state >= 0 else []
            states.append(np.concatenate([np.array(head, np.int64), rest]))
            places.append(np.arange(word if head or not len(edges) else word + 1, len(words[d])))
            docs.append(d)
        if not docs:
            break
        sizes = np.array([len(s) for s in states])
        place = np.concatenate(places)
        noise = mix(np.repeat(keys[docs], sizes) + _salt(turn) + place.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        walked, length = lattice.walk(np.concatenate(states), noise)
        word_of, ends = np.repeat(place, length), np.cumsum(np.add.reduceat(np.append(length, 0), np.cumsum(sizes) - sizes) * (sizes > 0))
        for d, a, b in zip(docs, [0, *ends[:-1]], ends):
            kept, at, _, _, taken = plan[d]
            edges, at = np.concatenate([kept, walked[a:b]]), np.concatenate([at, word_of[a:b]])
            log = lattice.log[edges].astype(float)
            before = np.cumsum(log) - log
            first = max(0, len(kept) - 1)
            # what turns off at each new step; at the step just opened, all pieces taken so far are out
            mass = before[first:] + lattice.rest[edges[first:]]
            out = (*taken, int(edges[first])) if taken else (int(edges[first]),)
            if taken:
                mass[0] = before[first] + math.log(max(1 - math.fsum(math.exp(lattice.log[e]) for e in out), 0) or 1e-300)
                if len(out) == lattice_degree(lattice, out[0]):
                    mass[0] = -np.inf
            u = _uniform(np.arange(first, len(edges)).astype(np.uint64) + (keys[d: d + 1] + _salt(turn + 100)))
            left = _below(mass, score[d], u)
            best = np.argpartition(-left, k)[: k + 1] if len(left) > k + 1 else np.arange(len(left))
            open_[d] += [(left[s], mass[s], len(found[d]), first + int(s), out if s == 0 else (int(edges[first + s]),))
                         for s in best if left[s] > -np.inf]
            found[d].append((edges, at, float(log.sum()), float(score[d])))
            plan[d] = None
        if turn == k - 1:
            break
        for d in docs:
            if not open_[d]:
                continue
            top = max(range(len(open_[d])), key=lambda i: open_[d][i][0])
            score[d], _, sample, step, taken = open_[d].pop(top)
            edges, at = found[d][sample][:2]
            state = int(np.searchsorted(lattice.first[: lattice.states + 1], taken[0], "right")) - 1
            choices = [e for e in range(int(lattice.first[state]), int(lattice.first[state + 1])) if e not in taken]
            p = np.exp(lattice.log[choices] - lattice.log[choices].max())
            u = _uniform(keys[d: d + 1] + np.uint64(turn + 7001))[0] * p.sum()
            pick = choices[min(int(np.searchsorted(np.cumsum(p), u)), len(choices) - 1)]
            plan[d] = (np.append(edges[:step], pick), np.append(at[:step], at[step]), int(at[step]), int(lattice.next[pick]), taken)
    result = []
    for d, samples in enumerate(found):
        bar = max((o[0] for o in open_[d]), default=-np.inf)  # the score that the next sample would have had
        result.append([(lattice.id[e], log, float(-np.expm1(-np.exp(min(log - bar, 50)))) if bar > -np.inf else 1.0)
                       for e, _, log, _ in samples] or [(np.zeros(0, np.int32), 0.0, 1.0)])
    return result


def lattice_degree(lattice: PieceLattice, edge: int) -> int:
    state = int(np.searchsorted(lattice.first[: lattice.states + 1], edge, "right")) - 1
    return int(lattice.first[state + 1] - lattice.first[state])


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 3, id_col: str = "doc_id", text_col: str = "text",
                          keep_ids: bool = True) -> DataFrame:
    """Up to ``k`` distinct segmentations of every text, as piece ids.

    Returns doc_id, sample (from 0), n_pieces, log_probability, inclusion
    (probability of being among the k), ids_crc32 and, unless switched
    off, the ids; decoding them gives the text back.  Null and empty texts have
    one segmentation, without pieces.  Rows that repeat id and text repeat
    their samples.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col).cast("string")).alias("key"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _LATTICES:
            _LATTICES[model_file] = PieceLattice(model_file)
        lattice = _LATTICES[model_file]
        for batch in batches:
            for part in row_slices(batch, 1):
                texts = part.column(1).to_pylist()
                found = sample_segmentations(texts, part.column(2).to_numpy(), lattice, k)
                rows = [(d, n, len(ids), log, inclusion, zlib.crc32(ids.astype("<u4").tobytes()))
                        for d, samples in zip(part.column(0).to_pylist(), found)
                        for n, (ids, log, inclusion) in enumerate(samples)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                    part.column(0).type, pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))]
                if keep_ids:
                    ends = np.cumsum([0, *(r[2] for r in rows)]).astype(np.int32)
                    ids = np.concatenate([ids for samples in found for ids, _, _ in samples])
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())))
                else:
                    columns.append(pa.nulls(len(rows), pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "sample", "n_pieces", "log_probability", "inclusion", "ids_crc32", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    result = given.mapInArrow(sample, f"doc_id {kind}, sample int, n_pieces long, log_probability double, inclusion double, "
                                      "ids_crc32 long, ids array<int>")
    return result if keep_ids else result.drop("ids")


def piece_bytes(model_file: str) -> pa.Array:
    """What each piece of a model stands for, by id; control pieces stand for nothing."""
    if model_file not in _PIECES:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model_file)
        _PIECES[model_file] = pa.array(
            [b"" if sp.is_control(i) or sp.is_unused(i) else " ⁇ ".encode() if sp.is_unknown(i)
             else bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()
             for i in range(sp.get_piece_size())], pa.binary())
    return _PIECES[model_file]


def decode_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The text of every list of piece ids; null lists stay null, bytes that are no UTF-8 become U+FFFD."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    spelt = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pieces.take(ids.flatten()))
    joined = pc.binary_join(spelt, b"")
    # the first word's mark is not part of the text
    joined = pc.if_else(pc.starts_with(joined, b" "), pc.binary_replace_slice(joined, 0, 1, b""), joined)
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)


def decoded_texts(encoded: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that each list of piece ids stands for as a further column."""
    place = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.append_column(text_col, decode_pieces(part.column(place), pieces))

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField(text_col, StringType())]))
