"""Document quality by attention-based multiple-instance learning.

Only whole documents carry labels, yet a long text may be spoilt by one
passage.  Every passage is encoded; gated attention, learned from the
document labels alone, weighs the encoded passages, and the weighted sum is
scored.  The network is small and trained in numpy on a bounded sample of
labelled documents; scoring covers every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import range_hashes, text_chunks, words

PASSAGE_WORDS = 64
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\r\x0b\x0c", ".", ",", "!?",
           "|", "#*", "$%", "&<>", "()[]{}'\"", ":;-_/\\=+@~^`"]
_KINDS = len(_GROUPS) + 2
_KIND = np.full(256, len(_GROUPS), np.uint8)  # control bytes
_KIND[128:] = len(_GROUPS) + 1
for _i, _chars in enumerate(_GROUPS):
    _KIND[np.frombuffer(_chars.encode(), np.uint8)] = _i
FEATURES = _KINDS + 5


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least, also for empty texts)."""
    starts, ends, first = words(data, offsets)
    n_words = np.diff(first)
    counts = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    from_word = first[text] + within * PASSAGE_WORDS
    to_word = np.minimum(from_word + PASSAGE_WORDS, first[text + 1])
    padded = np.append(starts, len(data))
    begin = np.where(within == 0, offsets[text], padded[np.minimum(from_word, len(starts))])
    size = np.diff(np.append(begin, len(data)))
    passage = np.repeat(np.arange(len(text), dtype=np.int32), size)
    kinds = np.bincount(passage * np.int64(_KINDS) + _KIND[data], minlength=len(text) * _KINDS).reshape(-1, _KINDS)
    hashes = range_hashes(data, starts, ends)
    again = np.zeros((2, len(starts) + 1))
    for row, back in enumerate((1, 2)):
        again[row, back + 1:] = np.cumsum(hashes[back:] == hashes[:-back])
    long = np.concatenate([[0], np.cumsum(ends - starts)])
    n = np.maximum(to_word - from_word, 1)
    more = [(again[0, to_word] - again[0, from_word]) / n, (again[1, to_word] - again[1, from_word]) / n,
            (long[to_word] - long[from_word]) / n / 8, np.log1p(to_word - from_word), np.log1p(counts[text])]
    return np.column_stack([kinds / np.maximum(size, 1)[:, None], *more]).astype(np.float32), counts


@dataclass
class AttentionPool:
    """Encoder, gated attention and scorer; ``fit`` learns all of them from document labels."""
    hidden: int = 24
    gate: int = 12
    seed: int = 7
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    p: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
        s = (t * g) @ p["a"]
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), counts))
        a = e / np.repeat(np.add.reduceat(e, starts), counts)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": 1 / (1 + np.exp(-np.clip(z @ p["o"] + p["c"], -30, 30)))}

    def scores(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for documents whose passages lie in a row, ``counts`` for each."""
        if not self.p:
            return np.full(len(counts), 0.5)
        return self._forward((x - self.mean) / self.spread, np.cumsum(counts) - counts, counts)["score"]

    def fit(self, x: np.ndarray, counts: np.ndarray, label: np.ndarray, epochs: int = 40, batch: int = 128,
            rate: float = 0.01) -> AttentionPool:
        """Without rows of both labels nothing is learned and every score is 0.5."""
        if len(label) == 0 or label.min() == label.max():
            return self
        rng = np.random.default_rng(self.seed)
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        x = (x - self.mean) / self.spread
        d, h, g = x.shape[1], self.hidden, self.gate
        self.p = {k: rng.normal(0, s, shape).astype(np.float32) for k, s, shape in (
            ("w", d ** -0.5, (d, h)), ("b", 0, h), ("v", h ** -0.5, (h, g)), ("u", h ** -0.5, (h, g)),
            ("a", g ** -0.5, g), ("o", h ** -0.5, h), ("c", 0, 1))}
        first, m = np.cumsum(counts) - counts, {k: [0.0, 0.0] for k in self.p}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(label))
            for at in range(0, len(order), batch):
                docs = order[at: at + batch]
                c = counts[docs]
                starts = np.cumsum(c) - c
                rows = np.repeat(first[docs] - starts, c) + np.arange(c.sum())
                for k, grad in self._gradients(x[rows], starts, c, label[docs]).items():
                    m[k][0] = 0.9 * m[k][0] + 0.1 * grad
                    m[k][1] = 0.99 * m[k][1] + 0.01 * grad**2
                    fix = np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
                    self.p[k] = self.p[k] - rate * (1 - epoch / epochs) * fix * m[k][0] / (np.sqrt(m[k][1]) + 1e-8)
                step += 1
        return self

    def _gradients(self, x: np.ndarray, starts: np.ndarray, c: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, starts, c)
        do = (f["score"] - label) / len(label)
        dz = np.repeat(do, c)[:, None] * p["o"]
        da = (f["h"] * dz).sum(1)
        ds = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), c))
        dt = ds[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - f["h"] ** 2)
        grads = {"w": x.T @ dh, "b": dh.sum(0), "v": f["h"].T @ dt, "u": f["h"].T @ dg,
                 "a": (f["t"] * f["g"]).T @ ds, "o": f["z"].T @ do, "c": do.sum(keepdims=True)}
        return {k: g + 1e-4 * p[k] for k, g in grads.items()}


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_labelled: int = 8000,
                  **learning) -> AttentionPool:
    """Fit on up to ``max_labelled`` labelled documents, drawn by a hash of the id, none of them held out."""
    marked = (labels.where(~held_out(F.col("doc_id")) & F.col(label_col).isin(0, 1))
              .select("doc_id", F.col(label_col).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    chosen = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("label", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                x, counts = passage_features(data, offsets)
                last = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row),
                     pa.array([x[b - n: b].tobytes() for b, n in zip(last, counts)], pa.binary())], ["label", "x"])

    rows = chosen.mapInArrow(encode, "label int, x binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["x"])))  # learning must not depend on the order of tasks
    if not rows:
        return AttentionPool()
    parts = [np.frombuffer(r["x"], np.float32).reshape(-1, FEATURES) for r in rows]
    return AttentionPool().fit(np.concatenate(parts), np.array([len(p) for p in parts]),
                               np.array([r["label"] for r in rows], np.float32), **learning)


def quality_scores(docs: DataFrame, model: AttentionPool) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts are scored as one empty passage."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                found = model.scores(*passage_features(data, offsets)).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(found)],
                                                 ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def accepted(docs: DataFrame, model: AttentionPool, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.scores(*passage_features(data, offsets)) >= least for _, _, data, offsets in text_chunks(batch, "text")]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)
