"""Personal data in texts: exact patterns, and a character model that finds other ways of writing it.

Patterns give the certain spans.  A bidirectional LSTM over characters with
a CRF on top learns from those spans, some of them rewritten in less regular
forms or spelled out in words, and adds what the patterns miss.  It reads every
text whole, in overlapping windows; each character is scored by the window
that sees most around it, and one best tag sequence is decoded over the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import row_slices
from footfall.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
WINDOW, CONTEXT = 64, 20  # characters of a training window, and around a digit or an @ in it
READ, OVERLAP = 768, 32  # characters read at once, and read again by the next window
STEPS = 32  # characters of each window whose hidden states are held at once
TAGS = 1 + 2 * len(KINDS)  # outside, then first and further characters of each kind
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
_DIGIT_WORD = re.compile(rf"\b({'|'.join(DIGIT_WORDS)})\b", re.I)
_AT_WORD, _DOT_WORD = (re.compile(rf"\s*[(\[]\s*{w}\s*[)\]]\s*|\s+{w}\s+", re.I) for w in ("at", "dot"))
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Check digit of payment cards: every second digit from the right counts double."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    return 12 <= len(d := _digits(text)) <= 19 and luhn(d)


def pattern_spans(text: str) -> list[Span]:
    """Certain spans as (kind, start, end) in code points, by start and then by kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        run = at
        while run > end and text[run - 1] in _LOCAL:
            run -= 1
        domain = _DOMAIN.match(text, at) if run < at else None
        if domain:
            found.append(("email", run, domain.end()))
            end = domain.end()
        at = text.find("@", max(at + 1, end))
    if _MARK.search(text):
        found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", m.start(), m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _plausible(kind: str, text: str) -> bool:
    """What any way of writing a kind has in common."""
    if kind == "email":
        if "@" not in text:
            return bool(_ADDRESS.fullmatch(_DOT_WORD.sub(".", _AT_WORD.sub("@", text))))
        return text.count("@") == 1 and "." in text.partition("@")[2]
    if _DIGIT_WORD.search(text):
        text = _DIGIT_WORD.sub(lambda m: str(DIGIT_WORDS.index(m[0].lower())), text)
        if kind == "ip":
            text = _DOT_WORD.sub(".", re.sub(r"(?<=[0-9])\s+(?=[0-9])", "", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if re.search(r"[^0-9\s().+/\-]", text):
        return False
    return _is_card(text) if kind == "card" else 9 <= len(_digits(text)) <= 15 and len(re.findall("[0-9]+", text)) > 1


SYMBOLS = 129
_SYMBOL = np.array([0 if chr(c).isspace() else ord("0") if chr(c).isdigit() else c for c in range(128)] + [128], np.uint8)


def symbols(text: str) -> np.ndarray:
    """Characters as classes: each ASCII letter and mark, digits, white space, everything else."""
    return _SYMBOL[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)]


def rewritten(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same data in another common form."""
    d, pick = _digits(text), int(rng.integers(3))
    if rng.random() < 0.4:  # in words
        if kind == "email":
            at, dot = ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"))[pick]
            local, _, domain = text.partition("@")
            return local + at + domain.replace(".", dot)
        return " dot ".join(" ".join(DIGIT_WORDS[int(c)] for c in _digits(p)) for p in (text.split(".") if kind == "ip" else [text]))
    if kind == "email":
        return text.replace("@", (" @ ", "@ ", " @")[pick])
    if kind == "ip":
        return text.replace(".", (" . ", ". ", "-")[pick])
    if kind == "card":
        return (".", "/", "  ")[pick].join(d[i: i + 4] for i in range(0, len(d), 4))
    return (f"{d[-10:-7]}-{d[-7:-4]}-{d[-4:]}", f"00{d[:-10]} {d[-10:-7]} {d[-7:]}", f"({d[-10:-7]}) {d[-7:-4]}.{d[-4:]}")[pick]


def _squash(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """x / (1 + |x|): runs from -1 to 1 like a hyperbolic tangent, at a fifth of its cost."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=out)


def _slope(y: np.ndarray) -> np.ndarray:
    """Derivative of :func:`_squash` where it gave ``y``."""
    return (1 - np.abs(y)) ** 2


@dataclass
class CharacterTagger:
    """Bidirectional LSTM with CRF transitions over windows of character classes."""
    hidden: int = 14
    seed: int = 11
    p: dict[str, np.ndarray] = field(default_factory=dict)

    def _start(self) -> None:
        rng, h = np.random.default_rng(self.seed), self.hidden
        self.p = {f"{k}{d}": rng.normal(0, s, shape).astype(np.float32) for d in "fb"
                  for k, s, shape in (("x", 0.3, (SYMBOLS, 4 * h)), ("u", h**-0.5, (h, 4 * h)))}
        for d in "fb":
            self.p["x" + d][:, h: 2 * h] += 1  # remember by default
        self.p |= {"e": rng.normal(0, 0.2, (2 * h, TAGS)).astype(np.float32), "c": np.zeros(TAGS, np.float32),
                   "t": np.zeros((TAGS, TAGS), np.float32)}

    def transitions(self) -> np.ndarray:
        """Learned scores; a further character may only follow the same kind."""
        banned = np.zeros((TAGS, TAGS), np.float32)
        for k in range(len(KINDS)):
            banned[:, 2 + 2 * k] = -1e4
            banned[[1 + 2 * k, 2 + 2 * k], 2 + 2 * k] = 0
        return self.p["t"] + banned

    def _add_scores(self, x: np.ndarray, way: str, e: np.ndarray, scores: np.ndarray) -> None:
        """Add what one direction says to ``scores`` [step, tag, row], for symbols [step, row].

        The same states as in :meth:`_lstm`, with each gate in one piece of
        memory and all steps in the same few arrays.  Only the states of
        a few steps are held at a time.
        """
        n, w, u = self.hidden, self.p["x" + way], np.ascontiguousarray(self.p["u" + way].T)
        c, states = np.zeros((n, x.shape[1]), np.float32), np.empty((min(len(x), STEPS), n, x.shape[1]), np.float32)
        h, new = np.zeros_like(c), np.empty_like(c)
        z = np.empty((4 * n, x.shape[1]), np.float32)
        size, gates = np.empty_like(z), z[: 3 * n]
        for first in range(0, len(x), STEPS):
            part = x[first: first + STEPS]
            for t in range(len(part)):
                np.matmul(u, h, out=z)
                z += w.take(part[t], 0).T
                np.abs(z, out=size)
                size += 1
                z /= size
                gates += 1
                gates *= 0.5
                c *= gates[n: 2 * n]
                c += np.multiply(gates[:n], z[3 * n:], out=new)
                np.abs(c, out=new)
                new += 1
                np.divide(c, new, out=new)
                h = np.multiply(gates[2 * n:], new, out=states[t])
            scores[first: first + STEPS] += e @ states[: len(part)]

    def _lstm(self, x: np.ndarray, way: str, keep: list) -> np.ndarray:
        """Hidden states [step, row, hidden] for symbols [step, row], with what their gradient needs in ``keep``."""
        n, w, u = self.hidden, self.p["x" + way], self.p["u" + way]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((*x.shape, n), np.float32)
        for t in range(len(x)):
            z = w.take(x[t], 0)
            z += h @ u
            _squash(z, out=z)
            gates, g = z[:, : 3 * n], z[:, 3 * n:]
            gates += 1
            gates *= 0.5
            before, c = c, gates[:, n: 2 * n] * c
            c += gates[:, :n] * g
            squashed = _squash(c)
            keep.append((h, before, gates, g, squashed))
            h = np.multiply(gates[:, 2 * n:], squashed, out=out[t])
        return out

    def _lstm_gradient(self, x: np.ndarray, way: str, keep: list, dout: np.ndarray, grads: dict) -> None:
        n, u = self.hidden, self.p["u" + way]
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        dx, du = np.zeros_like(self.p["x" + way]), np.zeros_like(u)
        for t in reversed(range(len(x))):
            h, before, gates, g, squashed = keep[t]
            i, f, o = gates[:, :n], gates[:, n: 2 * n], gates[:, 2 * n:]
            dh = dh + dout[t]
            dc = dc + dh * o * _slope(squashed)
            dz = np.concatenate([dc * g, dc * before, dh * squashed], 1) * 0.5 * _slope(2 * gates - 1)
            dz = np.concatenate([dz, dc * i * _slope(g)], 1)
            np.add.at(dx, x[t], dz)
            du += h.T @ dz
            dh, dc = dz @ u.T, dc * f
        grads["x" + way], grads["u" + way] = dx, du

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Tag scores [row, step, tag] for windows [row, step]."""
        steps, e = x.T, self.p["e"].T
        scores = np.zeros((len(steps), TAGS, len(x)), np.float32)
        self._add_scores(steps, "f", e[:, : self.hidden], scores)
        self._add_scores(steps[::-1], "b", e[:, self.hidden:], scores[::-1])
        scores += self.p["c"][:, None]
        return scores.transpose(2, 0, 1)

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 800, batch: int = 64, rate: float = 0.02) -> CharacterTagger:
        """Learn from windows [row, step] and their tags; without rows the tagger finds nothing."""
        if not len(x):
            return self
        self._start()
        rng, moments = np.random.default_rng(self.seed), {k: [0.0, 0.0] for k in self.p}
        held = np.flatnonzero(tags.any(1))
        for step in range(steps):
            rows = rng.integers(0, len(x), batch)
            if len(held):  # spans are rare in whole texts: half of each batch has one
                rows[::2] = rng.choice(held, len(rows[::2]))
            for k, g in self._gradients(x[rows].T, tags[rows].T).items():
                m = moments[k]
                g = np.clip(g / batch, -1, 1)
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g**2
                fix = np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
                self.p[k] = self.p[k] - np.float32(rate * (1 - 0.9 * step / steps) * fix) * m[0] / (np.sqrt(m[1]) + 1e-7)
        return self

    def _gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log-likelihood over windows [step, row]."""
        ahead, back = [], []
        both = np.concatenate([self._lstm(x, "f", ahead), self._lstm(x[::-1], "b", back)[::-1]], 2)
        e, a = both @ self.p["e"] + self.p["c"], self.transitions()
        w, n = np.exp(a), len(x)
        size = np.exp(e - e.max(2, keepdims=True))
        left, right = np.empty_like(size), np.ones_like(size)
        left[0] = size[0] / size[0].sum(1, keepdims=True)
        for t in range(1, n):
            v = (left[t - 1] @ w) * size[t]
            left[t] = v / v.sum(1, keepdims=True)
        for t in range(n - 2, -1, -1):
            v = (right[t + 1] * size[t + 1]) @ w.T
            right[t] = v / v.sum(1, keepdims=True)
        share = left * right
        de = share / share.sum(2, keepdims=True)
        after = right[1:] * size[1:]
        total = np.einsum("tbi,ij,tbj->tb", left[:-1], w, after, optimize=True)
        dt = w * np.einsum("tbi,tbj->ij", left[:-1] / total[:, :, None], after, optimize=True)
        np.add.at(dt, (tags[:-1], tags[1:]), -1)
        de -= np.eye(TAGS, dtype=np.float32)[tags]
        grads = {"t": dt, "c": de.sum((0, 1)), "e": np.einsum("tbh,tbk->hk", both, de, optimize=True)}
        dboth = de @ self.p["e"].T
        self._lstm_gradient(x, "f", ahead, dboth[:, :, : self.hidden], grads)
        self._lstm_gradient(x[::-1], "b", back, dboth[::-1, :, self.hidden:], grads)
        return grads

    def tag(self, texts: list[np.ndarray]) -> np.ndarray:
        """Best tags of all ``texts`` (symbols) in a row, from windows that overlap.

        Of two windows that read a character, the one that sees more around
        it scores it.  One best sequence is then decoded for each text; see
        :meth:`_doubtful` for the parts that need it.
        """
        base = np.cumsum([0, *map(len, texts)])
        step = READ - OVERLAP
        windows = np.maximum(1, -(-(np.diff(base) - OVERLAP) // step))
        owner = np.repeat(np.arange(len(texts)), windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = base[owner] + nth * step
        room = np.minimum(READ, base[owner + 1] - at)
        begin = np.where(nth > 0, OVERLAP // 2, 0)
        end = np.where(nth + 1 < windows[owner], READ - OVERLAP // 2, room)
        text, place = np.concatenate([*texts, np.zeros(READ, np.uint8)]), np.arange(READ)
        score = np.empty((base[-1], TAGS), np.float32)
        order = np.argsort(-room, kind="stable")  # short texts are read together, without filling up
        for first in range(0, len(at), 512):
            rows = order[first: first + 512, None]
            width = place[: room[rows[0, 0]]]
            x = text[at[rows] + width]
            x[width >= room[rows]] = 0
            for e, start, b, c in zip(self.emissions(x), at[rows[:, 0]], begin[rows[:, 0]], end[rows[:, 0]]):
                score[start + b: start + c] = e[b:c]
        tags = np.zeros(base[-1], np.int8)
        parts = self._doubtful(score, base)
        if len(parts):
            rows = np.concatenate([np.arange(a, b) for a, b in parts])
            tags[rows] = np.concatenate(self._decode(score[rows], np.cumsum([0, *(b - a for a, b in parts)])))
        return tags

    def _doubtful(self, score: np.ndarray, base: np.ndarray) -> list[tuple[int, int]]:
        """Parts outside which the best tags are plain text.

        For each kind, sums from the left and from the right bound what the
        best span over a character can win over plain text, with the best
        transitions for the span and the worst ones for plain text.
        """
        a, texts = self.transitions(), np.repeat(np.arange(len(base) - 1), np.diff(base))
        other = np.concatenate([[0], np.arange(1, TAGS, 2)])  # tags that may follow any
        plain = a[:, 0].min() + a[0, other].min()
        doubt = np.zeros(len(score), bool)
        edges = base[1:-1][base[1:-1] < len(score)]
        for first in range(1, TAGS, 2):
            kind = [first, first + 1]
            start = score[:, first] - score[:, 0]
            start += a[:, first].max() + a[kind][:, other].max() - plain
            gain = np.subtract(score[:, first + 1], score[:, 0], dtype=np.float64)
            gain += a[kind, first + 1].max() - a[0, 0]
            np.subtract.at(gain, edges, 1e6)  # no sum reaches over the end of a text
            np.cumsum(gain, out=gain)
            left = np.maximum.accumulate(start - gain)
            left += np.maximum.accumulate(gain[::-1])[::-1]
            doubt |= left > 0
        found = np.flatnonzero(doubt)
        if not len(found):
            return []
        new = np.flatnonzero((np.diff(found) > 4) | (np.diff(texts[found]) > 0)) + 1
        begin, last = found[np.concatenate([[0], new])], found[np.concatenate([new - 1, [-1]])]
        return list(zip(np.maximum(begin - 2, base[texts[begin]]).tolist(), np.minimum(last + 3, base[texts[last] + 1]).tolist()))

    def _decode(self, score: np.ndarray, base: np.ndarray) -> list[np.ndarray]:
        sizes, a = np.diff(base), self.transitions()
        out: list[np.ndarray] = [np.zeros(0, np.int8)] * len(sizes)
        order = np.argsort(-sizes, kind="stable")
        first = 0
        while first < len(order):
            group = order[first: first + max(1, min(512, (4 << 20) // max(1, int(sizes[order[first]]))))]
            first += len(group)
            size, start = sizes[group], base[group]
            best = score[start] + np.where(np.arange(TAGS) % 2 + (np.arange(TAGS) == 0), 0, -1e4)
            came = np.zeros((size[0], len(group), TAGS), np.int8)
            ends = np.zeros((len(group), TAGS), np.float32)
            for t in range(size[0]):
                live = int(np.searchsorted(-size, -t, "left"))  # stretches longer than t
                if t:
                    paths = best[:live, :, None] + a
                    came[t, :live] = paths.argmax(1)
                    best[:live] = paths.max(1) + score[start[:live] + t]
                done = size[:live] == t + 1
                ends[:live][done] = best[:live][done]
            for k, doc in enumerate(group):
                tags = np.zeros(size[k], np.int8)
                tag = int(ends[k].argmax())
                for t in range(size[k] - 1, -1, -1):
                    tags[t] = tag
                    tag = came[t, k, tag]
                out[doc] = tags
        return out


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of ``text`` within reach of a digit or an @."""
    parts: list[tuple[int, int]] = []
    for m in _MARK.finditer(text):
        a, b = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if parts and a <= parts[-1][1]:
            parts[-1] = (parts[-1][0], b)
        else:
            parts.append((a, b))
    return parts


def whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without white space at its ends, and with all of its first and last word."""
    while start < end and text[start].isspace():
        start += 1
    while end > start and text[end - 1].isspace():
        end -= 1
    while 0 < start < end and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while start < end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, end


def _groups(texts: list[str], most: int = 1 << 19) -> Iterator[list[str]]:
    """Neighbouring texts with up to about ``most`` characters together."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield group


def add_model_spans(texts: list[str], certain: list[list[Span]], model: CharacterTagger) -> list[list[Span]]:
    """``certain`` spans of each text and those that only the model finds, none of them overlapping a certain one."""
    result = [list(s) for s in certain]
    if not any(texts) or not model.p:
        return result
    done = 0
    for group in _groups(texts):
        tags, base = model.tag(list(map(symbols, group))), np.cumsum([0, *map(len, group)])
        for first in np.flatnonzero(tags % 2 == 1).tolist():
            k = int(np.searchsorted(base, first, "right")) - 1
            end = first + 1
            while end < base[k + 1] and tags[end] == tags[first] + 1:
                end += 1
            kind, (s, e) = KINDS[int(tags[first]) // 2], whole_words(group[k], first - int(base[k]), end - int(base[k]))
            if _plausible(kind, group[k][s:e]) and all(e <= x or s >= y for _, x, y in result[done + k]):
                result[done + k].append((kind, s, e))
        done += len(group)
    return [sorted(r, key=lambda s: (s[1], KINDS.index(s[0]))) for r in result]


def labelled_windows(docs: DataFrame, most: int = 3000) -> DataFrame:
    """Windows and the certain spans in them, drawn by a hash: up to ``most`` with a digit or an @, half as many without."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                plain = text[len(text) // 2:][: 2 * WINDOW]
                if plain and not _MARK.search(plain):
                    rows.append((plain, ""))
                for a, b in _stretches(text):
                    inside = [f"{k}:{s - a}:{e - a}" for k, s, e in spans if a <= s and e <= b]
                    rows.append((text[a:b], ",".join(inside)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["text", "spans"])

    windows = stored(docs.where("text IS NOT NULL").select("text").mapInArrow(cut, "text string, spans string"), "labelled-windows")
    marked, order = F.col("text").rlike("[0-9@]"), (F.xxhash64("text"), "text")
    return windows.where(marked).orderBy(*order).limit(most).union(windows.where(~marked).orderBy(*order).limit(most // 2))


def learn_spans(labelled: DataFrame, seed: int = 5, **learning) -> CharacterTagger:
    """Train on labelled windows (text; spans as kind:start:end, comma-joined), half of the spans rewritten."""
    rng, x, y = np.random.default_rng(seed), [], []
    for r in (r for r in labelled.collect() for _ in range(4 if r["spans"] else 1)):  # several rewritings of each span
        text, tags, at = "", [], 0
        for part in filter(None, r["spans"].split(",")):
            kind, s, e = part.split(":")
            s, e = int(s), int(e)
            if s < at:
                continue
            data = rewritten(kind, r["text"][s:e], rng) if rng.random() < 0.5 else r["text"][s:e]
            tags += [0] * (s - at) + [1 + 2 * KINDS.index(kind)] + [2 + 2 * KINDS.index(kind)] * (len(data) - 1)
            text, at = text + r["text"][at:s] + data, e
        text += r["text"][at:]
        tags += [0] * (len(text) - len(tags))
        first = int(rng.integers(0, max(1, len(text) - WINDOW + 1)))
        row = np.zeros((2, WINDOW), np.uint8)
        part = symbols(text)[first: first + WINDOW]
        row[0, : len(part)], row[1, : len(part)] = part, tags[first: first + WINDOW]
        x.append(row[0])
        y.append(row[1])
    return CharacterTagger().fit(np.array(x).reshape(-1, WINDOW), np.array(y, int).reshape(-1, WINDOW), **learning)


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def personal_data(docs: DataFrame, model: CharacterTagger, mask: bool = False) -> DataFrame:
    """Spans of personal data in every whole text, in code points.

    Returns doc_id, counts of certain spans by kind, base_sha256 of their
    list, all spans and, with ``mask``, the text with each span replaced by
    its kind in angle brackets.  A null text has no spans and stays null;
    one row per input row, none for an empty table.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1, 1024, 1 << 19):
                given = part.column(1).to_pylist()
                texts = [t or "" for t in given]
                certain = [pattern_spans(t) for t in texts]
                spans = add_model_spans(texts, certain, model)
                counts = [pa.array([sum(s[0] == k for s in c) for c in certain], pa.int64()) for k in KINDS]
                masked = [masked_text(t, s) if mask and t else t for t, s in zip(given, spans)] if mask else [None] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, pa.array([hashlib.sha256(written(c).encode()).hexdigest() for c in certain]),
                     pa.array(map(written, spans), pa.string()), pa.array(masked, pa.string())],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "masked"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string, masked string")
    return found if mask else found.drop("masked")


def masked_text(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind; of overlapping spans the first names the whole."""
    out, at = [], 0
    for kind, s, e in spans:
        if s >= at:
            out += [text[at:s], f"<{kind}>"]
        at = max(at, e)
    return "".join([*out, text[at:]])


def masked_documents(docs: DataFrame, model: CharacterTagger) -> DataFrame:
    """``docs`` with all personal data in the text column replaced by its kind; null texts stay null."""
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, place, 1024, 1 << 19):
                given = part.column(place).to_pylist()
                texts = [t or "" for t in given]
                spans = add_model_spans(texts, [pattern_spans(t) for t in texts], model)
                clean = [masked_text(t, s) if s else g for g, t, s in zip(given, texts, spans)]
                yield part.set_column(place, part.schema.field(place), pa.array(clean, part.column(place).type))

    return docs.mapInArrow(mask, docs.schema)
