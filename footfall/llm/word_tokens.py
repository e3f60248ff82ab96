"""Fast token ids for tokenizers that drop white space and mark word ends.

Ids of a text are the ids of its space-separated words in a row, so each
distinct word is encoded once per Python worker.  Plain Latin words go
through a byte-pair encoder built from the same merges, which gives the same
ids several times faster; all other words go through the tokenizer itself.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex
import tiktoken

MAX_WORDS = 1_200_000
_PLAIN = regex.compile(r"[\x21-\x7e\xa1-\xff]+")
_WORD_END = "</w>"


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for: printable bytes are themselves."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class WordTokens(dict):
    """Maps words to their number; ``ids`` returns the token ids of many texts at once."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocab, symbols = spec["model"]["vocab"], _byte_of_symbol()

        def raw(token: str) -> bytes:
            end = token.endswith(_WORD_END)
            return bytes(symbols[c] for c in (token[: -len(_WORD_END)] if end else token)) + b"\0" * end

        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        singles = [s for s in symbols] + [s + _WORD_END for s in symbols]
        ranks: dict[bytes, int] = {}
        to_id = []
        for token in [*singles, *merged]:
            if raw(token) not in ranks:
                ranks[raw(token)] = len(to_id)
                to_id.append(vocab[token])
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self.to_id, self.line = np.array(to_id, np.uint32), ranks[b"\n"]
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new: list[str] = []
        self.flat, self.ends, self.used = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), 0

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the words and the number of ids of each."""
        plain = np.array([_PLAIN.fullmatch(w) is not None and "<|" not in w for w in words], bool)
        counts = np.zeros(len(words), np.int64)
        quick = [w for w, p in zip(words, plain) if p]
        marked = self.split.sub("\\g<0>\0", "\n".join(quick).lower()) + "\n" * bool(quick)
        ranks = np.array(self.fast.encode_ordinary(marked), np.int64)
        at = np.flatnonzero(ranks == self.line)
        counts[plain] = np.diff(at, prepend=-1) - 1
        quick_ids = self.to_id[ranks[ranks != self.line]]
        if plain.all():
            return quick_ids, counts
        other = [e.ids for e in self.slow.encode_batch_fast([w for w, p in zip(words, plain) if not p],
                                                            add_special_tokens=False)]
        counts[~plain] = [len(i) for i in other]
        flat = np.zeros(counts.sum(), np.uint32)
        from_quick = np.repeat(plain, counts)
        flat[from_quick] = quick_ids
        flat[~from_quick] = np.array([i for ids in other for i in ids], np.uint32)
        return flat, counts

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of each text."""
        if len(self) > MAX_WORDS:
            self.clear()
        numbers = []
        for t in texts:
            words = t.replace("\n", " ").split(" ")
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        if self.new:
            flat, counts = self._encode(self.new)
            known, need = len(self) - len(self.new), self.used + len(flat)
            while len(self.flat) < need:
                self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
            while len(self.ends) < len(self) + 1:
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.flat[self.used: need] = flat
            self.ends[known + 1: len(self) + 1] = self.used + np.cumsum(counts)
            self.used, self.new = need, []
        out = []
        for n in numbers:
            starts, ends = self.ends[n], self.ends[n + 1]
            sizes = ends - starts
            before = np.cumsum(sizes) - sizes
            out.append(self.flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))])
        return out
