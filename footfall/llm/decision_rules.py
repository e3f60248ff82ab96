"""Quality rules as a learned decision list over text statistics.

Every document is reduced to counts by SQL functions alone.  Sequential
covering learns from labelled rows: it grows one conjunction of thresholds
at a time for the documents to reject, prunes it on rows held back from the
growth, removes what the rule covers and goes on while new rules stay
precise.  The list is turned into one ordered Spark conditional expression,
so applying it costs a projection and each verdict can be read back as a
rule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored

SYMBOLS = "#*$%&|<>"
FEATURES = ["mean_word", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "mark_share", "distinct_share",
            "log_words"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, chars: str) -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _words(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space characters."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def _covered(keys: Column) -> Column:
    """Words covered by the three-word windows whose key occurs twice or more."""
    def by_key(order: Column) -> Column:
        starts = F.filter(F.transform(order, lambda s, j: F.when(
            (s["k"] == F.get(order, j - 1)["k"]) | (s["k"] == F.get(order, j + 1)["k"]), s["i"])), lambda i: i.isNotNull())
        return F.aggregate(
            F.sort_array(starts), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")),
            lambda a: a["n"])

    pairs = F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i")))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(F.sort_array(pairs), by_key))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, repeated lines and repeated words.

    Null texts count as empty; an empty text has zero in every count.  One
    row per input row, so repeated rows repeat.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), text.alias("t"), _words(text).alias("w"))

    def lines(t: Column) -> Column:
        full = F.filter(F.split(t, "\n"), lambda x: F.length(_without(x, " \t\x0b\x0c\r")) > 0)
        return _let(full, lambda a: F.size(a) - F.size(F.array_distinct(a)))

    def keys(w: Column) -> Column:
        at = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    size = F.octet_length("t")
    bare = _without(F.col("t"), " \t\n\x0b\x0c\r")
    counted = base.select(
        "doc_id", F.size("w").cast("long").alias("n_words"), F.char_length(bare).cast("long").alias("word_chars"),
        (size - F.octet_length(_without(F.col("t"), SYMBOLS))).cast("long").alias("n_symbols"),
        lines(F.col("t")).cast("long").alias("n_dup_lines"),
        _let(F.col("w"), lambda w: _let(keys(w), _covered)).cast("long").alias("n_repeat_words"),
        (size - F.octet_length(_without(F.col("t"), "!?"))).cast("long").alias("n_marks"),
        F.size(F.array_distinct("w")).cast("long").alias("n_distinct"),
        F.size(F.split("t", "\n")).cast("long").alias("n_lines"),
        F.size(F.filter("w", lambda w: (F.lower(w) != w) & (F.upper(w) == w) & (F.length(w) > 1))).cast("long").alias("n_upper"))
    return counted


def with_features(stats: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return stats.withColumns({
        "mean_word": F.col("word_chars") / n, "symbol_share": F.col("n_symbols") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "repeat_share": F.col("n_repeat_words") / n,
        "upper_share": F.col("n_upper") / n, "mark_share": F.col("n_marks") / n, "distinct_share": F.col("n_distinct") / n,
        "log_words": F.log1p("n_words")})


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` (feature, above, threshold) hold: reject with this precision on held-back rows."""
    tests: tuple[tuple[str, bool, float], ...]
    precision: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        hit = np.ones(len(x), bool)
        for f, above, t in self.tests:
            v = x[:, FEATURES.index(f)]
            hit &= v > t if above else v <= t
        return hit

    def column(self) -> Column:
        out = F.lit(True)
        for f, above, t in self.tests:
            out = out & ((F.col(f) > t) if above else (F.col(f) <= t))
        return out


def _grow(x: np.ndarray, bad: np.ndarray, cuts: list[np.ndarray], most_tests: int) -> list[tuple[str, bool, float]]:
    """Add the threshold with the largest information gain until only bad rows are left."""
    tests, live = [], np.ones(len(x), bool)
    while len(tests) < most_tests and bad[live].any() and not bad[live].all():
        p0 = np.log2(bad[live].mean())
        best = (1e-9, None, None)
        for j, at in enumerate(cuts):
            for t in at:
                for above in (True, False):
                    hit = live & ((x[:, j] > t) if above else (x[:, j] <= t))
                    pos = (bad & hit).sum()
                    if pos:
                        gain = pos * (np.log2(pos / hit.sum()) - p0)
                        if gain > best[0]:
                            best = (gain, (FEATURES[j], above, float(t)), hit)
        if best[1] is None:
            break
        tests.append(best[1])
        live = best[2]
    return tests


def learn_rules(x: np.ndarray, bad: np.ndarray, max_rules: int = 12, max_tests: int = 4, min_precision: float = 0.9,
                min_cover: int = 4, cuts: int = 48) -> list[Rule]:
    """Learn an ordered list of rules that reject rows marked ``bad``; every third row judges the pruning."""
    held = np.arange(len(x)) % 3 == 2
    rules: list[Rule] = []
    points = [np.unique(np.quantile(np.concatenate([x[:, j], x[bad, j]]), np.linspace(0, 1, cuts + 1)[:-1]))
              for j in range(x.shape[1])] if bad.any() else []
    live = np.ones(len(x), bool)
    while len(rules) < max_rules and (bad & live & ~held).any():
        grow = live & ~held
        tests = _grow(x[grow], bad[grow], points, max_tests)

        def worth(k: int) -> tuple[float, float]:
            hit = Rule(tuple(tests[:k]), 0).holds(x) & live & held
            pos = (hit & bad).sum()
            return (pos - (hit.sum() - pos)) / max(hit.sum(), 1), float(hit.sum())

        keep = max(range(1, len(tests) + 1), key=lambda k: (worth(k)[0], -k), default=0)
        if not keep:
            break
        rule = Rule(tuple(tests[:keep]), (worth(keep)[0] + 1) / 2)
        hit = rule.holds(x) & live
        if hit.sum() < min_cover or rule.precision < min_precision or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        live &= ~hit
    return rules


def rule_fired(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that rejects the row; null if none does."""
    out = F.when(F.lit(False), F.lit(0))
    for i, r in enumerate(rules):
        out = out.when(r.column(), F.lit(i + 1))
    return out


def judged_documents(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_labelled: int = 20_000,
                     **learning) -> DataFrame:
    """Statistics, base checks and the learned verdict of every document.

    ``labels`` (doc_id and a 0/1 column, 0 to reject) is used up to
    ``max_labelled`` rows, drawn by a hash of the id; everything else covers
    all rows.  Without usable labels the list is empty and only the base
    checks decide: fewer than 50 words, or more than half of the words in
    repeated three-word windows.
    """
    stats = with_features(stored(document_statistics(docs), "text-statistics"))
    marked = labels.where(F.col(label_col).isNotNull()).select("doc_id", F.col(label_col).alias("_label"))
    sample = (stats.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
              .select(*FEATURES, "_label").collect())
    x = np.array([r[:-1] for r in sample], float).reshape(-1, len(FEATURES))
    rules = learn_rules(x, np.array([r["_label"] == 0 for r in sample], bool), **learning)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stats.withColumn("base_failed", failed).withColumn("rule", rule_fired(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
