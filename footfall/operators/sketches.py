"""Mergeable distinct-count sketches: estimates, stored summaries and roll-ups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 12
MIN_LG_K, MAX_LG_K = 4, 21


def lg_k_for_error(relative_error: float) -> int:
    """Register-count exponent whose standard error is at most ``relative_error``.

    An HLL sketch with 2^k registers has a relative standard error of
    about 1.04 / sqrt(2^k).
    """
    k = math.ceil(math.log2((1.04 / relative_error) ** 2))
    return max(MIN_LG_K, min(MAX_LG_K, k))


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str,
                    lg_k: int | None = None, relative_error: float | None = None) -> DataFrame:
    """Estimated distinct ``column`` values per ``keys``; precision as lg_k or relative error."""
    k = lg_k if lg_k is not None else (lg_k_for_error(relative_error) if relative_error else DEFAULT_LG_K)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, k)).alias("estimate"))


def build_sketches(df: DataFrame, keys: Sequence[str], column: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One stored sketch (``sketch BINARY``) per ``keys``."""
    return df.where(F.col(column).isNotNull()).groupBy(*keys).agg(F.hll_sketch_agg(column, lg_k).alias("sketch"))


def rollup_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge stored sketches to a coarser grain; returns ``sketch`` and ``estimate``."""
    merged = sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.withColumn("estimate", F.hll_sketch_estimate("sketch"))
