"""Tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.strings import split_dropping_trailing


def explode_tokens(lines: DataFrame, keys=("doc_id", "line_no"), sep: str = " ") -> DataFrame:
    """One row per token, split at ``sep`` only; trailing empty tokens are dropped."""
    return lines.select(*keys, F.posexplode(split_dropping_trailing(F.col("line"), sep)).alias("position", "token")) \
        .select(*keys, F.col("position").cast("int"), "token")


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences of each distinct token, case- and form-sensitive."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
