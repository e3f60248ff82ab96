"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side (rows) that is shipped to every task.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast after counting the side; beyond ``max_rows`` leave the join to Spark.

    The count runs on a dimension table, which is cheap, and is the proof
    of size that a broadcast needs; a larger side falls back to a shuffle
    join that adaptive execution can still split when keys are skewed.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
