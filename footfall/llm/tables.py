"""Shared steps of the corpus operators: stored intermediates, checked broadcasts, row blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import run_dir

# Largest side, in bytes of its stored columns, that is shipped to every task.
BROADCAST_BYTES = 48 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and continue from the stored table.

    Used where several branches need the same rows: the table survives lost
    executors and every branch sees the same row order and numbering.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_checked(df: DataFrame, row_bytes: Column | int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast if the rows of ``df`` sum to at most ``limit`` bytes, else leave a shuffle join."""
    size = df.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0]
    return F.broadcast(df) if (size or 0) <= limit else df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
