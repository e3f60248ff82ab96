"""Product-usage feed: ``product_id,user_name`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.strings import split_dropping_trailing, trim_controls
from footfall.functions.timecols import epoch_seconds
from footfall.operators.ordered import rank_within


def _two_fields(feed: DataFrame) -> DataFrame:
    f = feed.where(F.col("value").isNotNull()).withColumn("_f", split_dropping_trailing(F.col("value"), ","))
    return f.where(F.size("_f") == 2)


def parse_product_users(feed: DataFrame) -> DataFrame:
    """Well-formed two-field lines as trimmed product and user."""
    return _two_fields(feed).select(
        "partition", "offset", F.col("timestamp").alias("arrived_at"),
        trim_controls(F.get("_f", 0)).alias("product_id"), trim_controls(F.get("_f", 1)).alias("user_name"))


def window_users(users: DataFrame, size: int = 10, slide: int = 5, time_col: str = "arrived_at") -> DataFrame:
    """The users of each product in each window ``[e - size, e)``, ``e`` a multiple of ``slide``; one row a record."""
    micros = F.unix_micros(F.col(time_col))
    first_end = (F.floor(micros / (slide * 1_000_000)) * slide + slide).cast("bigint")
    ends = F.sequence(first_end, first_end + (size - slide), F.lit(slide).cast("bigint"))
    return users.select("product_id", "user_name", F.explode(ends).alias("window_end"))


def count_users(users: DataFrame) -> DataFrame:
    """Distinct users per product and window."""
    return users.groupBy("product_id", "window_end").agg(F.count_distinct("user_name").alias("uv"))


def sliding_uv(users: DataFrame, size: int = 10, slide: int = 5, time_col: str = "arrived_at") -> DataFrame:
    """Distinct users per product over ``[e - size, e)`` windows, ``e`` a multiple of ``slide``."""
    return count_users(window_users(users, size, slide, time_col))


def running_count(feed: DataFrame, block_seconds: int = 10) -> DataFrame:
    """For every kept record, the number of kept records of its untrimmed key so far.

    Records are ordered by ``(timestamp, partition, offset)``; the count is a
    block-wise ranking, so a hot key is counted in parallel.
    """
    kept = _two_fields(feed).select("partition", "offset", "timestamp", F.get("_f", 0).alias("product_key"))
    kept = kept.withColumn("_blk", F.floor(epoch_seconds(F.col("timestamp")) / block_seconds))
    ranked = rank_within(kept, ["product_key"], ["timestamp", "partition", "offset"], "_blk", out="n")
    return ranked.select("partition", "offset", "product_key", "n")


def stream_counts(feed: DataFrame) -> DataFrame:
    """Streaming record counts per untrimmed product key (update mode)."""
    kept = _two_fields(feed).select(F.get("_f", 0).alias("product_key"))
    return kept.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
