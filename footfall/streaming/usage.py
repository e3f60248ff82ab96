"""Streaming product-usage windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.usage import count_users, parse_product_users, window_users
from footfall.streaming.runner import last_remembered, remember

USER_SCHEMA = "product_id string, user_name string, window_end bigint"


def stream_sliding_uv(users: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                      watermark: str = "10 seconds") -> DataFrame:
    """Distinct users per product over sliding arrival-time windows, appended once each window closes.

    ``users`` is a stream of parsed usage records (``product_id``, ``user_name``,
    ``arrived_at``).  Each window keeps the set of its users as state until
    the watermark passes its end; a user counts only within its own
    product and window.
    """
    timed = users.withWatermark("arrived_at", watermark)
    sets = timed.groupBy("product_id", F.window("arrived_at", size, slide).alias("w")).agg(
        F.collect_set("user_name").alias("_users"))
    return sets.select("product_id", F.unix_seconds(F.col("w.end")).alias("window_end"),
                       F.size("_users").cast("bigint").alias("uv"))


def usage_window_writer(base: str, size: int = 10, slide: int = 5) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that counts the users of each arrival-time window once, when it has closed.

    Micro-batches hold feed records in order of arrival.  A window is closed
    once a record has arrived at its end or later.  The users of windows still
    open are kept in ``base/open/batch_id=N``, counts of closed ones go to
    ``base/windows/batch_id=N``.  A replayed batch overwrites its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        users = window_users(parse_product_users(batch), size, slide)
        if batch_id:
            users = users.unionByName(_open(spark, base, batch_id - 1))
        reached = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        closed = F.lit(False) if reached is None else F.col("window_end") * 1_000_000 <= reached
        count_users(users.where(closed)).write.mode("overwrite").parquet(f"{base}/windows/batch_id={batch_id}")
        users.where(~closed).distinct().write.mode("overwrite").parquet(f"{base}/open/batch_id={batch_id}")
        remember(spark, base, batch_id, reached)
    return write


def _open(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    return spark.read.schema(USER_SCHEMA).parquet(f"{base}/open/batch_id={batch_id}")


def finished_usage_windows(spark: SparkSession, base: str) -> DataFrame:
    """The counts of all windows of a finite feed, whose end closes those still open."""
    counted = spark.read.schema("product_id string, window_end bigint, uv bigint").parquet(f"{base}/windows").drop("batch_id")
    last, _ = last_remembered(spark, base)
    return counted.unionByName(count_users(_open(spark, base, last)))
