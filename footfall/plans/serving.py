"""Serving-store maintenance jobs over the write log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import serving
from footfall.session import run_dir, write_table
from footfall.sources.replay import arrival_slices
from footfall.sources.tables import read_table
from footfall.streaming.lives import kept_lives, merge_lives
from footfall.streaming.store import ServingStore


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_writes")


def _snapshot(spark: SparkSession, df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    return write_table(spark, df, job, "snapshot", partition_by)


def merge_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set table: members per key with first and last add and number of adds."""
    return _snapshot(spark, serving.merge_set_members(_writes(spark, data_dir)), "merge_set_members")


def upsert_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value table: the latest SET value per key."""
    return _snapshot(spark, serving.upsert_latest_value(_writes(spark, data_dir)), "upsert_latest_value")


def upsert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash table: the latest value per field; writes without a collection name are quarantined."""
    writes = _writes(spark, data_dir)
    _, rejects = serving.field_writes(writes)
    rejects.write.mode("overwrite").parquet(f"{run_dir(spark, 'upsert_fields')}/rejects")
    return serving.upsert_fields(writes)


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-set table: the latest valid score per member; non-numeric scores are quarantined."""
    writes = _writes(spark, data_dir)
    _, rejects = serving.score_writes(writes)
    rejects.write.mode("overwrite").parquet(f"{run_dir(spark, 'upsert_scores')}/rejects")
    return serving.upsert_scores(writes)


def append_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List table: final per-key lists after head and tail pushes."""
    return serving.append_ordered(_writes(spark, data_dir))


def merge_key_sketches(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Distinct-count summaries per key, stored per delivery batch and merged per key."""
    path = f"{run_dir(spark, 'merge_key_sketches')}/sketches"
    serving.key_sketches(_writes(spark, data_dir), lg_k).write.mode("overwrite").parquet(path)
    return serving.merge_key_sketches(spark.read.parquet(path))


def publish_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published messages routed to one folder per channel, ranked in write order."""
    return _snapshot(spark, serving.publish_channels(_writes(spark, data_dir)), "publish_channels", "channel")


def expire_keys(spark: SparkSession, data_dir: str, as_of: int | None = None, folder: str | None = None) -> DataFrame:
    """Keys alive at ``as_of`` with the start, expiry and writes of their current life.

    With a ``folder`` the lives are kept there: each call adds the writes of
    its data folder to those of earlier calls.
    """
    if folder is None:
        return serving.expire_keys(_writes(spark, data_dir), as_of)
    merge_lives(_writes(spark, data_dir), folder)
    return kept_lives(spark, folder, as_of)


def serving_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Live set members and string values a reader sees at ``as_of``."""
    return serving.serving_snapshot(_writes(spark, data_dir), as_of)


def serving_store_merge(spark: SparkSession, data_dir: str, as_of: int | None = None, groups: int = 3,
                        folder: str | None = None) -> DataFrame:
    """Contents of a serving store after its delivery batches were merged in successive groups.

    A ``folder`` keeps the store between calls; batches that it has are not merged again.
    """
    store = ServingStore(spark, folder or run_dir(spark, "serving_store_merge"))
    for batches in arrival_slices(_writes(spark, data_dir), "batch_id", groups):
        store.merge(batches)
    return store.contents(as_of)
