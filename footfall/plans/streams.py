"""Streaming jobs run over a data folder: the topic dump is read as a file stream.

Each job runs to completion on what is available (``availableNow``) with
a checkpoint below ``spark.checkpoint.dir`` and returns its final output
table.  In production the same functions take a Kafka stream and a
5-second processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import feeds, serving
from footfall.plans.common import geo_inputs, visits
from footfall.plans.dashboard import all_feeds
from footfall.session import materialize, run_dir, table_path, write_table
from footfall.sources.replay import replay
from footfall.sources.tables import read_table, stream_table
from footfall.sources.topic import read_topic_dump, stream_topic_files
from footfall.streaming.dashboard import ALL_OUTPUTS, DashboardStream
from footfall.streaming.runner import run_with_retries
from footfall.streaming.sinks import KeyValueMapping, numbered, send
from footfall.streaming.store import ServingStore
from footfall.streaming.traffic import TrafficWatch

# Records of the topic that one micro-batch takes when a stored topic is read.
ROWS_PER_BATCH = 200_000_000


def _dashboard(spark: SparkSession, data_dir: str, job: str, outputs=ALL_OUTPUTS, rows_per_batch: int = ROWS_PER_BATCH) -> DashboardStream:
    """The dashboard over the whole topic, in order of arrival.

    Part files hold records in any order.  Within a micro-batch that makes no
    difference, so a topic that fits into one is read as it is stored; a larger
    one is cut by time of arrival first.
    """
    slices = -(-read_table(spark, data_dir, "action_log").count() // rows_per_batch)  # counted from the file footers
    if slices > 1:
        return _replayed_dashboard(spark, data_dir, job, slices, outputs=outputs)
    base = run_dir(spark, job)
    index, codes = geo_inputs(spark, data_dir)
    ds = DashboardStream(base, index, codes, outputs=frozenset(outputs))
    run_with_retries(lambda: ds.start(stream_table(spark, data_dir, "action_log", None), f"{base}/checkpoint",
                                      available_now=True), attempts=3, pause_seconds=1)
    return ds


def _replayed_dashboard(spark: SparkSession, data_dir: str, job: str, slices: int, delay_seconds: int = 10,
                        outputs=ALL_OUTPUTS,
                        client: Callable[[DataFrame, int], None] | None = None) -> DashboardStream:
    """The dashboard over a topic that arrives in pieces, stopped and restarted after each."""
    base = run_dir(spark, job)
    index, codes = geo_inputs(spark, data_dir)
    ds = DashboardStream(base, index, codes, watermark_seconds=delay_seconds, outputs=frozenset(outputs),
                         deliver=client)
    landing = f"{base}/landing"

    def run() -> None:
        run_with_retries(lambda: ds.start(stream_topic_files(spark, landing, None), f"{base}/checkpoint",
                                          available_now=True), attempts=3, pause_seconds=1)

    topic = read_topic_dump(spark, table_path(data_dir, "action_log"))
    replay(topic, "timestamp", landing, run, slices)
    return ds


def dashboard_stream(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """All five feeds kept by one checkpointed stream over the action-log topic."""
    return _dashboard(spark, data_dir, "dashboard_stream", rows_per_batch=rows_per_batch).serving(spark)


def dashboard_resume(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """The streaming dashboard, stopped and restarted from its checkpoint while the topic grows."""
    return _replayed_dashboard(spark, data_dir, "dashboard_resume", slices).serving(spark)


def dashboard_stream_late_data(spark: SparkSession, data_dir: str, delay_seconds: int = 10,
                               slices: int = 3) -> DataFrame:
    """All five feeds of a finite topic, without visits that came after their window had closed."""
    ds = _replayed_dashboard(spark, data_dir, "dashboard_stream_late_data", slices, delay_seconds)
    ds.finish(spark)
    return ds.serving(spark)


def dashboard_daily_correction(spark: SparkSession, data_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Daily visitors and page views that the live feeds lack because visits came too late for them."""
    ds = _replayed_dashboard(spark, data_dir, "dashboard_daily_correction", 3, delay_seconds,
                             {"uv_today", "pv_today"})
    visits = ds.visits(spark)
    complete = feeds.tag_feed(feeds.feed_uv_today(visits), "uv_today").unionByName(
        feeds.tag_feed(feeds.feed_pv_today(visits), "pv_today"))
    missing = complete.join(ds.serving(spark), ["feed", "key", "value"], "left_anti")
    return write_table(spark, missing.select("feed", *feeds.SERVING_COLUMNS), "dashboard_daily_correction", "serving")


def province_visitors_5s_stream(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Closed 5-second windows of visitors per product and province, appended once each."""
    ds = _dashboard(spark, data_dir, "province_visitors_5s_stream", {"province_visitors"}, rows_per_batch)
    return ds.panes(spark)


def product_uv_today_stream(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Distinct visitors per product and local day, kept up to date by the stream."""
    ds = _dashboard(spark, data_dir, "product_uv_today_stream", {"uv_today"}, rows_per_batch)
    rows = _by_product(ds.serving(spark), "uv_today", feeds.UV_TODAY_SUFFIX)
    return rows.groupBy("product_id", F.col("time").alias("day_start")).agg(F.count(F.lit(1)).alias("uv"))


def product_pv_today_stream(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Page views per product and local day, kept up to date by the stream."""
    ds = _dashboard(spark, data_dir, "product_pv_today_stream", {"pv_today"}, rows_per_batch)
    rows = _by_product(ds.serving(spark), "pv_today", feeds.PV_TODAY_SUFFIX)
    return rows.select("product_id", F.col("time").alias("day_start"), F.col("value").cast("bigint").alias("pv"))


def product_uv_1h_stream(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Trailing-hour distinct visitors every 5 seconds, from stored closed panes."""
    ds = _dashboard(spark, data_dir, "product_uv_1h_stream", {"uv_1h"}, rows_per_batch)
    rows = _by_product(ds.serving(spark), "uv_1h", feeds.UV_1H_SUFFIX)
    return rows.select("product_id", F.col("time").alias("window_end"), F.col("value").cast("bigint").alias("uv"))


def _by_product(rows: DataFrame, feed: str, suffix: str) -> DataFrame:
    """Serving rows of a feed with the product and the time that their key names; products may hold any character."""
    parts = rf"(?s)\A(.*):{suffix}:(-?[0-9]+)\z"
    return rows.where(F.col("feed") == feed).select(
        F.regexp_extract("key", parts, 1).alias("product_id"),
        F.regexp_extract("key", parts, 2).cast("bigint").alias("time"), "value")


def write_key_values(spark: SparkSession, data_dir: str,
                     client_factory: Callable[[], object] | None = None, delivery: str = "dashboard") -> DataFrame:
    """Commands that bring the dashboard's serving rows into a key-value store.

    Daily page views are single values (``SET``), all other feeds sets
    (``SADD``), each with the row's expiry.  The commands are stored as a table, and sent from there when
    ``client_factory`` opens a client of a store.
    """
    rows = all_feeds(materialize(visits(spark, data_dir)))
    command = F.when(F.col("feed") == "pv_today", F.lit("SET")).otherwise(F.lit("SADD"))
    mapping = KeyValueMapping(command, F.col("key"), F.col("value"), F.col("ttl_seconds"))
    commands = write_table(spark, numbered(mapping.project(rows)), "write_key_values", "commands")
    if client_factory is not None:
        send(commands, client_factory, delivery)
    return commands.drop("part", "place")


def dashboard_live_store(spark: SparkSession, data_dir: str, as_of: int | None = None, delay_seconds: int = 10,
                         slices: int = 3) -> DataFrame:
    """What a reader finds in the store that the streaming dashboard fills, by default at its last window."""
    store = ServingStore(spark, run_dir(spark, "dashboard_live_store"))
    ds = _replayed_dashboard(spark, data_dir, "dashboard_live_store", slices, delay_seconds, client=store.receive)
    ds.finish(spark)
    if as_of is None:
        as_of = ds.panes(spark).agg(F.max("window_end")).first()[0]
    return serving.serving_snapshot(store.writes(), as_of, unique=True)


def traffic_alerts(spark: SparkSession, data_dir: str, limit: int = 3, delay_seconds: int = 10,
                   slices: int = 3) -> DataFrame:
    """Minutes in which a product's page views jumped or broke off compared with the hour before.

    The topic arrives in pieces, and the stream goes on from its checkpoint
    after each.
    """
    base = run_dir(spark, "traffic_alerts")
    index, codes = geo_inputs(spark, data_dir)
    watch = TrafficWatch(DashboardStream(base, index, codes, watermark_seconds=delay_seconds, outputs=frozenset()), limit)
    landing = f"{base}/landing"

    def run() -> None:
        run_with_retries(lambda: watch.start(stream_topic_files(spark, landing, None), f"{base}/checkpoint",
                                             available_now=True), attempts=3, pause_seconds=1)

    replay(read_topic_dump(spark, table_path(data_dir, "action_log")), "timestamp", landing, run, slices)
    watch.finish(spark)
    return watch.alerts(spark)
