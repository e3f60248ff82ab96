"""The five serving feeds and the whole batch dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.actionlog import DEFAULT_CLICK_COMPANY
from footfall.functions.timecols import DEFAULT_TZ
from footfall.operators import feeds, hourly, metrics
from footfall.operators.actionlog import action_log_rejects, build_visits, parse_action_log
from footfall.operators.sketches import DEFAULT_LG_K
from footfall.plans.common import geo_inputs, topic_lines, visits
from footfall.session import run_dir, write_table
from footfall.sources.topic import drop_reread_copies

FEED_NAMES = ["province_index", "province_visitors", "uv_1h", "uv_today", "pv_today"]


def feed_province_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-provinces feed: a set of province codes per product and window, 1 h expiry."""
    rows = feeds.feed_province_index(metrics.province_index_5s(visits(spark, data_dir)))
    return write_table(spark, rows, "feed_province_index", "serving")


def feed_province_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors-per-province feed: a set of visitor ids per product, province and window."""
    rows = feeds.feed_province_visitors(metrics.province_visitors_5s(visits(spark, data_dir)))
    return write_table(spark, rows, "feed_province_visitors", "serving")


def feed_uv_1h(spark: SparkSession, data_dir: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Trailing-hour UV feed: the estimate per product and window end, 1 h expiry."""
    rows = feeds.feed_uv_1h(hourly.product_uv_1h_approx(visits(spark, data_dir), lg_k))
    return write_table(spark, rows, "feed_uv_1h", "serving")


def feed_uv_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's visitor set per product and local day, 6 h expiry."""
    rows = feeds.feed_uv_today(visits(spark, data_dir))
    return write_table(spark, rows, "feed_uv_today", "serving")


def feed_pv_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's page views per product and local day as one value, 6 h expiry."""
    rows = feeds.feed_pv_today(visits(spark, data_dir))
    return write_table(spark, rows, "feed_pv_today", "serving")


def all_feeds(v: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Union of the five feeds over one visits table, tagged by feed name."""
    parts = [
        feeds.tag_feed(feeds.feed_province_index(metrics.province_index_5s(v)), "province_index"),
        feeds.tag_feed(feeds.feed_province_visitors(metrics.province_visitors_5s(v)), "province_visitors"),
        feeds.tag_feed(feeds.feed_uv_1h(hourly.product_uv_1h_approx(v, lg_k)), "uv_1h"),
        feeds.tag_feed(feeds.feed_uv_today(v), "uv_today"),
        feeds.tag_feed(feeds.feed_pv_today(v), "pv_today"),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_dashboard_batch(spark: SparkSession, data_dir: str, out_dir: str, tz: str = DEFAULT_TZ,
                        click_company: str = DEFAULT_CLICK_COMPANY, lg_k: int = DEFAULT_LG_K) -> dict[str, str]:
    """Parse and enrich the dump once, then write rejects, visits and serving rows.

    Visits land in a table partitioned by local day, and the feeds read
    that table, so parsing and the geo join run once for all five feeds.
    Returns the paths written.
    """
    paths = {"rejects": f"{out_dir}/rejects", "visits": f"{out_dir}/visits", "serving": f"{out_dir}/serving"}
    lines = topic_lines(spark, data_dir)
    drop_reread_copies(action_log_rejects(lines)).write.mode("overwrite").parquet(paths["rejects"])
    index, codes = geo_inputs(spark, data_dir)
    v = build_visits(parse_action_log(lines), index, codes, tz, click_company)
    v.write.mode("overwrite").partitionBy("day_start").parquet(paths["visits"])
    stored = spark.read.parquet(paths["visits"])
    all_feeds(stored, lg_k).write.mode("overwrite").partitionBy("feed").parquet(paths["serving"])
    return paths


def dashboard_feeds(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The whole dashboard in batch: all five feeds as one serving table."""
    paths = run_dashboard_batch(spark, data_dir, run_dir(spark, "dashboard_feeds"), tz)
    return spark.read.parquet(paths["serving"]).select("feed", *feeds.SERVING_COLUMNS)
