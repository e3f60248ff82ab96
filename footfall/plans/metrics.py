"""Dashboard metric jobs over the visits of an action-log dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timecols import DEFAULT_TZ, time_bucket_start
from footfall.operators import audience, hourly, metrics
from footfall.operators.sketches import DEFAULT_LG_K, build_sketches, rollup_sketches
from footfall.plans.common import visits
from footfall.session import materialize, run_dir


def province_index_5s(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Provinces active for each product in each 5-second window."""
    return metrics.province_index_5s(visits(spark, data_dir, tz))


def province_visitors_5s(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct visitors of each product and province in each 5-second window."""
    return metrics.province_visitors_5s(visits(spark, data_dir, tz))


def active_province_count_5s(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Number of active provinces of each product in each 5-second window."""
    return metrics.active_province_count_5s(visits(spark, data_dir, tz))


def province_uv_5s(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct visitors per product, province and 5-second window."""
    return metrics.province_uv_5s(visits(spark, data_dir, tz))


def product_visitor_sets_5s(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sorted distinct visitors of each product in each 5-second window."""
    return metrics.product_visitor_sets_5s(visits(spark, data_dir, tz))


def product_pv_5s(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Page views per product and 5-second window."""
    return metrics.product_pv_5s(visits(spark, data_dir, tz))


def product_pv_today(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Running page views of the local day after each active window."""
    return metrics.product_pv_today(visits(spark, data_dir, tz))


def product_pv_today_idle_reset(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
                                ttl_seconds: int = 15) -> DataFrame:
    """Running daily page views that restart after a pause of ``ttl_seconds`` or more."""
    return metrics.product_pv_today_idle_reset(visits(spark, data_dir, tz), ttl_seconds)


def product_uv_today(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct visitors per product and local day."""
    return metrics.product_uv_today(visits(spark, data_dir, tz))


def pv_uv_daily_summary(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Page views, distinct visitors and active provinces per product and local day."""
    return metrics.pv_uv_daily_summary(visits(spark, data_dir, tz))


def province_pv_uv_daily(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Page views and distinct visitors per product, province and local day."""
    return metrics.province_pv_uv_daily(visits(spark, data_dir, tz))


def top_visitors_daily(spark: SparkSession, data_dir: str, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """The most active visitors per product and local day (a top-k report)."""
    return metrics.top_visitors_daily(visits(spark, data_dir, tz), k)


def product_uv_1h_exact(spark: SparkSession, data_dir: str, start: int | None = None,
                        end: int | None = None) -> DataFrame:
    """Exact distinct visitors over the trailing hour, every 5 seconds."""
    return hourly.product_uv_1h_exact(visits(spark, data_dir), start, end)


def product_uv_1h_exact_active_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trailing-hour distinct visitors after windows in which the product was active."""
    columns = ["product_id", "visitor_id", "window_end"]
    return hourly.product_uv_1h_exact_active_only(materialize(visits(spark, data_dir).select(*columns)))


def product_uv_1h_approx(spark: SparkSession, data_dir: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated trailing-hour distinct visitors every 5 seconds, from sketches."""
    return hourly.product_uv_1h_approx(visits(spark, data_dir), lg_k)


def approx_distinct(spark: SparkSession, data_dir: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct visitors per product and hour."""
    v = visits(spark, data_dir).withColumn("hour_start", time_bucket_start(F.col("ts"), 3600))
    return v.groupBy("product_id", "hour_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_k)).alias("uv"))


def sketch_rollup(spark: SparkSession, data_dir: str, lg_k: int = DEFAULT_LG_K,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily product estimates rolled up from stored per-province 5-second sketches.

    The fine sketches are written to a table partitioned by day, and the
    roll-up reads only that table.
    """
    fine = build_sketches(visits(spark, data_dir, tz),
                          ["product_id", "province", "window_end", "day_start"], "visitor_id", lg_k)
    path = f"{run_dir(spark, 'sketch_rollup')}/pane_sketches"
    fine.write.mode("overwrite").partitionBy("day_start").parquet(path)
    stored = spark.read.parquet(path)
    daily = rollup_sketches(stored, ["product_id", "day_start"])
    return daily.select("product_id", F.col("day_start").cast("bigint").alias("day_start"),
                        F.col("estimate").alias("uv"))


def visitor_last_seen(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Per product, visitors seen in the hour before ``as_of`` and their last window end."""
    v = visits(spark, data_dir).select("product_id", "visitor_id", "window_end")
    return metrics.visitor_last_seen(v if as_of is not None else materialize(v), as_of)


def visitor_sessions(spark: SparkSession, data_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Each visitor's visits grouped into sessions across products."""
    return audience.visitor_sessions(visits(spark, data_dir), pause_seconds)


def visitor_retention_daily(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """New visitors per product and local day, and how many of them return on later days."""
    return audience.visitor_retention_daily(visits(spark, data_dir, tz))


def product_people_daily(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """People, linked through devices, session tokens and accounts, per product and local day."""
    columns = ["product_id", "day_start", "visitor_id", "active_user"]
    return audience.product_people_daily(materialize(visits(spark, data_dir, tz).select(*columns)))


def online_visitors_by_minute(spark: SparkSession, data_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Visitors online in each minute, and the most at one instant of it."""
    return audience.online_by_minute(materialize(visitor_sessions(spark, data_dir, pause_seconds)))


def product_journeys(spark: SparkSession, data_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Moves between products within sessions, with where visitors enter and leave."""
    columns = ["visitor_id", "product_id", "ts", "arrived_at", "topic", "partition", "offset"]
    return audience.product_journeys(materialize(visits(spark, data_dir).select(*columns)), pause_seconds)


def product_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors that each pair of products has in common."""
    return audience.product_audience_overlap(materialize(audience.product_sets(visits(spark, data_dir))))
