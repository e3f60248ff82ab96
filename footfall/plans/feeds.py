"""Jobs over the smaller feeds: sensors, product usage, text and the people roster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import routing, sensors, text, usage
from footfall.session import run_dir
from footfall.sources.replay import replay
from footfall.sources.tables import read_table, stream_table
from footfall.sources.text import text_lines
from footfall.streaming.runner import batch_writer, latest_per_key, run_bounded
from footfall.streaming.sensors import (finished_rise_alerts, finished_window_sums, rise_alert_writer,
                                        window_sum_writer)
from footfall.streaming.usage import finished_usage_windows, usage_window_writer


# Sensors ---------------------------------------------------------------------------------

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = sensors.parse_sensor_readings(read_table(spark, data_dir, "sensor_feed"))
    return good


def parse_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sensor readings; malformed lines are quarantined next to the job's output."""
    good, bad = sensors.parse_sensor_readings(read_table(spark, data_dir, "sensor_feed"))
    bad.write.mode("overwrite").parquet(f"{run_dir(spark, 'parse_sensor_readings')}/rejects")
    return good


def late_data_watermark(spark: SparkSession, data_dir: str, delay_seconds: int = 1) -> DataFrame:
    """Each reading with its arrival-order watermark and whether it is late."""
    marked = sensors.mark_late(_readings(spark, data_dir), delay_seconds)
    return marked.select("seq", "sensor_id", "time_stamp", "watermark", "late")


def _fed(spark: SparkSession, data_dir: str, name: str, order: str, base: str,
         sink: Callable[[DataFrame, int], None], slices: int) -> None:
    """Let table ``name`` arrive in ``slices`` pieces in its ``order`` and stream them to ``sink``."""
    feed = read_table(spark, data_dir, name)

    def run() -> None:
        stream = spark.readStream.schema(feed.schema).parquet(f"{base}/landing")
        run_bounded(stream, f"{base}/checkpoint", sink=sink)

    replay(feed, order, f"{base}/landing", run, slices)


def sensor_window_sum_stream(spark: SparkSession, data_dir: str, delay_seconds: int = 1,
                             slices: int = 3) -> DataFrame:
    """Temperature sums per sensor over 10 s windows sliding every 5 s, kept by a stream.

    The feed arrives in ``slices`` pieces.  Readings of closed windows are
    dropped, and the end of the feed closes the windows still open.
    """
    base = run_dir(spark, "sensor_window_sum_stream")
    _fed(spark, data_dir, "sensor_feed", "seq", base, window_sum_writer(base, delay_seconds), slices)
    return finished_window_sums(spark, base)


def sensor_window_sum_job(spark: SparkSession, data_dir: str, delay_seconds: int = 1) -> DataFrame:
    """The sliding sums of all windows that the watermark closed."""
    sums = sensor_window_sum_stream(spark, data_dir, delay_seconds, slices=1)
    return sums.where("NOT closed_by_end").select("sensor_id", "window_end", "total", "first_time")


def sensor_rise_alert_job(spark: SparkSession, data_dir: str, delay_seconds: int = 3, slices: int = 2) -> DataFrame:
    """Alerts 3 s after a temperature starts rising, unless a non-rise comes sooner.

    The feed is read as a stream that waits as long as its latest reading
    needs, so every reading counts at its own time.
    """
    disorder = sensors.greatest_lateness(_readings(spark, data_dir))
    return sensor_alerts_stream(spark, data_dir, delay_seconds, disorder, slices)


def sensor_alerts_stream(spark: SparkSession, data_dir: str, delay_seconds: int = 3, disorder_seconds: int = 60,
                         slices: int = 3) -> DataFrame:
    """The same alerts on a live feed, where readings more than ``disorder_seconds`` late are set aside."""
    base = run_dir(spark, "sensor_alerts_stream")
    _fed(spark, data_dir, "sensor_feed", "seq", base, rise_alert_writer(base, delay_seconds, disorder_seconds), slices)
    return finished_rise_alerts(spark, base, delay_seconds, disorder_seconds)


def rising_value_alerts_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with the original never-cancelled timer and zero-value behaviour."""
    return sensors.rise_alerts_literal(_readings(spark, data_dir))


# Text ------------------------------------------------------------------------------------

def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as a plain text source, one row per line."""
    return text_lines(read_table(spark, data_dir, "documents"))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of every line, one row per occurrence."""
    return text.explode_tokens(read_text_lines(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word, written to a counts table."""
    path = f"{run_dir(spark, 'word_count_job')}/counts"
    text.word_count(explode_tokens(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Product usage ---------------------------------------------------------------------------

def parse_product_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed product-usage lines as trimmed product and user."""
    return usage.parse_product_users(read_table(spark, data_dir, "product_user_feed"))


def product_uv_window_job(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """Distinct users per product over 10 s windows sliding every 5 s of arrival time, each counted when it closes."""
    base = run_dir(spark, "product_uv_window_job")
    _fed(spark, data_dir, "product_user_feed", "timestamp", base, usage_window_writer(base), slices)
    return finished_usage_windows(spark, base)


def product_running_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each usage record, the running record count of its untrimmed product key."""
    return usage.running_count(read_table(spark, data_dir, "product_user_feed"))


def running_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record counts per untrimmed product key, kept by a checkpointed stream."""
    base = run_dir(spark, "running_count_stream")
    stream = stream_table(spark, data_dir, "product_user_feed")
    counts = usage.stream_counts(stream)
    run_bounded(counts, f"{base}/checkpoint", mode="update", sink=batch_writer(f"{base}/updates"))
    return latest_per_key(spark, f"{base}/updates", ["product_key"]).select("product_key", "n")


# People ----------------------------------------------------------------------------------

def parse_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed roster rows; malformed lines are quarantined."""
    good, bad = routing.parse_people(read_table(spark, data_dir, "roster_lines"))
    bad.write.mode("overwrite").parquet(f"{run_dir(spark, 'parse_people')}/rejects")
    return good


def split_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed person tagged with the long-name or short-name route."""
    good, _ = routing.parse_people(read_table(spark, data_dir, "roster_lines"))
    return routing.route(good).select("line_no", "name", "route")


def people_split_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster as a finite stream, split by name length, merge with a level label."""
    base = run_dir(spark, "people_split_merge_job")
    stream = stream_table(spark, data_dir, "roster_lines")
    good, _ = routing.parse_people(stream)
    routed = routing.route(good)
    merged = routing.merge_branches(routing.branch(routed, routing.LONG_ROUTE),
                                    routing.branch(routed, routing.SHORT_ROUTE))
    run_bounded(merged, f"{base}/checkpoint", path=f"{base}/out")
    return spark.read.schema("line_no bigint, name string, level string").parquet(f"{base}/out")
