"""Parsing the action log and turning records into enriched visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import actionlog as al
from footfall.functions.strings import is_present, trim_controls
from footfall.functions.timecols import (DEFAULT_TZ, local_day_start, number_millis, request_time_number,
                                        window_end)
from footfall.operators.geo import locate, province_code
from footfall.sources.topic import drop_reread_copies

POSITION = ["topic", "partition", "offset", "arrived_at"]

VISIT_COLUMNS = [
    "topic", "partition", "offset", "arrived_at", "ts", "window_end", "day_start",
    "product_id", "province", "visitor_id", "device_id", "active_user", "client_ip",
    "group", "action_title",
]
VISIT_SCHEMA = ("topic string, partition int, offset bigint, arrived_at timestamp, ts timestamp, window_end bigint, "
                "day_start bigint, product_id string, province string, visitor_id string, device_id string, "
                "active_user string, client_ip string, `group` string, action_title string")


def parse_action_log(lines: DataFrame) -> DataFrame:
    """Split decoded lines into the 27 named string fields.

    Lines with fewer fields are padded on the left with empty strings, so
    the last field is always ``result``; lines with more than 27 fields and
    null lines are left to :func:`action_log_rejects`.  No field is null.
    """
    parts = al.split_line(F.col("line"))
    staged = lines.where(F.col("line").isNotNull()).select(
        *POSITION, parts.alias("_parts")
    ).where(F.size("_parts") <= al.FIELD_COUNT)
    padded = staged.select(*POSITION, al.pad_left(F.col("_parts")).alias("_fields"))
    return padded.select(
        *POSITION, *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(al.ACTION_LOG_FIELDS)]
    )


def action_log_rejects(lines: DataFrame) -> DataFrame:
    """Records that do not parse, with the reason and the field count."""
    n = F.size(al.split_line(F.col("line")))
    return lines.where(F.col("line").isNull() | (n > al.FIELD_COUNT)).select(
        *POSITION,
        F.when(F.col("line").isNull(), F.lit("null_value")).otherwise(F.lit("too_many_fields")).alias("reason"),
        F.when(F.col("line").isNotNull(), n).cast("int").alias("field_count"),
        "line",
    )


def with_product(parsed: DataFrame, click_company: str = al.DEFAULT_CLICK_COMPANY) -> DataFrame:
    """Add the dashboard product id (untrimmed) as ``product_id``."""
    return parsed.withColumn("product_id", al.normalize_product(F.col("product_id"), F.col("company"), click_company))


def with_visitor(parsed: DataFrame) -> DataFrame:
    """Add ``device_id`` and ``visitor_id`` from the device strings."""
    # Each step is its own projection so the device expression is computed once per row.
    raw = parsed.withColumn("_raw_device", al.raw_device(F.col("hardware"), F.col("os")))
    dev = al.device_id(F.col("_raw_device"), F.col("action_title"), F.col("active_user"), F.col("group"))
    return raw.withColumn("device_id", dev).drop("_raw_device").withColumn(
        "visitor_id", al.visitor_id(F.col("device_id"), F.col("active_user"))
    )


def with_geo(parsed: DataFrame, index: DataFrame, codes: DataFrame) -> DataFrame:
    """Add client_ip, country, region_name, city and province."""
    with_ip = parsed.withColumn("client_ip", al.client_ip(F.col("remote_addr")))
    return province_code(locate(with_ip, index), codes)


def with_time(df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add event time ``ts``, its 5-second ``window_end`` and local ``day_start``."""
    # Staged projections: the regex runs once per row and ts is computed once.
    return (
        df.withColumn("_rt_number", request_time_number(F.col("request_time")))
        .withColumn("_rt_millis", number_millis(F.col("_rt_number")))
        .withColumn("ts", F.coalesce(F.timestamp_millis(F.col("_rt_millis")), F.col("arrived_at")))
        .drop("_rt_number", "_rt_millis")
        .withColumn("window_end", window_end(F.col("ts")))
        .withColumn("day_start", local_day_start(F.col("ts"), tz))
    )


# Parsed fields the visit rules read.
VISIT_INPUTS = ["remote_addr", "request_time", "product_id", "hardware", "os", "active_user", "company",
                "action_title", "group"]


def build_visits(parsed: DataFrame, index: DataFrame, codes: DataFrame,
                 tz: str = DEFAULT_TZ, click_company: str = al.DEFAULT_CLICK_COMPANY,
                 dedupe: bool = True) -> DataFrame:
    """Valid, enriched visits: one per record with a product and a province.

    Re-read copies are dropped first, on the narrow set of fields the
    rules read; the shuffle this needs also splits parsing and enrichment
    into two compact code-generated stages.  The validity test runs on
    the untrimmed product; the product id is then trimmed once so that
    every metric groups on the same key.
    """
    narrow = parsed.select(*POSITION, *VISIT_INPUTS)
    if dedupe:
        narrow = drop_reread_copies(narrow)
    enriched = with_geo(with_visitor(with_product(narrow, click_company)), index, codes)
    valid = enriched.where(is_present(F.col("product_id")) & is_present(F.col("province")))
    visits = with_time(valid.withColumn("product_id", trim_controls(F.col("product_id"))), tz)
    return visits.select(*VISIT_COLUMNS)
