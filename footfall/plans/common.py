"""Loading the inputs shared by the dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.actionlog import DEFAULT_CLICK_COMPANY
from footfall.functions.timecols import DEFAULT_TZ
from footfall.operators.actionlog import VISIT_SCHEMA, build_visits, parse_action_log
from footfall.operators.geo import province_table, range_index
from footfall.session import table_path
from footfall.sources.tables import ip_ranges, provinces
from footfall.sources.topic import decode_records, read_topic_dump


def topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded action-log records (copies not yet removed)."""
    return decode_records(read_topic_dump(spark, table_path(data_dir, "action_log")))


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed action-log records (copies not yet removed)."""
    return parse_action_log(topic_lines(spark, data_dir))


def geo_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validated range index and province codes, each broadcast when small.

    Both tables are small and may be replaced at any time, so they are
    checked again for every job.
    """
    return range_index(ip_ranges(spark, data_dir)), province_table(provinces(spark, data_dir))


def visits(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
           click_company: str = DEFAULT_CLICK_COMPANY) -> DataFrame:
    """Valid enriched visits of the action-log dump in ``data_dir``."""
    index, codes = geo_inputs(spark, data_dir)
    return build_visits(parsed_records(spark, data_dir), index, codes, tz, click_company)


def stored_visits(spark: SparkSession, path: str, day_from: int | None = None,
                  day_to: int | None = None) -> DataFrame:
    """Visits from a table written by the batch or streaming ingest, pruned to local days.

    The table is partitioned by ``day_start`` (and by batch id when written
    by a stream), so a day range reads only those partitions.  Every
    operator in ``footfall.operators.metrics`` and ``hourly`` accepts it.
    """
    v = spark.read.schema(VISIT_SCHEMA).parquet(path)
    if day_from is not None:
        v = v.where(F.col("day_start") >= day_from)
    if day_to is not None:
        v = v.where(F.col("day_start") <= day_to)
    return v
