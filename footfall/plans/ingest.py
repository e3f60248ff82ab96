"""Jobs over single action-log records: reading, parsing, enrichment, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.actionlog import DEFAULT_CLICK_COMPANY
from footfall.functions.ipv4 import ipv4_to_long
from footfall.functions.timecols import DEFAULT_TZ, epoch_seconds
from footfall.operators import actionlog as ops
from footfall.operators import deliveries
from footfall.operators.geo import location_label, province_name
from footfall.operators.ordered import running_max_before
from footfall.plans.common import geo_inputs, parsed_records, topic_lines, visits
from footfall.session import materialize, run_dir, write_table
from footfall.sources.tables import stream_table
from footfall.sources.topic import drop_reread_copies
from footfall.streaming.ingest import start_visits_ingest

KEY = ["topic", "partition", "offset"]


def _records(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """Parsed records narrowed to ``fields``, one per position (copies dropped early)."""
    return drop_reread_copies(parsed_records(spark, data_dir).select(*ops.POSITION, *fields))


def read_action_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as records: one row per position, value decoded to text."""
    return drop_reread_copies(topic_lines(spark, data_dir))


def parse_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsable line split into its 27 named fields."""
    return drop_reread_copies(parsed_records(spark, data_dir))


def action_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of records that cannot be parsed, with the reason (null value or too many fields)."""
    rejects = drop_reread_copies(ops.action_log_rejects(topic_lines(spark, data_dir)))
    return write_table(spark, rejects, "action_log_rejects", "rejects")


def normalize_product(spark: SparkSession, data_dir: str,
                      click_company: str = DEFAULT_CLICK_COMPANY) -> DataFrame:
    """Dashboard product id of every parsed record."""
    df = ops.with_product(_records(spark, data_dir, ["product_id", "company"]), click_company)
    return df.select(*KEY, "product_id")


def resolve_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device id and visitor id of every parsed record."""
    df = ops.with_visitor(_records(spark, data_dir, ["hardware", "os", "action_title", "active_user", "group"]))
    return df.select(*KEY, "device_id", "visitor_id")


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address, its location and its province code for every parsed record."""
    index, codes = geo_inputs(spark, data_dir)
    df = ops.with_geo(_records(spark, data_dir, ["remote_addr"]), index, codes)
    return df.select(*KEY, "client_ip", "country", "region_name", "city", "province")


def geo_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country~region~city`` label of every parsed record, empty when not located."""
    index, codes = geo_inputs(spark, data_dir)
    df = ops.with_geo(_records(spark, data_dir, ["remote_addr"]), index, codes)
    label = location_label(F.col("country"), F.col("region_name"), F.col("city"))
    return df.select(*KEY, label.alias("location"))


def visits_ingest(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
                  click_company: str = DEFAULT_CLICK_COMPANY, folder: str | None = None) -> DataFrame:
    """Valid enriched visits with event time, 5-second window end and local day.

    A checkpointed stream reads the topic to its end, quarantines what it
    cannot parse and appends the visits to a table partitioned by local day.
    Table and checkpoint lie in ``folder``, so that a later call with the same
    one goes on where the last one ended or stopped; without it each call
    starts anew.
    """
    base = folder or run_dir(spark, "visits_ingest")
    index, codes = geo_inputs(spark, data_dir)
    query, ingest = start_visits_ingest(stream_table(spark, data_dir, "action_log"), index, codes, base,
                                        f"{base}/checkpoint", tz, click_company, available_now=True)
    query.awaitTermination()
    return ingest.visits(spark)


def province_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's province code with the region name it stands for."""
    v = visits(spark, data_dir).select(*KEY, "province")
    _, codes = geo_inputs(spark, data_dir)
    return province_name(v, codes).select(*KEY, "province", "region_name")


def prefix_lines(spark: SparkSession, data_dir: str, tag: str = "666") -> DataFrame:
    """Every non-null line with a constant tag field put in front."""
    lines = read_action_topic(spark, data_dir).where(F.col("line").isNotNull())
    return lines.select(*KEY, F.concat(F.lit(tag), F.lit("~"), F.col("line")).alias("line"))


def geo_coverage_report(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Parsed records per local day by how far their address could be located."""
    index, codes = geo_inputs(spark, data_dir)
    df = ops.with_time(ops.with_geo(_records(spark, data_dir, ["remote_addr", "request_time"]), index, codes), tz)
    located_ip = ipv4_to_long(F.trim(F.col("client_ip")))
    outcome = (
        F.when(F.col("remote_addr") == "", "no_address")
        .when(located_ip.isNull(), "not_ipv4")
        .when((F.col("country") == "") & (F.col("region_name") == "") & (F.col("city") == ""), "not_covered")
        .when(F.col("province").isNull(), "no_province")
        .otherwise("located")
    )
    return df.select("day_start", outcome.alias("outcome")).groupBy("day_start", "outcome").agg(F.count(F.lit(1)).alias("records"))


def late_visits(spark: SparkSession, data_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Visits whose event time is behind the watermark at their arrival.

    The watermark of a visit is the greatest event time among visits that
    arrived strictly earlier, minus ``delay_seconds``.  The running maximum
    is computed per one-second arrival block and combined across blocks, so
    no task sees more than one block of arrivals.
    """
    v = visits(spark, data_dir).select(*KEY, "ts", "arrived_at")
    v = materialize(v.withColumn("_block", epoch_seconds(F.col("arrived_at"))))
    marked = running_max_before(v, "ts", ["arrived_at", "partition", "offset"], "_block", out="_max_before")
    wm = F.col("_max_before") - F.make_interval(secs=F.lit(delay_seconds))
    return (
        marked.withColumn("watermark", wm)
        .where(F.col("ts") < F.col("watermark"))
        .select(*KEY, "ts", "arrived_at", "watermark")
    )


def repeated_deliveries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Visits that were delivered again under a new offset, with the position of their first delivery.

    ``folder`` receives two tables: ``repeats``, which is returned, and
    ``visits``, all visits without these, partitioned by local day.  Without a
    folder they go below the shared one.
    """
    base = folder or run_dir(spark, "repeated_deliveries")
    found = materialize(deliveries.with_line_digest(visits(spark, data_dir), topic_lines(spark, data_dir)))
    repeats = deliveries.repeated_deliveries(found)
    repeats.write.mode("overwrite").parquet(f"{base}/repeats")
    repeats = spark.read.schema(repeats.schema).parquet(f"{base}/repeats")
    once = found.drop("line_digest").join(repeats.select(*KEY), KEY, "left_anti")
    once.write.mode("overwrite").partitionBy("day_start").parquet(f"{base}/visits")
    return repeats
