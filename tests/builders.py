"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.actionlog import ACTION_LOG_FIELDS
from footfall.sources.topic import TOPIC_SCHEMA

T0 = dt.datetime(2024, 1, 1, 14, 30, 0, tzinfo=dt.timezone.utc)  # 1704119400


def line(**fields: str) -> str:
    """A 27-field action-log line; fields not given are empty."""
    return "~".join(fields.get(name, "") for name in ACTION_LOG_FIELDS)


def visit_line(seconds: float, product: str = "11120101", device: str = "d1", addr: str = "10.1.0.7",
               **extra: str) -> str:
    """A line that becomes a valid visit with the test ranges (10.0-3.x.x are located)."""
    whole, frac = divmod(round(seconds * 1000), 1000)
    return line(remote_addr=f"[{addr},192.0.2.1]", request_time=f"[{whole}.{frac:03d}]", log_version="2",
                product_id=product, os=f"os:Android,deviceId:{device},30", active_user="u", group="s",
                action_title="view", **extra)


def topic(spark: SparkSession, lines: list[str | None], arrivals: list[dt.datetime] | None = None,
          partition: int = 0, first_offset: int = 0) -> DataFrame:
    rows = []
    for i, text in enumerate(lines):
        at = arrivals[i] if arrivals else T0 + dt.timedelta(seconds=i)
        value = None if text is None else bytearray(text.encode("utf-8"))
        rows.append(("t", partition, first_offset + i, at, None, value))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def geo_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Ranges 10.i.0.0/16 for i in 0..3 -> regions R0..R3; provinces for R0..R2 only."""
    ranges = [(10 * 16777216 + i * 65536, 10 * 16777216 + i * 65536 + 65535, "Land", f"R{i}", f"C{i}", "isp")
              for i in range(4)]
    ip = spark.createDataFrame(ranges, "ip_start bigint, ip_end bigint, country string, region_name string, "
                                       "city string, isp string")
    prov = spark.createDataFrame([(f"P{i}", f"R{i}") for i in range(3)], "province string, region_name string")
    return ip, prov
