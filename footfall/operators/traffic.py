"""Alerts on page views per minute that jump or break off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES_SCHEMA = "product_id string, minute_start bigint, pv bigint"
ALERTS_SCHEMA = "product_id string, minute_start bigint, kind string, pv bigint, hour_pv bigint"


def minute_counts(visits: DataFrame) -> DataFrame:
    """Page views per product and minute."""
    minute = F.floor(F.unix_seconds("ts") / 60) * 60
    return visits.groupBy("product_id", minute.alias("minute_start")).agg(F.count(F.lit(1)).alias("pv"))


def traffic_alerts(minutes: DataFrame, first_seen: DataFrame, closing: Column, limit: int = 3) -> DataFrame:
    """Minutes whose page views are unlike the hour before them.

    ``minutes`` holds page views per product and minute, ``first_seen`` each
    product's least event time in microseconds (``first_us``), and ``closing``
    picks the minutes to judge.  A minute is a ``spike`` or a ``drop`` if its
    page views are more than ``limit`` times the square root of the expected
    ones away from them, where a sixtieth of the hour's is expected, and at
    least one under the root.  The comparison is exact, on whole numbers.
    Only products seen for the whole hour are judged.
    """
    # A minute counts for itself and for the sixty after it, so quiet minutes get a row as well.
    ahead = minutes.select("product_id", "minute_start", "pv", F.explode(F.sequence(F.lit(0), F.lit(60))).alias("_k"))
    judged = ahead.withColumn("minute_start", F.col("minute_start") + F.col("_k") * 60).where(closing).groupBy(
        "product_id", "minute_start").agg(
        F.sum(F.when(F.col("_k") == 0, F.col("pv")).otherwise(0)).alias("pv"),
        F.sum(F.when(F.col("_k") > 0, F.col("pv")).otherwise(0)).alias("hour_pv"))
    off = (F.col("pv") * 60 - F.col("hour_pv")).cast("decimal(19,0)")
    allowed = F.greatest("hour_pv", F.lit(60)).cast("decimal(19,0)") * F.lit(60 * limit * limit).cast("decimal(18,0)")
    known = judged.join(first_seen, "product_id").where(
        (F.col("minute_start") - 3600) * 1_000_000 >= F.col("first_us"))
    return known.where(off * off > allowed).select(
        "product_id", "minute_start", F.when(off > 0, "spike").otherwise("drop").alias("kind"), "pv", "hour_pv")
