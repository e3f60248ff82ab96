"""Dashboard feeds: metric tables mapped to serving rows.

A serving row is ``key, value, written_at, ttl_seconds``: the key of a set
or string in the serving store, one member or value, the epoch second it
refers to and the expiry the write sets.  Key prefixes are parameters; the
defaults are the dashboard's documented key layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_TTL = 3600    # 5-second feeds live one hour
DAILY_TTL = 21600   # daily feeds live six hours

# Key layouts: {p} product, {province}, {t} window end, {d} local midnight.
INDEX_SUFFIX = "index:uv:5s"        # {p}:index:uv:5s:{t}
PROVINCE_SUFFIX = "uv:5s"           # {p}:{province}:uv:5s:{t}
UV_1H_SUFFIX = "uv:1h:5s"           # {p}:uv:1h:5s:{t}
UV_TODAY_SUFFIX = "uv:today:5s"     # {p}:uv:today:5s:{d}
PV_TODAY_SUFFIX = "pv:today:5s"     # {p}:pv:today:5s:{d}

SERVING_COLUMNS = ["key", "value", "written_at", "ttl_seconds"]


def _key(*parts: Column | str) -> Column:
    return F.concat_ws(":", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _rows(df: DataFrame, key: Column, value: Column, written_at: Column, ttl: int) -> DataFrame:
    return df.select(key.alias("key"), value.cast("string").alias("value"),
                     written_at.cast("bigint").alias("written_at"), F.lit(ttl).cast("int").alias("ttl_seconds"))


def feed_province_index(index_5s: DataFrame, suffix: str = INDEX_SUFFIX) -> DataFrame:
    """One set per product and window holding the active province codes."""
    e = F.col("window_end")
    return _rows(index_5s, _key(F.col("product_id"), suffix, e), F.col("province"), e, SHORT_TTL)


def feed_province_visitors(visitors_5s: DataFrame, suffix: str = PROVINCE_SUFFIX) -> DataFrame:
    """One set per product, province and window holding visitor ids."""
    e = F.col("window_end")
    return _rows(visitors_5s, _key(F.col("product_id"), F.col("province"), suffix, e),
                 F.col("visitor_id"), e, SHORT_TTL)


def feed_uv_1h(uv_1h: DataFrame, suffix: str = UV_1H_SUFFIX) -> DataFrame:
    """The trailing-hour UV of each product and window end, as text."""
    e = F.col("window_end")
    return _rows(uv_1h, _key(F.col("product_id"), suffix, e), F.col("uv"), e, SHORT_TTL)


def feed_uv_today(visits: DataFrame, suffix: str = UV_TODAY_SUFFIX) -> DataFrame:
    """Today's visitor set per product, each member stamped with its latest window."""
    members = visits.groupBy("product_id", "day_start", "visitor_id").agg(F.max("window_end").alias("_last"))
    return _rows(members, _key(F.col("product_id"), suffix, F.col("day_start")),
                 F.col("visitor_id"), F.col("_last"), DAILY_TTL)


def feed_pv_today(visits: DataFrame, suffix: str = PV_TODAY_SUFFIX) -> DataFrame:
    """Today's page views per product as one value, stamped with the day's last window."""
    days = visits.groupBy("product_id", "day_start").agg(
        F.count(F.lit(1)).alias("_pv"), F.max("window_end").alias("_last"))
    return _rows(days, _key(F.col("product_id"), suffix, F.col("day_start")), F.col("_pv"),
                 F.col("_last"), DAILY_TTL)


def window_uv_today(visits: DataFrame, suffix: str = UV_TODAY_SUFFIX) -> DataFrame:
    """Today's visitors as each 5-second window adds them, also those added before."""
    seen = visits.select("product_id", "day_start", "window_end", "visitor_id").distinct()
    return _rows(seen, _key(F.col("product_id"), suffix, F.col("day_start")), F.col("visitor_id"),
                 F.col("window_end"), DAILY_TTL)


def window_pv_today(running: DataFrame, suffix: str = PV_TODAY_SUFFIX) -> DataFrame:
    """Today's page views as each active 5-second window sets them."""
    return _rows(running, _key(F.col("product_id"), suffix, F.col("day_start")), F.col("pv"),
                 F.col("window_end"), DAILY_TTL)


def tag_feed(rows: DataFrame, feed: str) -> DataFrame:
    return rows.select(F.lit(feed).alias("feed"), *SERVING_COLUMNS)
