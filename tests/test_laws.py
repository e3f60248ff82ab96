"""Laws that tie the jobs together, checked on the small and the dirty data."""

import os

import pytest
from pyspark.sql import functions as F

import tables
from footfall.operators import feeds, metrics
from footfall.plans import dashboard
from footfall.plans.common import visits


def folders():
    out = [tables.data_dir("sf0.001")]
    odd = os.path.join(tables.data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_metric_laws(spark, folder):
    v = visits(spark, folder).cache()
    index = metrics.province_index_5s(v)
    members = metrics.province_visitors_5s(v)
    assert rows(index) == rows(members.select("product_id", "province", "window_end").distinct())

    summary = {(r["product_id"], r["day_start"]): r for r in metrics.pv_uv_daily_summary(v).collect()}
    assert all(r["uv"] <= r["pv"] and r["provinces"] <= 34 for r in summary.values())
    last_pv = metrics.product_pv_today(v).groupBy("product_id", "day_start").agg(
        F.max_by("pv", "window_end").alias("pv"))
    assert {(r[0], r[1]): r[2] for r in last_pv.collect()} == {k: r["pv"] for k, r in summary.items()}

    uv_feed = feeds.feed_uv_today(v).groupBy("key").count()
    want = {f"{p}:uv:today:5s:{d}": r["uv"] for (p, d), r in summary.items()}
    assert {r["key"]: r["count"] for r in uv_feed.collect()} == want

    for r in metrics.province_uv_5s(v).join(
            v.groupBy("product_id", "province", "window_end").count(), ["product_id", "province", "window_end"]).collect():
        assert r["uv"] <= r["count"]
    v.unpersist()


def test_batch_dashboard_is_the_union_of_its_feeds(spark):
    folder = tables.data_dir("sf0.001")
    whole = dashboard.dashboard_feeds(spark, folder)
    parts = [("province_index", dashboard.feed_province_index), ("province_visitors", dashboard.feed_province_visitors),
             ("uv_1h", dashboard.feed_uv_1h), ("uv_today", dashboard.feed_uv_today), ("pv_today", dashboard.feed_pv_today)]
    for name, job in parts:
        assert rows(whole.where(F.col("feed") == name).drop("feed")) == rows(job(spark, folder)), name
    keys = whole.groupBy("key").agg(F.count_distinct("feed").alias("n"))
    assert keys.where("n > 1").count() == 0
