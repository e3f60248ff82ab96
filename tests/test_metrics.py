"""Window metrics: running page views, trailing-hour counts against brute force, sketches."""

import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.operators import hourly, metrics

DAY = 1704038400  # a local midnight at UTC+8


def panes(spark, rows):
    """Visits from (seconds after midnight of the window end, count) pairs."""
    out = []
    for offset, n in rows:
        end = DAY + offset
        day = DAY if offset <= 86400 else DAY + 86400
        out += [("p", day, end, f"v{i}", "P0") for i in range(n)]
    return spark.createDataFrame(out, "product_id string, day_start bigint, window_end bigint, visitor_id string, "
                                      "province string")


TRACE = [(5, 2), (10, 1), (20, 4), (35, 3), (86400, 1), (86405, 2)]


def test_running_page_views_of_the_day(spark):
    got = metrics.product_pv_today(panes(spark, TRACE)).orderBy("window_end").collect()
    assert [r["pv"] for r in got] == [2, 3, 7, 10, 11, 2]


def test_running_page_views_restart_after_a_pause(spark):
    got = metrics.product_pv_today_idle_reset(panes(spark, TRACE), 15).orderBy("window_end").collect()
    assert [r["pv"] for r in got] == [2, 3, 7, 3, 1, 2]


def random_visits(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        e = 1_000_000_000 + 5 * rnd.choice([rnd.randrange(0, 50), rnd.randrange(0, 3000)])
        rows.append((rnd.choice(["a", "b"]), f"v{rnd.randrange(12)}", e))
    return rows


def brute_force(rows, start=None, end=None):
    con = duckdb.connect()
    con.register("v", pd.DataFrame(rows, columns=["product_id", "visitor_id", "window_end"]))
    df = con.execute("""
        WITH ends AS (SELECT DISTINCT product_id, window_end + 5 * i AS e FROM v, range(720) r(i))
        SELECT e.product_id, e.e, count(DISTINCT v.visitor_id) FROM ends e JOIN v
          ON v.product_id = e.product_id AND v.window_end > e.e - 3600 AND v.window_end <= e.e
        GROUP BY ALL""").fetchall()
    return {(p, e): n for p, e, n in df if (start is None or e >= start) and (end is None or e <= end)}


def test_trailing_hour_exact_equals_brute_force(spark):
    for seed in range(3):
        rows = random_visits(seed)
        v = spark.createDataFrame(rows, "product_id string, visitor_id string, window_end bigint")
        got = {(r[0], r[1]): r[2] for r in hourly.product_uv_1h_exact(v).collect()}
        assert got == brute_force(rows)
        lo, hi = 1_000_000_000 + 2000, 1_000_000_000 + 9000
        ranged = {(r[0], r[1]): r[2] for r in hourly.product_uv_1h_exact(v, lo, hi).collect()}
        assert ranged == brute_force(rows, lo, hi)


@pytest.mark.parametrize("block_seconds", [60, 120, 600, 1200])
def test_trailing_hour_estimates_stay_in_bounds(spark, block_seconds):
    rows = random_visits(7, 2000)
    v = spark.createDataFrame(rows, "product_id string, visitor_id string, window_end bigint")
    want = brute_force(rows)
    got = {(r[0], r[1]): r[2] for r in hourly.product_uv_1h_approx(v, block_seconds=block_seconds).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= max(2, 0.1 * want[k]) for k in want)


def test_sketch_error_on_many_distinct_values(spark):
    df = spark.range(200_000).select("id", (F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("x"))
    from footfall.operators.sketches import approx_distinct, build_sketches, rollup_sketches
    est = {r["k"]: r["estimate"] for r in approx_distinct(df, ["k"], "x", relative_error=0.02).collect()}
    assert all(abs(est[k] - 66_667) <= 0.05 * 66_667 for k in est)
    fine = build_sketches(df.withColumn("b", F.col("id") % 50), ["k", "b"], "x")
    rolled = {r["k"]: r["estimate"] for r in rollup_sketches(fine, ["k"]).collect()}
    assert all(abs(rolled[k] - 66_667) <= 0.05 * 66_667 for k in rolled)


def test_laws_uv_not_above_pv(spark):
    v = panes(spark, TRACE)
    s = metrics.pv_uv_daily_summary(v).collect()
    assert all(r["uv"] <= r["pv"] for r in s)


def test_top_visitors_in_buckets_equal_one_ranking(spark):
    from pyspark.sql import Window

    rnd = random.Random(3)
    rows = [("p", DAY, DAY + 5, f"v{rnd.randrange(40)}", "P0") for _ in range(600)]
    v = spark.createDataFrame(rows, "product_id string, day_start bigint, window_end bigint, visitor_id string, "
                                    "province string")
    counts = v.groupBy("product_id", "day_start", "visitor_id").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("product_id", "day_start").orderBy(F.col("visits").desc(), "visitor_id")
    want = sorted(tuple(r) for r in counts.withColumn("rank", F.row_number().over(w)).where("rank <= 5")
                  .select("product_id", "day_start", "rank", "visitor_id", "visits").collect())
    for buckets in (1, 3, 16):
        got = sorted(tuple(r) for r in metrics.top_visitors_daily(v, 5, buckets).collect())
        assert got == want, buckets
