"""Streams over a topic that arrives in pieces, with visits that come too late."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from tables import data_dir, rows_of

from footfall.operators.components import connected_components
from footfall.operators.feeds import window_pv_today, window_uv_today
from footfall.operators.metrics import product_pv_today
from footfall.plans import feeds, metrics, streams
from footfall.plans.common import visits
from footfall.plans.dashboard import all_feeds
from footfall.streaming.store import ServingStore

SETS = ["province_index", "province_visitors", "uv_today", "pv_today"]


def counted_visits(spark, folder):
    """Visits whose window was open when they arrived, with one running maximum over the whole log."""
    order = Window.orderBy("arrived_at", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    v = visits(spark, folder).withColumn("_wm", F.max(F.unix_micros("ts")).over(order) - 10_000_000)
    return v.where("_wm IS NULL OR window_end * 1000000 > _wm").drop("_wm")


def test_late_visits_are_dropped_however_the_topic_is_cut(spark):
    folder = data_dir("sf0.001")
    counted = counted_visits(spark, folder).checkpoint()
    assert counted.count() < visits(spark, folder).count()
    want = all_feeds(counted).checkpoint()
    for slices in (1, 4):
        got = streams.dashboard_stream_late_data(spark, folder, slices=slices)
        exact = F.col("feed").isin(SETS)
        assert rows_of(got.where(exact).collect()) == rows_of(want.where(exact).collect())
        keys = [rows_of(df.where(~exact).select("key", "written_at").collect()) for df in (got, want)]
        assert keys[0] == keys[1]


def test_live_store_equals_a_replay_of_its_windows(spark, monkeypatch):
    receive, broken = ServingStore.receive, []

    def breaks_off_once(store, rows, batch_id):
        receive(store, rows, batch_id)
        if batch_id == 1 and not broken:
            broken.append(batch_id)
            raise ConnectionError("lost after the store had taken the batch")

    monkeypatch.setattr(ServingStore, "receive", breaks_off_once)
    folder = data_dir("sf0.001")
    counted = counted_visits(spark, folder).checkpoint()
    rows = all_feeds(counted).where("feed NOT IN ('uv_today', 'pv_today')").drop("feed").unionByName(
        window_uv_today(counted)).unionByName(window_pv_today(product_pv_today(counted))).toPandas()
    as_of = counted.agg(F.max("window_end")).first()[0]
    store = {}
    for r in rows[rows.written_at <= as_of].sort_values("written_at").itertuples():
        expires, values = store.get(r.key, (0, set()))
        kept = set() if ":pv:today:" in r.key or r.written_at >= expires else values
        store[r.key] = (r.written_at + r.ttl_seconds, kept | {r.value})
    want = {(key, "string" if ":pv:today:" in key else "set", value, expires)
            for key, (expires, values) in store.items() if expires > as_of for value in values}
    assert {tuple(r) for r in streams.dashboard_live_store(spark, folder).collect()} == want
    assert broken == [1]


def test_corrections_complete_the_daily_feeds(spark):
    folder = data_dir("sf0.001")
    daily = F.col("feed").isin("uv_today", "pv_today")
    live, whole = (all_feeds(v).where(daily).select("feed", "key", "value")
                   for v in (counted_visits(spark, folder), visits(spark, folder)))
    got = streams.dashboard_daily_correction(spark, folder).select("feed", "key", "value")
    assert rows_of(got.collect()) == rows_of(whole.subtract(live).collect())


def test_sensor_sums_do_not_depend_on_the_cut(spark):
    one, many = (feeds.sensor_window_sum_stream(spark, data_dir("sf0.001"), slices=n).select(
        "sensor_id", "window_end", F.round("total", 6), "first_time", "readings", "closed_by_end").collect()
        for n in (1, 4))
    assert rows_of(one) == rows_of(many)


def test_people_are_linked_through_any_chain(spark):
    links = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y"), ("y", "x"), ("z", "z")]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {**{f"n{i:03d}": "n000" for i in range(61)}, "x": "x", "y": "x"}


def test_people_equal_a_union_of_ids(spark):
    folder = data_dir("sf0.001")
    rows = visits(spark, folder).select("product_id", "day_start", "visitor_id", "active_user").collect()
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    missing = (None, "", "null")
    for r in rows:
        if r["visitor_id"] not in missing and r["active_user"] not in missing:
            parent[root(r["visitor_id"])] = root(r["active_user"])
    people, ids = {}, {}
    for r in rows:
        day = (r["product_id"], r["day_start"])
        people.setdefault(day, set())
        ids.setdefault(day, set()).add(r["visitor_id"])
        if r["visitor_id"] not in missing:
            people[day].add(root(r["visitor_id"]))
    got = {(r["product_id"], r["day_start"]): (r["people"], r["uv"])
           for r in metrics.product_people_daily(spark, folder).collect()}
    assert got == {day: (len(people[day]), len(ids[day] - {None})) for day in people}
