"""Event-time windows on streams: late readings dropped, each window appended once."""

import datetime as dt

from tables import data_dir, rows_of

from footfall.operators.usage import parse_product_users, sliding_uv
from footfall.plans import feeds
from footfall.session import run_dir
from footfall.sources.tables import read_table
from footfall.streaming.runner import run_bounded
from footfall.streaming.sensors import stream_window_sums
from footfall.streaming.usage import finished_usage_windows, stream_sliding_uv, usage_window_writer

READING = "seq bigint, received_at timestamp, sensor_id int, time_stamp bigint, temperature double"
T0 = dt.datetime(2024, 1, 1)


def test_late_reading_is_dropped_across_micro_batches(spark):
    base = run_dir(spark, "test_sensor_windows")
    batches = [[(100, 1), (104, 2)], [(107, 4)], [(130, 8)], [(131, 16)], [(101, 32)], [(200, 0)]]
    seq = 0
    for i, rows in enumerate(batches):
        data = []
        for t, v in rows:
            data.append((seq, T0, 1, t, float(v)))
            seq += 1
        spark.createDataFrame(data, READING).coalesce(1).write.parquet(f"{base}/in/batch_{i}.parquet")
    stream = (spark.readStream.schema(READING).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{base}/in"))
    run_bounded(stream_window_sums(stream), f"{base}/ck", path=f"{base}/out")
    got = {r["window_end"]: r["total"] for r in spark.read.parquet(f"{base}/out").collect()}
    assert {k: v for k, v in got.items() if k < 200} == {105: 3.0, 110: 7.0, 115: 4.0, 135: 24.0, 140: 24.0}


def test_sliding_users_per_product(spark):
    base = run_dir(spark, "test_usage_windows")
    rows = [(0, 0, T0 + dt.timedelta(seconds=s), v) for s, v in
            [(1, "a,u1"), (2, "a,u2"), (3, "a,u1"), (7, "b,u1"), (40, "a,u3")]]
    feed = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value string")
    feed.coalesce(1).write.parquet(f"{base}/in/part_0.parquet")
    stream = (spark.readStream.schema(feed.schema).option("recursiveFileLookup", "true").parquet(f"{base}/in"))
    run_bounded(stream_sliding_uv(parse_product_users(stream)), f"{base}/ck", path=f"{base}/out")
    got = {(r["product_id"], r["window_end"]): r["uv"] for r in spark.read.parquet(f"{base}/out").collect()}
    base_s = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert got[("a", base_s + 5)] == 2 and got[("a", base_s + 10)] == 2 and got[("b", base_s + 10)] == 1


def test_usage_windows_count_each_window_once_however_the_feed_is_cut(spark):
    want = rows_of(sliding_uv(parse_product_users(read_table(spark, data_dir("sf0.001"), "product_user_feed"))).collect())
    for slices in (1, 4):
        assert rows_of(feeds.product_uv_window_job(spark, data_dir("sf0.001"), slices).collect()) == want
    base = run_dir(spark, "test_usage_batches")
    write = usage_window_writer(base)
    for n, rows in enumerate([[(1, "a,u1")], [], [(4, "a,u2"), (7, "a,u1")], [(19, "b,u1")]]):
        write(spark.createDataFrame([(0, 0, T0 + dt.timedelta(seconds=s), v) for s, v in rows],
                                    "partition int, offset bigint, timestamp timestamp, value string"), n)
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert spark.read.parquet(f"{base}/windows/batch_id=2").collect() == [("a", start + 5, 2)]
    got = {(r["product_id"], r["window_end"] - start, r["uv"]) for r in finished_usage_windows(spark, base).collect()}
    assert got == {("a", 5, 2), ("a", 10, 2), ("a", 15, 1), ("b", 20, 1), ("b", 25, 1)}
