"""The streaming dashboard equals the batch dashboard, across restarts and replays."""

import datetime as dt

from pyspark.sql import functions as F

from builders import T0, geo_tables, topic, visit_line
from footfall.operators.geo import province_table, range_index
from footfall.plans.dashboard import all_feeds
from footfall.operators.actionlog import build_visits, parse_action_log
from footfall.session import run_dir
from footfall.sources.topic import TOPIC_SCHEMA, decode_records
from footfall.streaming.dashboard import DashboardStream

BASE = 1704119400


def batches(spark):
    """Three arrival-ordered files of visits; the second repeats one record (a re-read)."""
    files = []
    offset = 0
    for b in range(3):
        lines = [visit_line(BASE + 40 * b + 3 * i, device=f"d{(b + i) % 4}", product=["111x", "2222"][i % 2])
                 for i in range(8)]
        arrivals = [T0 + dt.timedelta(seconds=40 * b + 3 * i + 1) for i in range(8)]
        df = topic(spark, lines, arrivals, first_offset=offset)
        offset += 8
        if b == 1:
            df = df.unionByName(df.limit(1))
        files.append(df)
    return files


def write_files(spark, files, folder, upto):
    for i, df in enumerate(files[:upto]):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/action_log_{i}.parquet")


def run(spark, ds, folder, checkpoint):
    stream = (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))
    q = ds.start(stream, checkpoint, available_now=True)
    q.awaitTermination()
    assert q.exception() is None


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_survives_restart(spark):
    ip, prov = geo_tables(spark)
    index, codes = range_index(ip), province_table(prov)
    files = batches(spark)
    base = run_dir(spark, "test_stream")
    folder = f"{base}/topic"

    # Uninterrupted run over all files.
    write_files(spark, files, folder, 3)
    one = DashboardStream(f"{base}/one", index, codes)
    run(spark, one, folder, f"{base}/one/ck")

    # Batch answer over the same records.
    all_records = files[0].unionByName(files[1]).unionByName(files[2])
    visits = build_visits(parse_action_log(decode_records(all_records)), index, codes)
    final_wm = visits.select(F.max("ts")).first()[0].replace(tzinfo=dt.timezone.utc).timestamp() - 10
    batch = all_feeds(visits)
    closed = batch.where(F.col("feed").isin("uv_today", "pv_today") | (F.col("written_at") <= final_wm))
    assert rows(one.serving(spark)) == rows(closed)

    # Same files, stopped after the first and resumed from the checkpoint.
    folder2 = f"{base}/topic2"
    two = DashboardStream(f"{base}/two", index, codes)
    write_files(spark, files, folder2, 1)
    run(spark, two, folder2, f"{base}/two/ck")
    for i, df in enumerate(files[1:], start=1):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder2}/action_log_{i}.parquet")
    run(spark, two, folder2, f"{base}/two/ck")
    assert rows(two.serving(spark)) == rows(one.serving(spark))

    # Replaying a batch id changes nothing.
    two.process(decode_records(files[2]), 2)
    assert rows(two.serving(spark)) == rows(one.serving(spark))


def test_stream_daily_page_views_restart_after_idle_gaps(spark):
    ip, prov = geo_tables(spark)
    index, codes = range_index(ip), province_table(prov)
    files = batches(spark)
    base = run_dir(spark, "test_stream_idle")
    write_files(spark, files, f"{base}/topic", 3)
    ds = DashboardStream(f"{base}/out", index, codes, outputs=frozenset({"pv_today"}), pv_ttl_seconds=15)
    run(spark, ds, f"{base}/topic", f"{base}/ck")
    got = {r["key"]: (r["value"], r["written_at"]) for r in ds.serving(spark).collect()}

    from footfall.operators.metrics import product_pv_today_idle_reset
    all_records = files[0].unionByName(files[1]).unionByName(files[2])
    visits = build_visits(parse_action_log(decode_records(all_records)), index, codes)
    final_wm = visits.select(F.max("ts")).first()[0].replace(tzinfo=dt.timezone.utc).timestamp() - 10
    runs = product_pv_today_idle_reset(visits, 15).where(F.col("window_end") <= final_wm)
    last = runs.groupBy("product_id", "day_start").agg(F.max_by("pv", "window_end").alias("pv"),
                                                       F.max("window_end").alias("e")).collect()
    want = {f"{r['product_id']}:pv:today:5s:{r['day_start']}": (str(r["pv"]), r["e"]) for r in last}
    assert got == want


def test_ingest_appends_each_visit_once_across_restarts(spark):
    from footfall.streaming.ingest import start_visits_ingest

    ip, prov = geo_tables(spark)
    index, codes = range_index(ip), province_table(prov)
    files = batches(spark)
    base = run_dir(spark, "test_ingest")
    folder = f"{base}/topic"

    def stream():
        return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(folder))

    write_files(spark, files, folder, 2)
    q, _ = start_visits_ingest(stream(), index, codes, f"{base}/out", f"{base}/ck", available_now=True)
    q.awaitTermination()
    # The last file also re-delivers a record of the first one (same position and arrival).
    files[2].unionByName(files[0].limit(1)).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/action_log_2.parquet")
    q, _ = start_visits_ingest(stream(), index, codes, f"{base}/out", f"{base}/ck", available_now=True)
    q.awaitTermination()
    stored = spark.read.parquet(f"{base}/out/visits")
    assert stored.count() == stored.select("topic", "partition", "offset").distinct().count() == 24
