"""Tables stored as folders of part files, batches without visits, and inputs that change between jobs."""

import shutil

import pytest
from pyspark.sql import functions as F
from tables import data_dir, rows_of

from footfall.functions.ipv4 import ipv4_to_long
from footfall.functions.timecols import request_time_millis
from footfall.plans import feeds, ingest, metrics, streams


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest data folder with every table written as three part files."""
    out = tmp_path_factory.mktemp("parts")
    for name in ("action_log", "ip_ranges", "provinces", "sensor_feed", "product_user_feed", "roster_lines"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.mark.parametrize("job", [feeds.people_split_merge_job, feeds.running_count_stream,
                                 streams.product_pv_today_stream])
def test_streams_read_folders_like_single_files(spark, folders, job):
    one, many = (rows_of(job(spark, d).collect()) for d in (data_dir("sf0.001"), folders))
    assert one and one == many


@pytest.mark.parametrize("job", [streams.dashboard_stream, streams.province_visitors_5s_stream, streams.product_uv_today_stream,
                                 streams.product_pv_today_stream, streams.product_uv_1h_stream])
def test_dashboard_reads_files_out_of_order_by_arrival(spark, folders, tmp_path, job):
    for name in ("ip_ranges", "provinces"):
        shutil.copytree(f"{folders}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    log = spark.read.parquet(f"{data_dir('sf0.001')}/action_log.parquet")
    newest_first = log.repartitionByRange(3, F.desc("timestamp")).sortWithinPartitions(F.desc("timestamp"))
    newest_first.write.parquet(f"{tmp_path}/action_log.parquet")
    want = rows_of(job(spark, data_dir("sf0.001")).collect())
    assert want and rows_of(job(spark, str(tmp_path), rows_per_batch=600).collect()) == want


def test_ingest_goes_on_in_its_folder(spark, tmp_path):
    for name in ("ip_ranges", "provinces"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    log, folder = spark.read.parquet(f"{data_dir('sf0.001')}/action_log.parquet"), f"{tmp_path}/kept"
    found = []
    for part in log.randomSplit([0.5, 0.5], 1):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/action_log.parquet")
        found.append(ingest.visits_ingest(spark, str(tmp_path), folder=folder).count())
    assert 0 < found[0] < found[1]
    want = rows_of(ingest.visits_ingest(spark, data_dir("sf0.001")).collect())
    assert rows_of(ingest.visits_ingest(spark, str(tmp_path), folder=folder).collect()) == want


def test_products_with_colons_keep_their_name(spark, tmp_path):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/action_log.parquet")
    text = F.col("value").cast("string")
    fields = F.split(text, "~")
    renamed = F.array_join(F.transform(fields, lambda f, i: F.when(i == 7, F.concat(f, F.lit(":x:1"))).otherwise(f)), "~")
    for name in ("ip_ranges", "provinces"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    log.withColumn("value", renamed.cast("binary")).write.parquet(f"{tmp_path}/action_log.parquet")
    want = {r["product_id"] for r in metrics.product_uv_today(spark, str(tmp_path)).collect()}
    assert any(":" in p for p in want)
    for job in (streams.product_uv_today_stream, streams.product_pv_today_stream):
        assert {r["product_id"] for r in job(spark, str(tmp_path)).collect()} <= want


def test_dashboard_stream_lives_through_a_log_without_valid_visits(spark, folders, tmp_path):
    # made up for the test: addresses that no range holds
    for name in ("ip_ranges", "provinces"):
        shutil.copytree(f"{folders}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    log = spark.read.parquet(f"{folders}/action_log.parquet").limit(20)
    log.withColumn("value", F.lit("1~[0.0.0.1]~[1773489645.7]").cast("binary")).write.parquet(f"{tmp_path}/action_log.parquet")
    assert streams.dashboard_stream(spark, str(tmp_path)).count() == 0


def test_replaced_ranges_are_checked_again(spark, folders, tmp_path):
    for name in ("ip_ranges", "provinces", "action_log"):
        shutil.copytree(f"{folders}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    metrics.product_uv_today(spark, str(tmp_path)).collect()
    ranges = spark.read.parquet(f"{folders}/ip_ranges.parquet")
    twice = ranges.unionByName(ranges.limit(1))
    twice.write.mode("overwrite").parquet(f"{tmp_path}/ip_ranges.parquet")
    with pytest.raises(Exception):
        metrics.product_uv_today(spark, str(tmp_path)).collect()


def test_numbers_keep_their_value_however_written(spark):
    row = spark.range(1).select(ipv4_to_long(F.lit("0010.0.0.001")).alias("ip"), ipv4_to_long(F.lit("256.0.0.1")).alias("no"),
                                request_time_millis(F.lit("[0253402300800.5]")).alias("ms")).first()
    assert (row["ip"], row["no"], row["ms"]) == (167772161, None, 253402300800500)
