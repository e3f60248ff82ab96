"""Sensor jobs on a live stream: rise alerts that wait for late readings, and sliding sums."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.sensors import mark_late, merge_window_sums, parse_sensor_readings, rise_alerts, window_sums
from footfall.session import materialize
from footfall.streaming.runner import last_remembered, remember, remembered

ALERT_SCHEMA = "sensor_id int, rise_time bigint, alert_time bigint"
READING_SCHEMA = "sensor_id int, seq bigint, time_stamp bigint, temperature double"
WINDOW_SCHEMA = ("sensor_id int, window_end bigint, total double, first_time bigint, first_seq bigint, "
                 "readings bigint, closed boolean")


def rise_alert_writer(base: str, delay_seconds: int = 3, disorder_seconds: int = 60) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that raises each alert once no reading can change it any more.

    Micro-batches hold feed lines.  Readings may arrive ``disorder_seconds``
    behind the newest one; the watermark trails it by as much.  Readings wait
    in ``base/waiting/batch_id=N`` until the watermark has passed them and the
    alert that they may start, so it makes no difference in which order and in
    which batch they came.  Alerts up to the watermark go to
    ``base/alerts/batch_id=N``, readings that came behind it to
    ``base/late/batch_id=N``.  A replayed batch overwrites its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = remembered(spark, base, batch_id - 1)
        settled = None if before is None else before - disorder_seconds
        new = materialize(parse_sensor_readings(batch)[0].select("sensor_id", "seq", "time_stamp", "temperature"))
        late = F.lit(False) if settled is None else F.col("time_stamp") < settled
        new.where(late).write.mode("overwrite").parquet(f"{base}/late/batch_id={batch_id}")
        readings = new.where(~late)
        if batch_id:
            readings = readings.unionByName(_waiting(spark, base, batch_id - 1))
        latest = max([t for t in (before, new.agg(F.max("time_stamp")).first()[0]) if t is not None], default=None)
        alerts, rest = rise_alerts(readings, delay_seconds), readings
        if latest is None:
            alerts = alerts.limit(0)
        else:
            final = latest - disorder_seconds
            alerts = alerts.where(F.col("alert_time") <= final)
            # the two readings before those that wait tell whether the first of these starts a rise
            waits = F.col("time_stamp") > final - delay_seconds
            last = Window.partitionBy("sensor_id").orderBy(F.desc("time_stamp"), F.desc("seq"))
            known = readings.where(~waits).withColumn("_n", F.row_number().over(last)).where("_n <= 2").drop("_n")
            rest = readings.where(waits).unionByName(known)
        if settled is not None:
            alerts = alerts.where(F.col("alert_time") > settled)
        alerts.write.mode("overwrite").parquet(f"{base}/alerts/batch_id={batch_id}")
        rest.write.mode("overwrite").parquet(f"{base}/waiting/batch_id={batch_id}")
        remember(spark, base, batch_id, latest)
    return write


def _waiting(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(f"{base}/waiting/batch_id={batch_id}")


def finished_rise_alerts(spark: SparkSession, base: str, delay_seconds: int = 3, disorder_seconds: int = 60) -> DataFrame:
    """All alerts of a finite feed: those raised on the way, and those that waited for readings when it ended."""
    raised = spark.read.schema(ALERT_SCHEMA + ", batch_id int").parquet(f"{base}/alerts")
    last, latest = last_remembered(spark, base)
    ending = rise_alerts(_waiting(spark, base, last), delay_seconds)
    if latest is not None:
        ending = ending.where(F.col("alert_time") > latest - disorder_seconds)
    return raised.drop("batch_id").unionByName(ending)


def stream_window_sums(readings: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                       watermark: str = "1 second") -> DataFrame:
    """Per-sensor temperature sums over sliding event-time windows, appended when a window closes.

    Event time comes from the epoch-second field; readings behind the
    watermark (greatest event time seen minus ``watermark``, advanced
    between micro-batches) are dropped, and each window is emitted once.
    ``first_time`` is the time stamp of the window's earliest arrival.
    """
    timed = readings.withColumn("event_time", F.timestamp_seconds("time_stamp")).withWatermark("event_time", watermark)
    sums = timed.groupBy("sensor_id", F.window("event_time", size, slide).alias("w")).agg(
        F.sum("temperature").alias("total"), F.min_by("time_stamp", "seq").alias("first_time"))
    return sums.select("sensor_id", F.unix_seconds(F.col("w.end")).alias("window_end"), "total", "first_time")


def window_sum_writer(base: str, delay_seconds: int = 1) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that keeps sliding sums with a watermark that moves with every reading.

    Micro-batches hold feed lines in seq order.  Batch N joins its sums to
    those of the windows that batch N-1 left open and stores them in
    ``base/windows/batch_id=N``, where ``closed`` marks windows that ended at
    or before the watermark and so are final.  A replayed batch overwrites
    its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest, earlier = remembered(spark, base, batch_id - 1), None
        if batch_id:
            earlier = spark.read.schema(WINDOW_SCHEMA).parquet(f"{base}/windows/batch_id={batch_id - 1}")
        readings, _ = parse_sensor_readings(batch)
        marked = mark_late(readings, delay_seconds, latest)
        newest = marked.agg(F.max("time_stamp")).first()[0]
        latest = max([t for t in (latest, newest) if t is not None], default=None)
        sums = window_sums(marked)
        if earlier is not None:
            sums = merge_window_sums(sums.unionByName(earlier.where("NOT closed").drop("closed")))
        closed = F.coalesce(F.col("window_end") <= F.lit(latest).cast("bigint") - delay_seconds, F.lit(False))
        sums.withColumn("closed", closed).write.mode("overwrite").parquet(f"{base}/windows/batch_id={batch_id}")
        remember(spark, base, batch_id, latest)
    return write


def finished_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """All windows of a finite feed: the closed ones, and those that only its end closes."""
    windows = spark.read.schema(WINDOW_SCHEMA + ", batch_id int").parquet(f"{base}/windows")
    last, _ = last_remembered(spark, base)
    return windows.where(F.col("closed") | (F.col("batch_id") == last)).select(
        "sensor_id", "window_end", "total", "first_time", "readings", (~F.col("closed")).alias("closed_by_end"))
