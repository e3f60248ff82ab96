"""Watching the action log for page views that jump or break off."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.traffic import ALERTS_SCHEMA, MINUTES_SCHEMA, minute_counts, traffic_alerts
from footfall.sources.topic import decode_records
from footfall.streaming.dashboard import DashboardStream
from footfall.streaming.runner import last_remembered, remember, start

FIRST_SCHEMA = "product_id string, first_us bigint"


@dataclass
class TrafficWatch:
    """A stream that raises each alert once, when its minute closes.

    ``ingest`` turns every micro-batch into stored visits.  Beside them lie
    the page views of the minutes that a later alert may still need
    (``minutes/batch_id=N``), each product's first visit
    (``first_seen/batch_id=N``) and the alerts (``alerts/batch_id=N``).  Batch N
    reads what batch N-1 left and overwrites its own folders when replayed.
    """

    ingest: DashboardStream
    limit: int = 3

    def start(self, topic_stream: DataFrame, checkpoint: str, available_now: bool = False,
              processing_time: str = "5 seconds"):
        """Start the watch on a topic-shaped streaming DataFrame."""
        return start(decode_records(topic_stream), checkpoint, sink=self.process, available_now=available_now,
                     processing_time=processing_time)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.ingest.process(batch, batch_id)
        visits = self.ingest.counted_visits(spark, batch_id)
        first = visits.groupBy("product_id").agg(F.min(F.unix_micros("ts")).alias("first_us"))
        first = first.unionByName(self._left(spark, "first_seen", batch_id - 1, FIRST_SCHEMA))
        first.groupBy("product_id").agg(F.min("first_us").alias("first_us")).write.mode("overwrite").parquet(
            self._path("first_seen", batch_id))

        before = self.ingest.watermark(spark, batch_id - 1)
        known = minute_counts(visits).unionByName(self._left(spark, "minutes", batch_id - 1, MINUTES_SCHEMA))
        if before is not None:  # minutes that end later are judged now or later, with the hour before them
            known = known.where(F.col("minute_start") + 60 > before - 3600)
        known.groupBy("product_id", "minute_start").agg(F.sum("pv").alias("pv")).write.mode("overwrite").parquet(
            self._path("minutes", batch_id))
        reached = self.ingest.watermark(spark, batch_id)
        self._judge(spark, batch_id, batch_id, before, reached)
        remember(spark, self.ingest.base, batch_id, reached)

    def finish(self, spark: SparkSession) -> None:
        """Judge the minutes still open, once a finite topic has been read to its end; doing so twice changes nothing."""
        last, reached = last_remembered(spark, self.ingest.base)
        if reached is not None:
            self._judge(spark, last, last + 1, reached, reached + self.ingest.watermark_seconds)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts raised so far."""
        return spark.read.schema(ALERTS_SCHEMA).parquet(self.ingest.path("alerts")).drop("batch_id")

    def _judge(self, spark: SparkSession, state: int, batch_id: int, after: int | None, until: int | None) -> None:
        """Store the alerts of minutes that end later than ``after``, and by ``until``."""
        end = F.col("minute_start") + 60
        closing = F.lit(False) if until is None else end <= until
        if after is not None:
            closing &= end > after
        found = traffic_alerts(self._left(spark, "minutes", state, MINUTES_SCHEMA),
                               self._left(spark, "first_seen", state, FIRST_SCHEMA), closing, self.limit)
        found.write.mode("overwrite").parquet(self._path("alerts", batch_id))

    def _path(self, name: str, batch_id: int) -> str:
        return self.ingest.path(f"{name}/batch_id={batch_id}")

    def _left(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._path(name, batch_id))
