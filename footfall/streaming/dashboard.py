"""The streaming dashboard: one topic stream feeding all five feeds.

Each micro-batch of the topic runs one ``foreachBatch`` step that

1. quarantines unparseable records (``rejects/batch_id=N``);
2. appends the batch's visits, minus records already stored (re-reads),
   to a table partitioned by local day (``visits/batch_id=N/day_start=D``);
3. sets aside visits whose 5-second window had already closed when they
   arrived (``dropped/batch_id=N``); the others count in every feed;
4. advances the event-time watermark (greatest ``ts`` seen minus the delay),
   stores the 5-second panes that close with this batch
   (``panes/batch_id=N``) and carries the visits of windows still open
   (``open/batch_id=N``);
5. writes serving rows for the closed windows and the daily counters, all
   feeds in one job (``serving/batch_id=N/feed=F``) and, last, what the next batch needs to
   know (``progress/batch_id=N``).

Every output of batch N lives in folders named by N and is overwritten on
replay, so a restart from the checkpoint repeats nothing and loses
nothing.  Batch N reads the folders of batch N-1 by their paths, and the
panes of the trailing hour, so its cost does not grow with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.actionlog import DEFAULT_CLICK_COMPANY
from footfall.functions.timecols import DEFAULT_TZ
from footfall.operators import feeds, hourly, metrics
from footfall.operators.actionlog import VISIT_SCHEMA, action_log_rejects, build_visits, parse_action_log
from footfall.operators.ordered import running_max_before
from footfall.sources.topic import RECORD_KEY, decode_records

ALL_OUTPUTS = frozenset({"province_index", "province_visitors", "uv_1h", "uv_today", "pv_today"})

PANE_SCHEMA = "product_id string, province string, window_end bigint, visitor_id string"
COUNTED = ["product_id", "province", "window_end", "day_start", "visitor_id"]
COUNTED_SCHEMA = "product_id string, province string, window_end bigint, day_start bigint, visitor_id string"
# Instants are epoch microseconds, watermarks epoch seconds.
TOTALS_SCHEMA = "product_id string, day_start bigint, total bigint"
SENT_SCHEMA = "feed string, key string, value string, written_at bigint, ttl_seconds int"
# No local day is longer than this, also when the clocks change.
LONGEST_DAY = 25 * 3600
PROGRESS_SCHEMA = ("latest bigint, watermark bigint, "
                   "recent array<struct<batch_id: int, first: bigint, last: bigint, watermark: bigint>>, "
                   "older_arrival bigint")


def _names(schema: str | StructType) -> list[str]:
    return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names


@dataclass
class DashboardStream:
    """Paths and parameters of one streaming dashboard deployment."""

    base: str
    index: DataFrame
    codes: DataFrame
    tz: str = DEFAULT_TZ
    click_company: str = DEFAULT_CLICK_COMPANY
    watermark_seconds: int = 10
    outputs: frozenset = field(default_factory=lambda: ALL_OUTPUTS)
    # When set, daily page views restart after this many idle seconds and are
    # computed over closed windows; otherwise they count every visit of the day.
    pv_ttl_seconds: int | None = None
    # Called with the serving rows (feed, key, value, written_at, ttl_seconds) of the windows
    # that close with a batch, and the batch id; a replayed batch sends the same rows again.
    deliver: Callable[[DataFrame, int], None] | None = None

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    # -- reading stored per-batch tables -----------------------------------------------------

    def _stored(self, spark: SparkSession, name: str, schema: str | StructType) -> DataFrame | None:
        try:
            return spark.read.schema(schema).parquet(self.path(name)).select(*_names(schema))
        except Exception as err:  # the table has no batch folders yet
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def _batches(self, spark: SparkSession, name: str, ids: list[int], schema: str | StructType) -> DataFrame:
        """Rows that the given batches stored, without looking at any other batch."""
        if not ids:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*[self.path(f"{name}/batch_id={i}") for i in ids]).select(*_names(schema))

    def _progress(self, spark: SparkSession, batch_id: int) -> Row:
        """What batch ``batch_id`` left for the next one."""
        rows = self._batches(spark, "progress", [batch_id] if batch_id >= 0 else [], PROGRESS_SCHEMA).collect()
        return rows[0] if rows else Row(latest=None, watermark=None, recent=[], older_arrival=None)

    # -- the micro-batch step ----------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self._progress(spark, batch_id - 1)
        lines = batch.persist()
        try:
            arrived = F.unix_micros("arrived_at")
            first, last = lines.agg(F.min(arrived), F.max(arrived)).first()
            action_log_rejects(lines).dropDuplicates(RECORD_KEY).write.mode("overwrite").parquet(
                self.path(f"rejects/batch_id={batch_id}"))
            new_visits = self._new_visits(spark, lines, batch_id, before, first, last)
            new_visits.write.mode("overwrite").partitionBy("day_start").parquet(
                self.path(f"visits/batch_id={batch_id}"))
        finally:
            lines.unpersist()
        visits = self._batches(spark, "visits", [batch_id], new_visits.schema)
        newest = visits.agg(F.max(F.unix_micros("ts"))).first()[0]
        latest = max([t for t in (before["latest"], newest) if t is not None], default=None)
        watermark = None if latest is None else latest // 1_000_000 - self.watermark_seconds
        if self.outputs:
            self._count(spark, visits, batch_id, before, watermark)
        self._remember(spark, batch_id, before, latest, watermark, first, last)

    def _remember(self, spark: SparkSession, batch_id: int, before: Row, latest: int | None, watermark: int | None,
                  first: int | None, last: int | None) -> None:
        """Store the progress row: batches of the trailing hour one by one, older ones by their last arrival."""
        recent, older = [(batch_id, first, last, watermark)], before["older_arrival"]
        for r in before["recent"]:
            if watermark is None or r["watermark"] is None or r["watermark"] > watermark - hourly.HOUR:
                recent.append(tuple(r))
            elif r["last"] is not None:
                older = r["last"] if older is None else max(older, r["last"])
        spark.createDataFrame([(latest, watermark, recent, older)], PROGRESS_SCHEMA).write.mode("overwrite").parquet(
            self.path(f"progress/batch_id={batch_id}"))

    def _new_visits(self, spark: SparkSession, lines: DataFrame, batch_id: int, before: Row, first: int | None,
                    last: int | None) -> DataFrame:
        """The batch's visits minus records an earlier batch already stored.

        Re-read copies are identical, so they share their arrival time: only
        earlier batches whose arrival span overlaps this batch's are read.
        The spans of old batches are looked up only if this batch reaches
        back that far.
        """
        v = build_visits(parse_action_log(lines), self.index, self.codes, self.tz, self.click_company)
        if first is None:
            return v
        if before["older_arrival"] is not None and first <= before["older_arrival"]:
            # each batch names its own span first
            spans = self._stored(spark, "progress", PROGRESS_SCHEMA).select(F.col("recent")[0].alias("own")).select("own.*").where(
                (F.col("batch_id") < batch_id) & (F.col("last") >= first) & (F.col("first") <= last)).collect()
        else:
            spans = [r for r in before["recent"] if r["last"] is not None and r["last"] >= first and r["first"] <= last]
        if not spans:
            return v
        seen = self._batches(spark, "visits", [r["batch_id"] for r in spans], v.schema).where(
            F.unix_micros("arrived_at").between(first, last)).select(*RECORD_KEY)
        return v.join(seen, RECORD_KEY, "left_anti")

    def _count(self, spark: SparkSession, visits: DataFrame, batch_id: int, before: Row,
               watermark: int | None) -> None:
        """Set dropped visits aside and update every feed with the others."""
        marked = self._mark_dropped(visits, before["latest"]).persist()
        try:
            marked.where("_dropped").drop("_dropped").write.mode("overwrite").parquet(
                self.path(f"dropped/batch_id={batch_id}"))
            counted = marked.where("NOT _dropped").select(*COUNTED)
            carried = self._batches(spark, "open", [batch_id - 1] if batch_id else [], COUNTED_SCHEMA)
            waiting = carried.unionByName(counted)
            closed = F.lit(False) if watermark is None else F.col("window_end") <= watermark
            waiting.where(~closed).write.mode("overwrite").parquet(self.path(f"open/batch_id={batch_id}"))
            self._close(spark, waiting.where(closed), batch_id, before, watermark, self._daily(counted))
        finally:
            marked.unpersist()

    def _mark_dropped(self, visits: DataFrame, latest: int | None) -> DataFrame:
        """Flag visits whose window ended at or before the watermark at their own arrival.

        That watermark follows the visits one by one in arrival order, so it
        does not depend on how the topic is cut into micro-batches.
        """
        timed = visits.withColumn("_us", F.unix_micros("ts")).withColumn("_block", F.unix_seconds("arrived_at"))
        seen = running_max_before(timed, "_us", ["arrived_at", "partition", "offset"], "_block", out="_seen")
        limit = F.greatest(F.col("_seen"), F.lit(latest).cast("bigint")) - self.watermark_seconds * 1_000_000
        dropped = F.coalesce(F.col("window_end") * 1_000_000 <= limit, F.lit(False))
        return seen.withColumn("_dropped", dropped).drop("_us", "_block", "_seen")

    def _close(self, spark: SparkSession, closing: DataFrame, batch_id: int, before: Row, hi: int | None,
               daily: dict[str, DataFrame], last: bool = False) -> None:
        """Publish the windows that end after the watermark before this batch, up to ``hi``, and the ``daily`` feeds."""
        lo = before["watermark"]
        metrics.province_visitors_5s(closing).write.mode("overwrite").parquet(self.path(f"panes/batch_id={batch_id}"))
        if self.deliver is not None:
            self._add_totals(spark, closing, batch_id, hi)
        if not last and (hi is None or (lo is not None and hi <= lo)):
            self._write_feeds(daily, batch_id)
            return
        found = dict(daily)
        if self.pv_ttl_seconds is not None and "pv_today" in self.outputs:
            found["pv_today"] = self._idle_reset_pv(spark, closing, batch_id, lo, hi)
        panes = self._batches(spark, "panes", [batch_id], PANE_SCHEMA)
        found["province_index"] = feeds.feed_province_index(metrics.province_index_5s(panes))
        found["province_visitors"] = feeds.feed_province_visitors(panes)
        if "uv_1h" in self.outputs:
            # Every batch of the trailing hour is in ``recent``; older panes are not read.
            hour = self._batches(spark, "panes", [r["batch_id"] for r in before["recent"]] + [batch_id], PANE_SCHEMA)
            start = None if lo is None else lo + 1
            if start is not None:
                hour = hour.where(F.col("window_end") > start - hourly.HOUR)
            found["uv_1h"] = feeds.feed_uv_1h(hourly.product_uv_1h_exact(hour, start, hi, recent=True))
        self._write_feeds(found, batch_id)
        if self.deliver is not None:
            self._send(spark, closing, batch_id)

    def _add_totals(self, spark: SparkSession, closing: DataFrame, batch_id: int, hi: int | None) -> None:
        """Carry the page views in closed windows of each product and day that is not over yet."""
        before = self._batches(spark, "totals", [batch_id - 1] if batch_id else [], TOTALS_SCHEMA)
        new = closing.groupBy("product_id", "day_start").agg(F.count(F.lit(1)).alias("total"))
        totals = before.unionByName(new).groupBy("product_id", "day_start").agg(F.sum("total").alias("total"))
        if hi is not None:
            totals = totals.where(F.col("day_start") > hi - LONGEST_DAY)
        totals.write.mode("overwrite").parquet(self.path(f"totals/batch_id={batch_id}"))

    def _send(self, spark: SparkSession, closing: DataFrame, batch_id: int) -> None:
        """Store what the closing windows write to the serving store, and hand it over."""
        earlier = self._batches(spark, "totals", [batch_id - 1] if batch_id else [], TOTALS_SCHEMA)
        running = metrics.product_pv_today(closing).join(earlier, ["product_id", "day_start"], "left").withColumn(
            "pv", F.col("pv") + F.coalesce("total", F.lit(0)))
        daily = {"uv_today": feeds.window_uv_today(closing), "pv_today": feeds.window_pv_today(running)}
        rows = spark.createDataFrame([], SENT_SCHEMA)
        for name in sorted(self.outputs):
            written = daily.get(name)
            if written is None:
                written = self._batches(spark, "serving", [batch_id], SENT_SCHEMA).where(F.col("feed") == name).drop("feed")
            rows = rows.unionByName(feeds.tag_feed(written, name))
        rows.write.mode("overwrite").parquet(self.path(f"sent/batch_id={batch_id}"))
        self.deliver(self._batches(spark, "sent", [batch_id], SENT_SCHEMA), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Close every window still open, once a finite topic has been read to its end.

        Finishing twice changes nothing.  A stream that may still receive
        records must not be finished.
        """
        done = self._stored(spark, "progress", PROGRESS_SCHEMA + ", batch_id int")
        last = None if done is None else done.agg(F.max("batch_id")).first()[0]
        if last is not None:
            waiting = self._batches(spark, "open", [last], COUNTED_SCHEMA)
            self._close(spark, waiting, last + 1, self._progress(spark, last), None, {}, last=True)

    def _idle_reset_pv(self, spark: SparkSession, closing: DataFrame, batch_id: int, lo: int | None,
                       hi: int | None) -> DataFrame:
        """Running page views that restart after idle gaps, for the windows closing now.

        Pane counts of closed windows are stored per batch; the runs of the
        days touched are recomputed from them (at most 17,280 panes per
        product and day) and the latest total per product and day is written.
        """
        counts = metrics.pane_counts(closing)
        counts.write.mode("overwrite").parquet(self.path(f"pv_panes/batch_id={batch_id}"))
        days = [r[0] for r in spark.read.parquet(self.path(f"pv_panes/batch_id={batch_id}"))
                .select("day_start").distinct().collect()]
        stored = spark.read.parquet(self.path("pv_panes")).where(
            (F.col("batch_id") <= batch_id) & F.col("day_start").isin(days))
        runs = metrics.idle_reset_runs(stored.drop("batch_id"), self.pv_ttl_seconds)
        new = runs if hi is None else runs.where(F.col("window_end") <= hi)
        if lo is not None:
            new = new.where(F.col("window_end") > lo)
        latest = new.groupBy("product_id", "day_start").agg(
            F.max_by("pv", "window_end").alias("_pv"), F.max("window_end").alias("_last"))
        return latest.select(
            F.concat_ws(":", F.col("product_id"), F.lit(feeds.PV_TODAY_SUFFIX), F.col("day_start").cast("string")).alias("key"),
            F.col("_pv").cast("string").alias("value"), F.col("_last").alias("written_at"),
            F.lit(feeds.DAILY_TTL).cast("int").alias("ttl_seconds"))

    def _daily(self, batch_visits: DataFrame) -> dict[str, DataFrame]:
        """Serving rows of the daily feeds that count a batch's visits at once."""
        found = {"uv_today": feeds.feed_uv_today(batch_visits)}
        if self.pv_ttl_seconds is None:
            found["pv_today"] = feeds.feed_pv_today(batch_visits)
        return found

    def _write_feeds(self, found: dict[str, DataFrame], batch_id: int) -> None:
        """Store a batch's rows of all wanted feeds in one job."""
        rows = [feeds.tag_feed(df, name) for name, df in found.items() if name in self.outputs]
        if rows:
            reduce(DataFrame.unionByName, rows).write.mode("overwrite").partitionBy("feed").parquet(
                self.path(f"serving/batch_id={batch_id}"))

    # -- starting and reading back -----------------------------------------------------------

    def start(self, topic_stream: DataFrame, checkpoint: str, available_now: bool = False,
              processing_time: str = "5 seconds"):
        """Start the stream on a topic-shaped streaming DataFrame."""
        w = decode_records(topic_stream).writeStream.option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        return w.foreachBatch(self.process).start()

    def serving(self, spark: SparkSession) -> DataFrame:
        """The serving table: per-batch rows folded the way the store applies them."""
        schema = "key string, value string, written_at bigint, ttl_seconds int, feed string, batch_id int"
        rows = self._stored(spark, "serving", schema)
        if rows is None:
            return spark.createDataFrame([], "feed string, key string, value string, written_at bigint, ttl_seconds int")
        sets = rows.where(F.col("feed").isin("province_index", "province_visitors", "uv_1h")).select(
            "feed", *feeds.SERVING_COLUMNS).distinct()
        members = rows.where(F.col("feed") == "uv_today").groupBy("feed", "key", "value").agg(
            F.max("written_at").alias("written_at"), F.max("ttl_seconds").alias("ttl_seconds"))
        pv_rows = rows.where(F.col("feed") == "pv_today")
        if self.pv_ttl_seconds is None:
            totals = pv_rows.groupBy("feed", "key").agg(
                F.sum(F.col("value").cast("bigint")).cast("string").alias("value"),
                F.max("written_at").alias("written_at"), F.max("ttl_seconds").alias("ttl_seconds"))
        else:
            latest = pv_rows.groupBy("feed", "key").agg(
                F.max_by(F.struct("value", "written_at", "ttl_seconds"), F.struct("written_at", "batch_id")).alias("w"))
            totals = latest.select("feed", "key", "w.value", "w.written_at", "w.ttl_seconds")
        return sets.unionByName(members).unionByName(totals).select("feed", *feeds.SERVING_COLUMNS)

    def visits(self, spark: SparkSession) -> DataFrame:
        """Every stored visit, also those that came too late for the feeds."""
        return self._stored(spark, "visits", VISIT_SCHEMA)

    def counted_visits(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The stored visits of one batch without those that came after their window had closed."""
        visits = self._batches(spark, "visits", [batch_id], VISIT_SCHEMA)
        marked = self._mark_dropped(visits, self._progress(spark, batch_id - 1)["latest"])
        return marked.where("NOT _dropped").drop("_dropped")

    def watermark(self, spark: SparkSession, batch_id: int) -> int | None:
        """The watermark after a batch, in epoch seconds; null while no visit has come."""
        return self._progress(spark, batch_id)["watermark"]

    def panes(self, spark: SparkSession) -> DataFrame:
        """Appended closed-window rows (product, province, window end, visitor)."""
        return self._stored(spark, "panes", PANE_SCHEMA)
