"""A serving store kept as tables, merged batch by batch.

Delivery batches may come late, twice or in any order.  A late write can join
or split the lives of its key, and so bring back or remove other items.  The
store therefore keeps every write once and derives its contents for an instant
from them; each merge reads and stores only batches that it has not seen.

Merge N writes ``writes/merge=N`` and ``rejects/merge=N``, and last
``batches/merge=N``, which makes it count.  A merge that broke off before that
is overwritten by the next one.  One job at a time may merge into a store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import serving

WRITE_SCHEMA = ("batch_id bigint, seq bigint, command string, key string, field string, value string, "
                "written_at bigint, ttl_seconds int")
BATCH_SCHEMA = "batch_id bigint"


@dataclass
class ServingStore:
    """The tables of one serving store below the shared folder ``base``."""

    spark: SparkSession
    base: str

    def _table(self, name: str, schema: str) -> DataFrame:
        full = f"{schema}, merge int"
        try:
            return self.spark.read.schema(full).parquet(f"{self.base}/{name}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)

    def merge(self, writes: DataFrame) -> None:
        """Add the batches of ``writes`` that the store lacks; each batch must be whole."""
        merged = self._table("batches", BATCH_SCHEMA)
        number = (merged.agg(F.max("merge")).first()[0] or 0) + 1
        columns = [F.col(f.name).cast(f.dataType) for f in self._table("writes", WRITE_SCHEMA).drop("merge").schema]
        new = writes.select(*columns).join(merged.select("batch_id"), "batch_id", "left_anti")
        target = f"{self.base}/writes/merge={number}"
        new.dropDuplicates(["seq"]).write.mode("overwrite").parquet(target)
        stored = self.spark.read.schema(WRITE_SCHEMA).parquet(target)
        rejected = serving.field_writes(stored)[1].unionByName(serving.score_writes(stored)[1].drop("score"))
        rejected.write.mode("overwrite").parquet(f"{self.base}/rejects/merge={number}")
        stored.select("batch_id").distinct().write.mode("overwrite").parquet(f"{self.base}/batches/merge={number}")

    def receive(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one batch of the streaming dashboard's stored serving rows.

        Daily page views are single values; all other feeds are sets.  The
        rows get numbers that are unique within their batch.
        """
        command = F.when(F.col("feed") == "pv_today", F.lit("SET")).otherwise(F.lit("SADD"))
        self.merge(rows.select(
            F.lit(batch_id).alias("batch_id"), F.monotonically_increasing_id().alias("seq"), command.alias("command"),
            "key", F.lit(None).alias("field"), "value", "written_at", "ttl_seconds"))

    def _complete(self, name: str) -> DataFrame:
        last = self._table("batches", BATCH_SCHEMA).agg(F.max("merge")).first()[0] or 0
        return self._table(name, WRITE_SCHEMA).where(F.col("merge") <= last).drop("merge")

    def writes(self) -> DataFrame:
        """Every merged write, once."""
        return self._complete("writes")

    def rejects(self) -> DataFrame:
        """Merged writes without a collection name or a usable score, once each."""
        return self._complete("rejects")

    def contents(self, as_of: int | None = None) -> DataFrame:
        """What the store holds at ``as_of``, by default the time of its newest write."""
        return serving.store_contents(self.writes(), as_of)
