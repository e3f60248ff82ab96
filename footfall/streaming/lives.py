"""Key lives kept as a table, so that new writes never need the whole old log.

Writes are stored by hour.  A merge adds the new ones, summarises anew only the
hours that they touch, and leaves all other summaries as they are; late,
repeated and reordered writes come out as if all had come in order.

Merge N writes ``writes/merge=N`` and ``blocks/merge=N``, and last
``hours/merge=N``, which makes it count.  A merge that broke off before that is
overwritten by the next one.  One job at a time may merge into a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.serving import current_lives, life_blocks

WRITE_SCHEMA = "key string, seq bigint, command string, written_at bigint, ttl_seconds int, hour bigint, merge int"
BLOCK_SCHEMA = ("key string, block bigint, first bigint, head bigint, start bigint, last bigint, expires_at bigint, "
                "written_at bigint, hour bigint, merge int")
HOUR_SCHEMA = "hour bigint, latest bigint, merge int"


def _table(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{base}/{name}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_lives(writes: DataFrame, base: str) -> None:
    """Add ``writes`` (key, seq, command, written_at, ttl_seconds) to the lives kept in ``base``."""
    spark = writes.sparkSession
    done = _table(spark, base, "hours", HOUR_SCHEMA).agg(F.max("merge")).first()[0] or 0
    merge = done + 1
    new = writes.select("key", "seq", "command", "written_at", "ttl_seconds", F.floor(F.col("written_at") / 3600).alias("hour"))
    new.write.mode("overwrite").partitionBy("hour").parquet(f"{base}/writes/merge={merge}")
    added = spark.read.schema(WRITE_SCHEMA).option("basePath", f"{base}/writes").parquet(f"{base}/writes/merge={merge}")
    hours = added.groupBy("hour").agg(F.max("written_at").alias("latest"))
    # the hours are few, so that the scan reads their folders only
    touched = _table(spark, base, "writes", WRITE_SCHEMA).where(F.col("merge") <= merge).join(F.broadcast(hours), "hour", "left_semi")
    blocks = life_blocks(touched).withColumn("hour", F.floor(F.col("first") / 3600))
    blocks.write.mode("overwrite").partitionBy("hour").parquet(f"{base}/blocks/merge={merge}")
    hours.write.mode("overwrite").parquet(f"{base}/hours/merge={merge}")


def kept_lives(spark: SparkSession, base: str, as_of: int | None = None) -> DataFrame:
    """Keys alive at ``as_of``, by default the time of the last write; it must not lie before that."""
    hours = _table(spark, base, "hours", HOUR_SCHEMA)
    newest = hours.groupBy("hour").agg(F.max("merge").alias("merge"))
    blocks = _table(spark, base, "blocks", BLOCK_SCHEMA).join(F.broadcast(newest), ["hour", "merge"], "left_semi")
    last = hours.agg(F.max("latest")).first()[0]
    if as_of is not None and last is not None and as_of < last:
        raise ValueError("kept lives hold the state after the last write; use expire_keys for an earlier instant")
    return current_lives(blocks.drop("hour", "merge")).where(F.col("expires_at") > F.lit(last if as_of is None else as_of))
