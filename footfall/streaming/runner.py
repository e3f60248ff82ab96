"""Running streaming queries and idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, checkpoint: str, *, sink: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, mode: str = "append", processing_time: str | None = None,
          available_now: bool = False, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start ``df`` with a checkpoint, writing to a parquet ``path`` or a ``foreachBatch`` sink.

    ``available_now`` processes what is there and stops (a bounded run);
    otherwise ``processing_time`` (for example ``"5 seconds"``) sets the trigger.
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if sink is not None:
        return w.foreachBatch(sink).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format("parquet").start(path)


def run_bounded(df: DataFrame, checkpoint: str, **kwargs) -> None:
    """Run a stream over all available input and wait for it to finish."""
    q = start(df, checkpoint, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to its own ``batch_id=N`` folder.

    The folder is overwritten, so a replayed batch id leaves the same files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The newest row per key across the ``batch_id=N`` folders of :func:`batch_writer`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    cols = [c for c in df.columns if c not in (*keys, "batch_id")]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_with_retries(start_query: Callable[[], StreamingQuery], attempts: int = 100,
                     pause_seconds: float = 5.0) -> StreamingQuery:
    """Start a query and restart it from its checkpoint after a failure, a bounded number of times."""
    import time

    last_error: Exception | None = None
    for _ in range(attempts):
        q = start_query()
        try:
            q.awaitTermination()
            if q.exception() is None:
                return q
            last_error = q.exception()
        except Exception as err:
            last_error = err
        time.sleep(pause_seconds)
    raise RuntimeError(f"stream failed {attempts} times") from last_error


def remember(spark: SparkSession, base: str, batch_id: int, reached: int | None) -> None:
    """Store how far a stream has come with a micro-batch, as its last step; a replayed batch overwrites it."""
    spark.createDataFrame([(reached,)], "reached bigint").write.mode("overwrite").parquet(f"{base}/reached/batch_id={batch_id}")


def remembered(spark: SparkSession, base: str, batch_id: int) -> int | None:
    """How far the stream had come with ``batch_id``; null before the first batch."""
    if batch_id < 0:
        return None
    return spark.read.schema("reached bigint").parquet(f"{base}/reached/batch_id={batch_id}").first()[0]


def last_remembered(spark: SparkSession, base: str) -> tuple[int, int | None]:
    """The last micro-batch and how far the stream had come with it."""
    steps = spark.read.schema("reached bigint, batch_id int").parquet(f"{base}/reached")
    return tuple(steps.orderBy(F.desc("batch_id")).select("batch_id", "reached").first())
