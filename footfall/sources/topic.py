"""The action-log topic: Kafka's record schema, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record schema of a topic dump: Kafka's source columns that the jobs use.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A bounded copy of the topic stored as parquet with the record schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_topic_files(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """The topic as a stream of parquet files landing in ``path`` (one or more per batch)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_topic_kafka(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """The live topic from Kafka, starting at the latest offset when none is stored.

    Needs the Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*[F.col(f.name) for f in TOPIC_SCHEMA.fields])
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Record position, arrival time and the value decoded as UTF-8 text.

    Invalid byte sequences become U+FFFD; nothing else changes (CR and LF
    are kept).  A null value stays null.
    """
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrived_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("line"),
    )


def drop_reread_copies(df: DataFrame) -> DataFrame:
    """One row per record position: a record read twice appears once.

    Copies of one position are identical, so callers apply this after
    narrowing rows to the columns they need, which keeps the shuffle small.
    """
    return df.dropDuplicates(RECORD_KEY)


def read_action_topic(records: DataFrame) -> DataFrame:
    """Decoded records, one per position."""
    return drop_reread_copies(decode_records(records))
