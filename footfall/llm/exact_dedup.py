"""Exact duplicates found by a stream whose keyed state never expires.

The corpus is reduced once to a feed of digests.  A streaming aggregation
folds that feed into disk-backed (RocksDB) state with one entry per digest:
the number of copies, the stable identifier of the copy that stays and the
file that holds its content.  Later feeds continue from the same state, so
a growing corpus is never compared again from the start.  Entries with more
than one copy are hits; their full normalised bytes are compared before
anything is called a copy, so a digest collision cannot drop a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import broadcast_checked, stored
from footfall.session import run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def fold_digests(feed: DataFrame, checkpoint: str, files_per_batch: int = 512) -> DataFrame:
    """Fold a stored digest feed into the keyed state at ``checkpoint`` and return the state as a table.

    ``feed`` is read from its files as a stream, so calling this again with
    the same checkpoint and more files in the feed's folder only folds the
    new ones.  Columns: digest, copies, keep_id, keep_file.
    """
    session = feed.sparkSession.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # many small stores
    partitions = "spark.sql.shuffle.partitions"
    session.conf.set(partitions, feed.sparkSession.conf.get(partitions))  # a new session starts from defaults
    folder = feed.inputFiles()[0].rsplit("/", 1)[0]
    counted = (
        session.readStream.schema(feed.schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("doc_id", "file")).alias("keep"))
    )
    query = (
        counted.writeStream.outputMode("update").format("noop").trigger(availableNow=True)
        .option("checkpointLocation", checkpoint).start()
    )
    query.awaitTermination()
    state = feed.sparkSession.read.format("statestore").load(checkpoint)
    counts, keeps = [f"value.`{f.name}`" for f in state.schema["value"].dataType]
    return state.select(F.col("key.digest").alias("digest"), F.col(counts).alias("copies"),
                        F.col(f"{keeps}.doc_id").alias("keep_id"), F.col(f"{keeps}.file").alias("keep_file"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] = ascii_lower,
                     digest: Callable[[Column], Column] = sha256_hex, files_per_batch: int = 512) -> DataFrame:
    """Group rows of ``docs`` whose normalised texts are equal byte for byte.

    Returns one row per input row: doc_id, keep_id (largest id of its group),
    group_size, kept, digest, keep_file.  Null texts count as empty, so they
    form one group with empty ones.  A null id never wins against another
    id; rows that repeat the winning id are all marked kept.  An empty table
    gives no rows.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalise(F.col(text_col)).alias("norm"))
    texts = texts.withColumn("digest", digest(F.col("norm")))
    feed = stored(texts.select("doc_id", "digest", F.input_file_name().alias("file")), "exact-dedup-feed")
    if not feed.inputFiles():
        return feed.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                           F.lit(True).alias("kept"), "digest", F.col("file").alias("keep_file"))
    state = fold_digests(feed, run_dir(feed.sparkSession, "exact-dedup-state"), files_per_batch)
    hits = stored(state.where("copies > 1"), "exact-dedup-hits")

    # Full bytes of the hits: equal texts collapse inside each task before the shuffle.
    same = texts.join(broadcast_checked(hits.select("digest"), F.octet_length("digest") + 16), "digest", "left_semi")
    compared = same.groupBy("digest", "norm").agg(F.max("doc_id").alias("keep_id"),
                                                  F.count(F.lit(1)).alias("group_size"))
    clashes = compared.groupBy("digest").count().where("count > 1").select("digest")
    clashes = stored(clashes, "exact-dedup-clashes")

    result = feed.join(broadcast_checked(hits, F.octet_length("digest") + F.octet_length("keep_file") + 32),
                       "digest", "left")
    copies, keep = F.coalesce("copies", F.lit(1)).cast("long"), F.when(F.col("copies").isNull(), F.col("doc_id"))
    result = result.select("doc_id", F.coalesce(keep, F.col("keep_id")).alias("keep_id"),
                           copies.alias("group_size"), "digest", F.coalesce("keep_file", "file").alias("keep_file"))
    if not clashes.isEmpty():  # different texts under one digest: tell them apart by their bytes
        apart = texts.join(clashes, "digest", "left_semi")
        groups = apart.groupBy("digest", "norm").agg(F.max("doc_id").alias("keep_id"),
                                                     F.count(F.lit(1)).alias("group_size"))
        apart = apart.join(groups, ["digest", "norm"]).withColumn("keep_file", F.lit(None).cast("string"))
        result = result.join(clashes, "digest", "left_anti").unionByName(apart.select(result.columns))
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "digest", "keep_file")
