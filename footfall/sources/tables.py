"""Readers of the fixed dimension tables and the smaller feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provinces")


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 1000) -> DataFrame:
    """Parquet table ``name`` of a data folder read as a file stream.

    The table may be one file or a folder of part files; the pattern in the
    path matches either.  Part files that land later are picked up in later
    micro-batches; a bounded run reads what is there.  Files come in no
    particular order: a job that needs one takes all at once (None).
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")
