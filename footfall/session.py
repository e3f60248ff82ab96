"""Session-level helpers shared by jobs that write intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that store snapshots, stream checkpoints or lineage cuts write
    below this folder, so every executor sees the same files.  The setting
    is read from the session; callers set it where it is unset (tests).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/footfall/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def write_table(spark: SparkSession, df: DataFrame, job: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of a fresh run of ``job`` and return the stored table."""
    path = f"{run_dir(spark, job)}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the stored copy.

    Used where a narrow intermediate table feeds several branches of a
    plan: without it every branch would re-read and re-parse the raw input.
    A reliable checkpoint survives executor loss.
    """
    return df.checkpoint(eager=True)
