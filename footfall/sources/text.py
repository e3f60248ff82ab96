"""Plain-text sources: files or a text column, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Line terminators: CR LF first so it counts as one terminator.
LINE_BREAK = r"\r\n|\r|\n"


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split each non-null text into lines at LF, CR LF or CR.

    A terminator at the very end does not start another line and an empty
    text has no lines.  ``line_no`` counts from 1 within the text.
    """
    parts = F.split(F.col(text_col), LINE_BREAK, -1)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (
        docs.where(F.col(text_col).isNotNull())
        .select(F.col(id_col), F.posexplode(lines).alias("pos", "line"))
        .select(id_col, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    )


def stream_text_files(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Text files as a finite or continuous stream of lines (``value``)."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
