"""Actions that producers delivered more than once, each time under a new offset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.topic import RECORD_KEY, drop_reread_copies


def with_line_digest(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the SHA-256 digest of each visit's line, which stands for the line from here on."""
    digests = drop_reread_copies(lines.select(*RECORD_KEY, F.unhex(F.sha2("line", 256)).alias("line_digest")))
    return visits.join(digests, RECORD_KEY)


def repeated_deliveries(visits: DataFrame) -> DataFrame:
    """Every later delivery of an action, with the position of its first one.

    Deliveries of one topic with equal lines are one action; the first is the
    one that arrived first.  Only actions delivered more than once are joined
    back to their visits.
    """
    position = F.struct("arrived_at", "partition", "offset")
    firsts = visits.groupBy("topic", "line_digest").agg(
        F.min(position).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again = visits.join(firsts, ["topic", "line_digest"]).where(position != F.col("_first"))
    return again.select(*RECORD_KEY, "arrived_at", F.col("_first.partition").alias("first_partition"),
                        F.col("_first.offset").alias("first_offset"))
