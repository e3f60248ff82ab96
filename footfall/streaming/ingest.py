"""Streaming ingest: the topic to a day-partitioned visits table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.actionlog import DEFAULT_CLICK_COMPANY
from footfall.functions.timecols import DEFAULT_TZ
from footfall.streaming.dashboard import DashboardStream


def start_visits_ingest(topic_stream: DataFrame, index: DataFrame, codes: DataFrame, base: str,
                        checkpoint: str, tz: str = DEFAULT_TZ, click_company: str = DEFAULT_CLICK_COMPANY,
                        available_now: bool = False,
                        processing_time: str = "5 seconds") -> tuple[StreamingQuery, DashboardStream]:
    """Parse, enrich and filter each micro-batch and append its visits to ``base/visits``.

    Unparseable records go to ``base/rejects``.  Visits are partitioned by
    batch id and local day; a replayed batch overwrites its own folders and
    re-read records already stored are skipped, so after a stop the query
    resumes from ``checkpoint`` without lost or repeated visits.  Read the
    table with ``spark.read.parquet(base + "/visits")``.
    """
    ingest = DashboardStream(base, index, codes, tz=tz, click_company=click_company, outputs=frozenset())
    return ingest.start(topic_stream, checkpoint, available_now, processing_time), ingest
