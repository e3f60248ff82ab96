"""footfall: audience analytics for action-log streams on Apache Spark.

The package turns raw user-action logs into visits (normalised product,
resolved visitor, IP-derived province, event time) and computes dashboard
metrics from them in batch or with Structured Streaming.  Everything is a
``DataFrame -> DataFrame`` function so Catalyst plans the whole job.

Layout
------
``sources``    readers for the topic dump, text files, feeds and dimensions
``functions``  column expressions (parsing, time buckets, IPv4, strings)
``operators``  DataFrame operators (geo join, windows, sketches, serving)
``plans``      complete jobs, each taking ``(spark, data_dir)``
``streaming``  Structured Streaming versions of the jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
