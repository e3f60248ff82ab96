"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to through any chain (columns ``a``, ``b``).

    In every round each node takes the least root among its neighbours, its
    old root hears of it too, and roots of roots are followed, which shortens
    long chains quickly.  The rounds end when no link joins two roots.
    """
    links = materialize(links.where("a <> b").distinct())
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        ends = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a").join(
            roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b").where("ra <> rb")
        news = ends.select(F.explode(F.array("a", "b", "ra", "rb")).alias("node"), F.least("ra", "rb").alias("root"))
        news = materialize(news.groupBy("node").agg(F.min("root").alias("root")))
        if news.isEmpty():
            return roots
        lower = materialize(roots.unionByName(news).groupBy("node").agg(F.min("root").alias("root")))
        up = lower.select(F.col("node").alias("root"), F.col("root").alias("_up"))
        roots = materialize(lower.join(up, "root", "left").select("node", F.coalesce("_up", "root").alias("root")))
