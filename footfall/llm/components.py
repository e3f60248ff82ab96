"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """node and root (smallest node of its component) for all nodes of ``edges`` (long columns a and b).

    Every round gives both ends of an edge the smaller of their roots and then
    follows roots of roots, so long chains shrink quickly.  Each round's
    table is stored, which keeps plans short and survives lost executors.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
    roots = stored(roots.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")))
                   .groupBy("node").agg(F.min("root").alias("root")), "component-roots")
    while True:
        ends = (edges.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                .join(roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b"))
        low = F.least("ra", "rb")
        # an edge tells its ends, and the roots of its ends, about the smaller root
        told = ends.where("ra <> rb").select(F.explode(F.array("a", "b", "ra", "rb")).alias("node"), low.alias("root"))
        if told.isEmpty():
            return roots
        lower = roots.unionByName(told).groupBy("node").agg(F.min("root").alias("root"))
        lower = stored(lower, "component-roots")
        further = lower.select(F.col("node").alias("root"), F.col("root").alias("further"))
        roots = stored(lower.join(further, "root", "left")
                       .select("node", F.least("root", F.coalesce("further", "root")).alias("root")), "component-roots")
