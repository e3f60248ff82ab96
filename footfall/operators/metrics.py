"""Dashboard metrics over visits: 5-second windows and local days.

Every function takes the visits DataFrame (see ``build_visits``).  Grouping
keys include the window or the day, so a hot product is spread over many
groups, and partial (map-side) aggregation runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timecols import within_lookback

P, E, D = "product_id", "window_end", "day_start"


# Key grains the feeds group on.
VISIT_KEY_GRAINS = {
    "product_province_visitor": [P, "province", "visitor_id"],
    "product_visitor": [P, "visitor_id"],
    "product_province": [P, "province"],
}


def project_visit_keys(visits: DataFrame, grain: str, with_window: bool = True) -> DataFrame:
    """Narrow visits to the key columns of one grain (plus the window end)."""
    if grain not in VISIT_KEY_GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(VISIT_KEY_GRAINS)}")
    return visits.select(*VISIT_KEY_GRAINS[grain], *([E] if with_window else []))


def province_index_5s(visits: DataFrame) -> DataFrame:
    """Provinces active per product and 5-second window."""
    return project_visit_keys(visits, "product_province").distinct()


def province_visitors_5s(visits: DataFrame) -> DataFrame:
    """Distinct visitors per product, province and 5-second window."""
    return visits.select(P, "province", E, "visitor_id").distinct()


def active_province_count_5s(visits: DataFrame) -> DataFrame:
    """Number of active provinces per product and 5-second window."""
    return visits.groupBy(P, E).agg(F.count_distinct("province").alias("provinces"))


def province_uv_5s(visits: DataFrame) -> DataFrame:
    """Distinct visitors per product, province and 5-second window."""
    return visits.groupBy(P, "province", E).agg(F.count_distinct("visitor_id").alias("uv"))


def product_visitor_sets_5s(visits: DataFrame) -> DataFrame:
    """Distinct visitors of a product per 5-second window as one sorted list."""
    return visits.groupBy(P, E).agg(F.sort_array(F.collect_set("visitor_id")).alias("visitors"))


def product_pv_5s(visits: DataFrame) -> DataFrame:
    """Visits per product and 5-second window."""
    return visits.groupBy(P, E).agg(F.count(F.lit(1)).alias("pv"))


def _pv_panes(visits: DataFrame) -> DataFrame:
    # A 5-second window never straddles local midnight, so day_start is a function of it.
    return visits.groupBy(P, D, E).agg(F.count(F.lit(1)).alias("_n"))


def product_pv_today(visits: DataFrame) -> DataFrame:
    """Running page views of the local day after each active window.

    The window partition is one product-day, at most 17,280 rows whatever
    the traffic.
    """
    w = Window.partitionBy(P, D).orderBy(E).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _pv_panes(visits).select(P, D, E, F.sum("_n").over(w).alias("pv"))


def product_pv_today_idle_reset(visits: DataFrame, ttl_seconds: int = 15) -> DataFrame:
    """Running daily page views that restart after ``ttl_seconds`` without a visit.

    A window starts a new run when it is the first of its product-day or
    the previous active window ended ``ttl_seconds`` or more earlier.
    """
    return idle_reset_runs(_pv_panes(visits), ttl_seconds)


def pane_counts(visits: DataFrame) -> DataFrame:
    """Visits per product, local day and 5-second window (column ``_n``)."""
    return _pv_panes(visits)


def idle_reset_runs(panes: DataFrame, ttl_seconds: int = 15) -> DataFrame:
    """Running page views per product-day from pane counts, restarting after idle gaps."""
    w = Window.partitionBy(P, D).orderBy(E)
    runs = (
        panes.withColumn("_prev", F.lag(E).over(w))
        .withColumn("_new", (F.col("_prev").isNull() | (F.col(E) - F.col("_prev") >= ttl_seconds)).cast("int"))
        .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    wr = Window.partitionBy(P, D, "_run").orderBy(E).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select(P, D, E, F.sum("_n").over(wr).alias("pv"))


def product_uv_today(visits: DataFrame) -> DataFrame:
    """Distinct visitors per product and local day."""
    return visits.groupBy(P, D).agg(F.count_distinct("visitor_id").alias("uv"))


def pv_uv_daily_summary(visits: DataFrame) -> DataFrame:
    """Page views, distinct visitors and active provinces per product and local day.

    Several distinct counts copy their input rows, so visits are counted per
    visitor and province first.
    """
    counts = visits.groupBy(P, D, "province", "visitor_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(P, D).agg(
        F.sum("_n").alias("pv"),
        F.count_distinct("visitor_id").alias("uv"),
        F.count_distinct("province").alias("provinces"),
    )


def province_pv_uv_daily(visits: DataFrame) -> DataFrame:
    """Page views and distinct visitors per product, province and local day."""
    return visits.groupBy(P, "province", D).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("visitor_id").alias("uv"))


def top_visitors_daily(visits: DataFrame, k: int = 10, buckets: int = 256) -> DataFrame:
    """The ``k`` visitors with the most visits per product and local day.

    Visits are first counted per (product, day, visitor).  Ranking all
    visitors of a hot product-day in one window would put them in one
    task, so the top ``k`` is taken per hash bucket of the visitor first
    (the overall top ``k`` is within the bucket winners) and then over at
    most ``k * buckets`` winners per product-day.  Ties rank by visitor id.
    """
    counts = visits.groupBy(P, D, "visitor_id").agg(F.count(F.lit(1)).alias("visits"))
    order = [F.col("visits").desc(), F.col("visitor_id")]
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64("visitor_id"), F.lit(buckets)))
    local = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy(P, D, "_b").orderBy(*order)))
    winners = local.where(F.col("_r") <= k).drop("_b", "_r")
    ranked = winners.withColumn("rank", F.row_number().over(Window.partitionBy(P, D).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(P, D, "rank", "visitor_id", "visits")


def visitor_last_seen(visits: DataFrame, as_of=None, lookback_seconds: int = 3600) -> DataFrame:
    """Per product, visitors last seen within ``lookback_seconds`` before ``as_of``.

    ``as_of`` (epoch seconds) defaults to the latest window end, evaluated
    as a scalar subquery so the plan stays lazy.
    """
    cutoff = F.lit(as_of) if as_of is not None else visits.select(F.max(E)).scalar()
    recent = visits.where((F.col(E) <= cutoff) & within_lookback(F.col(E), cutoff, lookback_seconds))
    return recent.groupBy(P, "visitor_id").agg(F.max(E).alias("last_seen"))
