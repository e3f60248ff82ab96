"""Trailing-hour distinct visitors, refreshed every 5 seconds.

A sliding window of one hour with a 5-second slide puts every row in 720
windows.  Neither operator here expands rows that way.

Exact: reduce visits to sightings ``(product, visitor, pane end e)``.  A
sighting keeps its visitor in the windows ending in ``[e, e + 3600)``; the
part not already covered by the visitor's previous sighting is
``[max(e, prev + 3600), e + 3600)``, so intervals of one visitor never
overlap.  Each interval becomes a +1 and a -1 delta; a running sum of
deltas per product is the distinct count, constant between change points.
Work before the running sum spreads over visitors; the running sum sees
at most two change points per product and pane, whatever the traffic.

Approximate: one mergeable sketch per product and pane, merged per window
from block summaries (see :func:`product_uv_1h_approx`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.metrics import project_visit_keys
from footfall.operators.ordered import next_values, previous_values, running_sum
from footfall.session import materialize

P, V, E = "product_id", "visitor_id", "window_end"
HOUR = 3600
PANE = 5
DAY = 86400
DEFAULT_LG_K = 12


def _sightings(visits: DataFrame) -> DataFrame:
    return project_visit_keys(visits, "product_visitor").distinct().withColumn("_blk", F.floor(F.col(E) / DAY))


def _deltas(sightings: DataFrame, previous: str, window_seconds: int) -> DataFrame:
    """+1 where a visitor starts to count and -1 where they stop, from sightings with the one before."""
    start = F.greatest(F.col(E), F.col(previous) + window_seconds)
    return sightings.select(
        P, F.explode(F.array(
            F.struct(start.alias("t"), F.lit(1).alias("d")),
            F.struct((F.col(E) + window_seconds).alias("t"), F.lit(-1).alias("d")),
        )).alias("x")
    ).select(P, "x.t", "x.d")


def uv_change_points(visits: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """``(product_id, t, uv)``: the trailing-window UV from ``t`` until the next change point.

    Active pane ends are always change points (possibly with no change), so
    the UV after each active window can be read off directly.  Intermediate
    tables feed several branches and are checkpointed.
    """
    sightings = materialize(_sightings(visits))
    s = previous_values(sightings, [P, V], [E], "_blk", [E], prefix="_prev_")
    active = sightings.select(P, F.col(E).alias("t")).distinct().withColumn("d", F.lit(0))
    per_t = _deltas(s, "_prev_" + E, window_seconds).unionByName(active).groupBy(P, "t").agg(F.sum("d").alias("d"))
    per_t = materialize(per_t.withColumn("_blk", F.floor(F.col("t") / DAY)))
    uv = running_sum(per_t, [P], ["t"], "_blk", "d", out="uv")
    return materialize(uv.select(P, "t", F.col("uv").cast("bigint").alias("uv"), "_blk"))


def _recent_change_points(visits: DataFrame, window_seconds: int) -> DataFrame:
    """Change points with the next one, by plain windows over each visitor's and each product's panes."""
    seen = project_visit_keys(visits, "product_visitor").distinct().withColumn(
        "_prev", F.lag(E).over(Window.partitionBy(P, V).orderBy(E)))
    per_t = _deltas(seen, "_prev", window_seconds).groupBy(P, "t").agg(F.sum("d").alias("d"))
    order = Window.partitionBy(P).orderBy("t")
    return per_t.select(P, "t", F.sum("d").over(order).alias("uv"), F.lead("t").over(order).alias("_next_t"))


def product_uv_1h_exact(visits: DataFrame, start: int | None = None, end: int | None = None,
                        window_seconds: int = HOUR, recent: bool = False) -> DataFrame:
    """Exact trailing-window UV for every 5-second window end with at least one visit.

    ``start`` and ``end`` (epoch seconds, inclusive) limit the window ends emitted
    and the visits read.  ``recent`` suits the short stretch of time that a
    micro-batch covers: a key then has few panes, whatever its traffic, and one
    job without stored intermediates is faster.
    """
    if start is not None:
        start += -start % PANE  # first window end on the 5-second grid
        visits = visits.where(F.col(E) > start - window_seconds)
    if end is not None:
        end -= end % PANE
        visits = visits.where(F.col(E) <= end)
    if recent:
        cp = _recent_change_points(visits, window_seconds)
    else:
        cp = next_values(uv_change_points(visits, window_seconds), [P], ["t"], "_blk", ["t"], prefix="_next_")
    lo = F.col("t") if start is None else F.greatest(F.col("t"), F.lit(start))
    hi = F.col("_next_t") - PANE
    if end is not None:
        hi = F.least(hi, F.lit(end))
    filled = cp.where((F.col("uv") > 0) & (lo <= hi)).select(
        P, F.explode(F.sequence(lo, hi, F.lit(PANE).cast("bigint"))).alias(E), "uv")
    return filled


def product_uv_1h_exact_active_only(visits: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Exact trailing-window UV only after windows in which the product was active."""
    cp = uv_change_points(visits, window_seconds)
    active = visits.select(P, F.col(E).alias("t")).distinct()
    return cp.join(active, [P, "t"], "left_semi").select(P, F.col("t").alias(E), "uv")


def pane_sketches(visits: DataFrame, lg_k: int = DEFAULT_LG_K, keys=(P,)) -> DataFrame:
    """One distinct-visitor sketch per key and 5-second pane."""
    return visits.groupBy(*keys, E).agg(F.hll_sketch_agg(V, lg_k).alias("sketch"))


def product_uv_1h_approx(visits: DataFrame, lg_k: int = DEFAULT_LG_K, block_seconds: int = 60) -> DataFrame:
    """Estimated trailing-hour UV every 5 seconds from mergeable sketches.

    Panes are grouped into blocks of ``block_seconds``.  The panes of the
    window ending at ``t`` are a suffix of the first block, ``m`` whole
    middle blocks (``m`` is N-1, or N-2 when ``t`` falls on a block edge,
    with N blocks per hour) and a prefix of the last block.  The middle
    blocks are covered by two overlapping runs of ``L = ceil((N-1)/2)``
    blocks; sketch unions are idempotent, so the overlap does no harm.

    Each window therefore merges four stored sketches: suffix, two runs
    and prefix.  A pane is copied into about ``block_seconds / 5`` prefix
    and suffix summaries, a block into ``L`` runs and a run into
    ``2 * block_seconds / 5`` windows, so nothing is expanded 720 times and
    no join is needed.  Rows are exactly the window ends with at least
    one visit in the trailing hour.
    """
    if HOUR % block_seconds or block_seconds % PANE or HOUR // block_seconds < 3:
        raise ValueError("block_seconds must divide 3600 into at least 3 blocks and be a multiple of 5")
    b = block_seconds
    n_blocks = HOUR // b
    run = n_blocks // 2  # ceil((n_blocks - 1) / 2)
    step = F.lit(PANE).cast("bigint")
    panes = materialize(pane_sketches(visits, lg_k)).withColumn("_k", F.floor((F.col(E) - PANE) / b).cast("bigint"))
    block_first = F.col("_k") * b + PANE
    block_last = F.col("_k") * b + b
    # Prefix P(e1): panes of e1's block up to e1; serves the window t = e1.
    prefix = panes.select(P, F.explode(F.sequence(F.col(E), block_last, step)).alias("t"), "sketch")
    # Suffix S(e0): panes of e0's block from e0 on; serves the window t = e0 + 3595.
    suffix = panes.select(P, F.explode(F.sequence(block_first, F.col(E), step)).alias("_e0"), "sketch").select(
        P, (F.col("_e0") + (HOUR - PANE)).alias("t"), "sketch")
    # Runs G(g): blocks g .. g + run - 1.
    blocks = panes.groupBy(P, "_k").agg(F.hll_union_agg("sketch").alias("sketch"))
    runs = materialize(
        blocks.select(P, F.explode(F.sequence(F.col("_k") - (run - 1), F.col("_k"))).alias("_g"), "sketch")
        .groupBy(P, "_g").agg(F.hll_union_agg("sketch").alias("sketch")))
    g = F.col("_g")
    # G(g) starts the middle of windows whose first block is g - 1 ...
    first_run = runs.select(
        P, F.explode(F.sequence((g - 1) * b + HOUR, g * b + (HOUR - PANE), step)).alias("t"), "sketch")
    # ... and ends the middle of windows whose last block is g + run.
    last_run = runs.select(
        P, F.explode(F.sequence((g + run) * b + PANE, (g + run) * b + b, step)).alias("t"), "sketch")
    parts = prefix.unionByName(suffix).unionByName(first_run).unionByName(last_run)
    merged = parts.groupBy(P, "t").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(P, F.col("t").alias(E), F.hll_sketch_estimate("sketch").alias("uv"))
