"""Order-dependent operators that stay distributed when one key is hot.

A window function partitioned only by a key sends every row of that key to
one task, which fails when a key holds a large share of the data.  These
helpers split each key's ordered rows into *blocks* (for example ten
seconds of event time), compute the order-dependent value inside each block
with an ordinary window, and combine blocks through a small per-block table
(one row per key and block).  Blocks must be non-decreasing along the
order, which holds whenever the block is derived from the leading order
column.

The per-block table is itself combined in two levels: blocks are grouped
into super-blocks of ``SUPER_BLOCK`` blocks, the prefix runs inside each
super-block and across super-blocks, so no task sees more than one
super-block of block rows or one row per super-block of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks per super-block of the two-level block prefix.
SUPER_BLOCK = 4096


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _frame(after: bool):
    return (1, Window.unboundedFollowing) if after else (Window.unboundedPreceding, -1)


def _agg(kind: str, value: Column, order: Column) -> Column:
    if kind == "sum":
        return F.sum(value)
    if kind == "max":
        return F.max(value)
    if kind == "min":
        return F.min(value)
    if kind == "last":
        return F.max_by(value, order)
    if kind == "first":
        return F.min_by(value, order)
    raise ValueError(kind)


def _combine(kind: str, inner: Column, outer: Column) -> Column:
    if kind == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(outer, F.lit(0))
    if kind == "max":
        return F.greatest(inner, outer)
    if kind == "min":
        return F.least(inner, outer)
    return F.coalesce(inner, outer)  # last / first: the nearer block wins


def across_blocks(blocks: DataFrame, keys: Sequence[str], block: str, value: str, kind: str,
                  after: bool = False, out: str = "_acc", super_block: int = SUPER_BLOCK) -> DataFrame:
    """Per (key, block): ``kind`` of ``value`` over the key's strictly earlier (or later) blocks.

    ``kind`` is ``sum``, ``max``, ``min``, ``last`` (value of the nearest
    earlier block) or ``first`` (value of the nearest later block).
    """
    b = blocks.withColumn("_sb", F.floor(F.col(block) / super_block))
    within = Window.partitionBy(*_cols(keys), F.col("_sb")).orderBy(block).rowsBetween(*_frame(after))
    b = b.withColumn("_in", _agg(kind, F.col(value), F.col(block)).over(within))
    supers = b.groupBy(*keys, "_sb").agg(_agg(kind, F.col(value), F.col(block)).alias("_tot"))
    outer = Window.partitionBy(*_cols(keys)).orderBy("_sb") if keys else Window.orderBy("_sb")
    supers = supers.withColumn(
        "_out", _agg(kind, F.col("_tot"), F.col("_sb")).over(outer.rowsBetween(*_frame(after)))).drop("_tot")
    joined = b.join(supers, [*keys, "_sb"], "left")
    return joined.select(*keys, block, _combine(kind, F.col("_in"), F.col("_out")).alias(out))


def _attach(df: DataFrame, per_block: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    return df.join(per_block, [*keys, block], "left")


def running_max_before(df: DataFrame, value: str, order: Sequence[str], block: str,
                       keys: Sequence[str] = (), out: str = "max_before",
                       super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the key strictly earlier in ``order``."""
    inner = Window.partitionBy(*_cols(keys), F.col(block)).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = df.groupBy(*keys, block).agg(F.max(value).alias("_bv"))
    prev = across_blocks(blocks, keys, block, "_bv", "max", out="_prev_blocks", super_block=super_block)
    marked = _attach(df.withColumn("_in_block", F.max(value).over(inner)), prev, keys, block)
    return marked.withColumn(out, F.greatest("_prev_blocks", "_in_block")).drop("_prev_blocks", "_in_block")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                out: str = "rank", super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key in ``order``."""
    inner = Window.partitionBy(*_cols(keys), F.col(block)).orderBy(*_cols(order))
    blocks = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_bv"))
    before = across_blocks(blocks, keys, block, "_bv", "sum", out="_before", super_block=super_block)
    marked = _attach(df.withColumn("_rn", F.row_number().over(inner)), before, keys, block)
    return marked.withColumn(out, (F.col("_before") + F.col("_rn")).cast("bigint")).drop("_before", "_rn")


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                value: str, out: str = "running", super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one."""
    inner = Window.partitionBy(*_cols(keys), F.col(block)).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    blocks = df.groupBy(*keys, block).agg(F.sum(value).alias("_bv"))
    before = across_blocks(blocks, keys, block, "_bv", "sum", out="_before", super_block=super_block)
    marked = _attach(df.withColumn("_in_block", F.sum(value).over(inner)), before, keys, block)
    return marked.withColumn(out, F.col("_before") + F.col("_in_block")).drop("_before", "_in_block")


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                    values: Sequence[str], prefix: str = "prev_", super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``prefix + v`` for each ``v``: its value on the key's previous row in ``order``."""
    inner = Window.partitionBy(*_cols(keys), F.col(block)).orderBy(*_cols(order))
    last = F.max_by(F.struct(*_cols(values)), F.struct(*_cols(order)))
    blocks = df.groupBy(*keys, block).agg(last.alias("_bv"))
    prev = across_blocks(blocks, keys, block, "_bv", "last", out="_prev_last", super_block=super_block)
    marked = df.withColumn("_rn", F.row_number().over(inner))
    for v in values:
        marked = marked.withColumn(f"_lag_{v}", F.lag(v).over(inner))
    joined = _attach(marked, prev, keys, block)
    for v in values:
        joined = joined.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_rn") == 1, F.col(f"_prev_last.{v}")).otherwise(F.col(f"_lag_{v}")),
        )
    return joined.drop("_rn", "_prev_last", *[f"_lag_{v}" for v in values])


def next_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                values: Sequence[str], prefix: str = "next_", super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``prefix + v`` for each ``v``: its value on the key's next row in ``order``."""
    inner = Window.partitionBy(*_cols(keys), F.col(block)).orderBy(*_cols(order))
    inner_desc = Window.partitionBy(*_cols(keys), F.col(block)).orderBy(*[F.col(c).desc() for c in order])
    first = F.min_by(F.struct(*_cols(values)), F.struct(*_cols(order)))
    blocks = df.groupBy(*keys, block).agg(first.alias("_bv"))
    nxt = across_blocks(blocks, keys, block, "_bv", "first", after=True, out="_next_first", super_block=super_block)
    marked = df.withColumn("_rn_desc", F.row_number().over(inner_desc))
    for v in values:
        marked = marked.withColumn(f"_lead_{v}", F.lead(v).over(inner))
    joined = _attach(marked, nxt, keys, block)
    for v in values:
        joined = joined.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_rn_desc") == 1, F.col(f"_next_first.{v}")).otherwise(F.col(f"_lead_{v}")),
        )
    return joined.drop("_rn_desc", "_next_first", *[f"_lead_{v}" for v in values])


def min_after(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
              value: str, out: str = "min_after", super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``out``: the least ``value`` among the key's rows strictly later in ``order``."""
    inner = Window.partitionBy(*_cols(keys), F.col(block)).orderBy(*_cols(order)).rowsBetween(
        1, Window.unboundedFollowing)
    blocks = df.groupBy(*keys, block).agg(F.min(value).alias("_bv"))
    later = across_blocks(blocks, keys, block, "_bv", "min", after=True, out="_later_blocks", super_block=super_block)
    marked = _attach(df.withColumn("_in_block", F.min(value).over(inner)), later, keys, block)
    return marked.withColumn(out, F.least("_later_blocks", "_in_block")).drop("_later_blocks", "_in_block")
