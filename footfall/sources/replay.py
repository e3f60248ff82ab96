"""Replaying a stored table through a stream in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def arrival_slices(table: DataFrame, order: str, slices: int) -> list[DataFrame]:
    """Cut ``table`` into about equal pieces by ``order`` (a number or a timestamp).

    Rows of equal order stay together, and each piece comes wholly before the next.
    """
    is_time = isinstance(table.schema[order].dataType, TimestampType)
    place = F.unix_micros(order) if is_time else F.col(order)
    shares = [i / slices for i in range(1, slices)]
    found = table.agg(F.percentile_approx(place, shares, 1000)).first()[0] if shares else None
    bounds = [F.timestamp_micros(F.lit(b)) if is_time else F.lit(b) for b in sorted(set(found or []))]
    pieces, rest = [], F.lit(True)
    for bound in bounds:
        pieces.append(table.where(rest & (F.col(order) <= bound)))
        rest = F.col(order).isNull() | (F.col(order) > bound)
    return [*pieces, table.where(rest)]


def replay(table: DataFrame, order: str, landing: str, run: Callable[[], None], slices: int = 3) -> None:
    """Let ``table`` arrive in the folder ``landing`` piece by piece and call ``run`` after each.

    ``run`` starts a bounded stream on the folder from its checkpoint, so the
    stream sees the pieces in order, in a micro-batch of their own, and is
    stopped and restarted between them.
    """
    for piece in arrival_slices(table, order, slices):
        piece.write.mode("append").parquet(landing)
        run()
