"""Delivering serving rows to an external key-value store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class KeyValueMapping:
    """How a row becomes a store command: the command, key, optional field, value and expiry."""

    command: Column
    key: Column
    value: Column
    ttl_seconds: Column
    field: Column | None = None

    def project(self, df: DataFrame) -> DataFrame:
        return df.select(
            self.command.alias("command"), self.key.alias("key"),
            (self.field if self.field is not None else F.lit(None).cast("string")).alias("field"),
            self.value.cast("string").alias("value"), self.ttl_seconds.cast("int").alias("ttl_seconds"))


def send(commands: DataFrame, client_factory: Callable[[], object], delivery: str, pipeline_size: int = 1000) -> None:
    """Send every command once, through one pipelined client per task.

    ``client_factory()`` is called on the executor and must return an object
    with ``marked(names)``, the subset of ``names`` that the store holds as
    marks, ``send(commands, mark)``, which writes a list of dicts and the mark
    in one transaction, and ``close()``.  ``commands`` must be a stored table
    with the columns ``part`` and ``place``: a pipeline holds the same commands
    at every attempt, and one whose mark is there is skipped.  So a task, job
    or batch that fails midway and is repeated under the same ``delivery``
    leaves each command applied once, also those that are not idempotent.
    """
    def send_pipelines(rows) -> None:
        client = client_factory()
        try:
            for (part, number), pipeline in groupby(rows, lambda r: (r["part"], r["place"] // pipeline_size)):
                mark = f"{delivery}:{part}:{number}"
                if not client.marked([mark]):
                    client.send([{k: v for k, v in r.asDict().items() if k not in ("part", "place")} for r in pipeline], mark)
        finally:
            client.close()

    # rows of one pipeline share a key, so they meet in one task however the table is split
    key = F.floor(F.col("place") / pipeline_size)
    commands.repartition("part", key).sortWithinPartitions("part", "place").foreachPartition(send_pipelines)


def numbered(commands: DataFrame) -> DataFrame:
    """``commands`` with ``part`` and ``place``, to be stored before they are sent."""
    number = F.monotonically_increasing_id()
    return commands.withColumns({"part": F.shiftright(number, 33), "place": number.bitwiseAND((1 << 33) - 1)})
