"""A reproducible shuffle of a corpus into shards, computed instead of stored.

Rows get global numbers 0..n-1 in key order.  A Feistel network over the
numbers, with cycle walking back into the range, is a keyed permutation:
every row's place in the shuffled corpus follows from its number and the
seed, and the row at any place can be computed by running it backwards.
Place modulo the number of shards is the shard, the quotient is the slot,
so shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import stored

ROUNDS = 6


def number_rows(df: DataFrame, order: list[str], partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``row_number`` 0..n-1 following ``order``; also return n.

    Rows are range-partitioned and written once; a row's number is its place
    in its partition plus the sizes of the partitions before it.  Only those
    sizes, one number a partition, pass through the driver.
    """
    parts = [df.sparkSession.conf.get("spark.sql.shuffle.partitions")] if partitions is None else [partitions]
    placed = df.repartitionByRange(int(parts[0]), *order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()), "row-numbers")
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()
    starts, total = [], 0
    for r in sizes:
        starts.append((r["_part"], total))
        total += r["n"]
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, "_part long, _start long"))
    numbered = placed.withColumn("_part", part).join(offsets, "_part")
    number = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn("row_number", number).drop("_part", "_start", "_at"), total


def _feistel(x: Column, left: int, right: int, seed: int) -> Column:
    """Permute 0..left*right-1: each round shifts one half by a hash of the other."""
    keys = F.array(*[F.lit(i) for i in range(ROUNDS)])
    start = F.struct(F.floor(x / F.lit(right)).cast("long").alias("a"), F.pmod(x, F.lit(right)).cast("long").alias("b"))

    def turn(s: Column, k: Column) -> Column:
        by_b, by_a = F.xxhash64(s["b"], k, F.lit(seed)), F.xxhash64(s["a"], k, F.lit(seed))
        even = F.pmod(k, F.lit(2)) == 0
        return F.struct(F.when(even, F.pmod(s["a"] + F.pmod(by_b, F.lit(left)), F.lit(left))).otherwise(s["a"]).cast("long").alias("a"),
                        F.when(even, s["b"]).otherwise(F.pmod(s["b"] + F.pmod(by_a, F.lit(right)), F.lit(right))).cast("long").alias("b"))

    return F.aggregate(keys, start, turn, lambda s: s["a"] * F.lit(right) + s["b"])


def permuted(spark: SparkSession, x: Column, n: int, seed: int) -> Column:
    """The place of number ``x`` (0..n-1) in the shuffle of n rows given by ``seed``.

    The network permutes a range of ceil(sqrt n) columns that is larger than
    n by less than its square root.  Numbers that land outside walk on until
    they return.  The longest walk is found beforehand by following the few
    numbers outside, so the expression has as many steps as are needed.
    """
    if n == 0:
        return x
    left = math.isqrt(n - 1) + 1
    right = -(-n // left)
    steps, outside = 1, spark.range(n, left * right).select(F.col("id").cast("long").alias("x"))
    while left * right > n and not outside.isEmpty():
        outside = spark.createDataFrame(
            outside.select(_feistel(F.col("x"), left, right, seed).alias("x")).where(F.col("x") >= n).collect(),
            "x long")
        steps += 1
    walk = F.sequence(F.lit(1), F.lit(steps))
    return F.aggregate(walk, x.cast("long"), lambda y, i: F.when((i > 1) & (y < n), y)
                       .otherwise(_feistel(y, left, right, seed)))


def shuffled_shards(df: DataFrame, order: list[str], shards: int = 8, seed: int = 17) -> DataFrame:
    """Add shard (0..shards-1) and slot (0.. without gaps) by a keyed permutation of all rows.

    ``order`` must tell rows apart for the result to be reproducible; rows
    equal in all of it are interchangeable.  Nulls sort first.  Shards
    differ by one row at most; an empty table gives no rows.
    """
    numbered, n = number_rows(df, order)
    place = permuted(df.sparkSession, F.col("row_number"), n, seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long")).drop("_place"))
