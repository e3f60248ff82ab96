"""Block-wise ordered helpers equal plain window functions, whatever the block size."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.ordered import min_after, next_values, previous_values, rank_within, running_max_before, running_sum


def data(spark, seed=3, n=400):
    rnd = random.Random(seed)
    rows = [(rnd.choice("ab"), i, rnd.randrange(0, 200), rnd.randrange(-50, 50)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, seq bigint, t bigint, v bigint")
    return df.withColumn("blk", F.floor(F.col("t") / 17))


def test_helpers_equal_plain_windows(spark):
    df = data(spark)
    order = ["t", "seq"]
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select(
        "seq", F.lag("v").over(w).alias("prev"), F.lead("v").over(w).alias("next"),
        F.row_number().over(w).alias("rank"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("maxb"),
        F.min("v").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("mina"),
    )
    for sb in (2, 4096):
        got = previous_values(df, ["k"], order, "blk", ["v"], prefix="p_", super_block=sb)
        got = next_values(got, ["k"], order, "blk", ["v"], prefix="n_", super_block=sb)
        got = rank_within(got, ["k"], order, "blk", out="rank", super_block=sb)
        got = running_sum(got, ["k"], order, "blk", "v", out="run", super_block=sb)
        got = running_max_before(got, "v", order, "blk", keys=["k"], out="maxb", super_block=sb)
        got = min_after(got, ["k"], order, "blk", "v", out="mina", super_block=sb)
        got = got.select("seq", F.col("p_v").alias("prev"), F.col("n_v").alias("next"), "rank", "run", "maxb", "mina")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), sb


def test_global_running_max_in_two_levels(spark):
    df = data(spark, seed=5, n=300).withColumn("blk", F.col("seq"))  # one row per block
    want = df.select("seq", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got = running_max_before(df, "v", ["seq"], "blk", out="m", super_block=7).select("seq", "m")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
