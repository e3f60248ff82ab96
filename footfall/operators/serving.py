"""Keyed serving tables maintained from a write log.

The write log holds one row per command sent to a key-value serving store
(``batch_id, seq, command, key, field, value, written_at, ttl_seconds``).
Each operator folds the writes of one command into a keyed snapshot table
with ordinary aggregations: "latest" is the greatest ``(written_at, seq)``,
so ``max_by`` over that pair replaces an in-place update, and a replayed
delivery batch (rows with an equal ``seq``) changes nothing.  Aggregations
run partially before the shuffle, so a hot key does not land whole on one
task; list positions and expiry lives use the block-wise ordered helpers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.strings import parse_finite_decimal, trim_controls
from footfall.operators.ordered import across_blocks, rank_within
from footfall.session import materialize

# Commands that write data into a key (PUBLISH only sends a message).
DATA_COMMANDS = ["SADD", "SET", "HSET", "ZADD", "RPUSH", "LPUSH", "PFADD"]
ORDER_BLOCK_SECONDS = 10


def is_command(*names: str) -> Column:
    """True when the command, upper-cased, equals one of ``names`` exactly."""
    return F.upper(F.col("command")).isin(*names)


def _latest(*cols: str) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("written_at", "seq"))


def _block() -> Column:
    return F.floor(F.col("written_at") / ORDER_BLOCK_SECONDS)


def merge_set_members(writes: DataFrame) -> DataFrame:
    """Set members per key with first and last add time and the number of adds."""
    adds = writes.where(is_command("SADD") & F.col("value").isNotNull())
    return adds.groupBy("key", F.col("value").alias("member")).agg(
        F.min("written_at").alias("first_added"), F.max("written_at").alias("last_added"),
        F.count_distinct("seq").alias("writes"))


def upsert_latest_value(writes: DataFrame) -> DataFrame:
    """Latest SET value per key with its time, sequence and expiry."""
    sets = writes.where(is_command("SET") & F.col("value").isNotNull())
    latest = sets.groupBy("key").agg(_latest("value", "written_at", "seq", "ttl_seconds").alias("w"))
    return latest.select("key", "w.value", "w.written_at", "w.seq", "w.ttl_seconds")


def field_writes(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """HSET writes split into usable ones and rejects without a collection name."""
    hset = writes.where(is_command("HSET"))
    return hset.where(F.col("key") != ""), hset.where(F.col("key") == "").dropDuplicates(["seq"])


def upsert_fields(writes: DataFrame) -> DataFrame:
    """Latest value per field of each named collection (HSET)."""
    good, _ = field_writes(writes)
    good = good.where(F.col("field").isNotNull() & F.col("value").isNotNull())
    latest = good.groupBy("key", "field").agg(_latest("value", "written_at").alias("w"))
    return latest.select("key", "field", "w.value", "w.written_at")


def score_writes(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ZADD writes with a parsed ``score``, split into valid ones and rejects."""
    z = writes.where(is_command("ZADD")).withColumn("score", parse_finite_decimal(trim_controls(F.col("value"))))
    ok = F.col("field").isNotNull() & F.col("score").isNotNull()
    return z.where(ok), z.where(~ok).dropDuplicates(["seq"])


def upsert_scores(writes: DataFrame) -> DataFrame:
    """Latest valid score per sorted-set member (ZADD); invalid writes never overwrite."""
    good, _ = score_writes(writes)
    latest = good.groupBy("key", F.col("field").alias("member")).agg(_latest("score", "written_at").alias("w"))
    return latest.select("key", "member", "w.score", "w.written_at")


def append_ordered(writes: DataFrame) -> DataFrame:
    """Final per-key lists after RPUSH (tail) and LPUSH (head) writes in time order.

    LPUSH writes end up first, latest first; RPUSH writes follow in order.
    Counting time backwards for the former puts both into one order, so a
    single block-wise ranking gives the positions, and a long hot list is
    dealt over many tasks.
    """
    pushes = writes.where(is_command("RPUSH", "LPUSH") & F.col("value").isNotNull())
    side = F.when(F.upper("command") == "LPUSH", -1).otherwise(1)
    pushes = materialize(pushes.select("key", "value", "seq", (F.col("written_at") * side).alias("_o1"), (F.col("seq") * side).alias("_o2"),
                                       (_block() * side + F.when(side == 1, 1 << 40).otherwise(0)).alias("_blk"))
                         .dropDuplicates(["seq"]))
    ranked = rank_within(pushes, ["key"], ["_o1", "_o2"], "_blk", out="_rank")
    return ranked.select("key", (F.col("_rank") - 1).alias("position"), "value", "seq")


def key_sketches(writes: DataFrame, lg_k: int = 12) -> DataFrame:
    """One stored distinct-value sketch per key and delivery batch (PFADD)."""
    adds = writes.where(is_command("PFADD") & F.col("value").isNotNull())
    return adds.groupBy("key", "batch_id").agg(F.hll_sketch_agg("value", lg_k).alias("sketch"))


def merge_key_sketches(stored: DataFrame) -> DataFrame:
    """Merge stored sketches per key and report each key's estimate."""
    merged = stored.groupBy("key").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("key", F.hll_sketch_estimate("sketch").alias("estimate"))


def publish_channels(writes: DataFrame) -> DataFrame:
    """Published messages per channel with their 1-based rank in write order."""
    pubs = writes.where(is_command("PUBLISH")).select(
        F.col("key").alias("channel"), "seq", "written_at", F.col("value").alias("message")).dropDuplicates(["seq"])
    ranked = rank_within(pubs.withColumn("_blk", _block()), ["channel"], ["written_at", "seq"], "_blk", out="rank")
    return ranked.select("channel", "seq", "written_at", "message", "rank")


def default_as_of(writes: DataFrame) -> Column:
    """The greatest ``written_at`` of the log, as a scalar subquery."""
    return writes.select(F.max("written_at")).scalar()


def life_blocks(writes: DataFrame, unique: bool = False) -> DataFrame:
    """What :func:`current_lives` must know of each key's writes in each block of time.

    Every write sets the key's expiry to ``written_at + ttl_seconds``, and a
    write at or after the expiry set by the one before starts a new life.
    Within a block that depends on its own writes only, so blocks can be
    stored and combined later.  ``first`` is the time of the first write and
    ``head`` the number of writes before the first new life; ``start`` and
    ``last`` are the start (null if the block starts no life itself) and the
    number of writes of the last life; ``expires_at`` and ``written_at`` come
    from the last write.  ``unique`` says that no write is repeated, whatever
    its ``seq``.
    """
    data = writes.where(is_command(*DATA_COMMANDS)).select(
        "key", "seq", "written_at", (F.col("written_at") + F.col("ttl_seconds")).alias("_exp"), _block().alias("block"))
    order = Window.partitionBy("key", "block").orderBy("written_at", "seq")
    new = F.coalesce(F.col("written_at") >= F.lag("_exp").over(order), F.lit(False)).cast("int")
    lives = (data if unique else data.dropDuplicates(["seq"])).withColumn("_new", new).withColumn("_life", F.sum("_new").over(order))
    each = lives.groupBy("key", "block", "_life").agg(
        F.min("written_at").alias("_start"), F.count(F.lit(1)).alias("_n"), _latest("_exp", "written_at").alias("_end"))
    return each.groupBy("key", "block").agg(
        F.min("_start").alias("first"), F.min_by("_n", "_life").alias("head"),
        F.max_by(F.when(F.col("_life") > 0, F.col("_start")), "_life").alias("start"), F.max_by("_n", "_life").alias("last"),
        F.max_by("_end", "_life").alias("_end")).select(
            "key", "block", "first", "head", "start", "last", F.col("_end._exp").alias("expires_at"), "_end.written_at")


def current_lives(blocks: DataFrame) -> DataFrame:
    """The last life of every key, from all its :func:`life_blocks`: start, expiry and number of writes."""
    blocks = materialize(blocks)
    for value, kind, out in (("expires_at", "last", "_expired"), ("head", "sum", "_earlier")):
        blocks = blocks.join(across_blocks(blocks.select("key", "block", value), ["key"], "block", value, kind, out=out), ["key", "block"])
    starts = F.when(F.col("start").isNotNull() | F.col("_expired").isNull() | (F.col("first") >= F.col("_expired")), F.col("block"))
    life = F.struct(F.coalesce("start", "first").alias("life_start"), (F.col("last") - F.col("head") - F.col("_earlier")).alias("more"))
    # heads of the blocks behind the one where the life starts belong to it too
    return blocks.groupBy("key").agg(
        F.max_by(life, starts).alias("_life"), F.max_by("expires_at", "block").alias("expires_at"), F.sum("head").alias("_heads")).select(
            "key", "_life.life_start", "expires_at", (F.col("_life.more") + F.col("_heads")).alias("writes"))


def expire_keys(writes: DataFrame, as_of: int | Column | None = None, unique: bool = False) -> DataFrame:
    """Keys alive at ``as_of``, with the start, expiry and write count of their current life.

    A lapsed key loses everything written before; see :func:`life_blocks`.
    """
    cutoff = default_as_of(writes) if as_of is None else F.lit(as_of) if isinstance(as_of, int) else as_of
    lives = current_lives(life_blocks(writes.where(F.col("written_at") <= cutoff), unique))
    return lives.where(cutoff < F.col("expires_at"))


def _live(writes: DataFrame, as_of: int | None, unique: bool) -> tuple[DataFrame, DataFrame]:
    """Keys alive at ``as_of``, and the writes of their current lives.

    The live keys are stored first: with plain rows on both sides of the
    join, adaptive execution can split the writes of a hot key over tasks.
    """
    cutoff = default_as_of(writes) if as_of is None else F.lit(as_of)
    alive = materialize(expire_keys(writes, cutoff, unique).select("key", "life_start", "expires_at"))
    current = writes.where(F.col("written_at") <= cutoff).join(alive, "key").where(
        F.col("written_at") >= F.col("life_start"))
    return alive, current.select(*writes.columns)


def serving_snapshot(writes: DataFrame, as_of: int | None = None, unique: bool = False) -> DataFrame:
    """What a reader sees at ``as_of``: live set members and live string values."""
    alive, current = _live(writes, as_of, unique)
    sets = merge_set_members(current).select("key", F.lit("set").alias("kind"), F.col("member").alias("value"))
    strings = upsert_latest_value(current).select("key", F.lit("string").alias("kind"), "value")
    return sets.unionByName(strings).join(alive, "key").select("key", "kind", "value", "expires_at")


def store_contents(writes: DataFrame, as_of: int | None = None) -> DataFrame:
    """Every item that the store holds at ``as_of``, whatever the type of its key.

    ``item`` is the set or sorted-set member, the hash field or the list
    position, and empty for strings and sketches; ``value`` is null for sets,
    the score as it was written for sorted sets, and the estimated number of
    distinct values for sketches.
    """
    alive, current = _live(writes, as_of, unique=False)
    current = materialize(current)
    scores = score_writes(current)[0].groupBy("key", "field").agg(_latest("value").alias("w"))
    estimates = merge_key_sketches(key_sketches(current))
    nothing, no_item = F.lit(None), F.lit("")
    kinds = [
        ("set", merge_set_members(current), F.col("member"), nothing),
        ("string", upsert_latest_value(current), no_item, F.col("value")),
        ("hash", upsert_fields(current), F.col("field"), F.col("value")),
        ("zset", scores, F.col("field"), F.col("w.value")),
        ("list", append_ordered(current), F.col("position"), F.col("value")),
        ("sketch", estimates, no_item, F.col("estimate")),
    ]
    items = [rows.select("key", F.lit(kind).alias("kind"), item.cast("string").alias("item"),
                         value.cast("string").alias("value")) for kind, rows, item, value in kinds]
    return reduce(DataFrame.unionByName, items).join(alive, "key").select("key", "kind", "item", "value", "expires_at")
