"""How long visitors stay, where they go, whether they return, and how many people they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.ordered import next_values, running_sum

P, D, V = "product_id", "day_start", "visitor_id"


def _given(ident: str) -> Column:
    """True unless the id is null, empty or spelled ``null``."""
    return F.coalesce(~F.col(ident).isin("", "null"), F.lit(False))


def visitor_sessions(visits: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Visits of one visitor, split where at least ``pause_seconds`` pass without any.

    Visits in one slot of ``pause_seconds`` always belong together, so they
    are merged first; what is ordered per visitor is at most one row a slot,
    however busy the visitor.
    """
    pause = pause_seconds * 1_000_000
    slots = visits.where(_given(V)).groupBy(V, F.floor(F.unix_micros("ts") / pause).alias("_slot")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.collect_set(P).alias("_products"))
    order = Window.partitionBy(V).orderBy("_slot")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    marked = slots.withColumn("_new", F.when(gap < pause, 0).otherwise(1))
    return marked.withColumn("_session", F.sum("_new").over(order)).groupBy(V, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("visits"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_products")))).cast("bigint").alias("products"),
    ).drop("_session")


def visitor_retention_daily(visits: DataFrame) -> DataFrame:
    """Visitors per product, the day they first came and the day they came (again)."""
    days = visits.select(P, V, D).distinct()
    first = days.withColumn("first_day", F.min(D).over(Window.partitionBy(P, V)))
    return first.groupBy(P, "first_day", D).agg(F.count(F.lit(1)).alias("visitors"))


def product_people_daily(visits: DataFrame) -> DataFrame:
    """People per product and local day next to distinct visitor ids.

    A visitor id and an account of one visit are the same person, and so are
    all ids linked through any chain of visits.
    """
    links = visits.where(_given(V) & _given("active_user")).select(F.col(V).alias("a"), F.col("active_user").alias("b"))
    person = connected_components(links).select(F.col("node").alias(V), F.col("root").alias("_person"))
    seen = visits.select(P, D, V).distinct().join(person, V, "left")
    who = F.when(_given(V), F.coalesce("_person", V))
    # visitor ids of one person meet before the count, so that a busy day is not one group
    people = seen.groupBy(P, D, who.alias("_who")).agg(F.count(V).alias("_ids"))
    return people.groupBy(P, D).agg(F.count("_who").alias("people"), F.sum("_ids").alias("uv"))


def product_journeys(visits: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """How often visitors move from one product to another within a session, enter at one or leave from one.

    Sessions are those of :func:`visitor_sessions`; ``(start)`` and ``(end)``
    stand for their outside.  ``visits`` is read several times, so pass stored
    rows.  A busy visitor's visits are ordered minute by minute.
    """
    order = ["ts", "arrived_at", "topic", "partition", "offset"]
    steps = visits.where(_given(V)).select(V, P, *order, F.floor(F.unix_seconds("ts") / 60).alias("_minute"))
    nxt = next_values(steps, [V], order, "_minute", [P, "ts"])
    same = F.unix_micros("next_ts") - F.unix_micros("ts") < pause_seconds * 1_000_000

    def move(origin: Column, target: Column) -> Column:
        return F.struct(origin.alias("from_product"), target.alias("to_product"))

    here, there, start, end = F.col(P), F.col(f"next_{P}"), F.lit("(start)"), F.lit("(end)")
    moves = (F.when(F.col("next_ts").isNull(), F.array(move(here, end)))
             .when(~same, F.array(move(here, end), move(start, there)))
             .when(here != there, F.array(move(here, there))))
    first = steps.groupBy(V).agg(F.min_by(P, F.struct(*order)).alias("_to"))
    made = nxt.select(V, F.explode(moves).alias("_m")).select(V, "_m.*").unionByName(
        first.select(V, start.alias("from_product"), F.col("_to").alias("to_product")))
    per_visitor = made.groupBy("from_product", "to_product", V).agg(F.count(F.lit(1)).alias("_n"))
    return per_visitor.groupBy("from_product", "to_product").agg(
        F.sum("_n").alias("moves"), F.count(F.lit(1)).alias("visitors"))


def product_sets(visits: DataFrame) -> DataFrame:
    """How many visitors use exactly the same set of products: ``products`` (sorted) and ``visitors``."""
    used = visits.where(_given(V)).groupBy(V).agg(F.array_sort(F.collect_set(P)).alias("products"))
    return used.groupBy("products").agg(F.count(F.lit(1)).alias("visitors"))


def product_audience_overlap(sets: DataFrame) -> DataFrame:
    """Visitors shared by each pair of products, next to those of each, from :func:`product_sets`.

    Pairs are formed once for each different set of products, not for each
    visitor.
    """
    totals = sets.select(F.explode("products").alias("product"), "visitors").groupBy("product").agg(
        F.sum("visitors").alias("total"))
    later = F.slice("products", F.col("_at") + 2, F.size("products"))
    pairs = sets.select("products", "visitors", F.posexplode("products").alias("_at", "product_a")).select(
        "product_a", F.explode(later).alias("product_b"), "visitors")
    shared = pairs.groupBy("product_a", "product_b").agg(F.sum("visitors").alias("shared"))
    for side in ("a", "b"):
        total = totals.select(F.col("product").alias(f"product_{side}"), F.col("total").alias(f"visitors_{side}"))
        shared = shared.join(total, f"product_{side}")
    return shared.select("product_a", "product_b", "shared", "visitors_a", "visitors_b")


def online_by_minute(sessions: DataFrame) -> DataFrame:
    """Visitors with a session open in each minute, and the most sessions open at one instant of it.

    Sessions add one where they start and take one away after they end, so
    each costs a few rows however long it lasts.  Running sums over the
    minutes give the counts, and minutes in which nothing changes repeat the
    last one.
    """
    minute = F.floor(F.col("_us") / 60_000_000)
    ends = sessions.select(F.unix_micros("session_start").alias("_from"), F.unix_micros("session_end").alias("_to"))
    changes = ends.select(F.inline(F.array(
        F.struct(F.col("_from").alias("_us"), F.lit(1).alias("_in"), F.lit(0).alias("_out")),
        F.struct(F.col("_to").alias("_us"), F.lit(0).alias("_in"), F.lit(1).alias("_out")))))
    instants = changes.groupBy("_us").agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out")).withColumn(
        "_minute", minute)
    # A session that ends is still open at that instant.
    so_far = F.sum(F.col("_in") - F.col("_out")).over(Window.partitionBy("_minute").orderBy("_us"))
    opened = instants.withColumn("_top", so_far + F.col("_out")).groupBy("_minute").agg(
        F.sum(F.col("_in") - F.col("_out")).alias("_net"), F.max("_top").alias("_top"), F.lit(0).alias("_visitors"))

    # Sessions of one visitor may meet in a minute, which then belongs to the earlier one.
    spans = sessions.select(V, F.floor(F.unix_seconds("session_start") / 60).alias("_a"),
                            F.floor(F.unix_seconds("session_end") / 60).alias("_b"), "session_start")
    earlier = F.lag("_b").over(Window.partitionBy(V).orderBy("session_start"))
    spans = spans.withColumn("_a", F.greatest("_a", earlier + 1))
    present = spans.select(F.inline(F.array(
        F.struct(F.col("_a").alias("_minute"), F.lit(1).alias("_visitors")),
        F.struct((F.col("_b") + 1).alias("_minute"), F.lit(-1).alias("_visitors"))))).groupBy("_minute").agg(
        F.lit(0).alias("_net"), F.lit(0).alias("_top"), F.sum("_visitors").alias("_visitors"))

    minutes = opened.unionByName(present).groupBy("_minute").agg(
        F.sum("_net").alias("_net"), F.max("_top").alias("_top"), F.sum("_visitors").alias("_visitors")).withColumn(
        "_day", F.floor(F.col("_minute") / 1440))
    counted = running_sum(minutes, [], ["_minute"], "_day", "_net", "_open")
    counted = running_sum(counted, [], ["_minute"], "_day", "_visitors", "visitors")
    counted = next_values(counted, [], ["_minute"], "_day", ["_minute"])
    last = F.coalesce(F.col("next__minute"), F.col("_minute") + 1) - 1
    filled = counted.where("visitors > 0").withColumn("_m", F.explode(F.sequence("_minute", last)))
    before = F.col("_open") - F.col("_net")
    peak = F.when(F.col("_m") == F.col("_minute"), before + F.greatest("_top", F.lit(0))).otherwise(F.col("_open"))
    return filled.select((F.col("_m") * 60).alias("minute_start"), "visitors", peak.alias("peak"))
