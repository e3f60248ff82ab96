"""IP range lookup and province codes, as joins to dimension tables.

A bare ``BETWEEN`` join plans as a nested loop.  Every range is therefore
exploded over the /16 blocks it touches, and the lookup becomes an equi-join
on the block plus the range test: a hash join that is broadcast when the
exploded table is small.  Ranges must not overlap (a visit would match
twice); :func:`validate_ip_ranges` fails the job otherwise.  Because ranges
are disjoint, the exploded table has at most ``ranges + 65536`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.ipv4 import ip_bucket, ipv4_octets, octets_to_long
from footfall.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small

MAX_IPV4 = 4294967295
GEO_COLUMNS = ["country", "region_name", "city"]


def _by_block(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches)."""
    return ranges.withColumn(
        "bucket", F.explode(F.sequence(ip_bucket(F.col("ip_start")), ip_bucket(F.col("ip_end"))))
    )


def validate_ip_ranges(ranges: DataFrame) -> None:
    """Fail unless every range has ``0 <= ip_start <= ip_end <= 2^32-1`` and none overlap.

    Overlap is tested per /16 block: two ranges that overlap share a block,
    and within a block sorted by start some neighbouring pair overlaps.
    """
    bad = ranges.where(
        F.col("ip_start").isNull() | F.col("ip_end").isNull()
        | (F.col("ip_start") > F.col("ip_end"))
        | (F.col("ip_start") < 0) | (F.col("ip_end") > MAX_IPV4)
    ).select("ip_start", "ip_end").limit(1).collect()
    if bad:
        raise ValueError(f"invalid IP range {tuple(bad[0])}: need 0 <= ip_start <= ip_end <= {MAX_IPV4}")
    w = Window.partitionBy("bucket").orderBy("ip_start", "ip_end")
    overlap = (
        _by_block(ranges.select("ip_start", "ip_end"))
        .withColumn("prev_end", F.lag("ip_end").over(w))
        .where(F.col("prev_end") >= F.col("ip_start"))
        .select("prev_end", "ip_start").limit(1).collect()
    )
    if overlap:
        raise ValueError(f"overlapping IP ranges: one ends at {overlap[0][0]}, the next starts at {overlap[0][1]}")


def range_index(ranges: DataFrame, validate: bool = True,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The lookup side: validated ranges keyed by /16 block, broadcast when small."""
    if validate:
        validate_ip_ranges(ranges)
    index = _by_block(ranges.select("ip_start", "ip_end", *GEO_COLUMNS))
    return broadcast_if_small(index, max_broadcast_rows)


def locate(df: DataFrame, index: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add country, region_name and city of the range holding the trimmed address.

    Non-IPv4 text and addresses no range covers get empty strings.
    """
    r = index.select(
        F.col("bucket").alias("_r_bucket"), F.col("ip_start").alias("_r_start"),
        F.col("ip_end").alias("_r_end"),
        *[F.col(c).alias(f"_r_{c}") for c in GEO_COLUMNS],
    )
    d = (
        df.withColumn("_octets", ipv4_octets(F.trim(F.col(ip_col))))
        .withColumn("_ip", octets_to_long(F.col("_octets")))
        .drop("_octets")
        .withColumn("_bucket", ip_bucket(F.col("_ip")))
    )
    cond = (F.col("_bucket") == F.col("_r_bucket")) & F.col("_ip").between(F.col("_r_start"), F.col("_r_end"))
    joined = d.join(r, cond, "left")
    found = F.col("_r_start").isNotNull()
    out = joined
    for c in GEO_COLUMNS:
        out = out.withColumn(c, F.when(found, F.col(f"_r_{c}")).otherwise(F.lit("")))
    return out.drop("_ip", "_bucket", "_r_bucket", "_r_start", "_r_end", *[f"_r_{c}" for c in GEO_COLUMNS])


def province_table(provinces: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Province codes keyed by region name, broadcast when small."""
    return broadcast_if_small(provinces.select("province", "region_name"), max_broadcast_rows)


def province_code(df: DataFrame, codes: DataFrame, addr_col: str = "remote_addr") -> DataFrame:
    """Add ``province``: the code of an exactly equal region name, null if none.

    A record without an address gets the empty string.
    """
    c = codes.select(F.col("region_name").alias("_p_region"), F.col("province").alias("_p_code"))
    joined = df.join(c, F.col("region_name") == F.col("_p_region"), "left")
    prov = F.when(F.col(addr_col) == "", F.lit("")).otherwise(F.col("_p_code"))
    return joined.withColumn("province", prov).drop("_p_region", "_p_code")


def province_name(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``region_name`` for an exactly equal province code, null if none."""
    c = codes.select(F.col("province").alias("_p_code"), F.col("region_name").alias("region_name"))
    return df.join(c, F.col("province") == F.col("_p_code"), "left").drop("_p_code")


def location_label(country, region_name, city):
    """``country~region~city``, or empty when the address was not located."""
    unlocated = (country == "") & (region_name == "") & (city == "")
    return F.when(unlocated, F.lit("")).otherwise(F.concat_ws("~", country, region_name, city))
