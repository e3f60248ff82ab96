"""People roster: parsing, routing by name length and merging the branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.strings import parse_int32, parse_int64, split_dropping_trailing, trim_controls

LONG_ROUTE, SHORT_ROUTE = "longName", "lowName"
LONG_NAME_CHARS = 4


def parse_people(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``name,address,id,time_stamp`` lines into typed rows, plus rejects.

    At least four fields are needed (extras ignored); the id must fit 32
    bits and the time stamp 64 bits.
    """
    f = roster.withColumn("_f", split_dropping_trailing(F.col("line"), ","))
    parsed = f.select(
        "line_no", "line", F.size("_f").alias("_n"),
        trim_controls(F.get("_f", 0)).alias("name"), trim_controls(F.get("_f", 1)).alias("address"),
        parse_int32(trim_controls(F.get("_f", 2))).alias("id"),
        parse_int64(trim_controls(F.get("_f", 3))).alias("time_stamp"),
    )
    ok = (F.col("_n") >= 4) & F.col("id").isNotNull() & F.col("time_stamp").isNotNull()
    return (parsed.where(ok).select("line_no", "name", "address", "id", "time_stamp"),
            parsed.where(~ok).select("line_no", "line"))


def route(people: DataFrame) -> DataFrame:
    """Tag each person ``longName`` (more than 4 characters) or ``lowName``."""
    return people.withColumn(
        "route", F.when(F.char_length("name") > LONG_NAME_CHARS, LONG_ROUTE).otherwise(SHORT_ROUTE))


def branch(routed: DataFrame, name: str) -> DataFrame:
    """One branch of the split."""
    return routed.where(F.col("route") == name)


def merge_branches(long_names: DataFrame, short_names: DataFrame) -> DataFrame:
    """Both branches in one output with a level label, duplicates kept."""
    return long_names.select("line_no", "name", F.lit("high").alias("level")).unionByName(
        short_names.select("line_no", "name", F.lit("low").alias("level")))
