"""Helpers for tests: locating test data, DuckDB views, and comparing result tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["action_log", "ip_ranges", "provinces", "sensor_feed", "product_user_feed", "roster_lines",
          "serving_writes", "documents"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return int(v.value // 1000)
    if hasattr(v, "timestamp") and hasattr(v, "year"):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if type(v).__module__ == "numpy":
        return _norm(v.item())
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return sdf.columns, [tuple(r) for r in sdf.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


def diff(spark_result: list[tuple], duck_result: list[tuple]) -> tuple[int, int, list]:
    """Rows only in Spark, rows only in DuckDB, and a few examples of each."""
    a, b = rows_of(spark_result), rows_of(duck_result)
    only_a, only_b = a - b, b - a
    return sum(only_a.values()), sum(only_b.values()), list(only_a)[:3] + list(only_b)[:3]
