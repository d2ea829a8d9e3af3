"""Helpers for the tests: test data folders, a DuckDB connection and row comparison."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("receipt_lines", "catalog", "catalog_feed", "members", "outlets", "store_areas")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_df(df) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets, floats compared to 6 decimals."""
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}")
