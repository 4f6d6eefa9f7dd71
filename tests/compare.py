"""Result comparison helpers: a Spark DataFrame against DuckDB SQL, or
against another DataFrame, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

PROJECT_TABLES = [
    "trip_files", "trip_rows", "region_dim", "datasource_dim", "trip_group_dim",
    "area_polygons", "report_requests",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual == expected:
        return
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    raise AssertionError(
        f"rows differ: {sum(actual.values())} actual vs {sum(expected.values())} expected\n"
        f"missing: {missing}\nextra: {extra}"
    )
