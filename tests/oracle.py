"""Compare a Spark result with an independent DuckDB statement over the same
raw log tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

RAW_TABLES = ("power_log", "power_log_alt", "weather_log")


def data_dir(size: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row):
    def part(v):
        if v is None:
            return (0, 0, "")
        if isinstance(v, bool):
            return (1, int(v), "")
        if isinstance(v, int):
            return (1, v, "")
        if isinstance(v, float):
            return (1, round(v, 6), "")
        return (2, 0, str(v))

    return tuple(part(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_df, sql: str, folder: str, *, ordered: bool = False, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the statement's result; empty when equal."""
    columns, expected = duckdb_rows(sql, folder)
    problems = []
    if list(spark_df.columns) != columns:
        problems.append(f"columns {spark_df.columns} != {columns}")
        return problems
    actual = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    expected = [tuple(_norm(v) for v in row) for row in expected]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, b) in enumerate(zip(actual, expected)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} != duckdb {b}")
            if len(problems) > 5:
                break
    return problems
