"""Helpers to compare Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

VIEWS = ("shop_events", "log_lines", "topic_records", "alert_puts")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(value):
    """A hashable, order-independent form of one value."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(result: DataFrame, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert that ``result`` holds exactly the rows of ``sql``; returns the row count."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert result.columns == columns, (result.columns, columns)
    got = [norm(tuple(r)) for r in result.collect()]
    want = [norm(tuple(r)) for r in expected]
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)
