"""Comparing Spark results with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("manifest", "manifest_csv", "model_weights", "model_outputs", "scoring_requests")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
        cursor = con.execute(sql)
        names = [d[0] for d in cursor.description]
        return names, cursor.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "nan") if math.isnan(value) else (1, f"{round(value, 6):+.6f}")
    if isinstance(value, bool):
        return (2, str(int(value)))
    if isinstance(value, int):
        return (2, f"{value:+025d}")
    if isinstance(value, tuple):
        return (3, tuple(_key(v) for v in value))
    return (4, str(value))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """Same column names and the same multiset of rows (floats within 1e-9)."""
    names, expected = duckdb_rows(sql, tables_dir)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    want.sort(key=lambda r: tuple(_key(v) for v in r))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
