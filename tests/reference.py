"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["chart_polls", "trend_messages", "trend_observations"]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(base_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, sql: str, base_dir: str) -> tuple[bool, str]:
    """Compare as multisets of rows; column names must match in order."""
    names, expected = duckdb_rows(sql, base_dir)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != names:
        return False, f"columns differ: spark {spark_df.columns} duckdb {names}"
    got, want = bag(got_rows), bag(expected)
    if got == want:
        return True, f"{len(got_rows)} rows"
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return False, (
        f"spark {len(got_rows)} rows, duckdb {len(expected)} rows; "
        f"only in duckdb: {missing}; only in spark: {extra}"
    )
