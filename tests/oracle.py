"""Helpers to compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def canon(value, digits: int = 9):
    """A hashable, engine-independent form of a result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Row):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    return value


def duck_rows(data_dir: str, statement: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(statement).fetchall()


def compare(spark_rows, duck_result, digits: int = 9) -> str | None:
    """None when both hold the same multiset of rows, else a short description."""
    a = Counter(canon(tuple(r), digits) for r in spark_rows)
    b = Counter(canon(tuple(r), digits) for r in duck_result)
    if a == b:
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; only spark: {only_a}; only duckdb: {only_b}"
