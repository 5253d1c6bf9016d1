"""Comparing a Spark result with reference SQL run in DuckDB over the same
tables (each table registered as a view under its own name)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["timed_orders", "sensor_readings", "sensor_lines", "traffic_lines",
          "topic_messages", "text_lines", "word_weights", "basket_orders",
          "students", "student_signups"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff(spark_df, sql: str, data_dir: str) -> tuple[list, list]:
    """Rows only in the Spark result, and rows only in the SQL result."""
    got = normalise(spark_df.collect())
    want = normalise(duck(data_dir).execute(sql).fetchall())
    from collections import Counter
    g, w = Counter(got), Counter(want)
    return sorted((g - w).elements(), key=repr), sorted((w - g).elements(), key=repr)
