"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("discharges", "feed_lines", "risk_scores", "facilities")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, places: int = 9) -> tuple[Counter, Counter]:
    """Rows only in Spark, rows only in SQL (both empty when the results agree)."""
    a = rows_of_spark(spark_df, places)
    b = rows_of_sql(con, sql, places)
    return a - b, b - a
