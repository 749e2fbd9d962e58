"""Run reference SQL in DuckDB and compare results with Spark DataFrames, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["run_specs", "geocode_responses", "forecast_responses", "raw_hourly", "observations", "known_locations"]


def duck(root: str, variables: dict | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    for key, value in (variables or {}).items():
        con.execute(f"SET VARIABLE {key} = {value}")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    return [tuple(r) for r in rel.fetchall()], [d[0] for d in rel.description]


def diff(spark_df, con, sql, limit: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows and column names, else a report."""
    s_rows = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    if list(spark_df.columns) != d_cols:
        return f"columns differ: spark={spark_df.columns} duckdb={d_cols}"
    s, d = normalized(s_rows), normalized(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (
        f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}\n"
        f"  only in spark: {only_s}\n  only in duckdb: {only_d}"
    )
