"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

SOURCE_TABLES = ("airport", "partner_airport", "airline", "flight", "airport_revision", "booking", "table_commit")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, source_dir: str, sql: str) -> str | None:
    """None when both sides hold the same columns and the same rows; else a description."""
    cols, rows = duck(source_dir, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    b = Counter(tuple(norm(x) for x in r) for r in rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}; spark only {only_a}; duckdb only {only_b}"
