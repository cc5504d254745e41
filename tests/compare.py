"""Multiset comparison of a Spark result with an independent DuckDB query."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("log_files", "weather_lines", "session_lines", "events", "customer", "nation")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5) -> list[str]:
    """Differences between the two results as a short list of messages."""
    a = normalized(spark_rows(spark_df))
    b = normalized(duckdb_rows(sql, tables_dir))
    if a == b:
        return []
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"spark rows={len(a)} check rows={len(b)}",
            *[f"only spark: {r}" for r in only_a], *[f"only check SQL: {r}" for r in only_b]]
