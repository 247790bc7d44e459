"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

FEED_TABLES = ("stg_customers", "stg_products", "stg_orders", "stg_orderlines",
               "line_changes", "offline_changes", "price_updates")


def normalize(value):
    """A hashable, type-neutral form of one value (Spark and DuckDB return different types)."""
    if isinstance(value, decimal.Decimal):
        return ("num", value.normalize() if value == value else value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int,)):
        return ("num", decimal.Decimal(value).normalize())
    if isinstance(value, float):
        return ("num", decimal.Decimal(repr(round(value, 6))).normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, dt.date):
        return ("date", value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return (f"spark={sum(a.values())} duckdb={sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
