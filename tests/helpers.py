"""Comparison helpers for tests: rows as sorted multisets, and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb


def _instant(value):
    """Datetimes as naive UTC: Spark gives local wall time, DuckDB aware instants."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _normal(row) -> tuple:
    return tuple(_instant(v) for v in row)


def _sort_key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    """All rows of a Spark DataFrame as tuples, sorted."""
    return sorted((_normal(r) for r in df.collect()), key=_sort_key)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over Parquet views named after ``tables``, sorted."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((_normal(r) for r in rows), key=_sort_key)
