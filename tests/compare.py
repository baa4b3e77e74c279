"""Comparing a Spark result with the same report computed by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["tenants", "staff", "properties", "professionals", "companies", "engagements",
          "books", "book_copies", "students", "loans", "code_lists", "salary_bands"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else f"{v:f}".rstrip("0")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, bool, int, str)):
        return v
    return str(v)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str) -> int:
    """The Spark DataFrame and the SQL return the same columns and the same rows in any order."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    left, right = normalised(spark_rows), normalised(duck)
    if left != right:
        only_spark = [r for r in left if r not in set(right)][:5]
        only_duck = [r for r in right if r not in set(left)][:5]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; spark only {only_spark}; "
                             f"duckdb only {only_duck}")
    return len(left)
