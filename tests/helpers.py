"""Helpers for tests: comparing a job's rows with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("universe", "price_bars", "company_payloads", "statement_wide", "statement_lines", "news_items",
          "news_feeds", "bronze_files")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, root: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a DataFrame's rows and the SQL's rows (as multisets); empty when equal."""
    cols, expected = duckdb_rows(root, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    got = normalized([tuple(r) for r in df.collect()])
    want = normalized(expected)
    missing, extra = want - got, got - want
    for r in list(missing)[:limit]:
        problems.append(f"missing {r}")
    for r in list(extra)[:limit]:
        problems.append(f"unexpected {r}")
    if missing or extra:
        problems.append(f"{sum(missing.values())} missing, {sum(extra.values())} unexpected of {sum(want.values())}")
    return problems
