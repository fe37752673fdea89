"""Helpers to compare a Spark result with DuckDB running reference SQL over
the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    *("shops", "products", "members", "member_updates", "receipts", "receipt_lines"),
    *("reward_entries", "feedback"),
    *("orders", "lineitem", "part", "customer"),
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x) if not isinstance(x, (int, float)) else x) for x in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff_rows(spark_rows, spark_cols, sql_rows, sql_cols, keys=None, limit: int = 5) -> list[str]:
    """Differences between two row sets, matched on ``keys`` (default: all
    non-float columns) after ordering; empty when they agree."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        problems.append(f"columns differ: {spark_cols} vs {sql_cols}")
        return problems
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}")
    idx = [spark_cols.index(k) for k in keys] if keys else None

    def sort_key(r):
        r = [_norm(x) for x in r]
        sel = [r[i] for i in idx] if idx else [x for x in r if not isinstance(x, float)]
        return _key(sel)

    a = sorted((tuple(r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(r) for r in sql_rows), key=sort_key)
    for ra, rb in zip(a, b):
        if not all(same_value(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark {ra}\n  sql   {rb}")
            if len(problems) >= limit:
                break
    return problems
