"""Helpers for comparing a Spark result with a reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["stop_words", "search_queries", "movie_plots", "movie_meta", "book_lines",
          "friend_lists", "sms_messages"]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.value // 1000)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) != len(b):
            return False
        if len(a) == 2 and a[0] == "f" and b[0] == "f":
            return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]))
        return all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple(repr(x) for x in row)


def diff(spark_result, ref_result) -> str | None:
    """None when the two results hold the same rows (any order), else a message."""
    scols, srows = spark_result
    rcols, rrows = ref_result
    if [c.lower() for c in scols] != [c.lower() for c in rcols]:
        return f"columns differ: {scols} vs {rcols}"
    s = sorted((tuple(_norm(v) for v in r) for r in srows), key=sort_key)
    r = sorted((tuple(_norm(v) for v in r) for r in rrows), key=sort_key)
    if len(s) != len(r):
        return f"row counts differ: {len(s)} vs {len(r)}"
    for a, b in zip(s, r):
        if not close(a, b):
            return f"first differing row: {a} vs {b}"
    return None
