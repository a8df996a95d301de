"""Compare a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

from tickerlens.plans.sql import reference_sql

TABLES = ("quotes", "listings", "quote_lines")


def duckdb_rows(sql: str, source: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", float(v))
    return ("s", "" if v is None else v, v is None)


def _key(row):
    return tuple(
        (x[0], round(x[1], 6)) if x[0] == "f" and isinstance(x[1], float) else x for x in row
    )


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, name: str, source: str, ordered: bool = False):
    """Asserts equal columns and rows (floats to 1e-9 relative); returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(reference_sql(name), source)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s) == len(d), (name, len(s), len(d))
    if not ordered:
        s.sort(key=_key)
        d.sort(key=_key)
    for i, (x, y) in enumerate(zip(s, d)):
        assert len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)), (name, i, x, y)
    return len(s)
