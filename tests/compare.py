"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(repr(x) if not isinstance(x, tuple) or x[:1] != ("num",) else repr(round(x[1], 6)) for x in row)


def rows_equal(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    if isinstance(a, tuple) and a[:1] == ("num",) and isinstance(b, tuple) and b[:1] == ("num",):
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return all(rows_equal(x, y, rel) if isinstance(x, tuple) else x == y for x, y in zip(a, b))
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert rows_equal(x, y, rel), f"first differing row:\n  spark : {x}\n  sql   : {y}"


def run_sql(data_dir: str, sql: str, tables=("txn_lines", "product_lines", "gh_events", "event_receipts", "archive_lines", "staff_logins")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
