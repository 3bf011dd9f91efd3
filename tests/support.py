"""Helpers to compare a Spark result with DuckDB reference SQL or with rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("order_lines", "order_feed", "product_catalog")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, Decimal):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None, ordered=False, rel=1e-9):
    actual = [tuple(_norm(v) for v in r) for r in actual_rows]
    expected = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"width differs at row {i}: {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            name = columns[j] if columns else j
            assert _same(x, y, rel), f"row {i} column {name}: {x!r} != {y!r}\nactual={a}\nexpected={e}"


def assert_matches_sql(df, tables_dir: str, sql: str, ordered=False, rel=1e-9):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols, ordered=ordered, rel=rel)
