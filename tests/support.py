"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "risk_events", "volume_daily", "kri_thresholds", "calendar_days", "booking_locations", "teams", "products",
    "slice_owners",
]


def duck(data_dir: str, more: dict[str, str] | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir`` and per Parquet folder in ``more``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, folder in (more or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con


def duck_rows(data_dir: str, sql: str, more: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir, more)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), repr(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(a) == decimal.Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df, expected_cols, expected_rows, rel: float = 1e-9, columns=None):
    """Assert a Spark DataFrame holds the expected rows (as a multiset), column by column."""
    cols = columns or df.columns
    assert list(df.columns) == list(expected_cols), f"columns differ: {df.columns} vs {expected_cols}"
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    idx = [list(expected_cols).index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in expected_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            raise AssertionError(f"row differs:\n spark     {g}\n reference {w}")


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9, more: dict[str, str] | None = None):
    cols, rows = duck_rows(data_dir, sql, more)
    assert_same_rows(df, cols, rows, rel=rel)
