"""Test helpers: run a query and an SQL statement over the same tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "products", "inventory", "staff", "electives", "buyers", "order_headers", "order_lines",
    "line_requests", "pupils", "choices", "allotments", "allotment_requests",
    "principals", "role_members",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty when both sides hold the same bag of rows, else a short description."""
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    if g == w:
        return ""
    gs, ws = set(g), set(w)
    return (f"rows {len(g)} vs {len(w)}; only in query: {sorted(gs - ws, key=_key)[:limit]}; "
            f"only in SQL: {sorted(ws - gs, key=_key)[:limit]}")
