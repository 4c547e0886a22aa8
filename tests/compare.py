"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "inventory_items", "bom_items", "sales_orders", "production_costs", "cost_config_items", "cost_config",
    "sales_upload_rows", "purchase_upload_rows", "bom_upload_rows", "stock_movements", "cost_requests", "admin_changes",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else "")) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Assert equal rows (column order taken from Spark); returns the row count."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    cols = list(spark_df.columns)
    dcols = [d[0] for d in res.description]
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i} differs:\n spark {g}\n sql   {w}"
    return len(got)
