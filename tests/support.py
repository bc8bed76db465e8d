"""Helpers for tests: DuckDB views over a tables folder and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = ["vendor_master", "purchase_orders", "invoices", "payments", "payment_labels",
               "payment_files", "chat_questions", "digest_log", "vendor_history"]


def data_dir(scale: str) -> str:
    """The folder of one scale factor under TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=None):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return (1, f"{v:.4g}")
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (0 if v is None else 3, str(v))


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql, columns=None):
    """Assert the Spark frame and the SQL result hold the same rows (floats to 1e-9)."""
    scols, srows = spark_rows(df if columns is None else df.select(*columns))
    dcols, drows = duck_rows(con, sql if columns is None else f"SELECT {', '.join(columns)} FROM ({sql}) q")
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    srows.sort(key=_coarse)
    drows.sort(key=_coarse)
    bad = [(a, b) for a, b in zip(srows, drows) if not _close(a, b)]
    if len(srows) != len(drows) or bad:
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; first differences: {bad[:3]}")
    return len(srows)
