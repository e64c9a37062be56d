"""Helpers to compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["loan_officer", "applicants", "credit_bureau", "loans", "repayments", "ml_scores", "payment_feed", "registrations"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (v if isinstance(v, str) else repr(v))) for v in row)


def _close(a, b, rel=1e-9, absolute=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def diff_rows(spark_rows, duck_rows, rel=1e-9, absolute=1e-9, limit=5):
    """Multiset comparison; floats within tolerance. Returns a list of problems."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row count spark={len(s)} duckdb={len(d)}")
    sset = {}
    for r in s:
        sset.setdefault(_key(r), []).append(r)
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b) or not all(_close(x, y, rel, absolute) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark={a} duckdb={b}")
            if len(problems) >= limit:
                break
    return problems
