"""Helpers to compare Spark results with DuckDB reference results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "ab_units", "capture_rates", "stock_catalog")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) and math.isnan(float(b)):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_rows, duck_rows, columns) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} reference {len(right)}")
        return problems
    for a, b in zip(left, right):
        for col, x, y in zip(columns, a, b):
            if not same_value(x, y):
                problems.append(f"{col}: spark {x!r} reference {y!r} in {a}")
                break
        if len(problems) > 5:
            break
    return problems
