"""Compare a Spark result with DuckDB running reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

Row = tuple


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[Row]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool) or v is None or isinstance(v, (str, int, dt.datetime, dt.date)):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: Row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare_rows(spark_names: list[str], spark_rows: list[Row], duck_names: list[str], duck_rows: list[Row]) -> str | None:
    """None when equal as multisets (floats within 1e-9), else a description of the first difference."""
    if [n.lower() for n in spark_names] != [n.lower() for n in duck_names]:
        return f"columns differ: {spark_names} vs {duck_names}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        extra_l = [r for r in left if r not in right][:3]
        extra_r = [r for r in right if r not in left][:3]
        return f"row counts differ: {len(left)} vs {len(right)}; only in spark {extra_l}; only in duckdb {extra_r}"
    for a, b in zip(left, right):
        if not all(_same(x, y) for x, y in zip(a, b)):
            return f"first differing row: {a} vs {b}"
    return None


def compare_with_sql(df, sql: str, tables_dir: str) -> str | None:
    names, rows = duckdb_rows(sql, tables_dir)
    return compare_rows(df.columns, [tuple(r) for r in df.collect()], names, rows)
