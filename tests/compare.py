"""Compare a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _value(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def differences(df, tables_dir: str, sql: str, limit: int = 5):
    """Empty when the DataFrame holds exactly the SQL's rows (as a multiset)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(df.columns) != cols:
        return [f"columns differ: spark {df.columns} vs sql {cols}"]
    got = sorted((tuple(_value(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_value(v) for v in r) for r in expected), key=_sort_key)
    if len(got) != len(want):
        return [f"row counts differ: spark {len(got)} vs sql {len(want)}"]
    out = []
    for g, w in zip(got, want):
        if not all(_same(a, b) for a, b in zip(g, w)):
            out.append(f"spark {g} != sql {w}")
            if len(out) >= limit:
                break
    return out
