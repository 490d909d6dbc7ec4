"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(sql: str, data_dir: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_names, duck_rows, ignore=()):
    """Spark Rows against DuckDB tuples, matched by column name, any order."""
    cols = [c for c in duck_names if c not in ignore]
    left = sorted(([_norm(r[c]) for c in cols] for r in spark_rows), key=_sort_key)
    idx = [duck_names.index(c) for c in cols]
    right = sorted(([_norm(r[i]) for i in idx] for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            assert _same(x, y), f"column {c}: {x!r} != {y!r} in {a} vs {b}"
