"""Comparison of Spark results with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Plain Python values: floats stay floats (NaN as 'nan'), maps as sorted pairs."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float | np.floating):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, list | tuple | np.ndarray):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not hasattr(items[0], "_fields"):
            return tuple(sorted((str(k), norm(x)) for k, x in items))
        return tuple(norm(x) for x in items)
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), norm(x)) for k, x in v.asDict().items()))
    return v


def _shape(v):
    """The row with every float replaced by a marker: rows are matched within equal shapes."""
    if isinstance(v, float):
        return "<f>"
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return v


def _floats(v, out):
    if isinstance(v, float):
        out.append(v)
    elif isinstance(v, tuple):
        for x in v:
            _floats(x, out)
    return out


def _close(a: list[float], b: list[float], tol: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=tol, abs_tol=tol) for x, y in zip(a, b))


def spark_rows(df) -> list:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(root: str, sql: str) -> list:
    con = duck(root)
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


def compare(got: list, want: list, tol: float = 1e-6) -> str | None:
    """None when both bags of rows agree (floats within ``tol``), else a description."""
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)}, sql {len(want)}"
    groups_g: dict = {}
    groups_w: dict = {}
    for r in got:
        groups_g.setdefault(_shape(r), []).append(_floats(r, []))
    for r in want:
        groups_w.setdefault(_shape(r), []).append(_floats(r, []))
    if set(groups_g) != set(groups_w) or any(len(groups_g[k]) != len(groups_w[k]) for k in groups_g):
        only_g = [k for k in groups_g if k not in groups_w][:3]
        only_w = [k for k in groups_w if k not in groups_g][:3]
        return f"rows differ\nonly in spark: {only_g}\nonly in sql: {only_w}"
    for k, fs in groups_g.items():
        a = sorted(fs)
        b = sorted(groups_w[k])
        for x, y in zip(a, b):
            if not _close(x, y, tol):
                return f"values differ for {k}: {x[:8]} vs {y[:8]}"
    return None


def assert_same(df, root: str, sql: str, tol: float = 1e-6) -> None:
    problem = compare(spark_rows(df), duck_rows(root, sql), tol)
    if problem:
        raise AssertionError(problem)
