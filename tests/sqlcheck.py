"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, key: list[str], tol: float = 1e-6, ignore: tuple[str, ...] = ()) -> list[str]:
    """Mismatches between the Spark result and the SQL result, keyed by `key`."""
    got = spark_df.collect()
    columns = [c for c in spark_df.columns if c not in ignore]
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    want = [dict(zip(ref_cols, r)) for r in ref.fetchall()]
    problems = []
    missing = [c for c in columns if c not in ref_cols]
    if missing:
        return [f"columns missing from SQL: {missing}"]
    got_rows = [dict(zip(columns, t)) for t in _rows([r.asDict() for r in got], columns)]
    want_rows = [dict(zip(columns, t)) for t in _rows(want, columns)]
    g = {tuple(r[k] for k in key): r for r in got_rows}
    w = {tuple(r[k] for k in key): r for r in want_rows}
    if len(g) != len(got):
        problems.append(f"duplicate keys in Spark result: {len(got)} rows, {len(g)} keys")
    if len(w) != len(want):
        problems.append(f"duplicate keys in SQL result: {len(want)} rows, {len(w)} keys")
    for k in sorted(set(g) | set(w), key=str):
        if k not in g:
            problems.append(f"missing from Spark: {k}")
        elif k not in w:
            problems.append(f"extra in Spark: {k} -> {g[k]}")
        else:
            for c in columns:
                if not _same(g[k][c], w[k][c], tol):
                    problems.append(f"{k} {c}: spark={g[k][c]!r} sql={w[k][c]!r}")
        if len(problems) > 20:
            break
    return problems
