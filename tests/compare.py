"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-6, abs_: float = 1e-9, ignore=()):
    """Same column names and the same multiset of rows, within a float tolerance."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(duck(data_dir), sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s_rows = sorted((tuple(r[i] for i in keep) for r in s_rows), key=_sort_key)
    d_rows = sorted((tuple(r[i] for i in keep) for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
