"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def compare(df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9):
    """Assert the Spark frame and the SQL give the same multiset of rows (columns by name)."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"{g} != {e}"
    return len(got)
