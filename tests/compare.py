"""Helpers to compare Spark results with DuckDB statements over the same Parquet tables.

Both sides are read as Python values (not pandas), so null and NaN stay distinct.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb


class Expected:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_frame(folder: str, sql: str) -> Expected:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Expected(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, str(v)) if isinstance(v, tuple)
                 else (4, float(v)) for v in row)


def assert_same(spark_df, expected: Expected, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    assert set(cols) == set(expected.columns), (cols, expected.columns)
    a = sorted([tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()], key=_key)
    order = [expected.columns.index(c) for c in cols]
    b = sorted([tuple(_norm(r[i]) for i in order) for r in expected.rows], key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
