"""Helpers to compare a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "quote_history",
    "quote_lines",
    "quote_archives",
    "holidays",
    "snapshot_requests",
    "search_requests",
]


def data_dir(size: str) -> str:
    """Folder of one data size, from the TEST_DATA_DIR environment variable."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return a == b
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(
    spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9
) -> None:
    """Assert both sides hold the same multiset of rows (floats within tolerance).

    Rows are matched after sorting on ``key`` (default: every column), with
    floats rounded for sorting so that tolerance does not break the order.
    """
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = _rows(got, cols)
    b = _rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    idx = [cols.index(k) for k in (key or cols)]

    def sort_key(r):
        parts = []
        for i in idx:
            v = r[i]
            if isinstance(v, float) and not math.isinf(v):
                v = round(v, 6)
            parts.append(v)
        return _key(parts)

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    bad = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            bad.append((ra, rb))
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
