"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ["retail_lines", "retail_arrivals", "retail_csv_text", "rate_payloads"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(data_dir: str, sql: str) -> Counter:
    con = duck(data_dir)
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", "" if v is None else str(type(v)), v if v is not None else "")


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """Equal as multisets (or lists when ``ordered``); floats equal to 1e-9 relative."""
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    want = [tuple(norm(x) for x in r) for r in duck(data_dir).execute(sql).fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_coarse(x) for x in r))
        want = sorted(want, key=lambda r: tuple(_coarse(x) for x in r))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
