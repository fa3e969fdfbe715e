"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("web_events", "session_extract", "page_rules")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two frames compared as multisets of rows."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        common = [c for c in expected.columns if c in actual.columns]
    else:
        common = list(expected.columns)
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    a = sorted(_rows(actual, common), key=_sort_key)
    e = sorted(_rows(expected, common), key=_sort_key)
    shown = 0
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            bad = [(c, x, y) for c, x, y in zip(common, ra, re_) if not _close(x, y, rel, abs_)]
            problems.append(f"row mismatch: {bad[:4]}")
            shown += 1
            if shown >= limit:
                break
    return problems
