"""Landing-path reports against a brute-force reduction with Python's URL parser."""

from __future__ import annotations

import collections
import os
from urllib.parse import unquote, urlparse

import duckdb
import pytest

from clickflow.plans import jobs


def canonical(url: str) -> str:
    path = unquote(urlparse(url).path).lower()
    return path[:-1] if len(path) > 1 and path.endswith("/") else path


def expected_counts(tables: str) -> collections.Counter:
    urls = duckdb.sql(
        f"SELECT landing_page FROM read_parquet('{tables}/session_extract.parquet') WHERE landing_page IS NOT NULL"
    ).fetchall()
    return collections.Counter(canonical(u) for (u,) in urls)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_paths_and_pareto(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is absent")
    want = expected_counts(tables)
    got = {r.path: r.sessions for r in jobs.landing_paths(spark, tables).collect()}
    assert got == dict(want)
    total = sum(want.values())
    top = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    running, expected = 0, []
    for path, n in top:
        running += n
        expected.append((path, n, running / total * 100))
    pareto = [(r.path, r["count"], r.cum_pct) for r in jobs.landing_pareto(spark, tables).collect()]
    assert [p[:2] for p in pareto] == [e[:2] for e in expected]
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(pareto, expected))
    shares = jobs.page_type_share(spark, tables).collect()
    assert sum(r.sessions for r in shares) == total
    assert abs(sum(r.pct for r in shares) - 100.0) < 1e-9
