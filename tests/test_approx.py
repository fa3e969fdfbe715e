"""Approximate daily distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import os

import pytest
from frames import duckdb_frame

from clickflow.operators.sessions import VALID_SESSIONS_SQL
from clickflow.plans import jobs

EXACT_USERS = """
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, count(DISTINCT user_pseudo_id) AS n
FROM web_events GROUP BY 1
"""
EXACT_SESSIONS = f"SELECT event_date, count(DISTINCT session_id) AS n FROM ({VALID_SESSIONS_SQL}) GROUP BY 1"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,column,exact_sql",
    [("approx_daily_unique_users", "approx_users", EXACT_USERS), ("approx_daily_session_ids", "approx_sessions", EXACT_SESSIONS)],
)
def test_within_five_percent(spark, data_root, dataset, job, column, exact_sql):
    tables = os.path.join(data_root, dataset)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is absent")
    got = {str(r["event_date"])[:10]: r[column] for r in getattr(jobs, job)(spark, tables).collect()}
    exact = {str(d)[:10]: n for d, n in duckdb_frame(tables, exact_sql).itertuples(index=False)}
    assert sorted(got) == sorted(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
