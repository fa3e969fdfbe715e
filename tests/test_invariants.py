"""Cross-table invariants that must hold on any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.operators import analyses as N
from clickflow.operators import commerce as P
from clickflow.operators import metrics as A
from clickflow.operators import quality as Q
from clickflow.operators import sessions as X
from clickflow.sources import readers


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_session_invariants(spark, tables):
    raw = readers.read_events(spark, tables)
    rows = X.session_rows(raw).cache()
    sess = rows.select(*X.SESSION_COLUMNS)
    n = sess.count()
    audit = {r.metric: r["count"] for r in Q.row_loss_audit(raw).collect()}
    assert total(sess, "total_events") == audit["Events with Session ID (included in int_sessions)"]
    funnel = X.funnel_sessions(rows)
    assert funnel.count() == n and X.purchaser_sessions(rows).count() == n
    daily = A.daily_session_metrics(sess)
    for df in (daily, A.daily_geo_metrics(sess), A.duration_cohorts(funnel), A.duration_by_source_device(funnel)):
        assert total(df, "total_sessions") == n
    assert A.daily_funnel_long(daily).count() == 4 * daily.count()
    rows.unpersist()


def test_purchase_invariants(spark, tables):
    raw = readers.read_events(spark, tables)
    lines = P.purchase_lines(raw).cache()
    n = lines.count()
    q1 = Q.incomplete_purchases(lines).count()
    assert P.transaction_items(lines).count() + q1 == n
    assert Q.invalid_purchase_lines(lines).count() == q1
    valid = X.valid_sessions(X.sessions(raw))
    wide = X.sessions_wide(valid, X.session_first_geo(raw), P.transactions(lines))
    assert wide.count() == valid.count()
    assert P.product_sales(lines, wide).count() == n
    lines.unpersist()


def test_share_invariants(spark, tables):
    extract = readers.read_session_extract(spark, tables)
    for r in N.daily_stage_share(extract).collect():
        shares = [r[f"{c}_pct"] for _, c in N.STAGE_COLUMNS]
        assert abs(sum(shares) - 100.0) < 1e-9
    rules = N.load_page_rules(readers.read_page_rules(spark, tables))
    assert abs(total(N.page_type_share(N.landing_paths(extract), rules), "pct") - 100.0) < 1e-9
