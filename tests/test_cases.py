"""Hand-built cases for the session, purchase and report rules.

Every input row is made up for the test (see ``builders``).
"""

from __future__ import annotations

import datetime as dt

import pytest
from builders import event, events_df, extract_df, extract_row, item, p_dbl, p_flt, p_int, p_str, ts

from clickflow.functions import columns as C
from clickflow.operators import analyses as N
from clickflow.operators import commerce as P
from clickflow.operators import events as E
from clickflow.operators import metrics as A
from clickflow.operators import quality as Q
from clickflow.operators import sessions as X
from clickflow.plans import jobs

DEFAULT_RULES = [
    (1, "equals", "/", "Home"),
    (2, "equals", "/store.html", "Home"),
    (3, "ends_with", "signin.html", "Auth"),
    (4, "ends_with", "basket.html", "Cart"),
    (5, "ends_with", "asearch.html", "Search"),
    (6, "starts_with", "/store-policies/", "Policies/Help"),
    (7, "min_segments", "4", "Product (PDP)"),
    (8, "min_segments", "1", "Category (PLP)"),
]


def full_funnel(spark):
    rows = [
        event("page_view", ts(0), page="https://h/"),
        event("view_item", ts(10), page="https://h/p"),
        event("add_to_cart", ts(20), page="https://h/p"),
        event("begin_checkout", ts(40), page="https://h/c"),
        event(
            "purchase",
            ts(65),
            page="https://h/done",
            params=[p_str("transaction_id", "T1"), p_dbl("value", 50.0), p_str("currency", "USD")],
            items=[item("A", price=10.0, quantity=2), item("B", price=30.0, quantity=1)],
        ),
    ]
    return events_df(spark, rows)


def test_full_funnel_session(spark):
    raw = full_funnel(spark)
    s = X.sessions(raw).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.total_events, r.session_duration_seconds, r.session_revenue) == (5, 65, 50.0)
    assert r.is_converted and r.is_bounce
    assert r.landing_page == "https://h/" and r.exit_page == "https://h/done"
    f = X.funnel_sessions(X.session_rows(raw)).collect()[0]
    assert f.furthest_funnel_stage == 4 and f.furthest_funnel_stage_name == "Purchase"
    assert f.drop_off_stage is None and f.transaction_count == 1
    x4 = X.purchaser_sessions(X.session_rows(raw)).collect()[0]
    assert x4.engagement_cohort == "1-3min" and x4.session_duration_minutes == 1.08
    assert x4.first_transaction_id == "T1" and x4.transaction_ids_list == "T1"


def test_full_funnel_purchase(spark):
    raw = full_funnel(spark)
    lines = P.purchase_lines(raw)
    assert sorted(r.item_revenue for r in lines.collect()) == [20.0, 30.0]
    t = P.transactions(lines).collect()
    assert len(t) == 1 and (t[0].items_count, t[0].total_quantity, t[0].total_revenue) == (2, 3, 50.0)


def test_skipped_steps(spark):
    raw = events_df(spark, [event("view_item", ts(0)), event("purchase", ts(5), params=[p_dbl("value", 1.0)])])
    f = X.funnel_sessions(X.session_rows(raw)).collect()[0]
    assert f.furthest_funnel_stage == 4
    assert f.drop_off_stage is None
    assert f.dropped_at_product_view is True


def test_midnight_split(spark):
    late = ts(0, base=int(dt.datetime(2024, 1, 10, 23, 59, 50, tzinfo=dt.timezone.utc).timestamp()))
    early = ts(20, base=int(dt.datetime(2024, 1, 10, 23, 59, 50, tzinfo=dt.timezone.utc).timestamp()))
    raw = events_df(
        spark, [event("page_view", late, date="20240110"), event("page_view", early, date="20240111")]
    )
    s = X.sessions(raw).collect()
    assert len(s) == 2
    assert {r.session_key for r in s} == {"u1-1000"}
    assert all(r.session_duration_seconds == 0 for r in s)
    assert X.valid_sessions(X.sessions(raw)).count() == 0


def test_duplicate_delivery_shares_parameters(spark):
    # Two purchases with the same user, session and microsecond: one event.
    rows = [
        event("purchase", ts(5), params=[p_dbl("value", 10.0)], items=[item("A")]),
        event("purchase", ts(5), params=[p_dbl("value", 20.0)], items=[item("B")]),
    ]
    raw = events_df(spark, rows)
    piv = E.pivot_event_params(raw).collect()
    assert len(piv) == 1 and piv[0].value == 20.0
    assert X.sessions(raw).collect()[0].session_revenue == 40.0
    assert P.purchase_lines(raw).count() == 4
    assert Q.duplicate_keys(raw).collect()[0].row_count == 2


def test_copies_with_different_dates_share_parameters(spark):
    rows = [
        event("page_view", ts(5), date="20240110", params=[p_str("page_title", "x")]),
        event("page_view", ts(5), date="20240111", sid=None, page="https://h/a"),
    ]
    facts = E.event_facts(events_df(spark, rows)).collect()
    assert {r.ga_session_id for r in facts} == {1000}
    assert {r.page_location for r in facts} == {"https://h/a"}
    assert sorted(str(r.event_date) for r in facts) == ["2024-01-10", "2024-01-11"]


def test_null_user_purchase(spark):
    row = event(
        "purchase", ts(1), user=None, params=[p_str("transaction_id", "T9")], items=[item("A"), item("B")]
    )
    raw = events_df(spark, [row])
    assert X.sessions(raw).count() == 0
    lines = P.purchase_lines(raw).collect()
    assert len(lines) == 1
    r = lines[0]
    assert r.transaction_id is None
    assert (r.is_valid_transaction, r.has_items, r.is_complete) == (False, False, False)


def test_integer_value_is_not_revenue(spark):
    raw = events_df(spark, [event("purchase", ts(1), params=[p_int("value", 25), p_str("transaction_id", "T")])])
    s = X.sessions(raw).collect()[0]
    assert s.session_revenue is None
    x4 = X.purchaser_sessions(X.session_rows(raw)).collect()[0]
    assert x4.revenue_clean == 0.0
    export = x4.asDict()
    flags = N.purchase_validity(extract_df(spark, [extract_row(is_purchaser=True, revenue_clean=export["revenue_clean"])])).collect()[0]
    assert flags.is_invalid_purchase is True


def test_float_slot_value_counts(spark):
    raw = events_df(spark, [event("purchase", ts(1), params=[p_flt("value", 7.5)])])
    assert X.sessions(raw).collect()[0].session_revenue == 7.5


def test_repeated_key_takes_largest(spark):
    raw = events_df(spark, [event("purchase", ts(1), params=[p_str("currency", "EUR"), p_str("currency", "USD")])])
    assert E.pivot_event_params(raw).collect()[0].currency == "USD"


def test_null_first_page(spark):
    raw = events_df(spark, [event("session_start", ts(0)), event("page_view", ts(3), page="https://h/a")])
    funnel = X.funnel_sessions(X.session_rows(raw))
    assert funnel.collect()[0].landing_page is None
    assert A.landing_page_performance(funnel).count() == 0
    assert A.landing_engagement_matrix(funnel).count() == 0
    assert A.duration_cohorts(funnel).count() == 1


def test_shared_session_id_across_users(spark):
    rows = [
        event("page_view", ts(0), user="u1", snum=1),
        event("purchase", ts(30), user="u1", snum=1, params=[p_str("transaction_id", "T1"), p_dbl("value", 10.0)], items=[item("A")]),
        event("page_view", ts(0), user="u2", snum=1),
        event("page_view", ts(40), user="u2", snum=1),
    ]
    raw = events_df(spark, rows)
    sess = X.sessions(raw)
    valid = X.valid_sessions(sess)
    lines = P.purchase_lines(raw)
    txns = P.transactions(lines)
    web = A.daily_web_metrics(valid, txns).collect()[0]
    assert web.total_sessions == 1 and web.total_users == 2
    wide = X.sessions_wide(valid, X.session_first_geo(raw), txns)
    assert sorted(r.total_revenue for r in wide.collect()) == [0.0, 10.0]
    assert P.product_sales(lines, wide).count() == 1


def test_missing_transaction_id(spark):
    raw = events_df(
        spark, [event("purchase", ts(1), params=[p_dbl("value", 30.0)], items=[item("A"), item("B"), item("C")])]
    )
    lines = P.purchase_lines(raw)
    got = lines.collect()
    assert len(got) == 3 and all(r.transaction_id.startswith("MISSING_") for r in got)
    q1 = Q.incomplete_purchases(lines).collect()
    assert {r.daily_potential_revenue for r in q1} == {90.0}
    d1 = Q.purchase_completeness(lines).collect()[0]
    assert d1.revenue_at_risk == 30.0 and d1.purchase_events == 1 and d1.incomplete_lines == 3


def test_missing_items(spark):
    raw = events_df(spark, [event("purchase", ts(1), params=[p_str("transaction_id", "T1"), p_dbl("value", 5.0)])])
    lines = P.purchase_lines(raw)
    r = lines.collect()[0]
    assert (r.quantity, r.item_revenue, r.has_items) == (0, 0.0, False)
    assert P.purchase_events(raw).count() == 1
    assert P.transactions(lines).count() == 0
    assert Q.invalid_purchase_lines(lines).collect()[0].invalid_reason == "missing_items"


def test_null_session_number(spark):
    raw = events_df(spark, [event("page_view", ts(0), snum=None), event("page_view", ts(9), snum=None)])
    sess = X.sessions(raw)
    d = A.daily_session_metrics(sess).collect()[0]
    assert (d.new_user_sessions, d.returning_user_sessions) == (0, 0)
    assert X.purchaser_sessions(X.session_rows(raw)).collect()[0].user_session_type is None
    assert X.valid_sessions(sess).count() == 0


@pytest.mark.parametrize(
    "seconds,order",
    [(0, 1), (1, 2), (10, 2), (11, 3), (30, 3), (31, 4), (60, 4), (61, 5), (120, 5), (121, 5), (180, 5), (181, 6), (300, 6), (301, 7)],
)
def test_duration_edges(spark, seconds, order):
    df = spark.createDataFrame([(seconds,)], "session_duration_seconds bigint")
    label, rank = C.duration_cohort()
    assert df.select(rank).collect()[0][0] == order


def test_sub_second_session_is_zero(spark):
    raw = events_df(spark, [event("page_view", ts(0.9)), event("scroll", ts(1.1))])
    assert X.sessions(raw).collect()[0].session_duration_seconds == 0


def test_product_view_bins(spark):
    views = [0, 1, 5, 6, 20, 50, 51]
    rows = [
        extract_row(session_key=f"k{v}", product_views=v, is_purchaser=True, revenue_clean=10.0) for v in views
    ]
    got = {r.product_view_bin: r.session_count for r in N.product_view_bins(extract_df(spark, rows)).collect()}
    assert got == {"0-5": 2, "6-10": 1, "11-20": 1, "21-50": 1, "50+": 1}


def test_dropoff_rates(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 10), 1, 2, 0, 1)],
        "session_date date, sessions_with_product_views bigint, sessions_with_add_to_cart bigint, "
        "sessions_with_checkout bigint, converted_sessions bigint",
    )
    r = A.weekly_dropoff(daily).collect()[0]
    assert (r.dropoff_view_to_cart, r.dropoff_cart_to_checkout, r.dropoff_checkout_to_purchase) == (-1.0, 1.0, None)


def test_week_edges(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date")
    r = df.select(C.week_start_monday("d").alias("m"), C.week_start_sunday("d").alias("s")).collect()[0]
    assert r.m == dt.date(2024, 1, 1) and r.s == dt.date(2024, 1, 7)


def test_bad_date(spark):
    raw = events_df(spark, [event("view_item", ts(0), date="20241341", items=[item("A")])])
    with pytest.raises(Exception):
        E.normalize_events(raw).collect()
    assert E.explode_event_params(raw).collect()[0].event_date is None
    assert E.explode_event_items(raw).collect()[0].event_date is None
    _, quarantined, issues = Q.validate_raw_events(raw)
    assert [r.reason for r in issues.collect()] == ["bad_date"]
    assert quarantined.count() == 1


def test_validation_keeps_duplicates_flagged(spark):
    rows = [event("page_view", ts(1)), event("page_view", ts(1)), event("page_view", ts(2), user=None)]
    passed, quarantined, issues = Q.validate_raw_events(events_df(spark, rows))
    assert passed.count() == 2 and quarantined.count() == 1
    assert sorted(r.reason for r in issues.collect()) == ["duplicate_event", "duplicate_event", "null_user"]


def test_row_loss_audit_counts(spark):
    rows = [
        event("page_view", ts(0)),
        event("page_view", ts(1), sid=None),
        event("purchase", ts(2), params=[p_str("transaction_id", "T1")], items=[item("A"), item("B")]),
        event("purchase", ts(2), params=[p_str("transaction_id", "T1")], items=[item("A"), item("B")]),
        event("purchase", ts(3), user=None),
    ]
    got = {r.metric: r["count"] for r in Q.row_loss_audit(events_df(spark, rows)).collect()}
    assert got["Total Purchase Events (stg_events)"] == 3
    assert got["Purchase Events with Transaction ID"] == 1
    assert got["Purchase Events with Items"] == 1
    # Two copies of one purchase, each seeing all four items of the event, plus one line without a user.
    assert got["Final Purchase Item Rows (int_purchase_items)"] == 9
    assert got["Total Events (stg_events)"] == 5
    assert got["Events Missing ga_session_id (filtered out)"] == 2
    assert got["Events with Session ID (included in int_sessions)"] == 3
    assert got["------- SESSION ANALYSIS -------"] is None


def test_daily_stage_share_sums_to_100(spark):
    rows = [
        extract_row(session_key=f"k{i}", furthest_funnel_stage_name=s)
        for i, s in enumerate(["Purchase", "Checkout", "No Funnel Activity", "Product View", "Product View"])
    ]
    r = N.daily_stage_share(extract_df(spark, rows)).collect()[0]
    total = r.no_funnel_activity_pct + r.product_view_pct + r.add_to_cart_pct + r.checkout_pct + r.purchase_pct
    assert abs(total - 100.0) < 1e-9 and r.daily_total == 5 and r.add_to_cart == 0


def test_landing_pareto_and_shares(spark):
    urls = ["https://h/a"] * 3 + ["https://h/A/"] + ["https://h/b"] * 2 + ["https://h/"] + [None]
    rows = [extract_row(session_key=f"k{i}", landing_page=u) for i, u in enumerate(urls)]
    paths = N.landing_paths(extract_df(spark, rows))
    assert {r.path: r.sessions for r in paths.collect()} == {"/a": 4, "/b": 2, "/": 1}
    pareto = N.landing_pareto(paths, k=2).collect()
    assert [(r.path, r["count"]) for r in pareto] == [("/a", 4), ("/b", 2)]
    assert abs(pareto[-1].cum_pct - 600 / 7) < 1e-9
    shares = {r.page_type: r.pct for r in N.page_type_share(paths, DEFAULT_RULES).collect()}
    assert abs(sum(shares.values()) - 100.0) < 1e-9 and abs(shares["Home"] - 100 / 7) < 1e-9


def test_transaction_id_reuse_and_currency_split(spark):
    rows = [
        event("purchase", ts(1), user="u1", params=[p_str("transaction_id", "T1"), p_dbl("value", 10.0), p_str("currency", "USD")], items=[item("A")]),
        event("purchase", ts(2), user="u2", params=[p_str("transaction_id", "T1"), p_dbl("value", 5.0), p_str("currency", "usd")], items=[item("A"), item("B")]),
        event("purchase", ts(3), user="u3", params=[p_str("transaction_id", "T2"), p_dbl("value", 7.0), p_str("currency", "USD")]),
    ]
    raw = events_df(spark, rows)
    lines = P.purchase_lines(raw)
    reuse = Q.transaction_id_reuse(lines).collect()
    assert [(r.transaction_id, r.purchase_events, r.users, r.total_revenue) for r in reuse] == [("T1", 2, 2, 15.0)]
    cur = {r.currency: (r.purchase_events, r.revenue) for r in Q.daily_currency_revenue(raw).collect()}
    assert cur == {"USD": (2, 17.0), "usd": (1, 5.0)}


def test_purchases_without_a_user_count_under_the_currency_they_were_sent_with(spark):
    sent = [p_dbl("value", 4.0), p_str("currency", "EUR")]
    rows = [
        event("purchase", ts(1), user=None, params=sent),
        event("purchase", ts(1), user=None, params=sent),
        event("purchase", None, user="u1", params=[p_dbl("value", 2.0)]),
        event("purchase", ts(2), user="u1", params=sent),
        event("purchase", ts(2), user="u1"),
    ]
    got = Q.daily_currency_revenue(events_df(spark, rows)).collect()
    found = {r.currency: (r.purchase_events, r.events_with_value, r.revenue) for r in got}
    assert found == {"EUR": (3, 3, 12.0), None: (1, 1, 2.0)}


def test_purchases_without_an_id_are_each_an_event(spark):
    rows = [event("purchase", ts(1), user=None, items=[item("A")]) for _ in range(3)]
    rows.append(event("purchase", ts(1), params=[p_str("transaction_id", "T1"), p_dbl("value", 9.0)], items=[item("A"), item("B")]))
    lines = P.purchase_lines(events_df(spark, rows))
    assert sorted((r.event_id is None, r.product_key) for r in lines.collect() if r.event_id) == [(False, "A"), (False, "B")]
    got = Q.purchase_completeness(lines).collect()[0]
    assert (got.purchase_events, got.complete_events, got.incomplete_lines, got.users_affected) == (4, 1, 3, 0)
    assert [(r.operating_system, r.incomplete_events) for r in Q.incomplete_by_os(lines).collect()] == [("Web", 3)]


def test_approximate_distinct_counts_within_bound(spark):
    users = [f"u{i}" for i in range(3000)]
    rows = [event("page_view", ts(i), user=u) for i, u in enumerate(users)] + [event("page_view", ts(1), user=None)]
    got = E.approx_daily_unique_users(events_df(spark, rows)).collect()[0].approx_users
    assert abs(got - 3000) <= 0.05 * 3000


def test_approximate_users_ignore_null_users(spark):
    rows = [event("page_view", ts(0), user=None, date="20240111"), event("page_view", ts(1), user="a")]
    got = {str(r.event_date): r.approx_users for r in E.approx_daily_unique_users(events_df(spark, rows)).collect()}
    assert got == {"2024-01-10": 1.0, "2024-01-11": 0.0}


def test_sessions_without_merging_copies(spark):
    rows = [event("page_view", ts(0)), event("purchase", ts(9), params=[p_dbl("value", 3.0)])]
    merged = X.sessions(events_df(spark, rows)).collect()
    plain = X.sessions(events_df(spark, rows), merge_duplicates=False).collect()
    assert merged == plain


def test_quarantine_lists_every_reason(spark):
    rows = [
        event("page_view", ts(1), date="20241341"),
        event("page_view", ts(1), date="20241341"),
        event("page_view", ts(2)),
    ]
    passed, quarantined, issues = Q.validate_raw_events(events_df(spark, rows))
    assert passed.count() == 1
    assert [r.reasons for r in quarantined.collect()] == [["bad_date", "duplicate_event"]] * 2
    assert sorted(r.reason for r in issues.collect()) == ["bad_date", "bad_date", "duplicate_event", "duplicate_event"]
    assert quarantined.columns[:-1] == passed.columns


def test_shard_lateness(spark):
    rows = [
        event("page_view", ts(0), date="20240110", shard="20240110"),
        event("page_view", ts(1), date="20240110", shard="20240112"),
        event("page_view", ts(2), date="20240105", shard="20240112"),
        event("page_view", ts(3), date="2024-01-12", shard="20240112"),
    ]
    got = {r.shard: r for r in Q.shard_lateness(events_df(spark, rows)).collect()}
    assert (got["20240110"].rows, got["20240110"].late_rows) == (1, 0)
    r = got["20240112"]
    assert (r.rows, r.late_rows, r.late_2d, r.late_more, r.max_days_late, r.unparsed) == (3, 2, 1, 1, 7, 1)


def test_every_page_rule_counts(spark):
    rules = [(k, "equals", f"/page{k}", f"type{k}") for k in range(1001, 0, -1)]
    table = spark.createDataFrame(rules, "rule_order long, match_kind string, pattern string, page_type string")
    paths = spark.createDataFrame([("/page1001", 3), ("/page1", 1), ("/other", 4)], "path string, sessions long")
    shares = {r.page_type: r.sessions for r in N.page_type_share(paths, N.load_page_rules(table)).collect()}
    assert shares == {"type1001": 3, "type1": 1, "Other": 4}


def test_amounts_without_a_decimal_form_show_in_totals(spark):
    table = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", 0.1), ("b", 0.2), ("b", None), ("c", None)], "k string, v double")
    totals = {r.k: r.total for r in table.groupBy("k").agg(C.money_sum("v").alias("total")).collect()}
    assert totals["a"] != totals["a"] and totals["b"] == 0.3 and totals["c"] is None


def test_session_report_adds_the_sessions_own_funnel_row(spark):
    purchase = [p_str("transaction_id", "T1"), p_dbl("value", 10.0)]
    rows = [
        event("view_item", ts(0), user="u1", items=[item("A")]),
        event("purchase", ts(30), user="u1", params=purchase, items=[item("A")]),
        event("page_view", ts(0), user="u2"),
        event("purchase", ts(40), user="u2", params=[p_dbl("value", 4.0)], items=[item("A")]),
        event("page_view", ts(0), user="u3"),
        event("scroll", ts(5), user="u3"),
    ]
    raw = events_df(spark, rows)
    wide = X.sessions_wide(X.valid_sessions(X.sessions(raw)), X.session_first_geo(raw), P.transactions(P.purchase_lines(raw)))
    report = X.session_report(wide, X.funnel_sessions(X.session_rows(raw)))
    got = {r.user_pseudo_id: (r.total_revenue, r.session_revenue, r.is_converted, r.reached_product_view) for r in report.collect()}
    assert got == {"u1": (10.0, 10.0, True, True), "u2": (0.0, 4.0, True, False), "u3": (0.0, 0.0, False, False)}


def test_export_freshness(spark):
    counts = {"20240101": 4, "20240102": 6, "20240104": 2, "20240105": 5, "2024-01-03": 9}
    rows = [event("page_view", ts(k), shard=shard) for shard, n in counts.items() for k in range(n)]
    got = [(r.events, r.typical_events, r.status) for r in Q.export_freshness(events_df(spark, rows), "2024-01-01", "2024-01-05").collect()]
    assert got == [(4, None, "ok"), (6, 4.0, "ok"), (0, 5.0, "missing"), (2, 5.0, "small"), (5, 4.0, "ok")]


def test_validated_rows_end_in_exactly_one_place(spark, scratch):
    rows = [event("page_view", ts(1), date="20241341"), event("page_view", ts(2)), event("page_view", ts(2)), event("page_view", ts(3), user=None)]
    events_df(spark, rows).write.parquet(f"{scratch}/web_events.parquet")
    jobs.validate_raw_events(spark, scratch)
    passed, held = spark.table("raw_events_passed").count(), spark.table("raw_events_quarantine").count()
    assert passed + held == len(rows) and held >= 1
