"""The whole model graph, built from a few made-up events."""

from __future__ import annotations

import os

from builders import event, events_df, item, p_dbl, p_str, ts

from clickflow.plans import marts


def test_every_mart_is_stored_with_its_rows(spark, scratch):
    sale = [p_str("transaction_id", "T1"), p_dbl("value", 30.0), p_str("currency", "USD")]
    rows = [
        event("page_view", ts(0), page="https://shop/"),
        event("view_item", ts(5), items=[item("A")]),
        event("purchase", ts(20), params=sale, items=[item("A", price=10.0), item("B", price=20.0)]),
        event("page_view", ts(0), user="u2", sid=2000, page="https://shop/"),
        event("purchase", ts(9), user="u2", sid=2000),
    ]
    export = os.path.join(scratch, "web_events")
    events_df(spark, rows).write.parquet(export)
    summary = marts.build_all_marts(spark, export, os.path.join(scratch, "out"), "20240101", "20240131").collect()
    tables = {r.name: r for r in summary if r.kind == "table"}
    expected = {
        "event_facts": 5, "transactions": 1, "transaction_items": 2, "product_catalog": 2, "product_sales": 3,
        "sessions_wide": 2, "funnel_sessions": 2, "purchaser_sessions": 2, "daily_page_views": 1, "incomplete_purchases": 1,
    }
    assert {name: tables[name].rows for name in expected} == expected
    sales = spark.read.parquet(tables["sessions_wide"].path).collect()
    assert {r.user_pseudo_id: r.total_revenue for r in sales} == {"u1": 30.0, "u2": 0.0}
    daily = spark.read.parquet(tables["daily_web_metrics"].path)
    assert daily.count() == 1
    assert all(file.endswith(".zstd.parquet") for file in spark.read.parquet(tables["event_facts"].path).inputFiles())
