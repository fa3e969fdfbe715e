"""Streaming and incremental tables: restarts and re-runs change nothing.

Shards here are made up for the test; each holds a few page views, some of
them late rows for an earlier date.
"""

from __future__ import annotations

import os

from builders import event, events_df, p_dbl, ts
from pyspark.sql import functions as F

from clickflow.streaming import incremental, ingest


def shard_rows():
    # Shard 20240102 carries a late row for 20240101.
    return [
        event("page_view", ts(0), user="a", date="20240101", shard="20240101"),
        event("page_view", ts(5), user="b", date="20240101", shard="20240101"),
        event("purchase", ts(9), user="a", date="20240101", shard="20240101", params=[p_dbl("value", 4.0)]),
        event("page_view", ts(86400), user="a", date="20240102", shard="20240102"),
        event("page_view", ts(100), user="c", date="20240101", shard="20240102"),
        event("page_view", ts(86500), user="a", date="20240102", shard="20240103"),
        event("purchase", ts(86600), user="a", date="20240102", shard="20240103", params=[p_dbl("value", 6.0)]),
    ]


def land(spark, rows, landing, shard):
    df = events_df(spark, [r for r in rows if r["shard"] == shard]).drop("shard")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"shard={shard}"))


def test_event_counts_survive_restart(spark, scratch):
    rows = shard_rows()
    landing, store_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    land(spark, rows, landing, "20240101")
    ingest.start_daily_event_counts(spark, landing, store_dir).awaitTermination()
    first = {(str(r.event_date), r.event_name): r.events for r in ingest.daily_event_counts(spark, store_dir).collect()}
    assert first == {("2024-01-01", "page_view"): 2, ("2024-01-01", "purchase"): 1}
    land(spark, rows, landing, "20240102")
    land(spark, rows, landing, "20240103")
    ingest.start_daily_event_counts(spark, landing, store_dir).awaitTermination()
    # A restart with nothing new must not recount anything.
    ingest.start_daily_event_counts(spark, landing, store_dir).awaitTermination()
    got = {(str(r.event_date), r.event_name): r.events for r in ingest.daily_event_counts(spark, store_dir).collect()}
    assert got == {
        ("2024-01-01", "page_view"): 3,
        ("2024-01-01", "purchase"): 1,
        ("2024-01-02", "page_view"): 2,
        ("2024-01-02", "purchase"): 1,
    }


def test_session_revenue_stream(spark, scratch):
    rows = shard_rows()
    landing, store_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    for s in ("20240101", "20240102", "20240103"):
        land(spark, rows, landing, s)
    ingest.start_session_revenue(spark, landing, store_dir).awaitTermination()
    got = {
        (r.user_pseudo_id, str(r.event_date)): (r.events, r.purchases, r.revenue)
        for r in ingest.session_revenue(spark, store_dir).collect()
    }
    assert got[("a", "2024-01-01")] == (2, 1, 4.0)
    assert got[("a", "2024-01-02")] == (3, 1, 6.0)
    assert got[("c", "2024-01-01")] == (1, 0, None)


def columns_of_batches(spark, scratch, monkeypatch, start, contribution):
    seen, grouped = [], getattr(ingest, contribution)
    monkeypatch.setattr(ingest, contribution, lambda batch: seen.append(set(batch.columns)) or grouped(batch))
    landing = os.path.join(scratch, "landing")
    land(spark, shard_rows(), landing, "20240101")
    start(spark, landing, os.path.join(scratch, "store")).awaitTermination()
    return seen


def test_event_count_batches_hold_only_what_is_counted(spark, scratch, monkeypatch):
    seen = columns_of_batches(spark, scratch, monkeypatch, ingest.start_daily_event_counts, "_count_contribution")
    assert seen == [{"event_date", "event_name"}]


def test_session_revenue_batches_hold_only_what_is_summed(spark, scratch, monkeypatch):
    seen = columns_of_batches(spark, scratch, monkeypatch, ingest.start_session_revenue, "_session_contribution")
    assert seen == [{"user_pseudo_id", "ga_session_id", "event_date", "is_purchase", "value"}]


def test_incremental_page_views_idempotent(spark, scratch):
    raw = events_df(spark, shard_rows())
    incremental.backfill(spark, raw, scratch)
    once = sorted(tuple(r) for r in incremental.daily_page_views(spark, scratch).collect())
    # Re-running an arrival that was already merged leaves the table unchanged.
    incremental.merge_shard(spark, raw.where(F.col("shard") == "20240102"), "20240102", scratch)
    again = sorted(tuple(r) for r in incremental.daily_page_views(spark, scratch).collect())
    assert once == again
    assert [(str(d), n, u) for d, n, u in once] == [("2024-01-01", 3, 3), ("2024-01-02", 2, 1)]


def test_bad_date_does_not_stop_the_stream(spark, scratch):
    # A made-up malformed date in an otherwise normal shard.
    rows = [
        event("page_view", ts(0), user="a", date="20240101", shard="20240101"),
        event("page_view", ts(1), user="a", date="2024-01-01", shard="20240101"),
    ]
    landing, store_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    land(spark, rows, landing, "20240101")
    ingest.start_daily_event_counts(spark, landing, store_dir).awaitTermination()
    got = sorted((str(r.event_date), r.events) for r in ingest.daily_event_counts(spark, store_dir).collect())
    assert got == [("2024-01-01", 1), ("None", 1)]
