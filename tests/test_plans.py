"""Physical-plan checks: pruning and pushdown, shuffle counts, no Python UDFs."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from clickflow.operators import commerce, events, sessions
from clickflow.plans import jobs, marts
from clickflow.sources import readers


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_shard_range_reaches_the_scan(spark, data_root):
    path = readers.table_path(tables(data_root), "web_events")
    p = plan(events.scan_event_shards(readers.scan_events(spark, path, "20201105", "20201110")))
    assert "PushedFilters: [IsNotNull(shard), GreaterThanOrEqual(shard,20201105), LessThanOrEqual(shard,20201110)]" in p


def test_shard_range_prunes_partition_folders(spark, scratch):
    from builders import event, events_df, ts

    rows = [event("page_view", ts(i), date=d, shard=d) for i, d in enumerate(["20240101", "20240102", "20240103"])]
    out = os.path.join(scratch, "by_shard")
    events_df(spark, rows).write.partitionBy("shard").parquet(out)
    df = readers.scan_events(spark, out, "20240102", "20240102")
    assert "PartitionFilters: [isnotnull(shard" in plan(df)
    assert df.count() == 1


def test_column_pruning_on_sessions(spark, data_root):
    raw = readers.read_events(spark, tables(data_root))
    p = plan(sessions.sessions(raw))
    assert "items" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_sessions_shuffle_twice(spark, data_root):
    raw = readers.read_events(spark, tables(data_root))
    p = plan(sessions.sessions(raw))
    assert p.count("Exchange hashpartitioning") == 2


def test_purchase_filter_pushed(spark, data_root):
    raw = readers.read_events(spark, tables(data_root))
    p = plan(commerce.purchase_lines(raw))
    assert "EqualTo(event_name,purchase)" in p


@pytest.mark.parametrize("name", ["purchase_lines", "purchase_completeness", "transaction_id_reuse", "daily_currency_revenue"])
def test_purchase_reports_read_the_export_once(spark, data_root, name):
    assert plan(getattr(jobs, name)(spark, tables(data_root))).count("FileScan") == 1


# Jobs that write tables or replay arrivals; their returned plan is a scan of
# the stored files, so the check runs on the read-only jobs.
WRITING_JOBS = {
    "build_all_marts", "schema_tests", "notebook_session_analyses", "incremental_daily_page_views",
    "session_export_roundtrip", "validate_raw_events", "event_facts", "event_geo", "event_platform",
    "user_activity", "daily_page_views", "funnel_sessions", "purchaser_sessions", "sessions_wide",
    "transactions", "product_catalog", "transaction_items", "daily_product_revenue", "daily_product_funnel",
    "product_sales", "daily_session_metrics", "daily_geo_metrics", "daily_web_metrics",
    "daily_funnel_by_segment", "daily_funnel_long", "weekly_dropoff", "landing_page_performance",
    "landing_engagement_matrix", "duration_cohorts", "duration_by_source_device", "incomplete_purchases",
    "invalid_purchase_lines",
}
READ_JOBS = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and getattr(getattr(jobs, n), "__module__", None) == jobs.__name__ and n not in WRITING_JOBS
)


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_python_udf(spark, data_root, name):
    p = plan(getattr(jobs, name)(spark, tables(data_root)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_first_session_shuffle_is_on_the_event_identity(spark, data_root):
    raw = readers.read_events(spark, tables(data_root))
    p = plan(sessions.sessions(raw))
    first = p[p.rindex("Exchange hashpartitioning(") :].split("\n")[0]
    # The hour is part of the identity's timestamp, so copies of an event still meet.
    assert re.findall(r"(\w+)#", first.split("), ")[0]) == ["user_pseudo_id", "_hour"]
    assert re.search(r"FLOOR\(\(cast\(event_timestamp#\d+L as double\) / 3\.6E9\)\) AS _hour", p)


def test_a_session_is_combined_before_its_second_shuffle(spark):
    from builders import event, events_df, ts

    # A made-up client with most of the rows: 40 events in each of 50 hours.
    rows = [event("page_view", ts(3600 * hour + i), user="hot", sid=hour) for hour in range(50) for i in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would share one task
    try:
        events_of = sessions.session_events(events_df(spark, rows).repartition(5))
        found = events_of.groupBy("ga_session_id", F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 50 and all(r["count"] == 40 for r in found)
    assert len({r.p for r in found}) >= 4


def test_hot_user_spreads_over_partitions(spark):
    from builders import event, events_df, ts

    # A made-up monitoring client that sends most of the rows.
    rows = [event("page_view", ts(i), user="hot") for i in range(2000)]
    rows += [event("page_view", ts(i), user=f"u{i}") for i in range(200)]
    raw = events_df(spark, rows)
    shared = events.share_params(
        raw.select("user_pseudo_id", "event_timestamp", "event_name", *events.own_params())
    )
    sizes = [r["count"] for r in shared.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 0.5 * sum(sizes)


def test_parameter_pivot_shuffles_only_what_the_id_is_made_of(spark, data_root):
    p = plan(events.pivot_event_params(readers.read_events(spark, tables(data_root))))
    keys = re.findall(r"(\w+)#", p[p.rindex("Exchange hashpartitioning(") :].split("), ")[0].split("\n")[0])
    assert keys == ["user_pseudo_id", "event_name", "event_date", "event_timestamp"]


def test_schema_checks_shuffle_a_model_once(spark):
    from builders import event, events_df, ts

    model = events.pivot_event_params(events_df(spark, [event("page_view", ts(0)), event("page_view", ts(1), user=None)]))
    checks = marts.run_schema_tests({"pivot_event_params": model}, {"pivot_event_params": marts.SCHEMA_TESTS["pivot_event_params"]})
    rows = checks.collect()
    assert {(r.column_name, r.test): r.failing_rows for r in rows}["event_id", "unique"] == 0
    assert "ReusedExchange" in plan(checks)
