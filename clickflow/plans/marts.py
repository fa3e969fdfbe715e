"""The whole model graph as one run, and the declared column checks.

:func:`build_all_marts` stages the two shared intermediates (sessions and
purchase lines) once as stored tables, then the marts that others are built
from, so every mart downstream starts from files instead of recomputing the event aggregates, and a lost executor only
costs the stage it was running. Views are published lazily; marts are
written as fully replaced tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import commerce as P
from clickflow.operators import events as E
from clickflow.operators import metrics as A
from clickflow.operators import quality as Q
from clickflow.operators import sessions as X
from clickflow.sources import readers, sinks


def stage_intermediates(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write session rows and purchase lines once; return them read back."""
    staged = sinks.write_marts(
        {
            "session_rows": (X.session_rows(raw), os.path.join(out_dir, "intermediate", "session_rows")),
            "purchase_lines": (P.purchase_lines(raw), os.path.join(out_dir, "intermediate", "purchase_lines")),
        }
    )
    return staged["session_rows"], staged["purchase_lines"]


def base_marts(raw: DataFrame, rows: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """The marts that other marts are built from, over staged sessions and lines."""
    sess = rows.select(*X.SESSION_COLUMNS)
    txns = P.transactions(lines)
    return {
        "transactions": txns,
        "sessions_wide": X.sessions_wide(X.valid_sessions(sess), X.session_first_geo(raw), txns),
        "funnel_sessions": X.funnel_sessions(rows),
        "daily_session_metrics": A.daily_session_metrics(sess),
    }


def mart_graph(
    raw: DataFrame, rows: DataFrame, lines: DataFrame, base: dict[str, DataFrame] | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(views, marts) of the model graph over staged sessions and lines.

    ``base`` holds the :func:`base_marts`, read back if they are stored.
    """
    base = base or base_marts(raw, rows, lines)
    txns, wide, funnel, daily = (base[n] for n in ("transactions", "sessions_wide", "funnel_sessions", "daily_session_metrics"))
    sess = rows.select(*X.SESSION_COLUMNS)
    valid = X.valid_sessions(sess)
    views = {
        "normalize_events": E.normalize_events(raw),
        "explode_event_params": E.explode_event_params(raw),
        "explode_event_items": E.explode_event_items(raw),
        "pivot_event_params": E.pivot_event_params(raw),
        "pivot_page_params": E.pivot_page_params(raw),
        "page_view_events": E.page_view_events(raw),
        "event_geo_view": E.event_geo(raw),
        "event_platform_view": E.event_platform(raw),
        "user_activity_view": E.user_activity(raw),
        "sessions": sess,
        "purchase_events": P.purchase_events(raw),
        "purchase_lines": lines,
        "valid_sessions": valid,
    }
    marts = {
        "event_facts": E.event_facts(raw),
        "event_geo": E.event_geo(raw),
        "event_platform": E.event_platform(raw),
        "user_activity": E.user_activity(raw),
        "daily_page_views": E.daily_page_views(raw),
        "transactions": txns,
        "product_catalog": P.product_catalog(lines),
        "transaction_items": P.transaction_items(lines),
        "daily_product_revenue": P.daily_product_revenue(lines),
        "daily_product_funnel": P.daily_product_funnel(raw),
        "sessions_wide": wide,
        "product_sales": P.product_sales(lines, wide),
        "funnel_sessions": funnel,
        "purchaser_sessions": X.purchaser_sessions(rows),
        "daily_session_metrics": daily,
        "daily_geo_metrics": A.daily_geo_metrics(sess),
        "daily_web_metrics": A.daily_web_metrics(valid, txns),
        "daily_funnel_by_segment": A.daily_funnel_by_segment(sess),
        "daily_funnel_long": A.daily_funnel_long(daily),
        "weekly_dropoff": A.weekly_dropoff(daily),
        "landing_page_performance": A.landing_page_performance(funnel),
        "landing_engagement_matrix": A.landing_engagement_matrix(funnel),
        "duration_cohorts": A.duration_cohorts(funnel),
        "duration_by_source_device": A.duration_by_source_device(funnel),
        "incomplete_purchases": Q.incomplete_purchases(lines),
        "invalid_purchase_lines": Q.invalid_purchase_lines(lines),
    }
    return views, marts


def build_all_marts(
    spark: SparkSession,
    events_path: str,
    out_dir: str,
    start: str = readers.PROJECT_START,
    end: str = readers.PROJECT_END,
    parallelism: int = 8,
) -> DataFrame:
    """Run the whole graph over one shard range; return (name, kind, path, rows).

    Views are registered as temporary views; marts are written under
    ``out_dir``, up to ``parallelism`` at a time. The summary is computed
    from the stored files.
    """
    raw = readers.scan_events(spark, events_path, start, end)
    rows, lines = stage_intermediates(spark, raw, out_dir)

    def write(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return sinks.write_marts({name: (df, os.path.join(out_dir, "marts", name)) for name, df in tables.items()}, parallelism)

    stored = write(base_marts(raw, rows, lines))
    views, marts = mart_graph(raw, rows, lines, stored)
    for name, df in views.items():
        sinks.publish_view(df, name)
    paths = {name: os.path.join(out_dir, "marts", name) for name in marts}
    stored |= write({name: df for name, df in marts.items() if name not in stored})
    summaries = [
        stored[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit("table").alias("kind"), F.lit(paths[name]).alias("path"), "rows"
        )
        for name in marts
    ]
    for name in views:
        summaries.append(
            spark.createDataFrame([(name, "view", None, None)], "name string, kind string, path string, rows bigint")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# Declared column checks: model -> (not-NULL columns, unique key or None).
SCHEMA_TESTS = {
    "normalize_events": (("event_date", "event_ts", "event_name", "user_pseudo_id"), None),
    "explode_event_params": (("event_date", "event_ts", "event_name", "user_pseudo_id"), None),
    "explode_event_items": (("event_date", "event_ts", "event_name", "user_pseudo_id"), None),
    "pivot_event_params": (("event_id", "event_date", "event_ts", "user_pseudo_id"), "event_id"),
    "purchase_lines": (("transaction_id", "purchase_ts"), None),
    "sessions": (("session_key",), None),
    "daily_page_views": (("event_date", "total_page_views", "unique_users"), "event_date"),
    "transactions": (("transaction_id", "user_pseudo_id", "purchase_ts"), None),
    "product_catalog": (("product_key",), None),
    "daily_product_revenue": (("event_date", "product_key"), None),
    "daily_funnel_long": (("session_date", "stage_order", "stage", "sessions"), None),
    "daily_session_metrics": (("session_date", "platform", "operating_system"), None),
    "landing_page_performance": (("landing_page", "total_sessions"), None),
    "duration_cohorts": (("duration_cohort", "cohort_order", "total_sessions"), None),
    "landing_engagement_matrix": (("landing_page", "engagement_level", "sessions"), None),
}


def run_schema_tests(models: dict[str, DataFrame], tests=SCHEMA_TESTS) -> DataFrame:
    """One row per assertion: model, column, test, failing_rows, passed.

    A not-NULL check fails on each NULL row; a uniqueness check fails on each
    non-NULL value carried by more than one row. Each model is scanned once
    for all its not-NULL checks.
    """
    parts = []
    for model, (not_null, unique) in tests.items():
        df = models[model]
        counts = Q.null_counts(df, list(not_null)).select(
            F.lit(model).alias("model"),
            "column_name",
            F.lit("not_null").alias("test"),
            F.col("null_rows").alias("failing_rows"),
        )
        parts.append(counts)
        if unique is not None:
            # NULLs are left out last: up to there both checks have the same plan, and Spark shuffles the model once.
            repeated = F.col(unique).isNotNull() & (F.col("n") > 1)
            dup = df.groupBy(unique).agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(repeated).alias("failing_rows"))
            parts.append(
                dup.select(F.lit(model).alias("model"), F.lit(unique).alias("column_name"), F.lit("unique").alias("test"), "failing_rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def schema_test_models(raw: DataFrame, rows: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """The models the declared checks cover, over staged sessions and lines."""
    views, marts = mart_graph(raw, rows, lines)
    return {**views, **marts}
