"""Session analyses over the flat exported session table.

Each analysis is a distributed aggregate over the exported rows (repeats
included); only the small results are ordered. Landing URLs are reduced to
canonical paths with column expressions, not per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickflow.functions import columns as C
from clickflow.functions import urls as U


def _n() -> Column:
    return F.count(F.lit(1))


def _not_null(*cols: str) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def validity_flags() -> dict[str, Column]:
    """Valid purchase session: id present and revenue > 0; invalid: purchaser with 0."""
    return {
        "is_valid_purchase_session": F.coalesce(
            F.col("has_transaction_id") & (F.col("revenue_clean") > 0), F.lit(False)
        ),
        "is_invalid_purchase": F.coalesce(F.col("is_purchaser") & (F.col("revenue_clean") == 0), F.lit(False)),
    }


def purchase_validity(extract: DataFrame) -> DataFrame:
    """Per exported row: valid-purchase and invalid-purchase flags."""
    return extract.withColumns(validity_flags()).select(
        "session_key",
        "session_date",
        "is_purchaser",
        "revenue_clean",
        "is_valid_purchase_session",
        "is_invalid_purchase",
    )


def _country_metrics() -> list[Column]:
    return [
        F.count_distinct("session_id").alias("session_count"),
        F.count_distinct("user_pseudo_id").alias("user_count"),
        C.money_sum("revenue_clean").alias("total_revenue"),
    ]


def country_summary(extract: DataFrame) -> DataFrame:
    """Per country: distinct session ids, distinct users, revenue; most sessions first."""
    return (
        extract.where(_not_null("country"))
        .groupBy("country")
        .agg(*_country_metrics())
        .orderBy(F.desc("session_count"), F.asc("country"))
    )


def top_countries(extract: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the most revenue (ties by name)."""
    return (
        extract.where(_not_null("country"))
        .groupBy("country")
        .agg(*_country_metrics())
        .orderBy(F.desc("total_revenue"), F.asc("country"))
        .limit(k)
        .select("country", "total_revenue", "session_count", "user_count")
    )


def engagement_cohort_value(extract: DataFrame) -> DataFrame:
    """Per engagement cohort (NULL kept): sessions, revenue, valid purchases, rates."""
    agg = (
        extract.withColumns(validity_flags())
        .groupBy("engagement_cohort")
        .agg(
            F.count_distinct("session_key").alias("sessions"),
            C.money_sum("revenue_clean").alias("revenue_total"),
            F.count_if(F.col("is_valid_purchase_session")).alias("valid_purchase_sessions"),
            F.avg("session_duration_minutes").alias("avg_duration_min"),
        )
    )
    return agg.withColumns(
        {
            "purchase_rate": C.safe_div(F.col("valid_purchase_sessions"), F.col("sessions")),
            "rps": C.safe_div(F.col("revenue_total"), F.col("sessions")),
        }
    )


# Product-view bins: exclusive lower bound, inclusive upper bound, label, order.
PRODUCT_VIEW_BINS = ((0, 5, "0-5", 1), (5, 10, "6-10", 2), (10, 20, "11-20", 3), (20, 50, "21-50", 4), (50, None, "50+", 5))


def product_view_bins(extract: DataFrame, bins=PRODUCT_VIEW_BINS) -> DataFrame:
    """Paying purchaser sessions binned by product views; zero views fall in no bin."""
    v = F.col("product_views")
    label = order = None
    for lo, hi, name, rank in bins:
        cond = (v > lo) if hi is None else ((v > lo) & (v <= hi))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(rank)) if order is None else order.when(cond, F.lit(rank))
    return (
        extract.where(F.col("is_purchaser") & (F.col("revenue_clean") > 0))
        .withColumns({"product_view_bin": label, "bin_order": order.cast("int")})
        .where(F.col("product_view_bin").isNotNull())
        .groupBy("product_view_bin", "bin_order")
        .agg(
            F.count_distinct("session_key").alias("session_count"),
            C.money_sum("revenue_clean").alias("total_revenue"),
            C.money_avg("revenue_clean").alias("avg_revenue"),
            F.avg("session_duration_minutes").alias("avg_session_duration"),
            F.avg("add_to_carts").alias("avg_add_to_carts"),
            F.avg("checkouts_started").alias("avg_checkouts"),
        )
    )


def device_summary(extract: DataFrame) -> DataFrame:
    """Per device category: distinct session ids, revenue, invalid purchases."""
    return (
        extract.where(_not_null("device_category"))
        .withColumns(validity_flags())
        .groupBy("device_category")
        .agg(
            F.count_distinct("session_id").alias("session_total"),
            C.money_sum("revenue_clean").alias("total_revenue"),
            F.count_if(F.col("is_invalid_purchase")).alias("invalid_purchase_total"),
        )
    )


DESKTOP_AND_MOBILE = ("desktop", "mobile")


def os_browser_summary(extract: DataFrame, devices: Sequence[str] = DESKTOP_AND_MOBILE) -> DataFrame:
    """For the given devices, per OS and browser: sessions, revenue, invalid, minutes."""
    return (
        extract.where(F.col("device_category").isin(*devices) & _not_null("operating_system", "browser"))
        .withColumns(validity_flags())
        .groupBy("device_category", "operating_system", "browser")
        .agg(
            F.count_distinct("session_id").alias("session_total"),
            C.money_sum("revenue_clean").alias("total_revenue"),
            F.count_if(F.col("is_invalid_purchase")).alias("invalid_purchase_total"),
            F.avg("session_duration_minutes").alias("avg_duration_min"),
        )
    )


def browser_summary(extract: DataFrame, devices: Sequence[str] = DESKTOP_AND_MOBILE) -> DataFrame:
    """For the given devices, per browser: sessions, revenue, minutes; top revenue first."""
    return (
        extract.where(F.col("device_category").isin(*devices) & _not_null("browser"))
        .groupBy("device_category", "browser")
        .agg(
            F.count_distinct("session_id").alias("session_total"),
            C.money_sum("revenue_clean").alias("total_revenue"),
            F.avg("session_duration_minutes").alias("avg_duration_min"),
        )
        .orderBy("device_category", F.desc("total_revenue"), F.asc("browser"))
    )


def segment_metrics_long(summary: DataFrame, id_col: str = "device_category") -> DataFrame:
    """Melt session_total and total_revenue into (segment, metric, value) rows."""
    melted = F.explode(
        F.array(
            F.struct(F.lit("session_total").alias("metric"), F.col("session_total").cast("double").alias("value")),
            F.struct(F.lit("total_revenue").alias("metric"), F.col("total_revenue").cast("double").alias("value")),
        )
    ).alias("m")
    return summary.select(id_col, melted).select(id_col, "m.metric", "m.value")


def furthest_stage_counts(extract: DataFrame) -> DataFrame:
    """Session rows per furthest funnel stage, largest first."""
    return (
        extract.groupBy("furthest_funnel_stage_name")
        .agg(_n().alias("sessions"))
        .orderBy(F.desc("sessions"), F.asc("furthest_funnel_stage_name"))
    )


# Furthest-stage names and their snake-case column names.
STAGE_COLUMNS = (
    ("No Funnel Activity", "no_funnel_activity"),
    ("Product View", "product_view"),
    ("Add to Cart", "add_to_cart"),
    ("Checkout", "checkout"),
    ("Purchase", "purchase"),
)


def daily_stage_share(extract: DataFrame) -> DataFrame:
    """Per day: distinct sessions per furthest stage, the total and each share.

    Conditional distinct counts are computed after grouping to (date, stage,
    session) so no row is expanded per stage.
    """
    per_stage = (
        extract.where(F.col("furthest_funnel_stage_name").isin(*[s for s, _ in STAGE_COLUMNS]))
        .groupBy("session_date", "furthest_funnel_stage_name")
        .agg(F.count_distinct("session_key").alias("n"))
    )
    wide = per_stage.groupBy("session_date").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("furthest_funnel_stage_name") == F.lit(s), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias(c)
            for s, c in STAGE_COLUMNS
        ]
    )
    total = None
    for _, c in STAGE_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    wide = wide.withColumn("daily_total", total)
    return wide.select(
        "session_date",
        *[c for _, c in STAGE_COLUMNS],
        "daily_total",
        *[C.pct(F.col(c), F.col("daily_total")).alias(f"{c}_pct") for _, c in STAGE_COLUMNS],
    )


def landing_paths(extract: DataFrame, k: int | None = None) -> DataFrame:
    """Session rows per canonical landing path; with ``k``, the k largest.

    URLs are first counted as-is (so the string work runs once per distinct
    URL after a map-side combine), then reduced to paths and re-summed.
    """
    per_url = extract.where(_not_null("landing_page")).groupBy("landing_page").agg(_n().alias("n"))
    paths = per_url.groupBy(U.canonical_path(F.col("landing_page")).alias("path")).agg(
        F.sum("n").cast("bigint").alias("sessions")
    )
    if k is None:
        return paths
    return paths.orderBy(F.desc("sessions"), F.asc("path")).limit(k)


def load_page_rules(rules: DataFrame) -> Column:
    """All page rules as one sorted array, read by Spark when the query that uses them runs."""
    rule = F.struct(F.col("rule_order").cast("bigint").alias("rule_order"), "match_kind", "pattern", "page_type")
    return rules.agg(F.sort_array(F.collect_list(rule))).scalar()


def page_type_share(paths: DataFrame, rules: Column | Sequence[tuple[int, str, str, str]]) -> DataFrame:
    """Landing sessions and their share per page type (first matching rule)."""
    if isinstance(rules, Column):
        kind = U.classify_path(F.col("path"), F.col("_rules"))
        typed = paths.withColumn("_rules", rules).select(kind.alias("page_type"), "sessions")
    else:
        typed = paths.select(U.classify_path(F.col("path"), rules).alias("page_type"), "sessions")
    typed = typed.groupBy("page_type").agg(
        F.sum("sessions").cast("bigint").alias("sessions")
    )
    total = paths.agg(F.sum("sessions")).scalar()
    return typed.withColumn("pct", C.pct(F.col("sessions"), total))


def landing_pareto(paths: DataFrame, k: int = 10) -> DataFrame:
    """Top-k landing paths with the cumulative share of all landing sessions.

    The top k is taken first; the running sum then runs over k rows only,
    and the denominator is a scalar subquery over all paths.
    """
    total = paths.agg(F.sum("sessions")).scalar()
    top = paths.orderBy(F.desc("sessions"), F.asc("path")).limit(k)
    running = Window.orderBy(F.desc("count"), F.asc("path")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        top.select("path", F.col("sessions").alias("count"))
        .withColumn("cum_pct", C.pct(F.sum("count").over(running), total))
        .orderBy(F.desc("count"), F.asc("path"))
    )


def _purchaser_metrics() -> list[Column]:
    return [
        F.avg(F.col("is_first_session").cast("int")).alias("first_session"),
        F.avg("session_duration_minutes").alias("session_duration_avg"),
    ]


def purchaser_profile(extract: DataFrame) -> DataFrame:
    """Purchasers vs non-purchasers: first-session share and mean minutes."""
    return extract.groupBy("is_purchaser").agg(*_purchaser_metrics())


def _purchaser_by(extract: DataFrame, dim: str) -> DataFrame:
    return (
        extract.where(_not_null(dim))
        .groupBy("is_purchaser", dim)
        .agg(
            *_purchaser_metrics(),
            _n().alias("session_total"),
            F.count_if(F.col("has_transaction_id")).alias("transaction_total"),
        )
    )


def purchaser_by_device(extract: DataFrame) -> DataFrame:
    """Purchasers vs non-purchasers by device; most transactions first."""
    return _purchaser_by(extract, "device_category").orderBy(
        F.desc("transaction_total"), F.desc("session_total"), "is_purchaser", "device_category"
    )


def purchaser_by_country(extract: DataFrame, country: str | None = None) -> DataFrame:
    """Purchasers vs non-purchasers by country, optionally for one country."""
    if country is not None:
        extract = extract.where(F.col("country") == F.lit(country))
    return _purchaser_by(extract, "country")


def purchaser_frequency(extract: DataFrame) -> DataFrame:
    """Purchasers vs non-purchasers: sessions, users, transactions, sessions per user."""
    return (
        extract.groupBy("is_purchaser")
        .agg(
            F.count_distinct("session_key").alias("sessions"),
            F.count_distinct("user_pseudo_id").alias("users"),
            F.count_if(F.col("has_transaction_id")).alias("transactions"),
        )
        .withColumn("sessions_per_user", C.safe_div(F.col("sessions"), F.col("users")))
    )


def purchaser_revenue(extract: DataFrame) -> DataFrame:
    """Purchasers vs non-purchasers: distinct session ids, revenue, invalid purchases."""
    return (
        extract.withColumns(validity_flags())
        .groupBy("is_purchaser")
        .agg(
            F.count_distinct("session_id").alias("session_total"),
            C.money_sum("revenue_clean").alias("total_revenue"),
            F.count_if(F.col("is_invalid_purchase")).alias("invalid_purchase_total"),
        )
    )


# ---- reference SQL (DuckDB dialect) over a view named ``session_extract`` --

_FLAGS_SQL = """
  SELECT *, coalesce(has_transaction_id AND revenue_clean > 0, false) AS is_valid_purchase_session,
         coalesce(is_purchaser AND revenue_clean = 0, false) AS is_invalid_purchase
  FROM session_extract
"""

PURCHASE_VALIDITY_SQL = f"""
SELECT session_key, session_date, is_purchaser, revenue_clean, is_valid_purchase_session, is_invalid_purchase
FROM ({_FLAGS_SQL})
"""

COUNTRY_SUMMARY_SQL = """
SELECT country, count(DISTINCT session_id) AS session_count, count(DISTINCT user_pseudo_id) AS user_count,
       CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
FROM session_extract WHERE country IS NOT NULL GROUP BY country
"""

TOP_COUNTRIES_SQL = """
SELECT country, CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue, count(DISTINCT session_id) AS session_count,
       count(DISTINCT user_pseudo_id) AS user_count
FROM session_extract WHERE country IS NOT NULL GROUP BY country
ORDER BY total_revenue DESC, country LIMIT 5
"""

ENGAGEMENT_COHORT_VALUE_SQL = f"""
SELECT engagement_cohort, count(DISTINCT session_key) AS sessions, CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS revenue_total,
       count(*) FILTER (WHERE is_valid_purchase_session) AS valid_purchase_sessions,
       avg(session_duration_minutes) AS avg_duration_min,
       count(*) FILTER (WHERE is_valid_purchase_session) / nullif(count(DISTINCT session_key), 0) AS purchase_rate,
       CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) / nullif(count(DISTINCT session_key), 0) AS rps
FROM ({_FLAGS_SQL}) GROUP BY engagement_cohort
"""

PRODUCT_VIEW_BINS_SQL = """
SELECT product_view_bin, bin_order, count(DISTINCT session_key) AS session_count,
       CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue, (CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) / count(revenue_clean)) AS avg_revenue,
       avg(session_duration_minutes) AS avg_session_duration, avg(add_to_carts) AS avg_add_to_carts,
       avg(checkouts_started) AS avg_checkouts
FROM (
  SELECT *,
         CASE WHEN product_views > 50 THEN '50+' WHEN product_views > 20 THEN '21-50'
              WHEN product_views > 10 THEN '11-20' WHEN product_views > 5 THEN '6-10'
              WHEN product_views > 0 THEN '0-5' END AS product_view_bin,
         CAST(CASE WHEN product_views > 50 THEN 5 WHEN product_views > 20 THEN 4 WHEN product_views > 10 THEN 3
                   WHEN product_views > 5 THEN 2 WHEN product_views > 0 THEN 1 END AS INTEGER) AS bin_order
  FROM session_extract WHERE is_purchaser AND revenue_clean > 0)
WHERE product_view_bin IS NOT NULL
GROUP BY product_view_bin, bin_order
"""

DEVICE_SUMMARY_SQL = f"""
SELECT device_category, count(DISTINCT session_id) AS session_total, CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE is_invalid_purchase) AS invalid_purchase_total
FROM ({_FLAGS_SQL}) WHERE device_category IS NOT NULL GROUP BY device_category
"""

OS_BROWSER_SUMMARY_SQL = f"""
SELECT device_category, operating_system, browser, count(DISTINCT session_id) AS session_total,
       CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue, count(*) FILTER (WHERE is_invalid_purchase) AS invalid_purchase_total,
       avg(session_duration_minutes) AS avg_duration_min
FROM ({_FLAGS_SQL})
WHERE device_category IN ('desktop', 'mobile') AND operating_system IS NOT NULL AND browser IS NOT NULL
GROUP BY device_category, operating_system, browser
"""

BROWSER_SUMMARY_SQL = """
SELECT device_category, browser, count(DISTINCT session_id) AS session_total, CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       avg(session_duration_minutes) AS avg_duration_min
FROM session_extract WHERE device_category IN ('desktop', 'mobile') AND browser IS NOT NULL
GROUP BY device_category, browser
"""

SEGMENT_METRICS_LONG_SQL = f"""
WITH d AS ({DEVICE_SUMMARY_SQL})
SELECT device_category, 'session_total' AS metric, CAST(session_total AS DOUBLE) AS value FROM d
UNION ALL SELECT device_category, 'total_revenue', CAST(total_revenue AS DOUBLE) FROM d
"""

FURTHEST_STAGE_COUNTS_SQL = """
SELECT furthest_funnel_stage_name, count(*) AS sessions FROM session_extract GROUP BY furthest_funnel_stage_name
"""

DAILY_STAGE_SHARE_SQL = """
WITH c AS (
  SELECT session_date,
         count(DISTINCT session_key) FILTER (WHERE furthest_funnel_stage_name = 'No Funnel Activity') AS no_funnel_activity,
         count(DISTINCT session_key) FILTER (WHERE furthest_funnel_stage_name = 'Product View') AS product_view,
         count(DISTINCT session_key) FILTER (WHERE furthest_funnel_stage_name = 'Add to Cart') AS add_to_cart,
         count(DISTINCT session_key) FILTER (WHERE furthest_funnel_stage_name = 'Checkout') AS checkout,
         count(DISTINCT session_key) FILTER (WHERE furthest_funnel_stage_name = 'Purchase') AS purchase
  FROM session_extract GROUP BY session_date),
  t AS (SELECT *, no_funnel_activity + product_view + add_to_cart + checkout + purchase AS daily_total FROM c)
SELECT session_date, no_funnel_activity, product_view, add_to_cart, checkout, purchase, daily_total,
       no_funnel_activity / nullif(daily_total, 0) * 100 AS no_funnel_activity_pct,
       product_view / nullif(daily_total, 0) * 100 AS product_view_pct,
       add_to_cart / nullif(daily_total, 0) * 100 AS add_to_cart_pct,
       checkout / nullif(daily_total, 0) * 100 AS checkout_pct,
       purchase / nullif(daily_total, 0) * 100 AS purchase_pct
FROM t
"""

_PURCHASER_METRICS_SQL = """
       avg(CAST(is_first_session AS INTEGER)) AS first_session, avg(session_duration_minutes) AS session_duration_avg
"""

PURCHASER_PROFILE_SQL = f"SELECT is_purchaser, {_PURCHASER_METRICS_SQL} FROM session_extract GROUP BY is_purchaser"

PURCHASER_BY_DEVICE_SQL = f"""
SELECT is_purchaser, device_category, {_PURCHASER_METRICS_SQL}, count(*) AS session_total,
       count(*) FILTER (WHERE has_transaction_id) AS transaction_total
FROM session_extract WHERE device_category IS NOT NULL GROUP BY is_purchaser, device_category
"""

PURCHASER_BY_COUNTRY_SQL = f"""
SELECT is_purchaser, country, {_PURCHASER_METRICS_SQL}, count(*) AS session_total,
       count(*) FILTER (WHERE has_transaction_id) AS transaction_total
FROM session_extract WHERE country IS NOT NULL GROUP BY is_purchaser, country
"""

PURCHASER_FREQUENCY_SQL = """
SELECT is_purchaser, count(DISTINCT session_key) AS sessions, count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (WHERE has_transaction_id) AS transactions,
       count(DISTINCT session_key) / nullif(count(DISTINCT user_pseudo_id), 0) AS sessions_per_user
FROM session_extract GROUP BY is_purchaser
"""

PURCHASER_REVENUE_SQL = f"""
SELECT is_purchaser, count(DISTINCT session_id) AS session_total, CAST(sum(CAST(revenue_clean AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE is_invalid_purchase) AS invalid_purchase_total
FROM ({_FLAGS_SQL}) GROUP BY is_purchaser
"""
