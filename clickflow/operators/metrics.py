"""Traffic, funnel, engagement and revenue aggregates over sessions.

All are ``groupBy().agg()`` plans with map-side partial aggregation. Where
several distinct counts are needed (the segment funnel) the plan first groups
to (segment, id) and then counts flags, instead of expanding every row once
per distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import columns as C
from clickflow.operators.commerce import TRANSACTIONS_SQL
from clickflow.operators.sessions import FUNNEL_SESSIONS_SQL, SESSIONS_SQL, VALID_SESSIONS_SQL


def _n() -> Column:
    return F.count(F.lit(1))


def _rows(cond: Column) -> Column:
    return F.count_if(cond)


def daily_session_metrics(session_df: DataFrame) -> DataFrame:
    """Daily volume, engagement, funnel and revenue metrics by platform and device.

    Rates are unrounded fractions; a zero divisor gives NULL.
    """
    dims = ["session_date", "platform", "operating_system", "browser", "device_category"]
    agg = session_df.groupBy(*dims).agg(
        _n().alias("total_sessions"),
        F.count_distinct("user_pseudo_id").alias("unique_users"),
        _rows(F.col("is_first_session")).alias("new_user_sessions"),
        _rows(~F.col("is_first_session")).alias("returning_user_sessions"),
        F.avg("session_duration_seconds").alias("avg_session_duration_seconds"),
        F.avg("page_views").alias("avg_pages_per_session"),
        F.sum("page_views").alias("total_page_views"),
        _rows(F.col("is_bounce")).alias("bounced_sessions"),
        _rows(F.col("product_views") > 0).alias("sessions_with_product_views"),
        _rows(F.col("add_to_carts") > 0).alias("sessions_with_add_to_cart"),
        _rows(F.col("checkouts_started") > 0).alias("sessions_with_checkout"),
        _rows(F.col("is_converted")).alias("converted_sessions"),
        C.money_sum("session_revenue").alias("total_revenue"),
        C.money_avg(F.when(F.col("is_converted"), F.col("session_revenue"))).alias("avg_order_value"),
    )
    c = F.col
    return agg.select(
        *dims,
        "total_sessions",
        "unique_users",
        "new_user_sessions",
        "returning_user_sessions",
        "avg_session_duration_seconds",
        "avg_pages_per_session",
        "total_page_views",
        "bounced_sessions",
        C.safe_div(c("bounced_sessions"), c("total_sessions")).alias("bounce_rate"),
        "sessions_with_product_views",
        "sessions_with_add_to_cart",
        "sessions_with_checkout",
        "converted_sessions",
        C.safe_div(c("converted_sessions"), c("total_sessions")).alias("session_conversion_rate"),
        C.safe_div(c("sessions_with_add_to_cart"), c("sessions_with_product_views")).alias("add_to_cart_rate"),
        C.safe_div(c("converted_sessions"), c("sessions_with_checkout")).alias("checkout_completion_rate"),
        "total_revenue",
        "avg_order_value",
        C.safe_div(c("total_revenue"), c("total_sessions")).alias("revenue_per_session"),
        C.safe_div(c("returning_user_sessions"), c("new_user_sessions")).alias("returning_to_new_ratio"),
    )


def daily_geo_metrics(session_df: DataFrame) -> DataFrame:
    """Daily session, conversion, bounce, engagement and revenue metrics by geo."""
    dims = ["session_date", "country", "region", "city", "continent", "sub_continent"]
    agg = session_df.groupBy(*dims).agg(
        _n().alias("total_sessions"),
        _rows(F.col("is_first_session")).alias("new_user_sessions"),
        _rows(F.col("is_converted")).alias("converted_sessions"),
        _rows(F.col("is_bounce")).alias("bounced_sessions"),
        F.avg("session_duration_seconds").alias("_avg_duration"),
        F.avg("page_views").alias("_avg_pages"),
        F.sum("product_views").alias("total_product_views"),
        F.sum("add_to_carts").alias("total_add_to_carts"),
        F.sum("purchases").alias("total_purchases"),
        C.money_sum("session_revenue").alias("total_revenue"),
    )
    c = F.col
    return agg.select(
        *dims,
        "total_sessions",
        "new_user_sessions",
        "converted_sessions",
        "bounced_sessions",
        C.r2(C.pct(c("converted_sessions"), c("total_sessions"))).alias("conversion_rate"),
        C.r2(C.pct(c("bounced_sessions"), c("total_sessions"))).alias("bounce_rate"),
        C.r2(c("_avg_duration")).alias("avg_session_duration_seconds"),
        C.r2(c("_avg_pages")).alias("avg_pages_per_session"),
        "total_product_views",
        "total_add_to_carts",
        "total_purchases",
        "total_revenue",
        C.r2(C.safe_div(c("total_revenue"), c("converted_sessions"))).alias("avg_order_value"),
    )


def daily_web_metrics(valid: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Daily sessions, users and duration from valid sessions, plus commerce.

    Both sides are reduced to one row per date before the join, so the join
    is between two calendar-sized tables.
    """
    traffic = valid.groupBy("event_date").agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_pseudo_id").alias("total_users"),
        F.avg("session_length").alias("average_session_duration"),
    )
    commerce = transactions_df.groupBy("event_date").agg(
        F.count_distinct("transaction_id").alias("_transactions"),
        C.money_sum("total_revenue").alias("_revenue"),
        F.sum("total_quantity").alias("_quantity"),
    )
    out = traffic.join(commerce, "event_date", "left")
    txns = F.coalesce("_transactions", F.lit(0)).cast("bigint")
    return out.select(
        "event_date",
        "total_sessions",
        "total_users",
        "average_session_duration",
        txns.alias("total_transactions"),
        F.coalesce("_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(C.safe_div(txns, F.col("total_sessions")), F.lit(0.0)).alias("conversion_rate"),
    )


def daily_funnel_by_segment(session_df: DataFrame) -> DataFrame:
    """Daily distinct session ids reaching each stage by country, platform, device.

    Grouping to (segment, session id) first turns five distinct counts into
    plain counts, with no row expansion.
    """
    dims = ["session_date", "country", "platform", "device_category"]
    per_id = session_df.groupBy(*dims, "ga_session_id").agg(
        F.max(F.col("product_views") > 0).alias("v"),
        F.max(F.col("add_to_carts") > 0).alias("a"),
        F.max(F.col("checkouts_started") > 0).alias("c"),
        F.max(F.col("purchases") > 0).alias("p"),
        C.money_sum("session_revenue").alias("r"),
    )
    agg = per_id.groupBy(*dims).agg(
        _n().alias("total_sessions"),
        _rows(F.col("v")).alias("sessions_view_item"),
        _rows(F.col("a")).alias("sessions_add_to_cart"),
        _rows(F.col("c")).alias("sessions_begin_checkout"),
        _rows(F.col("p")).alias("sessions_purchase"),
        C.money_sum("r").alias("total_revenue"),
    )
    return agg.withColumn(
        "session_conversion_rate", C.safe_div(F.col("sessions_purchase"), F.col("total_sessions"))
    )


# Long-funnel stages: order, label, source column of the daily metrics.
FUNNEL_LONG_STAGES = (
    (1, "Product views", "sessions_with_product_views"),
    (2, "Add to cart", "sessions_with_add_to_cart"),
    (3, "Checkout", "sessions_with_checkout"),
    (4, "Purchase", "converted_sessions"),
)


def daily_funnel_long(daily: DataFrame) -> DataFrame:
    """Four stage rows per daily-metrics row (segments are not summed)."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(order).cast("int").alias("stage_order"), F.lit(label).alias("stage"), F.col(src).alias("sessions"))
                for order, label, src in FUNNEL_LONG_STAGES
            ]
        )
    ).alias("s")
    return daily.select("session_date", stacked).select("session_date", "s.stage_order", "s.stage", "s.sessions")


def _dropoff(views: Column, cart: Column, checkout: Column, converted: Column) -> list[Column]:
    return [
        (F.lit(1.0) - C.safe_div(cart, views)).alias("dropoff_view_to_cart"),
        (F.lit(1.0) - C.safe_div(checkout, cart)).alias("dropoff_cart_to_checkout"),
        (F.lit(1.0) - C.safe_div(converted, checkout)).alias("dropoff_checkout_to_purchase"),
    ]


_STAGE_SUMS = (
    "sessions_with_product_views",
    "sessions_with_add_to_cart",
    "sessions_with_checkout",
    "converted_sessions",
)


def weekly_dropoff(daily: DataFrame) -> DataFrame:
    """Stage counts and drop-off rates per Monday-start week; rates may be negative."""
    agg = daily.groupBy(C.week_start_monday("session_date").alias("week_start")).agg(
        *[F.sum(c).alias(c) for c in _STAGE_SUMS]
    )
    return agg.select("week_start", *_STAGE_SUMS, *_dropoff(*[F.col(c) for c in _STAGE_SUMS]))


def overall_dropoff(daily: DataFrame) -> DataFrame:
    """Whole-period stage counts and drop-off rates (one row)."""
    agg = daily.agg(*[F.sum(c).alias(c) for c in _STAGE_SUMS])
    return agg.select(*_STAGE_SUMS, *_dropoff(*[F.col(c) for c in _STAGE_SUMS]))


def landing_page_performance(funnel: DataFrame) -> DataFrame:
    """Per landing URL: sessions, conversions, revenue, duration and stage reach."""
    agg = (
        funnel.where(F.col("landing_page").isNotNull())
        .groupBy("landing_page")
        .agg(
            _n().alias("total_sessions"),
            F.count_distinct(F.when(F.col("is_converted"), F.col("session_key"))).alias("converted_sessions"),
            C.money_sum("session_revenue").alias("total_revenue"),
            F.avg("session_duration_seconds").alias("_avg"),
            _rows(F.col("reached_product_view")).alias("_pv"),
            _rows(F.col("reached_add_to_cart")).alias("_ac"),
            _rows(F.col("reached_checkout")).alias("_co"),
            _rows(F.col("reached_purchase")).alias("_pu"),
        )
    )
    c, n = F.col, F.col("total_sessions")
    return agg.select(
        "landing_page",
        "total_sessions",
        "converted_sessions",
        C.r2(C.pct(c("converted_sessions"), n)).alias("conversion_rate_pct"),
        "total_revenue",
        C.r2(C.safe_div(c("total_revenue"), n)).alias("revenue_per_session"),
        C.r2(C.safe_div(c("total_revenue"), c("converted_sessions"))).alias("revenue_per_conversion"),
        C.r2(c("_avg")).alias("avg_session_duration_seconds"),
        C.r2(c("_avg") / F.lit(60.0)).alias("avg_session_duration_minutes"),
        C.r2(C.pct(c("_pv"), n)).alias("pct_reached_product_view"),
        C.r2(C.pct(c("_ac"), n)).alias("pct_reached_add_to_cart"),
        C.r2(C.pct(c("_co"), n)).alias("pct_reached_checkout"),
        C.r2(C.pct(c("_pu"), n)).alias("pct_completed_purchase"),
    )


def landing_engagement_matrix(funnel: DataFrame) -> DataFrame:
    """Per landing URL and engagement level: sessions, conversions, revenue, duration."""
    level, order = C.engagement_level()
    agg = (
        funnel.where(F.col("landing_page").isNotNull())
        .withColumns({"engagement_level": level, "engagement_order": order})
        .groupBy("landing_page", "engagement_level", "engagement_order")
        .agg(
            _n().alias("sessions"),
            _rows(F.col("is_converted")).alias("conversions"),
            C.money_sum("session_revenue").alias("total_revenue"),
            C.money_avg("session_revenue").alias("_rev"),
            F.avg("session_duration_seconds").alias("_dur"),
        )
    )
    return agg.select(
        "landing_page",
        "engagement_level",
        "engagement_order",
        "sessions",
        "conversions",
        C.r2(C.pct(F.col("conversions"), F.col("sessions"))).alias("conversion_rate_pct"),
        "total_revenue",
        C.r2(F.col("_rev")).alias("avg_revenue_per_session"),
        C.r2(F.col("_dur")).alias("avg_duration_seconds"),
    )


def _cohort_report(funnel: DataFrame, dims: list[str]) -> DataFrame:
    label, order = C.duration_cohort()
    agg = (
        funnel.withColumns({"duration_cohort": label, "cohort_order": order})
        .groupBy(*dims, "duration_cohort", "cohort_order")
        .agg(
            _n().alias("total_sessions"),
            F.count_distinct(F.when(F.col("is_converted"), F.col("session_key"))).alias("converted_sessions"),
            C.money_sum("session_revenue").alias("total_revenue"),
            C.money_avg("session_revenue").alias("_rev"),
            F.avg("session_duration_seconds").alias("_dur"),
            F.min("session_duration_seconds").alias("_min"),
            F.max("session_duration_seconds").alias("_max"),
        )
    )
    return agg.select(
        *dims,
        "duration_cohort",
        "cohort_order",
        "total_sessions",
        "converted_sessions",
        C.r2(C.pct(F.col("converted_sessions"), F.col("total_sessions"))).alias("conversion_rate_pct"),
        "total_revenue",
        C.r2(F.col("_rev")).alias("avg_revenue_per_session"),
        C.r2(F.col("_dur")).alias("avg_duration_seconds"),
        F.col("_min").cast("double").alias("min_duration_seconds"),
        F.col("_max").cast("double").alias("max_duration_seconds"),
    )


def duration_cohorts(funnel: DataFrame) -> DataFrame:
    """Duration cohorts by landing page, traffic source and device; NULL pages kept."""
    return _cohort_report(funnel, ["landing_page", "traffic_source", "device_category"])


def duration_by_source_device(funnel: DataFrame) -> DataFrame:
    """Duration cohorts by traffic source and device, from the session rows."""
    return _cohort_report(funnel, ["traffic_source", "device_category"])


# Dashboard segmentations: dimension label -> session column.
CONVERSION_DIMENSIONS = (("channel", "traffic_medium"), ("region", "region"), ("device", "device_category"))


def conversion_by_segment(funnel: DataFrame, dimensions=CONVERSION_DIMENSIONS) -> DataFrame:
    """Sessions, conversions, conversion percentage and revenue per segment.

    One scan: each session row is fanned out once per dimension with
    ``explode`` and aggregated by (dimension, segment) in a single shuffle.
    """
    fan = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("segment")) for d, c in dimensions])
    ).alias("d")
    agg = (
        funnel.select(fan, "is_converted", "session_revenue")
        .groupBy("d.dimension", "d.segment")
        .agg(
            _n().alias("sessions"),
            _rows(F.col("is_converted")).alias("converted_sessions"),
            C.money_sum("session_revenue").alias("total_revenue"),
        )
    )
    return agg.select(
        "dimension",
        "segment",
        "sessions",
        "converted_sessions",
        C.pct(F.col("converted_sessions"), F.col("sessions")).alias("conversion_rate_pct"),
        "total_revenue",
    )


def weekly_revenue_review(session_df: DataFrame) -> DataFrame:
    """Weekly revenue, order value and conversion rate with week-over-week change.

    The previous week is matched by an equi-join on ``week_start - 7 days``,
    so a gap in the calendar gives NULL rather than comparing with an older
    week; the weekly table is calendar-sized.
    """
    weekly = (
        session_df.groupBy(C.week_start_monday("session_date").alias("week_start"))
        .agg(
            _n().alias("sessions"),
            _rows(F.col("is_converted")).alias("converted_sessions"),
            C.money_sum("session_revenue").alias("total_revenue"),
        )
        .withColumns(
            {
                "avg_order_value": C.safe_div(F.col("total_revenue"), F.col("converted_sessions")),
                "conversion_rate": C.safe_div(F.col("converted_sessions"), F.col("sessions")),
            }
        )
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("total_revenue").alias("_prev_rev"),
        F.col("avg_order_value").alias("_prev_aov"),
        F.col("conversion_rate").alias("_prev_cr"),
    )

    def change(cur: str, before: str) -> Column:
        return C.safe_div(F.col(cur) - F.col(before), F.col(before))

    return weekly.join(prev, "week_start", "left").select(
        "week_start",
        "sessions",
        "converted_sessions",
        "total_revenue",
        "avg_order_value",
        "conversion_rate",
        change("total_revenue", "_prev_rev").alias("revenue_change"),
        change("avg_order_value", "_prev_aov").alias("aov_change"),
        change("conversion_rate", "_prev_cr").alias("conversion_rate_change"),
    )


#: Dimensions of the change report and the session column of each.
CHANGE_DIMENSIONS = {"channel": "traffic_medium", "region": "region", "device": "device_category"}


def revenue_change_drivers(session_df: DataFrame) -> DataFrame:
    """Split each week's change in revenue into traffic, conversion and order value, by channel, region and device.

    Weeks start on Monday and are compared with the calendar week before; weeks
    without one are left out. A segment that one of the two weeks lacks counts
    as zeros there. The three effects add up to the change and are NULL where
    the week before had no converted session.
    """
    week, key = C.week_start_monday("session_date"), ["week_start", "dimension", "segment"]
    segments = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).alias("segment")) for name, c in CHANGE_DIMENSIONS.items()]))
    rows = session_df.select(week.alias("week_start"), segments.alias("of"), "is_converted", "session_revenue").select("*", "of.*")
    weekly = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("s"), F.count_if("is_converted").alias("c"), F.coalesce(C.money_sum("session_revenue"), F.lit(0.0)).alias("r")
    )
    # Each week's figures count for itself and as "before" for the next one.
    now = F.struct("week_start", "s", "c", "r", *[F.lit(0).cast(kind).alias(name) for name, kind in (("s0", "long"), ("c0", "long"), ("r0", "double"))])
    then = F.struct(F.date_add("week_start", 7).alias("week_start"), *[F.lit(0).cast(kind).alias(name) for name, kind in (("s", "long"), ("c", "long"), ("r", "double"))], F.col("s").alias("s0"), F.col("c").alias("c0"), F.col("r").alias("r0"))
    both = weekly.select("dimension", "segment", F.explode(F.array(now, then)).alias("of")).select("dimension", "segment", "of.*")
    both = both.groupBy(*key).agg(*[F.sum(name).alias(name) for name in ("s", "c", "r", "s0", "c0", "r0")])
    whole = Window.partitionBy("week_start", "dimension")
    both = both.withColumns({"_now": F.sum("s").over(whole), "_then": F.sum("s0").over(whole)}).where("_now > 0 and _then > 0")
    s, c, r, s0, c0, r0 = (F.col(name).cast("double") for name in ("s", "c", "r", "s0", "c0", "r0"))
    had = lambda effect: F.when(c0 > 0, effect)
    return both.select(
        *key,
        r.alias("revenue"),
        r0.alias("previous_revenue"),
        (r - r0).alias("revenue_change"),
        had((s - s0) * F.try_divide(r0, s0)).alias("traffic_effect"),
        had((c - s * F.try_divide(c0, s0)) * F.try_divide(r0, c0)).alias("conversion_effect"),
        had(r - c * F.try_divide(r0, c0)).alias("order_value_effect"),
    )


# ---- reference SQL (DuckDB dialect) over a view named ``web_events`` -------

def _r2_sql(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 100.0 + 0.5) / 100.0)"


DAILY_SESSION_METRICS_SQL = f"""
SELECT session_date, platform, operating_system, browser, device_category,
       count(*) AS total_sessions, count(DISTINCT user_pseudo_id) AS unique_users,
       count(*) FILTER (WHERE is_first_session) AS new_user_sessions,
       count(*) FILTER (WHERE NOT is_first_session) AS returning_user_sessions,
       avg(session_duration_seconds) AS avg_session_duration_seconds,
       avg(page_views) AS avg_pages_per_session, CAST(sum(page_views) AS BIGINT) AS total_page_views,
       count(*) FILTER (WHERE is_bounce) AS bounced_sessions,
       count(*) FILTER (WHERE is_bounce) / nullif(count(*), 0) AS bounce_rate,
       count(*) FILTER (WHERE product_views > 0) AS sessions_with_product_views,
       count(*) FILTER (WHERE add_to_carts > 0) AS sessions_with_add_to_cart,
       count(*) FILTER (WHERE checkouts_started > 0) AS sessions_with_checkout,
       count(*) FILTER (WHERE is_converted) AS converted_sessions,
       count(*) FILTER (WHERE is_converted) / nullif(count(*), 0) AS session_conversion_rate,
       count(*) FILTER (WHERE add_to_carts > 0) / nullif(count(*) FILTER (WHERE product_views > 0), 0) AS add_to_cart_rate,
       count(*) FILTER (WHERE is_converted) / nullif(count(*) FILTER (WHERE checkouts_started > 0), 0) AS checkout_completion_rate,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       (CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) FILTER (WHERE is_converted) AS DOUBLE) / count(session_revenue) FILTER (WHERE is_converted)) AS avg_order_value,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) / nullif(count(*), 0) AS revenue_per_session,
       count(*) FILTER (WHERE NOT is_first_session) / nullif(count(*) FILTER (WHERE is_first_session), 0) AS returning_to_new_ratio
FROM ({SESSIONS_SQL})
GROUP BY session_date, platform, operating_system, browser, device_category
"""

DAILY_GEO_METRICS_SQL = f"""
SELECT session_date, country, region, city, continent, sub_continent,
       count(*) AS total_sessions,
       count(*) FILTER (WHERE is_first_session) AS new_user_sessions,
       count(*) FILTER (WHERE is_converted) AS converted_sessions,
       count(*) FILTER (WHERE is_bounce) AS bounced_sessions,
       {_r2_sql("count(*) FILTER (WHERE is_converted) / nullif(count(*), 0) * 100")} AS conversion_rate,
       {_r2_sql("count(*) FILTER (WHERE is_bounce) / nullif(count(*), 0) * 100")} AS bounce_rate,
       {_r2_sql("avg(session_duration_seconds)")} AS avg_session_duration_seconds,
       {_r2_sql("avg(page_views)")} AS avg_pages_per_session,
       CAST(sum(product_views) AS BIGINT) AS total_product_views,
       CAST(sum(add_to_carts) AS BIGINT) AS total_add_to_carts,
       CAST(sum(purchases) AS BIGINT) AS total_purchases,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       {_r2_sql("CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) / nullif(count(*) FILTER (WHERE is_converted), 0)")} AS avg_order_value
FROM ({SESSIONS_SQL})
GROUP BY session_date, country, region, city, continent, sub_continent
"""

DAILY_WEB_METRICS_SQL = f"""
WITH v AS ({VALID_SESSIONS_SQL}),
     t AS ({TRANSACTIONS_SQL}),
     traffic AS (
       SELECT event_date, count(DISTINCT session_id) AS total_sessions,
              count(DISTINCT user_pseudo_id) AS total_users, avg(session_length) AS average_session_duration
       FROM v GROUP BY event_date),
     commerce AS (
       SELECT event_date, count(DISTINCT transaction_id) AS n, CAST(sum(CAST(total_revenue AS DECIMAL(38,9))) AS DOUBLE) AS r,
              CAST(sum(total_quantity) AS BIGINT) AS q
       FROM t GROUP BY event_date)
SELECT traffic.event_date, total_sessions, total_users, average_session_duration,
       coalesce(n, 0) AS total_transactions, coalesce(r, 0.0) AS total_revenue, coalesce(q, 0) AS total_quantity,
       coalesce(coalesce(n, 0) / nullif(total_sessions, 0), 0.0) AS conversion_rate
FROM traffic LEFT JOIN commerce USING (event_date)
"""

DAILY_FUNNEL_BY_SEGMENT_SQL = f"""
SELECT session_date, country, platform, device_category,
       count(DISTINCT ga_session_id) AS total_sessions,
       count(DISTINCT ga_session_id) FILTER (WHERE product_views > 0) AS sessions_view_item,
       count(DISTINCT ga_session_id) FILTER (WHERE add_to_carts > 0) AS sessions_add_to_cart,
       count(DISTINCT ga_session_id) FILTER (WHERE checkouts_started > 0) AS sessions_begin_checkout,
       count(DISTINCT ga_session_id) FILTER (WHERE purchases > 0) AS sessions_purchase,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       count(DISTINCT ga_session_id) FILTER (WHERE purchases > 0) / nullif(count(DISTINCT ga_session_id), 0)
         AS session_conversion_rate
FROM ({SESSIONS_SQL})
GROUP BY session_date, country, platform, device_category
"""

DAILY_FUNNEL_LONG_SQL = f"""
WITH d AS ({DAILY_SESSION_METRICS_SQL})
SELECT session_date, 1 AS stage_order, 'Product views' AS stage, sessions_with_product_views AS sessions FROM d
UNION ALL SELECT session_date, 2, 'Add to cart', sessions_with_add_to_cart FROM d
UNION ALL SELECT session_date, 3, 'Checkout', sessions_with_checkout FROM d
UNION ALL SELECT session_date, 4, 'Purchase', converted_sessions FROM d
"""

WEEKLY_DROPOFF_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start,
         CAST(sum(sessions_with_product_views) AS BIGINT) AS v, CAST(sum(sessions_with_add_to_cart) AS BIGINT) AS a,
         CAST(sum(sessions_with_checkout) AS BIGINT) AS c, CAST(sum(converted_sessions) AS BIGINT) AS p
  FROM ({DAILY_SESSION_METRICS_SQL}) GROUP BY 1)
SELECT week_start, v AS sessions_with_product_views, a AS sessions_with_add_to_cart,
       c AS sessions_with_checkout, p AS converted_sessions,
       1 - a / nullif(v, 0) AS dropoff_view_to_cart, 1 - c / nullif(a, 0) AS dropoff_cart_to_checkout,
       1 - p / nullif(c, 0) AS dropoff_checkout_to_purchase
FROM w
"""

OVERALL_DROPOFF_SQL = f"""
WITH w AS (
  SELECT CAST(sum(sessions_with_product_views) AS BIGINT) AS v, CAST(sum(sessions_with_add_to_cart) AS BIGINT) AS a,
         CAST(sum(sessions_with_checkout) AS BIGINT) AS c, CAST(sum(converted_sessions) AS BIGINT) AS p
  FROM ({DAILY_SESSION_METRICS_SQL}))
SELECT v AS sessions_with_product_views, a AS sessions_with_add_to_cart,
       c AS sessions_with_checkout, p AS converted_sessions,
       1 - a / nullif(v, 0) AS dropoff_view_to_cart, 1 - c / nullif(a, 0) AS dropoff_cart_to_checkout,
       1 - p / nullif(c, 0) AS dropoff_checkout_to_purchase
FROM w
"""

LANDING_PAGE_PERFORMANCE_SQL = f"""
SELECT landing_page, count(*) AS total_sessions,
       count(DISTINCT session_key) FILTER (WHERE is_converted) AS converted_sessions,
       {_r2_sql("count(DISTINCT session_key) FILTER (WHERE is_converted) / nullif(count(*), 0) * 100")} AS conversion_rate_pct,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       {_r2_sql("CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) / nullif(count(*), 0)")} AS revenue_per_session,
       {_r2_sql("CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) / nullif(count(DISTINCT session_key) FILTER (WHERE is_converted), 0)")} AS revenue_per_conversion,
       {_r2_sql("avg(session_duration_seconds)")} AS avg_session_duration_seconds,
       {_r2_sql("avg(session_duration_seconds) / 60.0")} AS avg_session_duration_minutes,
       {_r2_sql("count(*) FILTER (WHERE reached_product_view) / nullif(count(*), 0) * 100")} AS pct_reached_product_view,
       {_r2_sql("count(*) FILTER (WHERE reached_add_to_cart) / nullif(count(*), 0) * 100")} AS pct_reached_add_to_cart,
       {_r2_sql("count(*) FILTER (WHERE reached_checkout) / nullif(count(*), 0) * 100")} AS pct_reached_checkout,
       {_r2_sql("count(*) FILTER (WHERE reached_purchase) / nullif(count(*), 0) * 100")} AS pct_completed_purchase
FROM ({FUNNEL_SESSIONS_SQL})
WHERE landing_page IS NOT NULL
GROUP BY landing_page
"""

LANDING_ENGAGEMENT_MATRIX_SQL = f"""
SELECT landing_page, engagement_level, engagement_order, count(*) AS sessions,
       count(*) FILTER (WHERE is_converted) AS conversions,
       {_r2_sql("count(*) FILTER (WHERE is_converted) / nullif(count(*), 0) * 100")} AS conversion_rate_pct,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       {_r2_sql("(CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) / count(session_revenue))")} AS avg_revenue_per_session,
       {_r2_sql("avg(session_duration_seconds)")} AS avg_duration_seconds
FROM (
  SELECT *,
         CASE WHEN session_duration_seconds <= 30 THEN 'Low Engagement (0-30s)'
              WHEN session_duration_seconds <= 120 THEN 'Medium Engagement (31-120s)'
              ELSE 'High Engagement (120s+)' END AS engagement_level,
         CAST(CASE WHEN session_duration_seconds <= 30 THEN 1 WHEN session_duration_seconds <= 120 THEN 2
                   ELSE 3 END AS INTEGER) AS engagement_order
  FROM ({FUNNEL_SESSIONS_SQL}) WHERE landing_page IS NOT NULL)
GROUP BY landing_page, engagement_level, engagement_order
"""

_COHORTS_SQL = f"""
  SELECT *,
         CASE WHEN session_duration_seconds = 0 THEN '0s (Bounce)'
              WHEN session_duration_seconds <= 10 THEN '1-10s (Quick Visit)'
              WHEN session_duration_seconds <= 30 THEN '11-30s (Browse)'
              WHEN session_duration_seconds <= 60 THEN '31-60s (Engaged)'
              WHEN session_duration_seconds <= 180 THEN '1-3min (Very Engaged)'
              WHEN session_duration_seconds <= 300 THEN '3-5min (Deep Engagement)'
              ELSE '5min+ (Extended Session)' END AS duration_cohort,
         CAST(CASE WHEN session_duration_seconds = 0 THEN 1 WHEN session_duration_seconds <= 10 THEN 2
                   WHEN session_duration_seconds <= 30 THEN 3 WHEN session_duration_seconds <= 60 THEN 4
                   WHEN session_duration_seconds <= 180 THEN 5 WHEN session_duration_seconds <= 300 THEN 6
                   ELSE 7 END AS INTEGER) AS cohort_order
  FROM ({FUNNEL_SESSIONS_SQL})
"""

_COHORT_METRICS_SQL = f"""
       count(*) AS total_sessions,
       count(DISTINCT session_key) FILTER (WHERE is_converted) AS converted_sessions,
       {_r2_sql("count(DISTINCT session_key) FILTER (WHERE is_converted) / nullif(count(*), 0) * 100")} AS conversion_rate_pct,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       {_r2_sql("(CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) / count(session_revenue))")} AS avg_revenue_per_session,
       {_r2_sql("avg(session_duration_seconds)")} AS avg_duration_seconds,
       CAST(min(session_duration_seconds) AS DOUBLE) AS min_duration_seconds,
       CAST(max(session_duration_seconds) AS DOUBLE) AS max_duration_seconds
"""

DURATION_COHORTS_SQL = f"""
SELECT landing_page, traffic_source, device_category, duration_cohort, cohort_order, {_COHORT_METRICS_SQL}
FROM ({_COHORTS_SQL})
GROUP BY landing_page, traffic_source, device_category, duration_cohort, cohort_order
"""

DURATION_BY_SOURCE_DEVICE_SQL = f"""
SELECT traffic_source, device_category, duration_cohort, cohort_order, {_COHORT_METRICS_SQL}
FROM ({_COHORTS_SQL})
GROUP BY traffic_source, device_category, duration_cohort, cohort_order
"""

CONVERSION_BY_SEGMENT_SQL = f"""
WITH f AS ({FUNNEL_SESSIONS_SQL}),
     seg AS (
       SELECT 'channel' AS dimension, traffic_medium AS segment, is_converted, session_revenue FROM f
       UNION ALL SELECT 'region', region, is_converted, session_revenue FROM f
       UNION ALL SELECT 'device', device_category, is_converted, session_revenue FROM f)
SELECT dimension, segment, count(*) AS sessions, count(*) FILTER (WHERE is_converted) AS converted_sessions,
       count(*) FILTER (WHERE is_converted) / nullif(count(*), 0) * 100 AS conversion_rate_pct,
       CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
FROM seg GROUP BY dimension, segment
"""

WEEKLY_REVENUE_REVIEW_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start, count(*) AS sessions,
         count(*) FILTER (WHERE is_converted) AS converted_sessions, CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
         CAST(sum(CAST(session_revenue AS DECIMAL(38,9))) AS DOUBLE) / nullif(count(*) FILTER (WHERE is_converted), 0) AS avg_order_value,
         count(*) FILTER (WHERE is_converted) / nullif(count(*), 0) AS conversion_rate
  FROM ({SESSIONS_SQL}) GROUP BY 1)
SELECT w.week_start, w.sessions, w.converted_sessions, w.total_revenue, w.avg_order_value, w.conversion_rate,
       (w.total_revenue - p.total_revenue) / nullif(p.total_revenue, 0) AS revenue_change,
       (w.avg_order_value - p.avg_order_value) / nullif(p.avg_order_value, 0) AS aov_change,
       (w.conversion_rate - p.conversion_rate) / nullif(p.conversion_rate, 0) AS conversion_rate_change
FROM w LEFT JOIN w AS p ON p.week_start = w.week_start - INTERVAL 7 DAY
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start, * FROM ({SESSIONS_SQL})),
l AS (
  SELECT week_start, 'channel' AS dimension, traffic_medium AS segment, is_converted, session_revenue FROM w
  UNION ALL SELECT week_start, 'region', region, is_converted, session_revenue FROM w
  UNION ALL SELECT week_start, 'device', device_category, is_converted, session_revenue FROM w
),
a AS (SELECT week_start, dimension, segment, count(*) AS s, count(*) FILTER (WHERE is_converted) AS c, coalesce(sum(session_revenue), 0) AS r FROM l GROUP BY ALL),
k AS (
  SELECT coalesce(n.week_start, p.week_start + INTERVAL 7 DAY)::DATE AS week_start, coalesce(n.dimension, p.dimension) AS dimension,
         CASE WHEN n.dimension IS NULL THEN p.segment ELSE n.segment END AS segment, coalesce(n.s, 0) AS s, coalesce(n.c, 0) AS c, coalesce(n.r, 0) AS r,
         coalesce(p.s, 0) AS s0, coalesce(p.c, 0) AS c0, coalesce(p.r, 0) AS r0
  FROM a n FULL JOIN a p ON n.week_start = p.week_start + INTERVAL 7 DAY AND n.dimension = p.dimension AND n.segment IS NOT DISTINCT FROM p.segment
)
SELECT week_start, dimension, segment, r AS revenue, r0 AS previous_revenue, r - r0 AS revenue_change,
       CASE WHEN c0 > 0 THEN (s - s0) * r0 / s0 END AS traffic_effect, CASE WHEN c0 > 0 THEN (c - s * c0 / s0) * r0 / c0 END AS conversion_effect,
       CASE WHEN c0 > 0 THEN r - c * r0 / c0 END AS order_value_effect
FROM k WHERE week_start IN (SELECT week_start FROM w) AND week_start - INTERVAL 7 DAY IN (SELECT week_start FROM w)
"""
