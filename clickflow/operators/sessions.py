"""Session operators: sessions, the funnel view, the flat export table and geo.

A session is the tracker's own id: rows with a user and a shared integer
``ga_session_id`` are grouped by user, id and exported date (a session that
crosses midnight yields one row per date). The build is a window on the event
identity, which hands every repeated delivery of an event its shared
parameters, and one aggregate per session. The window's shuffle keeps the
events of a user's hour together: a user who owns a tenth of the export is
still spread over all tasks, and nearly every session is one row before the
aggregate's shuffle, which therefore moves sessions instead of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import columns as C
from clickflow.operators.events import EVENT_PARAMS, HLL_LG_K, own_params, share_params_by_hour

# First-touch context taken from a session's earliest row.
_FIRST_TOUCH = (
    "platform",
    "operating_system",
    "browser",
    "device_category",
    "mobile_brand_name",
    "mobile_model_name",
    "mobile_marketing_name",
    "mobile_os_hardware_model",
    "operating_system_version",
    "vendor_id",
    "device_language",
    "is_limited_ad_tracking",
    "time_zone_offset_seconds",
    "browser_version",
    "continent",
    "sub_continent",
    "country",
    "region",
    "city",
    "metro",
    "traffic_campaign",
    "traffic_medium",
    "traffic_source",
)

SESSION_COLUMNS = (
    "user_pseudo_id",
    "ga_session_id",
    "session_key",
    "session_date",
    "session_start_ts",
    "session_end_ts",
    "session_duration_seconds",
    "session_number",
    "operating_system",
    "browser",
    "device_category",
    "platform",
    "mobile_brand_name",
    "mobile_model_name",
    "mobile_marketing_name",
    "mobile_os_hardware_model",
    "operating_system_version",
    "vendor_id",
    "device_language",
    "is_limited_ad_tracking",
    "time_zone_offset_seconds",
    "browser_version",
    "continent",
    "sub_continent",
    "country",
    "region",
    "city",
    "metro",
    "traffic_campaign",
    "traffic_medium",
    "traffic_source",
    "landing_page",
    "exit_page",
    "referrer",
    "total_events",
    "page_views",
    "scrolls",
    "clicks",
    "product_views",
    "add_to_carts",
    "checkouts_started",
    "purchases",
    "session_revenue",
    "currency",
    "transaction_ids_list",
    "is_converted",
    "is_first_session",
    "is_bounce",
)

_COUNTED = (
    ("page_views", C.PAGE_VIEW),
    ("scrolls", C.SCROLL),
    ("clicks", C.CLICK),
    ("product_views", C.VIEW_ITEM),
    ("add_to_carts", C.ADD_TO_CART),
    ("checkouts_started", C.BEGIN_CHECKOUT),
    ("purchases", C.PURCHASE),
)


def session_events(raw: DataFrame, merge_duplicates: bool = True, spec=EVENT_PARAMS) -> DataFrame:
    """Rows that belong to a session, with their shared parameters and their context as ``ctx``."""
    context = F.struct(*C.flat(_FIRST_TOUCH, {**C.CONTEXT_FIELDS, "platform": "platform"}))
    rows = raw.where(F.col("user_pseudo_id").isNotNull()).select(
        *C.IDENTITY, "event_date", *own_params(spec), context.alias("ctx")
    )
    if merge_duplicates:
        rows = share_params_by_hour(rows, spec)
    return rows.where(F.col("ga_session_id").isNotNull())


def session_rows(raw: DataFrame, merge_duplicates: bool = True, spec=EVENT_PARAMS) -> DataFrame:
    """Sessions with every column of :func:`sessions` plus the sorted id array.

    ``transaction_ids`` (ascending distinct ids) feeds the funnel and export
    tables; :func:`sessions` drops it. ``merge_duplicates=False`` skips the
    identity window (one shuffle fewer) for exports known to deliver each
    event once. ``spec`` may add value slots (for example the integer slot of
    ``value``) but must keep the output names of the default spec.
    """
    return group_sessions(session_events(raw, merge_duplicates, spec))


def group_sessions(events: DataFrame) -> DataFrame:
    """Gather the rows of :func:`session_events` by user, session id and date."""
    is_purchase = F.col("event_name") == F.lit(C.PURCHASE)
    grouped = events.groupBy("user_pseudo_id", "ga_session_id", "event_date").agg(
        F.min("event_timestamp").alias("start_us"),
        F.max("event_timestamp").alias("end_us"),
        F.max("ga_session_number").alias("session_number"),
        F.max("currency").alias("currency"),
        # Earliest row, ties to the smallest name; struct order makes it total.
        F.min(
            F.struct(
                "event_timestamp",
                "event_name",
                "ctx",
                F.col("page_location").alias("landing_page"),
                F.col("page_referrer").alias("referrer"),
            )
        ).alias("first"),
        F.max(F.struct("event_timestamp", "event_name", F.col("page_location").alias("exit_page"))).alias(
            "last"
        ),
        F.count(F.lit(1)).alias("total_events"),
        *[C.count_name(name).alias(col) for col, name in _COUNTED],
        C.money_sum(F.when(is_purchase, F.col("value")).otherwise(F.lit(0.0))).alias("session_revenue"),
        F.array_sort(F.collect_set("transaction_id")).alias("transaction_ids"),
    )
    return grouped.select(
        "user_pseudo_id",
        "ga_session_id",
        F.concat(F.col("user_pseudo_id"), F.lit("-"), F.col("ga_session_id").cast("string")).alias(
            "session_key"
        ),
        C.event_date("event_date", strict=True).alias("session_date"),
        F.timestamp_micros("start_us").alias("session_start_ts"),
        F.timestamp_micros("end_us").alias("session_end_ts"),
        ((F.col("end_us") - F.col("start_us")) / F.lit(1_000_000)).cast("bigint").alias("session_duration_seconds"),
        "session_number",
        *[F.col(f"first.ctx.{c}").alias(c) for c in _FIRST_TOUCH],
        F.col("first.landing_page").alias("landing_page"),
        F.col("last.exit_page").alias("exit_page"),
        F.col("first.referrer").alias("referrer"),
        "total_events",
        *[c for c, _ in _COUNTED],
        "session_revenue",
        "currency",
        F.array_join("transaction_ids", ", ").alias("transaction_ids_list"),
        (F.col("purchases") > 0).alias("is_converted"),
        (F.col("session_number") == 1).alias("is_first_session"),
        (F.col("page_views") == 1).alias("is_bounce"),
        "transaction_ids",
    )


def sessions(raw: DataFrame, merge_duplicates: bool = True, spec=EVENT_PARAMS) -> DataFrame:
    """One row per user, tracker session id and exported date."""
    return session_rows(raw, merge_duplicates, spec).select(*SESSION_COLUMNS)


def valid_sessions(session_df: DataFrame) -> DataFrame:
    """Sessions with positive duration and session number, as a compact fact."""
    return session_df.where(
        (F.col("session_duration_seconds") > 0)
        & (F.col("session_number") > 0)
        & F.col("session_start_ts").isNotNull()
        & F.col("session_end_ts").isNotNull()
    ).select(
        "user_pseudo_id",
        F.col("session_date").alias("event_date"),
        F.col("session_start_ts").alias("session_start"),
        F.col("session_end_ts").alias("session_end"),
        F.col("session_duration_seconds").alias("session_length"),
        "session_number",
        F.col("ga_session_id").alias("session_id"),
    )


FUNNEL_COLUMNS = (
    "session_id",
    "user_pseudo_id",
    "session_key",
    "session_date",
    "session_start_ts",
    "session_end_ts",
    "session_duration_seconds",
    "session_number",
    "operating_system",
    "browser",
    "device_category",
    "platform",
    "mobile_brand_name",
    "mobile_model_name",
    "mobile_marketing_name",
    "mobile_os_hardware_model",
    "operating_system_version",
    "vendor_id",
    "device_language",
    "is_limited_ad_tracking",
    "time_zone_offset_seconds",
    "browser_version",
    "traffic_source",
    "landing_page",
    "exit_page",
    "referrer",
    "product_views",
    "add_to_carts",
    "checkouts_started",
    "purchases",
    "session_revenue",
    "currency",
    "transaction_ids_list",
    "is_converted",
    "is_first_session",
    "is_bounce",
    "country",
    "region",
    "city",
    "traffic_medium",
    "traffic_campaign",
    "transaction_count",
    "reached_product_view",
    "reached_add_to_cart",
    "reached_checkout",
    "reached_purchase",
    "furthest_funnel_stage",
    "furthest_funnel_stage_name",
    "drop_off_stage",
    "dropped_at_product_view",
    "dropped_at_add_to_cart",
    "dropped_at_checkout",
)

# Funnel stages from the deepest down: count column, order, name.
FUNNEL_STAGES = (
    ("purchases", 4, "Purchase"),
    ("checkouts_started", 3, "Checkout"),
    ("add_to_carts", 2, "Add to Cart"),
    ("product_views", 1, "Product View"),
)
NO_FUNNEL = (0, "No Funnel Activity")


def _funnel_frame(session_df: DataFrame) -> DataFrame:
    reached = {c: F.col(c) > 0 for c, _, _ in FUNNEL_STAGES}
    stage = name = None
    for col, order, label in FUNNEL_STAGES:
        stage = F.when(reached[col], F.lit(order)) if stage is None else stage.when(reached[col], F.lit(order))
        name = F.when(reached[col], F.lit(label)) if name is None else name.when(reached[col], F.lit(label))
    stage = stage.otherwise(F.lit(NO_FUNNEL[0])).cast("int")
    name = name.otherwise(F.lit(NO_FUNNEL[1]))
    return (
        session_df.withColumnRenamed("ga_session_id", "session_id")
        .withColumns(
            {
                "transaction_count": F.size("transaction_ids").cast("int"),
                "reached_product_view": reached["product_views"],
                "reached_add_to_cart": reached["add_to_carts"],
                "reached_checkout": reached["checkouts_started"],
                "reached_purchase": reached["purchases"],
                "furthest_funnel_stage": stage,
                "furthest_funnel_stage_name": name,
            }
        )
        .withColumns(
            {
                "drop_off_stage": F.when(
                    F.col("furthest_funnel_stage").between(1, 3), F.col("furthest_funnel_stage_name")
                ),
                "dropped_at_product_view": reached["product_views"] & (F.col("add_to_carts") == 0),
                "dropped_at_add_to_cart": reached["add_to_carts"] & (F.col("checkouts_started") == 0),
                "dropped_at_checkout": reached["checkouts_started"] & (F.col("purchases") == 0),
            }
        )
    )


def funnel_sessions(session_df: DataFrame) -> DataFrame:
    """Sessions with flat geo and traffic, stage flags, furthest and drop-off stage.

    ``session_df`` is :func:`session_rows` output (it needs the id array).
    Stage flags ignore order, so steps may be skipped.
    """
    return _funnel_frame(session_df).select(*FUNNEL_COLUMNS)


PURCHASER_COLUMNS = (
    "session_id",
    "user_pseudo_id",
    "session_key",
    "session_date",
    "session_start_ts",
    "session_end_ts",
    "session_duration_seconds",
    "session_number",
    "operating_system",
    "browser",
    "device_category",
    "platform",
    "traffic_source",
    "landing_page",
    "exit_page",
    "referrer",
    "product_views",
    "add_to_carts",
    "checkouts_started",
    "purchases",
    "session_revenue",
    "currency",
    "is_first_session",
    "is_bounce",
    "country",
    "region",
    "city",
    "traffic_medium",
    "traffic_campaign",
    "transaction_count",
    "reached_product_view",
    "reached_add_to_cart",
    "reached_checkout",
    "reached_purchase",
    "furthest_funnel_stage",
    "furthest_funnel_stage_name",
    "drop_off_stage",
    "operating_system_version",
    "browser_version",
    "mobile_brand_name",
    "mobile_model_name",
    "mobile_marketing_name",
    "mobile_os_hardware_model",
    "device_language",
    "is_limited_ad_tracking",
    "time_zone_offset_seconds",
    "session_duration_minutes",
    "is_purchaser",
    "has_purchase_event",
    "has_transaction_id",
    "user_session_type",
    "has_engagement",
    "is_engaged_30s",
    "is_engaged_1min",
    "is_engaged_3min",
    "revenue_clean",
    "transaction_ids_list",
    "first_transaction_id",
    "engagement_cohort",
)


def purchaser_sessions(session_df: DataFrame) -> DataFrame:
    """The fully flat session table for export and notebook analysis.

    ``session_df`` is :func:`session_rows` output.
    """
    secs = F.col("session_duration_seconds")
    first = F.col("is_first_session")
    conv = F.col("is_converted")
    user_type = (
        F.when(F.col("session_number").isNull(), F.lit(None).cast("string"))
        .when(first & conv, F.lit("First Session Converter"))
        .when(first & ~conv, F.lit("First Session Non-Converter"))
        .when(~first & conv, F.lit("Repeat Session Converter"))
        .otherwise(F.lit("Repeat Session Non-Converter"))
    )
    return (
        _funnel_frame(session_df)
        .withColumns(
            {
                "session_duration_minutes": C.r2(secs / F.lit(60.0)),
                "is_purchaser": conv,
                "has_purchase_event": F.col("purchases") > 0,
                "has_transaction_id": F.col("transaction_count") > 0,
                "user_session_type": user_type,
                "has_engagement": secs > 0,
                "is_engaged_30s": secs >= 30,
                "is_engaged_1min": secs >= 60,
                "is_engaged_3min": secs >= 180,
                "revenue_clean": F.when(F.col("session_revenue") > 0, F.col("session_revenue")).otherwise(
                    F.lit(0.0)
                ),
                "first_transaction_id": F.get(F.col("transaction_ids"), 0),
                "engagement_cohort": C.engagement_cohort(),
            }
        )
        .select(*PURCHASER_COLUMNS)
    )


def session_first_geo(raw: DataFrame) -> DataFrame:
    """Per user and own integer session id, geo of the earliest row across dates.

    Ties on time go to the smallest event name. One ``min`` of a struct,
    combined before the shuffle; no window over the raw rows.
    """
    sid = C.param("ga_session_id", ("int_value",))
    keys = ["user_pseudo_id", "ga_session_id"]
    return (
        raw.select("user_pseudo_id", sid.alias("ga_session_id"), "event_timestamp", "event_name", "geo")
        .where(F.col("ga_session_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min(
                F.struct(
                    "event_timestamp",
                    "event_name",
                    F.col("geo.country").alias("country"),
                    F.col("geo.region").alias("region"),
                    F.col("geo.city").alias("city"),
                )
            ).alias("g")
        )
        .select(*keys, "g.country", "g.region", "g.city")
    )


def sessions_wide(valid: DataFrame, first_geo: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Valid sessions with first-event geo and completed transactions and revenue.

    Both sides are matched on the user as well as the id (and commerce on
    the date), so users who share a tracker session id never share geo or
    revenue. Transactions are aggregated to the session grain before the
    join.
    """
    geo_keys = ["user_pseudo_id", "session_id"]
    commerce_keys = ["user_pseudo_id", "session_id", "event_date"]
    commerce = (
        transactions_df.withColumnRenamed("ga_session_id", "session_id")
        .groupBy(*commerce_keys)
        .agg(
            F.count_distinct("transaction_id").alias("total_transactions"),
            C.money_sum("total_revenue").alias("total_revenue"),
        )
    )
    geo = first_geo.withColumnRenamed("ga_session_id", "session_id")
    out = valid.join(geo, geo_keys, "left").join(commerce, commerce_keys, "left")
    return out.select(
        "user_pseudo_id",
        "event_date",
        "session_start",
        "session_end",
        "session_length",
        "session_number",
        "session_id",
        "country",
        "region",
        "city",
        F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.when(F.coalesce("total_transactions", F.lit(0)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias(
            "has_transaction"
        ),
    )


#: What a session's funnel row adds to the session report.
REPORT_COLUMNS = (
    "device_category", "operating_system", "browser", "traffic_medium", "traffic_source", "traffic_campaign",
    "session_revenue", "is_converted", "reached_product_view", "reached_add_to_cart", "reached_checkout", "reached_purchase",
)


def session_report(wide: DataFrame, funnel: DataFrame) -> DataFrame:
    """Each valid session's geography, transactions, device, channel and funnel flags in one row.

    ``total_revenue`` covers completed transactions only and
    ``session_revenue`` every purchase, so a session can be converted without
    a transaction. Both tables are at session grain and meet on the user, the
    session id and the date, so users sharing a session id share nothing.
    """
    keys = funnel.select("user_pseudo_id", "session_id", F.col("session_date").alias("event_date"), *REPORT_COLUMNS)
    return wide.join(keys, ["user_pseudo_id", "session_id", "event_date"], "left").select(*wide.columns, *REPORT_COLUMNS)


def approx_daily_session_ids(valid: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct bare session ids per date from mergeable HLL sketches."""
    return valid.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("double").alias("approx_sessions")
    )


# ---- reference SQL (DuckDB dialect) over a view named ``web_events`` -------
# Join-and-regroup form: raw rows joined to the parameter pivot by event id,
# then grouped per session, as an independent check of the two-aggregate plan.

SESSIONS_SQL = """
WITH ev AS (
  SELECT sha256(user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR) || '|' || event_name) AS event_id, *
  FROM web_events
),
pv AS (
  SELECT event_id,
         max(p.value.int_value) FILTER (WHERE p.key = 'ga_session_id') AS ga_session_id,
         max(p.value.int_value) FILTER (WHERE p.key = 'ga_session_number') AS ga_session_number,
         max(p.value.string_value) FILTER (WHERE p.key = 'page_location') AS page_location,
         max(p.value.string_value) FILTER (WHERE p.key = 'page_referrer') AS page_referrer,
         max(p.value.string_value) FILTER (WHERE p.key = 'transaction_id') AS transaction_id,
         max(coalesce(p.value.double_value, p.value.float_value)) FILTER (WHERE p.key = 'value') AS value,
         max(p.value.string_value) FILTER (WHERE p.key = 'currency') AS currency
  FROM (SELECT event_id, unnest(event_params) AS p FROM ev WHERE event_id IS NOT NULL)
  GROUP BY event_id
),
j AS (
  SELECT e.event_timestamp AS ts, e.event_name, e.user_pseudo_id, e.event_date, e.platform, e.device, e.geo,
         e.traffic_source AS ts_struct, pv.*
  FROM ev e JOIN pv USING (event_id)
  WHERE pv.ga_session_id IS NOT NULL
)
SELECT user_pseudo_id, ga_session_id,
       user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) AS session_key,
       CAST(strptime(event_date, '%Y%m%d') AS DATE) AS session_date,
       make_timestamp(min(ts)) AS session_start_ts,
       make_timestamp(max(ts)) AS session_end_ts,
       CAST((max(ts) - min(ts)) // 1000000 AS BIGINT) AS session_duration_seconds,
       max(ga_session_number) AS session_number,
       first(device.operating_system ORDER BY ts, event_name) AS operating_system,
       first(device.web_info.browser ORDER BY ts, event_name) AS browser,
       first(device.category ORDER BY ts, event_name) AS device_category,
       first(platform ORDER BY ts, event_name) AS platform,
       first(device.mobile_brand_name ORDER BY ts, event_name) AS mobile_brand_name,
       first(device.mobile_model_name ORDER BY ts, event_name) AS mobile_model_name,
       first(device.mobile_marketing_name ORDER BY ts, event_name) AS mobile_marketing_name,
       first(device.mobile_os_hardware_model ORDER BY ts, event_name) AS mobile_os_hardware_model,
       first(device.operating_system_version ORDER BY ts, event_name) AS operating_system_version,
       first(device.vendor_id ORDER BY ts, event_name) AS vendor_id,
       first(device.language ORDER BY ts, event_name) AS device_language,
       first(device.is_limited_ad_tracking ORDER BY ts, event_name) AS is_limited_ad_tracking,
       first(device.time_zone_offset_seconds ORDER BY ts, event_name) AS time_zone_offset_seconds,
       first(device.web_info.browser_version ORDER BY ts, event_name) AS browser_version,
       first(geo.continent ORDER BY ts, event_name) AS continent,
       first(geo.sub_continent ORDER BY ts, event_name) AS sub_continent,
       first(geo.country ORDER BY ts, event_name) AS country,
       first(geo.region ORDER BY ts, event_name) AS region,
       first(geo.city ORDER BY ts, event_name) AS city,
       first(geo.metro ORDER BY ts, event_name) AS metro,
       first(ts_struct.name ORDER BY ts, event_name) AS traffic_campaign,
       first(ts_struct.medium ORDER BY ts, event_name) AS traffic_medium,
       first(ts_struct.source ORDER BY ts, event_name) AS traffic_source,
       first(page_location ORDER BY ts, event_name) AS landing_page,
       first(page_location ORDER BY ts DESC, event_name DESC) AS exit_page,
       first(page_referrer ORDER BY ts, event_name) AS referrer,
       count(*) AS total_events,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_name = 'scroll') AS scrolls,
       count(*) FILTER (WHERE event_name = 'click') AS clicks,
       count(*) FILTER (WHERE event_name = 'view_item') AS product_views,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_name = 'begin_checkout') AS checkouts_started,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       CAST(sum(CAST((CASE WHEN event_name = 'purchase' THEN value ELSE 0 END) AS DECIMAL(38,9))) AS DOUBLE) AS session_revenue,
       max(currency) AS currency,
       coalesce(array_to_string(list_sort(list_distinct(list(transaction_id))), ', '), '') AS transaction_ids_list,
       count(*) FILTER (WHERE event_name = 'purchase') > 0 AS is_converted,
       max(ga_session_number) = 1 AS is_first_session,
       count(*) FILTER (WHERE event_name = 'page_view') = 1 AS is_bounce
FROM j
GROUP BY user_pseudo_id, ga_session_id, event_date
"""

VALID_SESSIONS_SQL = f"""
SELECT user_pseudo_id, session_date AS event_date, session_start_ts AS session_start,
       session_end_ts AS session_end, session_duration_seconds AS session_length, session_number,
       ga_session_id AS session_id
FROM ({SESSIONS_SQL})
WHERE session_duration_seconds > 0 AND session_number > 0
  AND session_start_ts IS NOT NULL AND session_end_ts IS NOT NULL
"""

FUNNEL_SESSIONS_SQL = f"""
SELECT ga_session_id AS session_id, user_pseudo_id, session_key, session_date, session_start_ts, session_end_ts,
       session_duration_seconds, session_number, operating_system, browser, device_category, platform,
       mobile_brand_name, mobile_model_name, mobile_marketing_name, mobile_os_hardware_model,
       operating_system_version, vendor_id, device_language, is_limited_ad_tracking, time_zone_offset_seconds,
       browser_version, traffic_source, landing_page, exit_page, referrer, product_views, add_to_carts,
       checkouts_started, purchases, session_revenue, currency, transaction_ids_list, is_converted,
       is_first_session, is_bounce, country, region, city, traffic_medium, traffic_campaign,
       CAST(CASE WHEN transaction_ids_list = '' THEN 0
                 ELSE len(string_split(transaction_ids_list, ', ')) END AS INTEGER) AS transaction_count,
       product_views > 0 AS reached_product_view, add_to_carts > 0 AS reached_add_to_cart,
       checkouts_started > 0 AS reached_checkout, purchases > 0 AS reached_purchase,
       CAST(CASE WHEN purchases > 0 THEN 4 WHEN checkouts_started > 0 THEN 3 WHEN add_to_carts > 0 THEN 2
                 WHEN product_views > 0 THEN 1 ELSE 0 END AS INTEGER) AS furthest_funnel_stage,
       CASE WHEN purchases > 0 THEN 'Purchase' WHEN checkouts_started > 0 THEN 'Checkout'
            WHEN add_to_carts > 0 THEN 'Add to Cart' WHEN product_views > 0 THEN 'Product View'
            ELSE 'No Funnel Activity' END AS furthest_funnel_stage_name,
       CASE WHEN purchases > 0 THEN NULL WHEN checkouts_started > 0 THEN 'Checkout'
            WHEN add_to_carts > 0 THEN 'Add to Cart' WHEN product_views > 0 THEN 'Product View'
            ELSE NULL END AS drop_off_stage,
       product_views > 0 AND add_to_carts = 0 AS dropped_at_product_view,
       add_to_carts > 0 AND checkouts_started = 0 AS dropped_at_add_to_cart,
       checkouts_started > 0 AND purchases = 0 AS dropped_at_checkout
FROM ({SESSIONS_SQL})
"""

SESSION_FIRST_GEO_SQL = """
SELECT user_pseudo_id, ga_session_id,
       first(country ORDER BY event_timestamp, event_name) AS country,
       first(region ORDER BY event_timestamp, event_name) AS region,
       first(city ORDER BY event_timestamp, event_name) AS city
FROM (
  SELECT user_pseudo_id, event_timestamp, event_name, geo.country AS country, geo.region AS region,
         geo.city AS city,
         list_max(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'),
                                 lambda p: p.value.int_value)) AS ga_session_id
  FROM web_events
)
WHERE ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
"""
