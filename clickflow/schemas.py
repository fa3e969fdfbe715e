"""Explicit schemas for the inputs the library reads.

Reading with a fixed schema keeps the scan cheap (no inference pass over the
files) and makes a drifted export fail loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", _S),
        T.StructField("int_value", _L),
        T.StructField("float_value", _D),
        T.StructField("double_value", _D),
    ]
)

EVENT_PARAM = T.StructType([T.StructField("key", _S), T.StructField("value", PARAM_VALUE)])

WEB_INFO = T.StructType([T.StructField("browser", _S), T.StructField("browser_version", _S)])

DEVICE = T.StructType(
    [
        T.StructField("category", _S),
        T.StructField("mobile_brand_name", _S),
        T.StructField("mobile_model_name", _S),
        T.StructField("mobile_marketing_name", _S),
        T.StructField("mobile_os_hardware_model", _S),
        T.StructField("operating_system", _S),
        T.StructField("operating_system_version", _S),
        T.StructField("vendor_id", _S),
        T.StructField("language", _S),
        T.StructField("is_limited_ad_tracking", _S),
        T.StructField("time_zone_offset_seconds", _L),
        T.StructField("web_info", WEB_INFO),
    ]
)

GEO = T.StructType(
    [
        T.StructField(name, _S)
        for name in ("continent", "sub_continent", "country", "region", "city", "metro")
    ]
)

TRAFFIC_SOURCE = T.StructType(
    [T.StructField("name", _S), T.StructField("medium", _S), T.StructField("source", _S)]
)

ITEM = T.StructType(
    [
        T.StructField("item_id", _S),
        T.StructField("item_name", _S),
        T.StructField("item_brand", _S),
        T.StructField("item_variant", _S),
        T.StructField("item_category", _S),
        T.StructField("item_category2", _S),
        T.StructField("item_category3", _S),
        T.StructField("item_category4", _S),
        T.StructField("item_category5", _S),
        T.StructField("price", _D),
        T.StructField("quantity", _L),
        T.StructField("item_revenue", _D),
    ]
)

# The nested analytics export: one row per event, delivered in daily shards.
WEB_EVENTS = T.StructType(
    [
        T.StructField("event_date", _S),
        T.StructField("event_timestamp", _L),
        T.StructField("event_name", _S),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("user_pseudo_id", _S),
        T.StructField("device", DEVICE),
        T.StructField("geo", GEO),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("platform", _S),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("shard", _S),
    ]
)

# The flat per-session table exported for notebook-style analysis.
SESSION_EXTRACT = T.StructType(
    [
        T.StructField("session_key", _S),
        T.StructField("user_pseudo_id", _S),
        T.StructField("session_id", _L),
        T.StructField("session_date", T.DateType()),
        T.StructField("country", _S),
        T.StructField("device_category", _S),
        T.StructField("operating_system", _S),
        T.StructField("browser", _S),
        T.StructField("landing_page", _S),
        T.StructField("engagement_cohort", _S),
        T.StructField("furthest_funnel_stage_name", _S),
        T.StructField("product_views", _L),
        T.StructField("add_to_carts", _L),
        T.StructField("checkouts_started", _L),
        T.StructField("revenue_clean", _D),
        T.StructField("session_duration_minutes", _D),
        T.StructField("is_purchaser", T.BooleanType()),
        T.StructField("is_first_session", T.BooleanType()),
        T.StructField("has_transaction_id", T.BooleanType()),
    ]
)

# Ordered landing-page classification rules.
PAGE_RULES = T.StructType(
    [
        T.StructField("rule_order", _L),
        T.StructField("match_kind", _S),
        T.StructField("pattern", _S),
        T.StructField("page_type", _S),
    ]
)
