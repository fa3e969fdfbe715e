"""Small hand-built inputs for the edge-case tests.

All rows here are made up for the tests: invented users, sessions, prices
and URLs that only exercise the rules.
"""

from __future__ import annotations

from datetime import datetime, timezone

from clickflow import schemas

BASE = int(datetime(2024, 1, 10, 12, 0, tzinfo=timezone.utc).timestamp())


def ts(seconds: float, base: int = BASE) -> int:
    """Epoch microseconds ``seconds`` after the base instant."""
    return int(round((base + seconds) * 1_000_000))


def p_int(key, v):
    return {"key": key, "value": {"string_value": None, "int_value": v, "float_value": None, "double_value": None}}


def p_str(key, v):
    return {"key": key, "value": {"string_value": v, "int_value": None, "float_value": None, "double_value": None}}


def p_dbl(key, v):
    return {"key": key, "value": {"string_value": None, "int_value": None, "float_value": None, "double_value": v}}


def p_flt(key, v):
    return {"key": key, "value": {"string_value": None, "int_value": None, "float_value": v, "double_value": None}}


def item(item_id="SKU1", name="Thing", price=10.0, quantity=1, brand="Brand", category="Cat", revenue=None):
    return {
        "item_id": item_id,
        "item_name": name,
        "item_brand": brand,
        "item_variant": None,
        "item_category": category,
        "item_category2": None,
        "item_category3": None,
        "item_category4": None,
        "item_category5": None,
        "price": price,
        "quantity": quantity,
        "item_revenue": revenue,
    }


def event(
    name,
    at,
    user="u1",
    sid=1000,
    snum=1,
    date="20240110",
    page=None,
    params=(),
    items=(),
    country="US",
    city="Austin",
    device="desktop",
    shard=None,
):
    ps = []
    if sid is not None:
        ps.append(p_int("ga_session_id", sid))
    if snum is not None:
        ps.append(p_int("ga_session_number", snum))
    if page is not None:
        ps.append(p_str("page_location", page))
    ps.extend(params)
    return {
        "event_date": date,
        "event_timestamp": at,
        "event_name": name,
        "event_params": ps,
        "user_pseudo_id": user,
        "device": {
            "category": device,
            "mobile_brand_name": None,
            "mobile_model_name": None,
            "mobile_marketing_name": None,
            "mobile_os_hardware_model": None,
            "operating_system": "Web",
            "operating_system_version": None,
            "vendor_id": None,
            "language": "en-us",
            "is_limited_ad_tracking": "No",
            "time_zone_offset_seconds": None,
            "web_info": {"browser": "Chrome", "browser_version": "1"},
        },
        "geo": {
            "continent": "Americas",
            "sub_continent": "Northern America",
            "country": country,
            "region": "Texas",
            "city": city,
            "metro": None,
        },
        "traffic_source": {"name": "(direct)", "medium": "(none)", "source": "(direct)"},
        "platform": "WEB",
        "items": list(items),
        "shard": shard or date,
    }


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def extract_row(**kw):
    base = {
        "session_key": "u1-1",
        "user_pseudo_id": "u1",
        "session_id": 1,
        "session_date": datetime(2024, 1, 10).date(),
        "country": "US",
        "device_category": "desktop",
        "operating_system": "Web",
        "browser": "Chrome",
        "landing_page": "https://h/",
        "engagement_cohort": "1-10s",
        "furthest_funnel_stage_name": "Purchase",
        "product_views": 1,
        "add_to_carts": 0,
        "checkouts_started": 0,
        "revenue_clean": 0.0,
        "session_duration_minutes": 0.5,
        "is_purchaser": False,
        "is_first_session": True,
        "has_transaction_id": False,
    }
    base.update(kw)
    return base


def extract_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SESSION_EXTRACT)
