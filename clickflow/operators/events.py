"""Event-level operators: typing, flattening, unnesting and parameter lookup.

Parameters are read in place from the ``event_params`` array (see
``functions.columns.param``) instead of exploding, regrouping and joining
back.  Rows that share user, timestamp and name are one event delivered more
than once and share their parameters; :func:`share_params` gives each copy
the shared values with a window on that identity, and
:func:`event_identities` collapses copies with a hash aggregate. Both
shuffle on the full identity, which spreads even a very active user over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickflow.functions import columns as C

# Parameter specs: output column, parameter key, value slots tried in order.
EVENT_PARAMS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("ga_session_id", "ga_session_id", ("int_value",)),
    ("ga_session_number", "ga_session_number", ("int_value",)),
    ("page_location", "page_location", ("string_value",)),
    ("page_referrer", "page_referrer", ("string_value",)),
    ("transaction_id", "transaction_id", ("string_value",)),
    ("value", "value", ("double_value", "float_value")),
    ("currency", "currency", ("string_value",)),
)

# Page-level spec: adds the title and reads value from the double slot only.
PAGE_PARAMS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("ga_session_id", "ga_session_id", ("int_value",)),
    ("ga_session_number", "ga_session_number", ("int_value",)),
    ("page_location", "page_location", ("string_value",)),
    ("page_referrer", "page_referrer", ("string_value",)),
    ("transaction_id", "transaction_id", ("string_value",)),
    ("page_title", "page_title", ("string_value",)),
    ("currency", "currency", ("string_value",)),
    ("value_param", "value", ("double_value",)),
)

ITEM_FIELDS = (
    "item_id",
    "item_name",
    "item_brand",
    "item_variant",
    "item_category",
    "item_category2",
    "item_category3",
    "item_category4",
    "item_category5",
    "price",
    "quantity",
)

NORMALIZED_CONTEXT = (
    "operating_system",
    "browser",
    "device_category",
    "mobile_brand",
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

# Flat context in export order: device fields, then geo, then traffic.
SCAN_CONTEXT = (
    "device_category",
    "mobile_brand_name",
    "mobile_model_name",
    "mobile_marketing_name",
    "mobile_os_hardware_model",
    "operating_system",
    "operating_system_version",
    "vendor_id",
    "device_language",
    "is_limited_ad_tracking",
    "time_zone_offset_seconds",
    "browser",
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


def own_params(spec=EVENT_PARAMS) -> list[Column]:
    """Each row's own parameter values, read in place from its array."""
    return [C.param(key, slots).alias(name) for name, key, slots in spec]


def param_names(spec=EVENT_PARAMS) -> list[str]:
    return [name for name, _, _ in spec]


def event_identities(
    raw: DataFrame,
    spec=EVENT_PARAMS,
    *,
    row_columns: Sequence[Column] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Collapse rows with a user to one row per event identity.

    Output keys: ``user_pseudo_id, event_timestamp, event_name``. ``n_rows``
    counts the delivered copies, and each parameter in ``spec`` holds its
    largest value over all copies, which is the value every copy shares.
    ``row_columns`` are computed per row before the shuffle so that
    ``aggregates`` can combine them. Rows without a user never share
    parameters and are left out.
    """
    rows = raw.where(F.col("user_pseudo_id").isNotNull()).select(
        *C.IDENTITY, *own_params(spec), *row_columns
    )
    return rows.groupBy(*C.IDENTITY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.max(n).alias(n) for n in param_names(spec)],
        *aggregates,
    )


def share_params(rows: DataFrame, spec=EVENT_PARAMS, identity: Sequence[str] = C.IDENTITY) -> DataFrame:
    """Give every row the parameters its identity shares (largest per key).

    ``rows`` carries its own parameter columns (see :func:`own_params`) and
    only rows with a user. The window is partitioned on the full identity,
    so the shuffle spreads even a very active user across tasks, and each
    partition holds one event's copies. Copies may disagree on their
    exported date; each keeps its own.
    """
    w = Window.partitionBy(*identity)
    return rows.withColumns({n: F.max(n).over(w) for n in param_names(spec)})


_HOUR = 3_600_000_000  # microseconds


def share_params_by_hour(rows: DataFrame, spec=EVENT_PARAMS) -> DataFrame:
    """As :func:`share_params`, with all events of a user's hour in one task.

    Rows of one visit are alike, so they compress well side by side, and what
    follows can combine them before it shuffles. A very active user still
    spreads over many hours.
    """
    hour = F.floor(F.col("event_timestamp") / F.lit(_HOUR))
    rows = rows.withColumn("_hour", hour).repartition("user_pseudo_id", "_hour")
    return share_params(rows, spec, ("_hour", *C.IDENTITY)).drop("_hour")


def scan_event_shards(raw: DataFrame) -> DataFrame:
    """Raw rows with device, geo and traffic fields flattened, plus array sizes."""
    return raw.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "platform",
        "shard",
        *C.flat(SCAN_CONTEXT),
        C.array_size("event_params").alias("event_param_count"),
        C.array_size("items").alias("item_count"),
    )


def normalize_events(raw: DataFrame) -> DataFrame:
    """Typed, flattened events: id, parsed date (strict), UTC instant, context."""
    fields = {**C.CONTEXT_FIELDS, "mobile_brand": "device.mobile_brand_name"}
    return raw.select(
        C.event_id().alias("event_id"),
        C.event_date(strict=True).alias("event_date"),
        C.event_ts().alias("event_ts"),
        "user_pseudo_id",
        "event_name",
        "platform",
        *C.flat(NORMALIZED_CONTEXT, fields),
        C.array_size("event_params").alias("event_param_count"),
        C.array_size("items").alias("item_count"),
    )


def _header(strict: bool) -> list[Column]:
    return [
        C.event_id().alias("event_id"),
        C.event_date(strict=strict).alias("event_date"),
        C.event_ts().alias("event_ts"),
        F.col("user_pseudo_id"),
        F.col("event_name"),
    ]


def explode_event_params(raw: DataFrame) -> DataFrame:
    """One row per parameter entry with the event header and four value slots."""
    return raw.select(*_header(strict=False), F.explode("event_params").alias("p")).select(
        "event_id",
        "event_date",
        "event_ts",
        "user_pseudo_id",
        "event_name",
        F.col("p.key").alias("param_key"),
        F.col("p.value.string_value").alias("string_value"),
        F.col("p.value.int_value").alias("int_value"),
        F.col("p.value.float_value").alias("float_value"),
        F.col("p.value.double_value").alias("double_value"),
    )


def explode_event_items(raw: DataFrame) -> DataFrame:
    """One row per item entry with the event header and the item fields."""
    return raw.select(*_header(strict=False), F.explode("items").alias("i")).select(
        "event_id",
        "event_date",
        "event_ts",
        "user_pseudo_id",
        "event_name",
        *[F.col(f"i.{f}").alias(f) for f in ITEM_FIELDS],
    )


def pivot_event_params(raw: DataFrame, spec=EVENT_PARAMS) -> DataFrame:
    """One row per event header with the session, page and commerce parameters.

    Equivalent to exploding the parameters and taking, per header and key, the
    largest value; reading the array in place keeps it to one aggregate. Rows
    without a user group together per name, date and time. ``spec`` lists
    (output column, key, slots tried in order) and defaults to the session,
    page and commerce parameters.
    """
    keys = ["user_pseudo_id", "event_name", "event_date", "event_timestamp"]
    rows = raw.where(F.size("event_params") > 0).select(
        "user_pseudo_id",
        "event_name",
        C.event_date(strict=False).alias("event_date"),
        "event_timestamp",
        *own_params(spec),
    )
    # The id and the instant follow from the keys, so they need not be shuffled.
    return rows.groupBy(*keys).agg(*[F.max(n).alias(n) for n in param_names(spec)]).select(
        C.event_id().alias("event_id"), "event_date", C.event_ts().alias("event_ts"), "user_pseudo_id", "event_name", *param_names(spec)
    )


def pivot_page_params(raw: DataFrame) -> DataFrame:
    """Per event id, date, time and user: page parameters, value from the double slot.

    Rows without a user have no id and group together per date and time.
    """
    keys = ["event_id", "event_date", "event_ts", "user_pseudo_id"]
    rows = raw.where(F.size("event_params") > 0).select(
        C.event_id().alias("event_id"),
        C.event_date(strict=False).alias("event_date"),
        C.event_ts().alias("event_ts"),
        "user_pseudo_id",
        *own_params(PAGE_PARAMS),
    )
    return rows.groupBy(*keys).agg(*[F.max(n).alias(n) for n in param_names(PAGE_PARAMS)]).select(
        *keys,
        "ga_session_id",
        "ga_session_number",
        "page_location",
        "page_referrer",
        "transaction_id",
        "page_title",
        "currency",
        "value_param",
    )


def event_facts(raw: DataFrame) -> DataFrame:
    """Every raw row with the page parameters its identity shares.

    Rows without a user keep their header and get NULL parameters.
    """
    header = ["event_timestamp", "event_name", "event_date", "user_pseudo_id"]
    with_user = share_params_by_hour(
        raw.where(F.col("user_pseudo_id").isNotNull()).select(*header, *own_params(PAGE_PARAMS)), PAGE_PARAMS
    )
    without_user = raw.where(F.col("user_pseudo_id").isNull()).select(
        *header, *[F.lit(None).cast(t).alias(n) for n, t in _PAGE_PARAM_TYPES]
    )
    return with_user.unionByName(without_user).select(
        C.event_id().alias("event_id"),
        C.event_date(strict=True).alias("event_date"),
        C.event_ts().alias("event_ts"),
        "user_pseudo_id",
        "event_name",
        "ga_session_id",
        "transaction_id",
        F.col("value_param").alias("event_value"),
        "currency",
        "page_location",
        "page_title",
    )


_PAGE_PARAM_TYPES = (
    ("ga_session_id", "bigint"),
    ("ga_session_number", "bigint"),
    ("page_location", "string"),
    ("page_referrer", "string"),
    ("transaction_id", "string"),
    ("page_title", "string"),
    ("currency", "string"),
    ("value_param", "double"),
)


def page_view_events(raw: DataFrame) -> DataFrame:
    """Page-view rows with a user and a date, with flat device, geo and traffic."""
    return raw.where(
        (F.col("event_name") == F.lit(C.PAGE_VIEW))
        & F.col("user_pseudo_id").isNotNull()
        & F.col("event_date").isNotNull()
    ).select(
        C.event_id().alias("event_id"),
        C.event_date(strict=True).alias("event_date"),
        C.event_ts().alias("event_ts"),
        "user_pseudo_id",
        "platform",
        *C.flat(SCAN_CONTEXT),
    )


def event_geo(raw: DataFrame) -> DataFrame:
    """Event id with country, region and city; one row per raw row."""
    return raw.select(
        C.event_id().alias("event_id"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
    )


def event_platform(raw: DataFrame) -> DataFrame:
    """Event id with platform, device category, operating system and browser."""
    return raw.select(
        C.event_id().alias("event_id"),
        "platform",
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("device.web_info.browser").alias("browser"),
    )


def user_activity(raw: DataFrame) -> DataFrame:
    """Per user: first and last active date, active dates and event rows.

    The distinct count of dates is planned as a two-level aggregate on
    (user, date), so a very active user is pre-combined on every task.
    """
    return (
        raw.select("user_pseudo_id", C.event_date(strict=True).alias("d"))
        .groupBy("user_pseudo_id")
        .agg(
            F.min("d").alias("first_seen_date"),
            F.max("d").alias("last_seen_date"),
            F.count_distinct("d").alias("days_active"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )


def daily_page_views(raw: DataFrame) -> DataFrame:
    """Per date: page-view rows and distinct viewing users."""
    return (
        page_view_events(raw)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("total_page_views"),
            F.count_distinct("user_pseudo_id").alias("unique_users"),
        )
    )


# HLL sketch size: 2^14 buckets, about 0.8% standard error once a day holds
# more than a few thousand distinct values; below that the sketch keeps exact
# coupon lists, so small days are counted exactly.
HLL_LG_K = 14


def approx_daily_unique_users(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per date from mergeable HLL sketches.

    Sketches combine map-side, so a user with a large share of all rows
    costs nothing extra, and per-day sketches could be stored and merged
    across days. NULL users are ignored; a day with only NULL users gives 0.
    """
    return (
        raw.select(C.event_date(strict=True).alias("event_date"), "user_pseudo_id")
        .groupBy("event_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_pseudo_id", lg_k)).cast("double").alias("approx_users"))
    )


# ---- reference SQL (DuckDB dialect) over a view named ``web_events`` -------
# Written in the explode-regroup-join form, independently of the plans
# above, so tests can check the in-place array reads against it.

EVENT_ID_SQL = "sha256(user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR) || '|' || event_name)"

NORMALIZE_EVENTS_SQL = f"""
SELECT {EVENT_ID_SQL} AS event_id,
       CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
       make_timestamp(event_timestamp) AS event_ts,
       user_pseudo_id, event_name, platform,
       device.operating_system AS operating_system, device.web_info.browser AS browser,
       device.category AS device_category, device.mobile_brand_name AS mobile_brand,
       device.mobile_model_name AS mobile_model_name, device.mobile_marketing_name AS mobile_marketing_name,
       device.mobile_os_hardware_model AS mobile_os_hardware_model,
       device.operating_system_version AS operating_system_version, device.vendor_id AS vendor_id,
       device.language AS device_language, device.is_limited_ad_tracking AS is_limited_ad_tracking,
       device.time_zone_offset_seconds AS time_zone_offset_seconds,
       device.web_info.browser_version AS browser_version,
       geo.continent AS continent, geo.sub_continent AS sub_continent, geo.country AS country,
       geo.region AS region, geo.city AS city, geo.metro AS metro,
       traffic_source.name AS traffic_campaign, traffic_source.medium AS traffic_medium,
       traffic_source.source AS traffic_source,
       CAST(len(event_params) AS BIGINT) AS event_param_count, CAST(len(items) AS BIGINT) AS item_count
FROM web_events
"""

EXPLODE_EVENT_PARAMS_SQL = f"""
SELECT event_id, event_date, event_ts, user_pseudo_id, event_name,
       p.key AS param_key, p.value.string_value AS string_value, p.value.int_value AS int_value,
       p.value.float_value AS float_value, p.value.double_value AS double_value
FROM (
  SELECT {EVENT_ID_SQL} AS event_id, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
         make_timestamp(event_timestamp) AS event_ts, user_pseudo_id, event_name, unnest(event_params) AS p
  FROM web_events
)
"""

EXPLODE_EVENT_ITEMS_SQL = f"""
SELECT event_id, event_date, event_ts, user_pseudo_id, event_name,
       i.item_id, i.item_name, i.item_brand, i.item_variant, i.item_category, i.item_category2,
       i.item_category3, i.item_category4, i.item_category5, i.price, i.quantity
FROM (
  SELECT {EVENT_ID_SQL} AS event_id, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
         make_timestamp(event_timestamp) AS event_ts, user_pseudo_id, event_name, unnest(items) AS i
  FROM web_events
)
"""

PIVOT_EVENT_PARAMS_SQL = f"""
SELECT event_id, event_date, event_ts, user_pseudo_id, event_name,
       max(int_value) FILTER (WHERE param_key = 'ga_session_id') AS ga_session_id,
       max(int_value) FILTER (WHERE param_key = 'ga_session_number') AS ga_session_number,
       max(string_value) FILTER (WHERE param_key = 'page_location') AS page_location,
       max(string_value) FILTER (WHERE param_key = 'page_referrer') AS page_referrer,
       max(string_value) FILTER (WHERE param_key = 'transaction_id') AS transaction_id,
       max(coalesce(double_value, float_value)) FILTER (WHERE param_key = 'value') AS value,
       max(string_value) FILTER (WHERE param_key = 'currency') AS currency
FROM ({EXPLODE_EVENT_PARAMS_SQL})
GROUP BY event_id, user_pseudo_id, event_name, event_date, event_ts
"""

PIVOT_PAGE_PARAMS_SQL = f"""
SELECT event_id, event_date, event_ts, user_pseudo_id,
       max(int_value) FILTER (WHERE param_key = 'ga_session_id') AS ga_session_id,
       max(int_value) FILTER (WHERE param_key = 'ga_session_number') AS ga_session_number,
       max(string_value) FILTER (WHERE param_key = 'page_location') AS page_location,
       max(string_value) FILTER (WHERE param_key = 'page_referrer') AS page_referrer,
       max(string_value) FILTER (WHERE param_key = 'transaction_id') AS transaction_id,
       max(string_value) FILTER (WHERE param_key = 'page_title') AS page_title,
       max(string_value) FILTER (WHERE param_key = 'currency') AS currency,
       max(double_value) FILTER (WHERE param_key = 'value') AS value_param
FROM ({EXPLODE_EVENT_PARAMS_SQL})
GROUP BY event_id, event_date, event_ts, user_pseudo_id
"""

EVENT_FACTS_SQL = f"""
WITH pv AS ({PIVOT_PAGE_PARAMS_SQL}),
     shared AS (
       SELECT event_id, max(ga_session_id) AS ga_session_id, max(transaction_id) AS transaction_id,
              max(value_param) AS event_value, max(currency) AS currency,
              max(page_location) AS page_location, max(page_title) AS page_title
       FROM pv WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT e.event_id, CAST(strptime(e.event_date, '%Y%m%d') AS DATE) AS event_date,
       make_timestamp(e.event_timestamp) AS event_ts, e.user_pseudo_id, e.event_name,
       s.ga_session_id, s.transaction_id, s.event_value, s.currency, s.page_location, s.page_title
FROM (SELECT {EVENT_ID_SQL} AS event_id, * FROM web_events) e
LEFT JOIN shared s ON e.event_id = s.event_id
"""

PAGE_VIEW_EVENTS_SQL = f"""
SELECT {EVENT_ID_SQL} AS event_id, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
       make_timestamp(event_timestamp) AS event_ts, user_pseudo_id, platform,
       device.category AS device_category, device.mobile_brand_name AS mobile_brand_name,
       device.mobile_model_name AS mobile_model_name, device.mobile_marketing_name AS mobile_marketing_name,
       device.mobile_os_hardware_model AS mobile_os_hardware_model, device.operating_system AS operating_system,
       device.operating_system_version AS operating_system_version, device.vendor_id AS vendor_id,
       device.language AS device_language, device.is_limited_ad_tracking AS is_limited_ad_tracking,
       device.time_zone_offset_seconds AS time_zone_offset_seconds, device.web_info.browser AS browser,
       device.web_info.browser_version AS browser_version,
       geo.continent AS continent, geo.sub_continent AS sub_continent, geo.country AS country,
       geo.region AS region, geo.city AS city, geo.metro AS metro,
       traffic_source.name AS traffic_campaign, traffic_source.medium AS traffic_medium,
       traffic_source.source AS traffic_source
FROM web_events
WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
"""

EVENT_GEO_SQL = f"SELECT {EVENT_ID_SQL} AS event_id, geo.country AS country, geo.region AS region, geo.city AS city FROM web_events"

EVENT_PLATFORM_SQL = f"""
SELECT {EVENT_ID_SQL} AS event_id, platform, device.category AS device_category,
       device.operating_system AS operating_system, device.web_info.browser AS browser
FROM web_events
"""

USER_ACTIVITY_SQL = """
SELECT user_pseudo_id, min(d) AS first_seen_date, max(d) AS last_seen_date,
       count(DISTINCT d) AS days_active, count(*) AS total_events
FROM (SELECT user_pseudo_id, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS d FROM web_events)
GROUP BY user_pseudo_id
"""

DAILY_PAGE_VIEWS_SQL = f"""
SELECT event_date, count(*) AS total_page_views, count(DISTINCT user_pseudo_id) AS unique_users
FROM ({PAGE_VIEW_EVENTS_SQL}) GROUP BY event_date
"""

SCAN_EVENT_SHARDS_SQL = """
SELECT event_date, event_timestamp, event_name, user_pseudo_id, platform, shard,
       device.category AS device_category, device.mobile_brand_name AS mobile_brand_name,
       device.mobile_model_name AS mobile_model_name, device.mobile_marketing_name AS mobile_marketing_name,
       device.mobile_os_hardware_model AS mobile_os_hardware_model, device.operating_system AS operating_system,
       device.operating_system_version AS operating_system_version, device.vendor_id AS vendor_id,
       device.language AS device_language, device.is_limited_ad_tracking AS is_limited_ad_tracking,
       device.time_zone_offset_seconds AS time_zone_offset_seconds, device.web_info.browser AS browser,
       device.web_info.browser_version AS browser_version,
       geo.continent AS continent, geo.sub_continent AS sub_continent, geo.country AS country,
       geo.region AS region, geo.city AS city, geo.metro AS metro,
       traffic_source.name AS traffic_campaign, traffic_source.medium AS traffic_medium,
       traffic_source.source AS traffic_source,
       CAST(len(event_params) AS BIGINT) AS event_param_count, CAST(len(items) AS BIGINT) AS item_count
FROM web_events
WHERE shard BETWEEN '20201101' AND '20210131'
"""
