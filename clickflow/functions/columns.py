"""Shared column expressions.

Everything here is a plain ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names that carry a meaning in the session and funnel metrics.
PAGE_VIEW = "page_view"
SCROLL = "scroll"
CLICK = "click"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"

# The columns that identify one event: rows that agree on all of them are
# the same event delivered more than once.
IDENTITY = ("user_pseudo_id", "event_timestamp", "event_name")

# Flattened device, geography and traffic fields: output name -> nested source.
DEVICE_FIELDS = {
    "device_category": "device.category",
    "mobile_brand_name": "device.mobile_brand_name",
    "mobile_model_name": "device.mobile_model_name",
    "mobile_marketing_name": "device.mobile_marketing_name",
    "mobile_os_hardware_model": "device.mobile_os_hardware_model",
    "operating_system": "device.operating_system",
    "operating_system_version": "device.operating_system_version",
    "vendor_id": "device.vendor_id",
    "device_language": "device.language",
    "is_limited_ad_tracking": "device.is_limited_ad_tracking",
    "time_zone_offset_seconds": "device.time_zone_offset_seconds",
    "browser": "device.web_info.browser",
    "browser_version": "device.web_info.browser_version",
}
GEO_FIELDS = {
    name: f"geo.{name}"
    for name in ("continent", "sub_continent", "country", "region", "city", "metro")
}
TRAFFIC_FIELDS = {
    "traffic_campaign": "traffic_source.name",
    "traffic_medium": "traffic_source.medium",
    "traffic_source": "traffic_source.source",
}
CONTEXT_FIELDS = {**DEVICE_FIELDS, **GEO_FIELDS, **TRAFFIC_FIELDS}


def flat(names: Sequence[str], fields: dict[str, str] | None = None) -> list[Column]:
    """Select nested context fields under flat names; a NULL struct gives NULLs."""
    fields = CONTEXT_FIELDS if fields is None else fields
    return [F.col(fields[n]).alias(n) for n in names]


def event_id() -> Column:
    """Hex SHA-256 of user, microsecond timestamp and name joined by '|'.

    ``concat`` propagates NULL, so an event without a user has no id and joins
    to nothing downstream.
    """
    return F.sha2(
        F.concat(
            F.col("user_pseudo_id"),
            F.lit("|"),
            F.col("event_timestamp").cast("string"),
            F.lit("|"),
            F.col("event_name"),
        ),
        256,
    )


def event_date(c: str | Column = "event_date", strict: bool = True) -> Column:
    """Parse a ``yyyyMMdd`` string; strict parsing fails the job on a bad date.

    The failure is raised explicitly, so it does not depend on the session's
    ANSI setting; NULL stays NULL either way.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(c, "yyyyMMdd")
    if not strict:
        return parsed
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("event_date is not a yyyyMMdd date: "), c))
    )


def is_valid_date(c: str | Column = "event_date") -> Column:
    """True when the string is exactly eight digits forming a real calendar date."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike("^[0-9]{8}$") & F.try_to_date(c, "yyyyMMdd").isNotNull()


def event_ts() -> Column:
    """The event's microsecond epoch as a UTC instant."""
    return F.timestamp_micros(F.col("event_timestamp"))


def array_size(c: str) -> Column:
    """Element count of an array column, NULL when the array itself is NULL."""
    return F.when(F.col(c).isNotNull(), F.size(c).cast("bigint"))


def param(key: str, slots: Sequence[str], params: str = "event_params") -> Column:
    """Largest value of ``key`` in the parameter array, read in place.

    Each entry contributes its first non-NULL slot among ``slots``; a
    missing key gives NULL. Rows whose keys are all distinct (nearly all)
    take the generated-code path: ``array_position`` on the key array and a
    positional read of the slot arrays. Rows that repeat a key fall back to
    a lambda over the entries that takes the maximum. Either way it is one
    pass over the scanned rows, with no explode, regroup or join.
    """
    keys = F.col(f"{params}.key")
    pos = F.array_position(keys, F.lit(key)).cast("int") - F.lit(1)
    first = F.coalesce(*[F.get(F.col(f"{params}.value.{s}"), pos) for s in slots])
    repeats = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(~repeats, first).otherwise(_param_max(key, slots, params))


def _param_max(key: str, slots: Sequence[str], params: str) -> Column:
    matching = F.filter(params, lambda p: p["key"] == F.lit(key))
    values = F.transform(matching, lambda p: F.coalesce(*[p["value"][s] for s in slots]))
    return F.array_max(values)


def count_name(name: str) -> Column:
    """Rows whose event name is ``name``."""
    return F.count_if(F.col("event_name") == F.lit(name))


# Money is accumulated as an exact decimal and rounded to a double once, so a
# total does not depend on how rows were partitioned or in which order they
# were added (a double sum does, in its last bits).
MONEY = "decimal(38,9)"


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, exact and independent of row order; NULLs skipped.

    A NaN or an infinite amount has no decimal form; it shows in the total as
    it would in a plain sum.
    """
    c = F.col(c) if isinstance(c, str) else c
    amount = c.cast("double")
    endless = F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
    return F.coalesce(F.sum(F.when(endless, amount)), F.sum(F.when(~endless, c.cast(MONEY))).cast("double"))


def money_avg(c: str | Column) -> Column:
    """Mean of the non-NULL values of a money column, from the exact sum."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(money_sum(c), F.count(c).cast("double"))


def safe_div(a: Column, b: Column) -> Column:
    """a / b as a double, NULL when b is zero or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def r2(x: Column) -> Column:
    """Round to two decimals, halves away from zero, in double arithmetic."""
    return F.signum(x) * F.floor(F.abs(x) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def pct(count: Column, total: Column) -> Column:
    """count / total * 100, NULL when total is zero."""
    return safe_div(count, total) * F.lit(100.0)


# Session duration cohorts: upper bound in seconds (inclusive), order, labels
# used by the cohort reports and by the flat session table.
DURATION_COHORTS = (
    (0, 1, "0s (Bounce)", "0s (Bounce)"),
    (10, 2, "1-10s (Quick Visit)", "1-10s"),
    (30, 3, "11-30s (Browse)", "11-30s"),
    (60, 4, "31-60s (Engaged)", "31-60s"),
    (180, 5, "1-3min (Very Engaged)", "1-3min"),
    (300, 6, "3-5min (Deep Engagement)", "3-5min"),
    (None, 7, "5min+ (Extended Session)", "5min+"),
)

# Landing engagement levels: upper bound in seconds (inclusive), order, label.
ENGAGEMENT_LEVELS = (
    (30, 1, "Low Engagement (0-30s)"),
    (120, 2, "Medium Engagement (31-120s)"),
    (None, 3, "High Engagement (120s+)"),
)


def _bucket(seconds: Column, bounds: Sequence[tuple], value_index: int) -> Column:
    expr = None
    for bound in bounds:
        value = F.lit(bound[value_index])
        if bound[0] is None:
            return expr.otherwise(value) if expr is not None else value
        cond = seconds == F.lit(0) if bound[0] == 0 else seconds <= F.lit(bound[0])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def duration_cohort(seconds: str = "session_duration_seconds") -> tuple[Column, Column]:
    """(label, order) of the report duration cohort; NULL seconds gives NULL."""
    s = F.col(seconds)
    label = F.when(s.isNotNull(), _bucket(s, DURATION_COHORTS, 2))
    order = F.when(s.isNotNull(), _bucket(s, DURATION_COHORTS, 1)).cast("int")
    return label, order


def engagement_cohort(seconds: str = "session_duration_seconds") -> Column:
    """Short cohort label used on the flat session table."""
    s = F.col(seconds)
    return F.when(s.isNotNull(), _bucket(s, DURATION_COHORTS, 3))


def engagement_level(seconds: str = "session_duration_seconds") -> tuple[Column, Column]:
    """(label, order) of the landing-page engagement level."""
    s = F.col(seconds)
    label = F.when(s.isNotNull(), _bucket(s, ENGAGEMENT_LEVELS, 2))
    order = F.when(s.isNotNull(), _bucket(s, ENGAGEMENT_LEVELS, 1)).cast("int")
    return label, order


def week_start_monday(d: str | Column) -> Column:
    """The Monday on or before a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "week")


def week_start_sunday(d: str | Column) -> Column:
    """The Sunday on or before a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))
