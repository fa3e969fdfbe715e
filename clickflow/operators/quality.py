"""Data-quality operators: incomplete purchases, audits, profiles and checks.

Incomplete records are flagged and reported, never silently dropped. Checks
return small DataFrames (one row per failing key or per column) so only
counts reach the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import columns as C
from clickflow.operators.commerce import PURCHASE_LINES_SQL
from clickflow.operators.events import EVENT_PARAMS, event_identities, own_params

PROJECT_START = "20201101"
PROJECT_END = "20210131"


def share_of_total(df: DataFrame, count_col: str, out: str) -> DataFrame:
    """Add ``out`` = count / (sum of count over all rows) * 100.

    The total is a scalar subquery, evaluated once and inlined as a literal,
    so no row of ``df`` is moved to compute it.
    """
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(out, C.pct(F.col(count_col), total))


def incomplete_purchases(lines: DataFrame) -> DataFrame:
    """Incomplete purchase lines with the day's incomplete-line count and revenue.

    The event's whole value is added once per line (so multi-item purchases
    count several times). The daily table has one row per calendar date;
    adaptive execution broadcasts it once its measured size is under the
    broadcast threshold and falls back to a sort-merge join beyond it.
    """
    bad = lines.where(~F.col("is_complete"))
    daily = bad.groupBy(F.col("event_date").alias("_d")).agg(
        F.count(F.lit(1)).alias("daily_incomplete_count"),
        C.money_sum(F.coalesce("total_revenue", F.lit(0.0))).alias("daily_potential_revenue"),
    )
    joined = bad.join(daily, bad["event_date"].eqNullSafe(daily["_d"]), "left")
    return joined.select(
        "transaction_id",
        "user_pseudo_id",
        "event_date",
        "purchase_ts",
        "total_revenue",
        "currency",
        "product_key",
        "item_name",
        "quantity",
        "item_revenue",
        "is_valid_transaction",
        "has_items",
        "is_complete",
        "daily_incomplete_count",
        "daily_potential_revenue",
    )


def invalid_purchase_lines(lines: DataFrame) -> DataFrame:
    """Each incomplete purchase line with its reason and estimated revenue."""
    valid, items = F.col("is_valid_transaction"), F.col("has_items")
    reason = (
        F.when(~valid & ~items, F.lit("missing_both"))
        .when(~valid, F.lit("missing_transaction_id"))
        .when(~items, F.lit("missing_items"))
    )
    return lines.where(~F.col("is_complete")).select(
        "transaction_id",
        "user_pseudo_id",
        "event_date",
        F.col("event_id").alias("purchase_event_key"),
        reason.alias("invalid_reason"),
        "item_name",
        F.col("item_revenue").alias("estimated_revenue"),
        "quantity",
    )


def purchase_events_of_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines grouped back to purchase events by ``event_id``.

    Lines without an id are each an event. They have neither parameters nor
    items, so those that agree on user, date and operating system share a row,
    and ``events`` says how many it stands for (1 for all others). Output:
    event_id, user_pseudo_id, event_date, operating_system, events,
    transaction_id, total_revenue, has_id, has_items, incomplete_lines,
    is_incomplete.
    """
    no_id = F.col("event_id").isNull()
    apart = [F.when(no_id, F.col(c)).alias(f"_{c}") for c in ("user_pseudo_id", "event_date", "operating_system")]
    return (
        lines.groupBy("event_id", *apart)
        .agg(
            F.max("user_pseudo_id").alias("user_pseudo_id"),
            F.min("event_date").alias("event_date"),
            F.max("operating_system").alias("operating_system"),
            F.when(no_id, F.count(F.lit(1))).otherwise(F.lit(1)).cast("bigint").alias("events"),
            F.max(F.when(F.col("is_valid_transaction"), F.col("transaction_id"))).alias("transaction_id"),
            F.max("total_revenue").alias("total_revenue"),
            F.max("is_valid_transaction").alias("has_id"),
            F.max("has_items").alias("has_items"),
            F.count_if(~F.col("is_complete")).alias("incomplete_lines"),
        )
        .drop("_user_pseudo_id", "_event_date", "_operating_system")
        .withColumn("is_incomplete", ~(F.col("has_id") & F.col("has_items")))
    )


def _events_where(condition: Column) -> Column:
    """Number of purchase events that meet ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("events"))), F.lit(0)).cast("bigint")


def purchase_completeness(lines: DataFrame) -> DataFrame:
    """One row: complete and incomplete purchase events, lines, revenue at risk, users."""
    ev = purchase_events_of_lines(lines)
    bad = F.col("is_incomplete")
    agg = ev.agg(
        _events_where(F.lit(True)).alias("purchase_events"),
        _events_where(~bad).alias("complete_events"),
        _events_where(~F.col("has_id")).alias("missing_transaction_id_events"),
        _events_where(~F.col("has_items")).alias("missing_items_events"),
        F.sum("incomplete_lines").cast("bigint").alias("incomplete_lines"),
        C.money_sum(F.when(bad, F.coalesce("total_revenue", F.lit(0.0))).otherwise(F.lit(0.0))).alias(
            "revenue_at_risk"
        ),
        F.count_distinct(F.when(bad, F.col("user_pseudo_id"))).alias("users_affected"),
    )
    n = F.col("purchase_events")
    return agg.select(
        "purchase_events",
        "complete_events",
        "missing_transaction_id_events",
        "missing_items_events",
        C.pct(F.col("complete_events"), n).alias("pct_complete"),
        C.pct(F.col("missing_transaction_id_events"), n).alias("pct_missing_transaction_id"),
        C.pct(F.col("missing_items_events"), n).alias("pct_missing_items"),
        F.coalesce("incomplete_lines", F.lit(0)).cast("bigint").alias("incomplete_lines"),
        F.coalesce("revenue_at_risk", F.lit(0.0)).alias("revenue_at_risk"),
        "users_affected",
    )


def incomplete_by_os(lines: DataFrame) -> DataFrame:
    """Incomplete purchase events per operating system and each system's share."""
    counts = (
        purchase_events_of_lines(lines)
        .where(F.col("is_incomplete"))
        .groupBy("operating_system")
        .agg(F.sum("events").alias("incomplete_events"))
    )
    return share_of_total(counts, "incomplete_events", "share_pct")


def incomplete_by_week(lines: DataFrame) -> DataFrame:
    """Incomplete purchase events and revenue at risk per Sunday-start week."""
    return (
        purchase_events_of_lines(lines)
        .where(F.col("is_incomplete"))
        .groupBy(C.week_start_sunday("event_date").alias("week_start"))
        .agg(
            F.sum("events").alias("incomplete_events"),
            C.money_sum(F.coalesce("total_revenue", F.lit(0.0))).alias("revenue_at_risk"),
        )
    )


def transaction_id_reuse(lines: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one purchase event.

    Events come from :func:`purchase_events_of_lines`; ids are compared
    exactly, so '(not set)' and reused ids appear as sent. Per id: the
    events, distinct users, revenue summed once per event, and the first and
    last event dates.
    """
    return (
        purchase_events_of_lines(lines)
        .where(F.col("has_id"))
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_events"),
            F.count_distinct("user_pseudo_id").alias("users"),
            C.money_sum("total_revenue").alias("total_revenue"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .where(F.col("purchase_events") > 1)
    )


def daily_currency_revenue(raw: DataFrame) -> DataFrame:
    """Purchase events and their revenue per date and currency string as sent.

    Currencies are never converted, so 'USD' and 'usd' stay separate rows and
    a NULL currency is its own row. Revenue is counted once per event: copies
    of an event share its value and currency (the largest), and each row
    without a user or time is an event with the value and currency it was
    sent with.
    """
    spec = tuple(p for p in EVENT_PARAMS if p[0] in ("value", "currency"))
    known = F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()
    rows = raw.where(F.col("event_name") == F.lit(C.PURCHASE)).select(
        known.alias("known"),
        F.when(known, F.col("user_pseudo_id")).alias("user"),
        F.when(known, F.col("event_timestamp")).alias("time"),
        C.event_date(strict=True).alias("event_date"),
        *own_params(spec),
    )
    apart = [F.when(~F.col("known"), F.col(c)).alias(f"_{c}") for c in ("event_date", "currency")]
    one = F.col("known")
    events = rows.groupBy("known", "user", "time", *apart).agg(
        F.min("event_date").alias("event_date"),
        F.max("currency").alias("currency"),
        F.when(one, F.lit(1)).otherwise(F.count(F.lit(1))).alias("events"),
        F.when(one, F.least(F.count("value"), F.lit(1))).otherwise(F.count("value")).alias("with_value"),
        F.when(one, F.max("value")).otherwise(C.money_sum("value")).alias("value"),
    )
    return events.groupBy("event_date", "currency").agg(
        F.sum("events").alias("purchase_events"),
        F.sum("with_value").alias("events_with_value"),
        C.money_sum("value").alias("revenue"),
    )


def shard_lateness(raw: DataFrame) -> DataFrame:
    """Per delivered shard: rows, event-date range and late rows by lateness.

    A row is late when its event date is before the day of the shard that
    delivered it; ``late_1d`` .. ``late_3d`` count rows one, two and three
    days late and ``late_more`` anything later, which is what the streaming
    jobs' lateness allowance has to cover. Rows whose date does not parse
    count in ``unparsed``. One aggregate per shard, combined map-side.
    """
    d = C.event_date(strict=False)
    s = F.try_to_date(F.col("shard"), "yyyyMMdd")
    days = F.datediff(s, d)
    return (
        raw.select("shard", d.alias("d"), days.alias("days"))
        .groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("d").alias("first_event_date"),
            F.max("d").alias("last_event_date"),
            F.count_if(F.col("days") > 0).alias("late_rows"),
            F.count_if(F.col("days") == 1).alias("late_1d"),
            F.count_if(F.col("days") == 2).alias("late_2d"),
            F.count_if(F.col("days") == 3).alias("late_3d"),
            F.count_if(F.col("days") > 3).alias("late_more"),
            F.max(F.greatest(F.col("days"), F.lit(0))).alias("max_days_late"),
            F.count_if(F.col("d").isNull()).alias("unparsed"),
        )
    )


def export_freshness(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Delivery days that are missing or unusually small, one row per calendar day from ``start`` to ``end``.

    Rows count for the day they were delivered on. ``typical_events`` is the
    median over the seven latest delivered days of the range before the day; a
    day with less than half of it is ``small``, one without rows ``missing``.
    The raw rows are counted per shard first, so the window runs over one row
    per day.
    """
    delivered = raw.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("event_timestamp").alias("last_us"))
    days = raw.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("delivery_date"))
    daily = days.join(delivered, F.date_format("delivery_date", "yyyyMMdd") == F.col("shard"), "left")
    before = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    recent = F.sort_array(F.slice(F.reverse(F.collect_list("n").over(before)), 1, 7))
    size = F.size("recent")
    middle = F.get("recent", F.floor((size - 1) / 2).cast("int")) + F.get("recent", F.floor(size / 2).cast("int"))
    events = F.coalesce("n", F.lit(0))
    return (
        daily.withColumn("recent", recent)
        .select(
            "delivery_date",
            events.alias("events"),
            F.timestamp_micros("last_us").alias("last_event_ts"),
            F.when(size > 0, middle / F.lit(2.0)).alias("typical_events"),
        )
        .withColumn("status", F.when(F.col("events") == 0, "missing").when(F.col("events") < F.col("typical_events") / 2, "small").otherwise("ok"))
    )


# Audit labels, in report order.
ROW_LOSS_LABELS = (
    "Total Purchase Events (stg_events)",
    "Purchase Events with Transaction ID",
    "Purchase Events with Items",
    "Final Purchase Item Rows (int_purchase_items)",
    "------- SESSION ANALYSIS -------",
    "Total Events (stg_events)",
    "Events Missing ga_session_id (filtered out)",
    "Events with Session ID (included in int_sessions)",
)


def row_loss_audit(raw: DataFrame) -> DataFrame:
    """Where purchase and session rows are lost between the staging steps.

    One aggregate over event identities and one global aggregate; the eight
    labelled counts are then laid out as rows.
    """
    spec = tuple(p for p in EVENT_PARAMS if p[0] in ("ga_session_id", "transaction_id"))
    ids = event_identities(
        raw,
        spec,
        row_columns=[F.coalesce(F.size("items"), F.lit(0)).alias("_items")],
        aggregates=[F.sum("_items").alias("_items")],
    )
    is_purchase = F.col("event_name") == F.lit(C.PURCHASE)
    n = F.col("n_rows")
    with_user = ids.agg(
        F.sum(n).alias("events"),
        F.sum(F.when(F.col("ga_session_id").isNull(), n).otherwise(F.lit(0))).alias("missing_sid"),
        F.sum(F.when(is_purchase, n).otherwise(F.lit(0))).alias("purchases"),
        F.count_if(is_purchase & F.col("transaction_id").isNotNull()).alias("with_txn"),
        F.count_if(is_purchase & (F.col("_items") > 0)).alias("with_items"),
        F.sum(F.when(is_purchase, n * F.greatest(F.col("_items"), F.lit(1))).otherwise(F.lit(0))).alias("lines"),
    )
    no_user = raw.where(F.col("user_pseudo_id").isNull()).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.lit(1)).alias("missing_sid"),
        F.count_if(is_purchase).alias("purchases"),
        F.lit(0).cast("bigint").alias("with_txn"),
        F.lit(0).cast("bigint").alias("with_items"),
        F.count_if(is_purchase).alias("lines"),
    )
    totals = with_user.unionByName(no_user).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "missing_sid", "purchases", "with_txn", "with_items", "lines")]
    )
    values = [
        F.col("purchases"),
        F.col("with_txn"),
        F.col("with_items"),
        F.col("lines"),
        F.lit(None).cast("bigint"),
        F.col("events"),
        F.col("missing_sid"),
        F.col("events") - F.col("missing_sid"),
    ]
    rows = F.explode(
        F.array(*[F.struct(F.lit(label).alias("metric"), v.alias("count")) for label, v in zip(ROW_LOSS_LABELS, values)])
    ).alias("r")
    return totals.select(rows).select("r.metric", "r.count")


def event_name_profile(raw: DataFrame, k: int = 20, start: str = PROJECT_START, end: str = PROJECT_END) -> DataFrame:
    """The k most frequent event names with row counts and raw date range."""
    return (
        raw.where(F.col("shard").between(start, end))
        .groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.min("event_date").alias("min_date"),
            F.max("event_date").alias("max_date"),
        )
        .orderBy(F.desc("event_count"), F.asc("event_name"))
        .limit(k)
    )


def event_presence(raw: DataFrame, name: str = C.PURCHASE, start: str = PROJECT_START, end: str = PROJECT_END) -> DataFrame:
    """Zero rows if no event has ``name``; else its row count and raw date range."""
    return (
        raw.where(F.col("shard").between(start, end) & (F.col("event_name") == F.lit(name)))
        .groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("event_date").alias("min_date"),
            F.max("event_date").alias("max_date"),
        )
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: how many rows hold NULL there (one pass over ``df``)."""
    columns = list(df.columns if columns is None else columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_rows")) for i, c in enumerate(columns)])
    ).alias("r")
    return agg.select(rows).select("r.column_name", "r.null_rows")


def duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL key values that occur on more than one row, with their row counts."""
    cols = list(columns)
    not_null = None
    for c in cols:
        cond = F.col(c).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Event ids carried by more than one raw row, with their row counts.

    Grouped on the identity columns and hashed afterwards, so the digest is
    computed once per repeated id rather than once per row.
    """
    return (
        raw.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(*C.IDENTITY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(C.event_id().alias("event_id"), "row_count")
        .where(F.col("event_id").isNotNull())
    )


# Rule name -> condition on the raw row, in report order.
def _rules() -> list[tuple[str, Column]]:
    d = F.col("event_date")
    return [
        ("null_date", d.isNull()),
        ("bad_date", d.isNotNull() & ~C.is_valid_date(d)),
        ("null_timestamp", F.col("event_timestamp").isNull()),
        ("null_name", F.col("event_name").isNull()),
        ("null_user", F.col("user_pseudo_id").isNull()),
    ]


RAW_KEY_COLUMNS = ("event_date", "event_timestamp", "event_name", "user_pseudo_id", "shard")
DUPLICATE_EVENT = "duplicate_event"


def _row_reasons() -> Column:
    """The row-local rules a raw row breaks, as an array of reason strings."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in _rules()]), lambda r: r.isNotNull())


def repeated_identities(raw: DataFrame) -> DataFrame:
    """(user, timestamp, name) carried by two or more rows with a user.

    A hash aggregate over three columns with map-side combining; the nested
    columns never leave the scan.
    """
    return (
        raw.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(*C.IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )


def validate_raw_events(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split raw rows by the staging rules.

    Returns ``(passed, quarantined, issues)``: ``passed`` holds the raw rows
    (original columns) that break no rule other than a repeated identity;
    ``quarantined`` the other rows with their ``reasons``; ``issues`` one row
    per raw row and broken rule. Row-local rules need no shuffle, so
    ``passed`` is a filter of the scan; repeated identities are found on the
    key columns only and joined to the (few) rows that need them.
    """
    reasons = _row_reasons()
    passed = raw.where(F.size(reasons) == 0)
    repeated = repeated_identities(raw).withColumn("_repeated", F.lit(True))
    quarantined = (
        raw.where(F.size(reasons) > 0)
        .withColumn("_local", reasons)
        .join(repeated, list(C.IDENTITY), "left")
        .withColumn(
            "reasons",
            F.when(F.col("_repeated"), F.concat("_local", F.array(F.lit(DUPLICATE_EVENT)))).otherwise(F.col("_local")),
        )
        .select(*raw.columns, "reasons")
    )
    keys = raw.select(*RAW_KEY_COLUMNS)
    local_issues = keys.select(*RAW_KEY_COLUMNS, F.explode(reasons).alias("reason"))
    duplicate_issues = keys.join(repeated, list(C.IDENTITY), "left_semi").select(
        *RAW_KEY_COLUMNS, F.lit(DUPLICATE_EVENT).alias("reason")
    )
    return passed, quarantined, local_issues.unionByName(duplicate_issues)


# ---- reference SQL (DuckDB dialect) over a view named ``web_events`` -------

_EVENTS_OF_LINES_SQL = f"""
  SELECT event_id, max(user_pseudo_id) AS user_pseudo_id, min(event_date) AS event_date,
         max(operating_system) AS operating_system, max(total_revenue) AS total_revenue,
         bool_or(is_valid_transaction) AS has_id, bool_or(has_items) AS has_items,
         count(*) FILTER (WHERE NOT is_complete) AS incomplete_lines
  FROM ({PURCHASE_LINES_SQL}) WHERE event_id IS NOT NULL GROUP BY event_id
  UNION ALL
  SELECT event_id, user_pseudo_id, event_date, operating_system, total_revenue, is_valid_transaction,
         has_items, CASE WHEN is_complete THEN 0 ELSE 1 END
  FROM ({PURCHASE_LINES_SQL}) WHERE event_id IS NULL
"""

INCOMPLETE_PURCHASES_SQL = f"""
WITH bad AS (SELECT * FROM ({PURCHASE_LINES_SQL}) WHERE NOT is_complete),
     daily AS (SELECT event_date, count(*) AS daily_incomplete_count,
                      CAST(sum(CAST(coalesce(total_revenue, 0.0) AS DECIMAL(38,9))) AS DOUBLE) AS daily_potential_revenue
               FROM bad GROUP BY event_date)
SELECT b.transaction_id, b.user_pseudo_id, b.event_date, b.purchase_ts, b.total_revenue, b.currency,
       b.product_key, b.item_name, b.quantity, b.item_revenue, b.is_valid_transaction, b.has_items,
       b.is_complete, d.daily_incomplete_count, d.daily_potential_revenue
FROM bad b LEFT JOIN daily d ON b.event_date IS NOT DISTINCT FROM d.event_date
"""

INVALID_PURCHASE_LINES_SQL = f"""
SELECT transaction_id, user_pseudo_id, event_date, event_id AS purchase_event_key,
       CASE WHEN NOT is_valid_transaction AND NOT has_items THEN 'missing_both'
            WHEN NOT is_valid_transaction THEN 'missing_transaction_id'
            WHEN NOT has_items THEN 'missing_items' END AS invalid_reason,
       item_name, item_revenue AS estimated_revenue, quantity
FROM ({PURCHASE_LINES_SQL}) WHERE NOT is_complete
"""

PURCHASE_COMPLETENESS_SQL = f"""
WITH ev AS ({_EVENTS_OF_LINES_SQL}),
     f AS (SELECT *, NOT (has_id AND has_items) AS bad FROM ev)
SELECT count(*) AS purchase_events, count(*) FILTER (WHERE NOT bad) AS complete_events,
       count(*) FILTER (WHERE NOT has_id) AS missing_transaction_id_events,
       count(*) FILTER (WHERE NOT has_items) AS missing_items_events,
       count(*) FILTER (WHERE NOT bad) / nullif(count(*), 0) * 100 AS pct_complete,
       count(*) FILTER (WHERE NOT has_id) / nullif(count(*), 0) * 100 AS pct_missing_transaction_id,
       count(*) FILTER (WHERE NOT has_items) / nullif(count(*), 0) * 100 AS pct_missing_items,
       CAST(coalesce(sum(incomplete_lines), 0) AS BIGINT) AS incomplete_lines,
       coalesce(CAST(sum(CAST(coalesce(total_revenue, 0.0) AS DECIMAL(38,9))) FILTER (WHERE bad) AS DOUBLE), 0.0) AS revenue_at_risk,
       count(DISTINCT user_pseudo_id) FILTER (WHERE bad) AS users_affected
FROM f
"""

INCOMPLETE_BY_OS_SQL = f"""
WITH ev AS ({_EVENTS_OF_LINES_SQL}),
     c AS (SELECT operating_system, count(*) AS incomplete_events FROM ev
           WHERE NOT (has_id AND has_items) GROUP BY operating_system)
SELECT operating_system, incomplete_events, incomplete_events / (SELECT sum(incomplete_events) FROM c) * 100 AS share_pct
FROM c
"""

INCOMPLETE_BY_WEEK_SQL = f"""
WITH ev AS ({_EVENTS_OF_LINES_SQL})
SELECT CAST(event_date - CAST(dayofweek(event_date) AS INTEGER) AS DATE) AS week_start,
       count(*) AS incomplete_events, CAST(sum(CAST(coalesce(total_revenue, 0.0) AS DECIMAL(38,9))) AS DOUBLE) AS revenue_at_risk
FROM ev WHERE NOT (has_id AND has_items)
GROUP BY 1
"""

ROW_LOSS_AUDIT_SQL = f"""
WITH ev AS (
  SELECT sha256(user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR) || '|' || event_name) AS event_id, *
  FROM web_events),
  pv AS (
    SELECT event_id,
           max(p.value.int_value) FILTER (WHERE p.key = 'ga_session_id') AS ga_session_id,
           max(p.value.string_value) FILTER (WHERE p.key = 'transaction_id') AS transaction_id
    FROM (SELECT event_id, unnest(event_params) AS p FROM ev WHERE event_id IS NOT NULL) GROUP BY event_id),
  it AS (SELECT DISTINCT event_id FROM (SELECT event_id, unnest(items) AS i FROM ev WHERE event_id IS NOT NULL)),
  j AS (SELECT ev.event_id, ev.event_name, pv.ga_session_id, pv.transaction_id FROM ev LEFT JOIN pv USING (event_id))
SELECT metric, count FROM (VALUES
  (1, 'Total Purchase Events (stg_events)', (SELECT count(*) FROM ev WHERE event_name = 'purchase')),
  (2, 'Purchase Events with Transaction ID',
      (SELECT count(DISTINCT event_id) FROM j WHERE event_name = 'purchase' AND transaction_id IS NOT NULL)),
  (3, 'Purchase Events with Items',
      (SELECT count(DISTINCT ev.event_id) FROM ev JOIN it USING (event_id) WHERE ev.event_name = 'purchase')),
  (4, 'Final Purchase Item Rows (int_purchase_items)', (SELECT count(*) FROM ({PURCHASE_LINES_SQL}))),
  (5, '------- SESSION ANALYSIS -------', NULL),
  (6, 'Total Events (stg_events)', (SELECT count(*) FROM ev)),
  (7, 'Events Missing ga_session_id (filtered out)', (SELECT count(*) FROM j WHERE ga_session_id IS NULL)),
  (8, 'Events with Session ID (included in int_sessions)', (SELECT count(*) FROM j WHERE ga_session_id IS NOT NULL))
) AS t(ord, metric, count)
"""

EVENT_NAME_PROFILE_SQL = """
SELECT event_name, count(*) AS event_count, min(event_date) AS min_date, max(event_date) AS max_date
FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
GROUP BY event_name ORDER BY event_count DESC, event_name LIMIT 20
"""

EVENT_PRESENCE_SQL = """
SELECT event_name, count(*) AS count, min(event_date) AS min_date, max(event_date) AS max_date
FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND event_name = 'purchase'
GROUP BY event_name
"""

NULL_COUNTS_SQL = """
SELECT column_name, null_rows FROM (
  SELECT 'event_date' AS column_name, count(*) FILTER (WHERE event_date IS NULL) AS null_rows FROM web_events
  UNION ALL SELECT 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL) FROM web_events
  UNION ALL SELECT 'event_name', count(*) FILTER (WHERE event_name IS NULL) FROM web_events
  UNION ALL SELECT 'event_params', count(*) FILTER (WHERE event_params IS NULL) FROM web_events
  UNION ALL SELECT 'user_pseudo_id', count(*) FILTER (WHERE user_pseudo_id IS NULL) FROM web_events
  UNION ALL SELECT 'device', count(*) FILTER (WHERE device IS NULL) FROM web_events
  UNION ALL SELECT 'geo', count(*) FILTER (WHERE geo IS NULL) FROM web_events
  UNION ALL SELECT 'traffic_source', count(*) FILTER (WHERE traffic_source IS NULL) FROM web_events
  UNION ALL SELECT 'platform', count(*) FILTER (WHERE platform IS NULL) FROM web_events
  UNION ALL SELECT 'items', count(*) FILTER (WHERE items IS NULL) FROM web_events
  UNION ALL SELECT 'shard', count(*) FILTER (WHERE shard IS NULL) FROM web_events)
"""

DUPLICATE_KEYS_SQL = """
SELECT event_id, count(*) AS row_count
FROM (SELECT sha256(user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR) || '|' || event_name) AS event_id
      FROM web_events)
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

VALIDATE_RAW_EVENTS_SQL = """
WITH f AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id, shard,
         user_pseudo_id IS NOT NULL
           AND count(*) OVER (PARTITION BY user_pseudo_id, event_timestamp, event_name) > 1 AS dup
  FROM web_events)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, shard, 'null_date' AS reason FROM f WHERE event_date IS NULL
UNION ALL SELECT event_date, event_timestamp, event_name, user_pseudo_id, shard, 'bad_date' FROM f
  WHERE event_date IS NOT NULL AND (NOT regexp_full_match(event_date, '[0-9]{8}') OR try_strptime(event_date, '%Y%m%d') IS NULL)
UNION ALL SELECT event_date, event_timestamp, event_name, user_pseudo_id, shard, 'null_timestamp' FROM f WHERE event_timestamp IS NULL
UNION ALL SELECT event_date, event_timestamp, event_name, user_pseudo_id, shard, 'null_name' FROM f WHERE event_name IS NULL
UNION ALL SELECT event_date, event_timestamp, event_name, user_pseudo_id, shard, 'null_user' FROM f WHERE user_pseudo_id IS NULL
UNION ALL SELECT event_date, event_timestamp, event_name, user_pseudo_id, shard, 'duplicate_event' FROM f WHERE dup
"""

TRANSACTION_ID_REUSE_SQL = f"""
WITH ev AS ({_EVENTS_OF_LINES_SQL}),
     ids AS (SELECT DISTINCT event_id, transaction_id FROM ({PURCHASE_LINES_SQL})
             WHERE is_valid_transaction AND event_id IS NOT NULL)
SELECT transaction_id, count(*) AS purchase_events, count(DISTINCT user_pseudo_id) AS users,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM ev JOIN ids USING (event_id)
WHERE has_id
GROUP BY transaction_id HAVING count(*) > 1
"""

DAILY_CURRENCY_REVENUE_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS n, user_pseudo_id, event_timestamp,
         CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
         list_max(list_transform(list_filter(event_params, lambda p: p.key = 'currency'), lambda p: p.value.string_value)) AS currency,
         list_max(list_transform(list_filter(event_params, lambda p: p.key = 'value'),
                                 lambda p: coalesce(p.value.double_value, p.value.float_value))) AS value
  FROM web_events WHERE event_name = 'purchase'),
  ev AS (
  SELECT min(event_date) AS event_date, max(currency) AS currency, max(value) AS value
  FROM rows GROUP BY coalesce(user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR), 'row ' || CAST(n AS VARCHAR)))
SELECT event_date, currency, count(*) AS purchase_events, count(value) AS events_with_value,
       CAST(sum(CAST(value AS DECIMAL(38,9))) AS DOUBLE) AS revenue
FROM ev GROUP BY event_date, currency
"""

SHARD_LATENESS_SQL = """
SELECT shard, count(*) AS rows, min(d) AS first_event_date, max(d) AS last_event_date,
       count(*) FILTER (WHERE days > 0) AS late_rows, count(*) FILTER (WHERE days = 1) AS late_1d,
       count(*) FILTER (WHERE days = 2) AS late_2d, count(*) FILTER (WHERE days = 3) AS late_3d,
       count(*) FILTER (WHERE days > 3) AS late_more, max(greatest(days, 0)) AS max_days_late,
       count(*) FILTER (WHERE d IS NULL) AS unparsed
FROM (SELECT shard, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS d,
             date_diff('day', CAST(try_strptime(event_date, '%Y%m%d') AS DATE),
                       CAST(try_strptime(shard, '%Y%m%d') AS DATE)) AS days
      FROM web_events)
GROUP BY shard
"""
