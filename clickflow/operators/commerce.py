"""Purchase and product operators.

Purchases are a small slice of the export, so the purchase plans filter to
``event_name = 'purchase'`` first (pushed into the scan) and only then
shuffle. A purchase delivered more than once shares its parameters and items
across its copies, by a window on the event's identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import columns as C
from clickflow.operators.events import EVENT_PARAMS, own_params, share_params
from clickflow.operators.sessions import SESSION_FIRST_GEO_SQL, SESSIONS_SQL, VALID_SESSIONS_SQL

_COMMERCE_PARAMS = tuple(p for p in EVENT_PARAMS if p[0] in ("ga_session_id", "transaction_id", "value", "currency"))
_LINE_ITEM_FIELDS = ("item_id", "item_name", "item_brand", "item_category", "price", "quantity")


def _purchases(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("event_name") == F.lit(C.PURCHASE))


def purchase_events(raw: DataFrame) -> DataFrame:
    """Purchase rows with a user whose shared transaction id is set; copies stay."""
    rows = _purchases(raw).where(F.col("user_pseudo_id").isNotNull()).select(
        *C.IDENTITY, *own_params(_COMMERCE_PARAMS)
    )
    return share_params(rows, _COMMERCE_PARAMS).where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "user_pseudo_id",
        "ga_session_id",
        C.event_ts().alias("purchase_ts"),
        F.col("value").alias("revenue"),
        "currency",
    )


def purchase_lines(raw: DataFrame) -> DataFrame:
    """Every purchase row joined to the items of its identity, with quality flags.

    Each raw purchase row yields one line per item found on any copy of the
    same event, or one line with NULL item fields when there are none.
    Purchases without a transaction id get ``MISSING_<event_id>``. Rows
    without a user have no id, so they share nothing and keep one line. The
    export is read once; a window over an event's own copies shares both.
    """
    known = F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()
    own = [F.when(known, C.param(k, s)).alias(n) for n, k, s in _COMMERCE_PARAMS]
    rows = _purchases(raw).select(
        *C.IDENTITY,
        "event_date",
        F.col("device.operating_system").alias("operating_system"),
        F.when(known, F.arrays_zip(*[F.col(f"items.{f}") for f in _LINE_ITEM_FIELDS])).alias("items"),
        *own,
    )
    copies = F.collect_list("items").over(Window.partitionBy(*C.IDENTITY))
    lines = (
        share_params(rows, _COMMERCE_PARAMS)
        .withColumn("items", copies)
        .withColumn("i", F.explode_outer(F.flatten("items")))
        .withColumns({f: F.col(f"i.{f}") for f in _LINE_ITEM_FIELDS})
        .withColumnsRenamed({"price": "unit_price", "quantity": "item_quantity"})
    )
    eid = C.event_id()
    txn = F.col("transaction_id")
    product_key = F.coalesce("item_id", "item_name")
    return lines.select(
        F.coalesce(txn, F.concat(F.lit("MISSING_"), eid)).alias("transaction_id"),
        "user_pseudo_id",
        C.event_date(strict=True).alias("event_date"),
        C.event_ts().alias("purchase_ts"),
        F.col("value").alias("total_revenue"),
        "currency",
        product_key.alias("product_key"),
        "item_id",
        "item_name",
        "item_brand",
        "item_category",
        F.coalesce("item_quantity", F.lit(0)).cast("bigint").alias("quantity"),
        "unit_price",
        F.coalesce(F.col("unit_price") * F.col("item_quantity"), F.lit(0.0)).alias("item_revenue"),
        txn.isNotNull().alias("is_valid_transaction"),
        product_key.isNotNull().alias("has_items"),
        (txn.isNotNull() & product_key.isNotNull()).alias("is_complete"),
        eid.alias("event_id"),
        "ga_session_id",
        "operating_system",
    )


def transactions(lines: DataFrame) -> DataFrame:
    """Complete lines grouped back to their purchase: line count and quantity."""
    return (
        lines.where(F.col("is_complete"))
        .groupBy(
            "transaction_id",
            "user_pseudo_id",
            "event_date",
            "purchase_ts",
            "currency",
            "total_revenue",
            "ga_session_id",
        )
        .agg(F.count(F.lit(1)).alias("items_count"), F.sum("quantity").alias("total_quantity"))
    )


def product_catalog(lines: DataFrame) -> DataFrame:
    """Distinct product key, id, name, brand and category over lines with items."""
    return (
        lines.where(F.col("has_items"))
        .select("product_key", "item_id", "item_name", "item_brand", "item_category")
        .distinct()
    )


def transaction_items(lines: DataFrame) -> DataFrame:
    """Item lines of complete transactions, not deduplicated."""
    return lines.where(F.col("is_complete")).select(
        "transaction_id",
        "item_id",
        "item_name",
        "item_brand",
        "item_category",
        F.col("unit_price").alias("price"),
    )


def daily_product_revenue(lines: DataFrame) -> DataFrame:
    """Per date and product: distinct transactions, units, revenue, mean unit price."""
    return (
        lines.where(F.col("is_complete"))
        .groupBy("event_date", "product_key", "item_name", "item_brand", "item_category")
        .agg(
            F.count_distinct("transaction_id").alias("transactions"),
            F.sum("quantity").alias("units_sold"),
            C.money_sum("item_revenue").alias("total_revenue"),
            F.avg("unit_price").alias("avg_unit_price"),
        )
    )


_FUNNEL_EVENTS = (C.VIEW_ITEM, C.ADD_TO_CART, C.BEGIN_CHECKOUT, C.PURCHASE)


def daily_product_funnel(raw: DataFrame) -> DataFrame:
    """Per date and item: item rows viewed, carted, checked out, purchased; revenue.

    Counts are item entries, not units. Popular products are combined
    map-side before the shuffle, so product skew stays cheap.
    """
    name = F.col("event_name")
    entries = (
        raw.where(name.isin(*_FUNNEL_EVENTS))
        .select(C.event_date(strict=False).alias("event_date"), "event_name", F.explode("items").alias("i"))
        .select(
            "event_date",
            "event_name",
            F.col("i.item_id").alias("item_id"),
            F.col("i.item_name").alias("item_name"),
            F.col("i.item_brand").alias("item_brand"),
            F.col("i.item_category").alias("item_category"),
            F.coalesce(
                F.col("i.item_revenue"), F.col("i.price") * F.col("i.quantity"), F.lit(0.0)
            ).alias("entry_revenue"),
        )
    )
    return entries.groupBy("event_date", "item_id", "item_name", "item_brand", "item_category").agg(
        F.count_if(name == F.lit(C.VIEW_ITEM)).alias("item_views"),
        F.count_if(name == F.lit(C.ADD_TO_CART)).alias("item_add_to_carts"),
        F.count_if(name == F.lit(C.BEGIN_CHECKOUT)).alias("item_checkouts"),
        F.count_if(name == F.lit(C.PURCHASE)).alias("item_purchases"),
        C.money_sum(F.when(name == F.lit(C.PURCHASE), F.col("entry_revenue")).otherwise(F.lit(0.0))).alias(
            "item_revenue"
        ),
    )


def product_conversion(funnel: DataFrame) -> DataFrame:
    """Whole-period views, purchases, revenue and purchases per view for each item."""
    return (
        funnel.groupBy("item_id", "item_name", "item_brand", "item_category")
        .agg(
            F.sum("item_views").alias("item_views"),
            F.sum("item_purchases").alias("item_purchases"),
            C.money_sum("item_revenue").alias("item_revenue"),
        )
        .withColumn("view_to_purchase_rate", C.safe_div(F.col("item_purchases"), F.col("item_views")))
    )


def product_sales(lines: DataFrame, wide: DataFrame) -> DataFrame:
    """Every purchase line with the geo of its (valid) session; nothing added or lost.

    The session side is unique on (user, session id, date), so the left join
    keeps the line count exactly.
    """
    keys = ["user_pseudo_id", "ga_session_id", "event_date"]
    geo = wide.select(
        *[F.col(k) for k in keys if k != "ga_session_id"],
        F.col("session_id").alias("ga_session_id"),
        "country",
        "region",
        "city",
    )
    return lines.join(geo, keys, "left").select(
        F.col("event_id").alias("purchase_event_key"),
        "user_pseudo_id",
        "event_date",
        "purchase_ts",
        "transaction_id",
        F.col("ga_session_id").alias("session_id"),
        "item_id",
        "item_name",
        "item_brand",
        "item_category",
        F.col("unit_price").alias("price"),
        "quantity",
        "item_revenue",
        "country",
        "region",
        "city",
    )


def session_item_views(raw: DataFrame) -> DataFrame:
    """How often each session and date viewed each product: entries in the items of its product views."""
    spec = tuple(p for p in EVENT_PARAMS if p[0] == "ga_session_id")
    products = F.transform("items", lambda i: F.coalesce(i["item_id"], i["item_name"]))
    views = raw.where((F.col("event_name") == F.lit(C.VIEW_ITEM)) & F.col("user_pseudo_id").isNotNull())
    views = share_params(views.select(*C.IDENTITY, "event_date", products.alias("products"), *own_params(spec)), spec)
    return (
        views.where(F.col("ga_session_id").isNotNull())
        .select("user_pseudo_id", F.col("ga_session_id").alias("session_id"), C.event_date().alias("event_date"), F.explode("products").alias("product"))
        .groupBy("user_pseudo_id", "session_id", "event_date", "product")
        .agg(F.count(F.lit(1)).alias("item_views"))
    )


SALE_CONTEXT = ("traffic_medium", "traffic_source", "traffic_campaign", "device_category")


def product_sales_context(sales: DataFrame, session_df: DataFrame, views: DataFrame) -> DataFrame:
    """Product sales with the channel and device of their session, and how often it viewed the product.

    Takes :func:`product_sales`, the sessions and :func:`session_item_views`;
    the last two have one row for each key, so no line is added or lost. A line
    without a session or a product has NULL views, one whose product was never
    viewed has 0.
    """
    keys = ["user_pseudo_id", "session_id", "event_date"]
    context = session_df.select("user_pseudo_id", F.col("ga_session_id").alias("session_id"), F.col("session_date").alias("event_date"), *SALE_CONTEXT)
    product = F.coalesce("item_id", "item_name")
    known = F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull() & F.col("product").isNotNull()
    joined = sales.withColumn("product", product).join(context, keys, "left").join(views, [*keys, "product"], "left")
    return joined.select(*sales.columns, *SALE_CONTEXT, F.when(known, F.coalesce("item_views", F.lit(0))).cast("long").alias("item_views"))


# ---- reference SQL (DuckDB dialect) over a view named ``web_events`` -------
# Join form: purchase rows joined to the parameter pivot and to the exploded
# items by event id, as an independent check of the identity-keyed plans.

_SHARED_PURCHASE_SQL = """
  ev AS (
    SELECT sha256(user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR) || '|' || event_name) AS event_id, *
    FROM web_events WHERE event_name = 'purchase'
  ),
  pv AS (
    SELECT event_id,
           max(p.value.int_value) FILTER (WHERE p.key = 'ga_session_id') AS ga_session_id,
           max(p.value.string_value) FILTER (WHERE p.key = 'transaction_id') AS transaction_id,
           max(coalesce(p.value.double_value, p.value.float_value)) FILTER (WHERE p.key = 'value') AS value,
           max(p.value.string_value) FILTER (WHERE p.key = 'currency') AS currency
    FROM (SELECT event_id, unnest(event_params) AS p FROM ev WHERE event_id IS NOT NULL)
    GROUP BY event_id
  ),
  it AS (
    SELECT event_id, i.item_id, i.item_name, i.item_brand, i.item_category, i.price, i.quantity
    FROM (SELECT event_id, unnest(items) AS i FROM ev WHERE event_id IS NOT NULL)
  )
"""

PURCHASE_EVENTS_SQL = f"""
WITH {_SHARED_PURCHASE_SQL}
SELECT pv.transaction_id, ev.user_pseudo_id, pv.ga_session_id, make_timestamp(ev.event_timestamp) AS purchase_ts,
       pv.value AS revenue, pv.currency
FROM ev JOIN pv USING (event_id)
WHERE pv.transaction_id IS NOT NULL
"""

PURCHASE_LINES_SQL = f"""
WITH {_SHARED_PURCHASE_SQL}
SELECT coalesce(pv.transaction_id, 'MISSING_' || ev.event_id) AS transaction_id,
       ev.user_pseudo_id, CAST(strptime(ev.event_date, '%Y%m%d') AS DATE) AS event_date,
       make_timestamp(ev.event_timestamp) AS purchase_ts, pv.value AS total_revenue, pv.currency,
       coalesce(it.item_id, it.item_name) AS product_key, it.item_id, it.item_name, it.item_brand,
       it.item_category, coalesce(it.quantity, 0) AS quantity, it.price AS unit_price,
       coalesce(it.price * it.quantity, 0.0) AS item_revenue,
       pv.transaction_id IS NOT NULL AS is_valid_transaction,
       coalesce(it.item_id, it.item_name) IS NOT NULL AS has_items,
       pv.transaction_id IS NOT NULL AND coalesce(it.item_id, it.item_name) IS NOT NULL AS is_complete,
       ev.event_id, pv.ga_session_id, ev.device.operating_system AS operating_system
FROM ev LEFT JOIN pv ON ev.event_id = pv.event_id LEFT JOIN it ON ev.event_id = it.event_id
"""

TRANSACTIONS_SQL = f"""
SELECT transaction_id, user_pseudo_id, event_date, purchase_ts, currency, total_revenue, ga_session_id,
       count(*) AS items_count, sum(quantity) AS total_quantity
FROM ({PURCHASE_LINES_SQL}) WHERE is_complete
GROUP BY ALL
"""

PRODUCT_CATALOG_SQL = f"""
SELECT DISTINCT product_key, item_id, item_name, item_brand, item_category
FROM ({PURCHASE_LINES_SQL}) WHERE has_items
"""

TRANSACTION_ITEMS_SQL = f"""
SELECT transaction_id, item_id, item_name, item_brand, item_category, unit_price AS price
FROM ({PURCHASE_LINES_SQL}) WHERE is_complete
"""

DAILY_PRODUCT_REVENUE_SQL = f"""
SELECT event_date, product_key, item_name, item_brand, item_category,
       count(DISTINCT transaction_id) AS transactions, sum(quantity) AS units_sold,
       CAST(sum(CAST(item_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue, avg(unit_price) AS avg_unit_price
FROM ({PURCHASE_LINES_SQL}) WHERE is_complete
GROUP BY event_date, product_key, item_name, item_brand, item_category
"""

DAILY_PRODUCT_FUNNEL_SQL = """
SELECT event_date, i.item_id AS item_id, i.item_name AS item_name, i.item_brand AS item_brand, i.item_category AS item_category,
       count(*) FILTER (WHERE event_name = 'view_item') AS item_views,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS item_add_to_carts,
       count(*) FILTER (WHERE event_name = 'begin_checkout') AS item_checkouts,
       count(*) FILTER (WHERE event_name = 'purchase') AS item_purchases,
       CAST(sum(CAST((CASE WHEN event_name = 'purchase' THEN coalesce(i.item_revenue, i.price * i.quantity, 0.0) ELSE 0.0 END) AS DECIMAL(38,9))) AS DOUBLE) AS item_revenue
FROM (
  SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date, event_name, unnest(items) AS i
  FROM web_events WHERE event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')
)
GROUP BY 1, 2, 3, 4, 5
"""

SESSIONS_WIDE_SQL = f"""
WITH v AS ({VALID_SESSIONS_SQL}),
     g AS ({SESSION_FIRST_GEO_SQL}),
     c AS (SELECT user_pseudo_id, ga_session_id AS session_id, event_date,
                  count(DISTINCT transaction_id) AS total_transactions,
                  CAST(sum(CAST(total_revenue AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
           FROM ({TRANSACTIONS_SQL}) GROUP BY ALL)
SELECT v.user_pseudo_id, v.event_date, v.session_start, v.session_end, v.session_length, v.session_number,
       v.session_id, g.country, g.region, g.city,
       coalesce(c.total_transactions, 0) AS total_transactions, coalesce(c.total_revenue, 0.0) AS total_revenue,
       CAST(CASE WHEN coalesce(c.total_transactions, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_transaction
FROM v
LEFT JOIN g ON v.user_pseudo_id = g.user_pseudo_id AND v.session_id = g.ga_session_id
LEFT JOIN c ON v.user_pseudo_id = c.user_pseudo_id AND v.session_id = c.session_id AND v.event_date = c.event_date
"""

PRODUCT_SALES_SQL = f"""
WITH l AS ({PURCHASE_LINES_SQL}), w AS ({SESSIONS_WIDE_SQL})
SELECT l.event_id AS purchase_event_key, l.user_pseudo_id, l.event_date, l.purchase_ts, l.transaction_id,
       l.ga_session_id AS session_id, l.item_id, l.item_name, l.item_brand, l.item_category,
       l.unit_price AS price, l.quantity, l.item_revenue, w.country, w.region, w.city
FROM l LEFT JOIN w
  ON l.user_pseudo_id = w.user_pseudo_id AND l.ga_session_id = w.session_id AND l.event_date = w.event_date
"""

PRODUCT_SALES_CONTEXT_SQL = f"""
WITH p AS ({PRODUCT_SALES_SQL}), s AS ({SESSIONS_SQL}),
own AS (
  SELECT *, list_max(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'), lambda p: p.value.int_value)) AS own_sid
  FROM web_events WHERE event_name = 'view_item' AND user_pseudo_id IS NOT NULL
),
i AS (SELECT user_pseudo_id, max(own_sid) OVER (PARTITION BY user_pseudo_id, event_timestamp) AS sid, event_date, items FROM own),
v AS (
  SELECT user_pseudo_id, sid, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS d, coalesce(i.item_id, i.item_name) AS product, count(*) AS item_views
  FROM (SELECT user_pseudo_id, sid, event_date, unnest(items) AS i FROM i) GROUP BY ALL
)
SELECT p.*, s.traffic_medium, s.traffic_source, s.traffic_campaign, s.device_category,
       CASE WHEN p.user_pseudo_id IS NOT NULL AND p.session_id IS NOT NULL AND coalesce(p.item_id, p.item_name) IS NOT NULL THEN coalesce(v.item_views, 0) END AS item_views
FROM p LEFT JOIN s ON p.user_pseudo_id = s.user_pseudo_id AND p.session_id = s.ga_session_id AND p.event_date = s.session_date
       LEFT JOIN v ON p.user_pseudo_id = v.user_pseudo_id AND p.session_id = v.sid AND p.event_date = v.d AND v.product = coalesce(p.item_id, p.item_name)
"""
