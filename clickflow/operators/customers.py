"""Customers and baskets: who buys how often, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import columns as C
from clickflow.functions.ranks import count_below
from clickflow.operators.commerce import PURCHASE_LINES_SQL
from clickflow.operators.sessions import SESSIONS_SQL

#: Products of one basket that are paired with each other in one task.
_BASKET_BLOCK = 200


def user_purchases(session_df: DataFrame) -> DataFrame:
    """Each user's last session and, over sessions with a purchase, their last date, number and revenue."""
    bought = lambda c: F.when(F.col("is_converted"), F.col(c))
    return session_df.groupBy("user_pseudo_id").agg(
        F.max("session_date").alias("last_session_date"),
        F.max(bought("session_date")).alias("last_purchase_date"),
        F.count_distinct(bought("ga_session_id")).alias("frequency"),
        C.r2(F.coalesce(C.money_sum(bought("session_revenue")), F.lit(0.0))).alias("monetary"),
    )


def customer_rfm(users: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and revenue.

    ``users`` is :func:`user_purchases` output and should be a stored table, as
    it is read several times. A score is one plus the whole part of five times
    the share of customers who are strictly worse, so equal values get equal
    scores. It takes only four limits for each measure, which are found from
    counted values; customers themselves are neither sorted nor joined.
    """
    latest = users.agg(F.max("last_session_date")).scalar()
    measures = {"r": F.unix_date("last_purchase_date").cast("long"), "f": F.col("frequency"), "m": F.round(F.col("monetary") * 100).try_cast("long")}
    customers = users.where(F.col("last_purchase_date").isNotNull())
    values = customers.select(F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])).alias("of"))
    ranks = count_below(values.select("of.*"), ["measure"], "value")
    limits = [F.min(F.when(5 * F.col("below") >= step * F.col("total"), F.col("value"))) for step in range(1, 5)]
    limits = ranks.groupBy("measure").agg(F.array(*limits).alias("limits"))
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct("measure", "limits")))).scalar()
    scored = customers.withColumn("_limits", limits)

    def score(name: str):
        return (1 + F.size(F.filter(F.col("_limits")[name], lambda limit: measures[name] >= limit))).cast("int").alias(f"{name}_score")

    return scored.select(
        "user_pseudo_id",
        "last_purchase_date",
        F.date_diff(latest, F.col("last_purchase_date")).alias("recency_days"),
        "frequency",
        "monetary",
        *map(score, measures),
    )


def basket_products(lines: DataFrame) -> DataFrame:
    """The distinct products of every purchase event that has an id."""
    known = F.col("event_id").isNotNull() & F.col("product_key").isNotNull()
    return lines.where(known).select("event_id", F.col("product_key").alias("product")).distinct()


def products_bought_together(baskets: DataFrame, block: int = _BASKET_BLOCK) -> DataFrame:
    """Pairs of products that share a basket, with how much more often than by chance.

    ``baskets`` is :func:`basket_products` output and should be a stored table.
    A basket of more than ``block`` products is cut into blocks, and every two
    blocks meet under a key of their own, so one very large basket is paired by
    many tasks. All pairs are kept, however rare.
    """
    sizes = baskets.groupBy("event_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = baskets.join(sizes, "event_id").withColumn("own", F.pmod(F.xxhash64("product"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("event_id", "product", "own", every)
    left = dealt.where("own <= other").select("event_id", F.col("own").alias("low"), F.col("other").alias("high"), F.col("product").alias("a"))
    right = dealt.where("other <= own").select("event_id", F.col("other").alias("low"), F.col("own").alias("high"), F.col("product").alias("b"))
    pairs = left.join(right, ["event_id", "low", "high"]).where("a < b or (low < high and a > b)")
    pairs = pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(F.count(F.lit(1)).alias("baskets"))
    held = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("held"))
    of = lambda name: held.select(F.col("product").alias(f"product_{name}"), F.col("held").alias(f"baskets_{name}"))
    total = baskets.agg(F.count_distinct("event_id")).scalar()
    share = lambda c: C.safe_div(F.col("baskets"), F.col(c))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        share("baskets_a").alias("confidence_a_to_b"),
        share("baskets_b").alias("confidence_b_to_a"),
        (share("baskets_a") * total / F.col("baskets_b")).alias("lift"),
    )


def user_weeks(raw: DataFrame) -> DataFrame:
    """Each user's first-touch medium and the weeks, by their Monday, in which the user is active."""
    day = C.event_date()
    first = F.min(F.struct("event_timestamp", F.col("traffic_source.medium").isNull(), "traffic_source.medium"))
    return raw.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        first["medium"].alias("traffic_medium"), F.array_sort(F.collect_set(C.week_start_monday(day))).alias("weeks")
    )


def user_retention(users: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week, by channel.

    ``users`` is :func:`user_weeks` output and should be a stored table. Weeks
    in which nobody of a cohort is active have a row too, up to the last week
    of any user.
    """
    cohort = ["traffic_medium", "cohort_week"]
    last = users.agg(F.max(F.element_at("weeks", -1))).scalar()
    active = users.select("traffic_medium", F.element_at("weeks", 1).alias("cohort_week"), F.explode("weeks").alias("week"))
    active = active.groupBy(*cohort, "week").agg(F.count(F.lit(1)).alias("active"))
    # A cohort has a row of its own for its first week, when all its users are active.
    weeks = active.where("week = cohort_week").select(*cohort, F.col("active").alias("cohort_users"), F.explode(F.sequence("week", last, F.expr("interval 7 days"))).alias("in_week"))
    same = F.col("w.traffic_medium").eqNullSafe(F.col("a.traffic_medium")) & (F.col("w.cohort_week") == F.col("a.cohort_week")) & (F.col("in_week") == F.col("week"))
    count = F.coalesce("active", F.lit(0)).cast("long")
    return weeks.alias("w").join(active.alias("a"), same, "left").select(
        *[F.col(f"w.{name}") for name in cohort],
        (F.date_diff("in_week", "w.cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_users",
        count.alias("active_users"),
        C.safe_div(count, F.col("cohort_users")).alias("retention_rate"),
    )


# ---- reference SQL (DuckDB dialect) over a view named ``web_events`` -------

CUSTOMER_RFM_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
c AS (
  SELECT user_pseudo_id, max(session_date) AS last_purchase_date,
         CAST((SELECT max(session_date) FROM s) - max(session_date) AS INTEGER) AS recency_days,
         count(DISTINCT ga_session_id) AS frequency, round(sum(coalesce(session_revenue, 0)), 2) AS monetary
  FROM s WHERE is_converted GROUP BY user_pseudo_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM c
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT event_id, product_key AS p FROM ({PURCHASE_LINES_SQL}) WHERE event_id IS NOT NULL AND product_key IS NOT NULL),
c AS (SELECT p, count(*) AS n FROM b GROUP BY p),
t AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS baskets FROM b x JOIN b y ON x.event_id = y.event_id AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, baskets, ca.n AS baskets_a, cb.n AS baskets_b, baskets / ca.n AS confidence_a_to_b,
       baskets / cb.n AS confidence_b_to_a, baskets * (SELECT count(DISTINCT event_id) FROM b) / (ca.n * cb.n) AS lift
FROM t JOIN c ca ON ca.p = product_a JOIN c cb ON cb.p = product_b
"""

USER_RETENTION_SQL = """
WITH e AS (
  SELECT *, CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE) AS week,
         min(event_timestamp) OVER (PARTITION BY user_pseudo_id) AS first_ts
  FROM web_events WHERE user_pseudo_id IS NOT NULL
),
u AS (SELECT user_pseudo_id, min(traffic_source.medium) FILTER (WHERE event_timestamp = first_ts) AS traffic_medium, min(week) AS cohort_week FROM e GROUP BY 1),
c AS (SELECT traffic_medium, cohort_week, count(*) AS cohort_users FROM u GROUP BY ALL),
w AS (SELECT *, unnest(range(0, 1 + date_diff('day', cohort_week, (SELECT max(week) FROM e)) // 7)) AS weeks_later FROM c),
a AS (SELECT traffic_medium, cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_later, count(DISTINCT user_pseudo_id) AS n FROM e JOIN u USING (user_pseudo_id) GROUP BY ALL)
SELECT w.traffic_medium, w.cohort_week, CAST(w.weeks_later AS INTEGER) AS weeks_later, cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention_rate
FROM w LEFT JOIN a ON w.traffic_medium IS NOT DISTINCT FROM a.traffic_medium AND w.cohort_week = a.cohort_week AND w.weeks_later = a.weeks_later
"""
