"""Runnable jobs: one function per published table or report.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``web_events``, ``session_extract`` and ``page_rules``, and
returns a lazy DataFrame. Jobs that publish a mart write it as a fully
replaced table (at ``out`` when given, else in a fresh folder under the
shared checkpoint folder) and return the stored table read back, so the
caller's action reads the published files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import analyses as N
from clickflow.operators import commerce as P
from clickflow.operators import customers as K
from clickflow.operators import events as E
from clickflow.operators import journeys as J
from clickflow.operators import metrics as A
from clickflow.operators import quality as Q
from clickflow.operators import routes as R
from clickflow.operators import sessions as X
from clickflow.sources import readers, sinks


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_events(spark, tables_dir)


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_session_extract(spark, tables_dir)


def _publish(spark: SparkSession, df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``df`` to ``out`` (or a fresh folder under the shared folder) and read it back."""
    return sinks.write_mart(df, out if out is not None else sinks.run_dir(spark, name))


def _session_rows(spark, d):
    return X.session_rows(_raw(spark, d))


def _lines(spark, d):
    return P.purchase_lines(_raw(spark, d))


# ---- raw events -----------------------------------------------------------


def scan_event_shards(spark: SparkSession, tables_dir: str, start: str = readers.PROJECT_START, end: str = readers.PROJECT_END) -> DataFrame:
    path = readers.table_path(tables_dir, "web_events")
    return E.scan_event_shards(readers.scan_events(spark, path, start, end))


def normalize_events(spark, tables_dir):
    return E.normalize_events(_raw(spark, tables_dir))


def explode_event_params(spark, tables_dir):
    return E.explode_event_params(_raw(spark, tables_dir))


def explode_event_items(spark, tables_dir):
    return E.explode_event_items(_raw(spark, tables_dir))


def pivot_event_params(spark, tables_dir):
    return E.pivot_event_params(_raw(spark, tables_dir))


def pivot_page_params(spark, tables_dir):
    return E.pivot_page_params(_raw(spark, tables_dir))


def event_facts(spark, tables_dir, out=None):
    return _publish(spark, E.event_facts(_raw(spark, tables_dir)), "event_facts", out)


def page_view_events(spark, tables_dir):
    return E.page_view_events(_raw(spark, tables_dir))


def event_geo(spark, tables_dir, out=None):
    return _publish(spark, E.event_geo(_raw(spark, tables_dir)), "event_geo", out)


def event_platform(spark, tables_dir, out=None):
    return _publish(spark, E.event_platform(_raw(spark, tables_dir)), "event_platform", out)


def user_activity(spark, tables_dir, out=None):
    return _publish(spark, E.user_activity(_raw(spark, tables_dir)), "user_activity", out)


def daily_page_views(spark, tables_dir, out=None):
    return _publish(spark, E.daily_page_views(_raw(spark, tables_dir)), "daily_page_views", out)


def approx_daily_unique_users(spark, tables_dir):
    return E.approx_daily_unique_users(_raw(spark, tables_dir))


# ---- sessions -------------------------------------------------------------


def sessions(spark, tables_dir):
    return X.sessions(_raw(spark, tables_dir))


def valid_sessions(spark, tables_dir):
    return X.valid_sessions(X.sessions(_raw(spark, tables_dir)))


def funnel_sessions(spark, tables_dir, out=None):
    return _publish(spark, X.funnel_sessions(_session_rows(spark, tables_dir)), "funnel_sessions", out)


def purchaser_sessions(spark, tables_dir, out=None):
    return _publish(spark, X.purchaser_sessions(_session_rows(spark, tables_dir)), "purchaser_sessions", out)


def session_first_geo(spark, tables_dir):
    return X.session_first_geo(_raw(spark, tables_dir))


def _sessions_wide(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    return X.sessions_wide(
        X.valid_sessions(X.sessions(raw)), X.session_first_geo(raw), P.transactions(P.purchase_lines(raw))
    )


def sessions_wide(spark, tables_dir, out=None):
    return _publish(spark, _sessions_wide(spark, tables_dir), "sessions_wide", out)


def session_report(spark, tables_dir, out=None):
    """The dashboard's session table; see :func:`clickflow.operators.sessions.session_report`."""
    funnel = X.funnel_sessions(_session_rows(spark, tables_dir))
    return _publish(spark, X.session_report(_sessions_wide(spark, tables_dir), funnel), "session_report", out)


def approx_daily_session_ids(spark, tables_dir):
    return X.approx_daily_session_ids(X.valid_sessions(X.sessions(_raw(spark, tables_dir))))


# ---- purchases and products -----------------------------------------------


def purchase_events(spark, tables_dir):
    return P.purchase_events(_raw(spark, tables_dir))


def purchase_lines(spark, tables_dir):
    return _lines(spark, tables_dir)


def transactions(spark, tables_dir, out=None):
    return _publish(spark, P.transactions(_lines(spark, tables_dir)), "transactions", out)


def product_catalog(spark, tables_dir, out=None):
    return _publish(spark, P.product_catalog(_lines(spark, tables_dir)), "product_catalog", out)


def transaction_items(spark, tables_dir, out=None):
    return _publish(spark, P.transaction_items(_lines(spark, tables_dir)), "transaction_items", out)


def daily_product_revenue(spark, tables_dir, out=None):
    return _publish(spark, P.daily_product_revenue(_lines(spark, tables_dir)), "daily_product_revenue", out)


def daily_product_funnel(spark, tables_dir, out=None):
    return _publish(spark, P.daily_product_funnel(_raw(spark, tables_dir)), "daily_product_funnel", out)


def product_sales(spark, tables_dir, out=None):
    raw = _raw(spark, tables_dir)
    return _publish(spark, P.product_sales(P.purchase_lines(raw), _sessions_wide(spark, tables_dir)), "product_sales", out)


def product_conversion(spark, tables_dir):
    return P.product_conversion(P.daily_product_funnel(_raw(spark, tables_dir)))


# ---- traffic, funnel and engagement ---------------------------------------


def _daily(spark, tables_dir):
    return A.daily_session_metrics(X.sessions(_raw(spark, tables_dir)))


def daily_session_metrics(spark, tables_dir, out=None):
    return _publish(spark, _daily(spark, tables_dir), "daily_session_metrics", out)


def daily_geo_metrics(spark, tables_dir, out=None):
    return _publish(spark, A.daily_geo_metrics(X.sessions(_raw(spark, tables_dir))), "daily_geo_metrics", out)


def daily_web_metrics(spark, tables_dir, out=None):
    raw = _raw(spark, tables_dir)
    df = A.daily_web_metrics(X.valid_sessions(X.sessions(raw)), P.transactions(P.purchase_lines(raw)))
    return _publish(spark, df, "daily_web_metrics", out)


def daily_funnel_by_segment(spark, tables_dir, out=None):
    return _publish(spark, A.daily_funnel_by_segment(X.sessions(_raw(spark, tables_dir))), "daily_funnel_by_segment", out)


def daily_funnel_long(spark, tables_dir, out=None):
    return _publish(spark, A.daily_funnel_long(_daily(spark, tables_dir)), "daily_funnel_long", out)


def weekly_dropoff(spark, tables_dir, out=None):
    return _publish(spark, A.weekly_dropoff(_daily(spark, tables_dir)), "weekly_dropoff", out)


def overall_dropoff(spark, tables_dir):
    return A.overall_dropoff(_daily(spark, tables_dir))


def _funnel(spark, tables_dir):
    return X.funnel_sessions(_session_rows(spark, tables_dir))


def landing_page_performance(spark, tables_dir, out=None):
    return _publish(spark, A.landing_page_performance(_funnel(spark, tables_dir)), "landing_page_performance", out)


def landing_engagement_matrix(spark, tables_dir, out=None):
    return _publish(spark, A.landing_engagement_matrix(_funnel(spark, tables_dir)), "landing_engagement_matrix", out)


def duration_cohorts(spark, tables_dir, out=None):
    return _publish(spark, A.duration_cohorts(_funnel(spark, tables_dir)), "duration_cohorts", out)


def duration_by_source_device(spark, tables_dir, out=None):
    return _publish(spark, A.duration_by_source_device(_funnel(spark, tables_dir)), "duration_by_source_device", out)


def conversion_by_segment(spark, tables_dir):
    return A.conversion_by_segment(_funnel(spark, tables_dir))


def weekly_revenue_review(spark, tables_dir):
    return A.weekly_revenue_review(X.sessions(_raw(spark, tables_dir)))


# ---- data quality ----------------------------------------------------------


def incomplete_purchases(spark, tables_dir, out=None):
    return _publish(spark, Q.incomplete_purchases(_lines(spark, tables_dir)), "incomplete_purchases", out)


def invalid_purchase_lines(spark, tables_dir, out=None):
    return _publish(spark, Q.invalid_purchase_lines(_lines(spark, tables_dir)), "invalid_purchase_lines", out)


def purchase_completeness(spark, tables_dir):
    return Q.purchase_completeness(_lines(spark, tables_dir))


def incomplete_by_os(spark, tables_dir):
    return Q.incomplete_by_os(_lines(spark, tables_dir))


def incomplete_by_week(spark, tables_dir):
    return Q.incomplete_by_week(_lines(spark, tables_dir))


def transaction_id_reuse(spark, tables_dir):
    return Q.transaction_id_reuse(_lines(spark, tables_dir))


def daily_currency_revenue(spark, tables_dir):
    return Q.daily_currency_revenue(_raw(spark, tables_dir))


def shard_lateness(spark, tables_dir):
    return Q.shard_lateness(_raw(spark, tables_dir))


def row_loss_audit(spark, tables_dir):
    return Q.row_loss_audit(_raw(spark, tables_dir))


def event_name_profile(spark, tables_dir):
    return Q.event_name_profile(_raw(spark, tables_dir))


def event_presence(spark, tables_dir):
    return Q.event_presence(_raw(spark, tables_dir))


def null_counts(spark, tables_dir):
    return Q.null_counts(_raw(spark, tables_dir))


def duplicate_keys(spark, tables_dir):
    return Q.duplicate_keys(_raw(spark, tables_dir))


def validate_raw_events(spark, tables_dir):
    """Return one row per raw row and broken rule, and pass the rows on.

    Rows that break no rule of their own are published as the view
    ``raw_events_passed``. The others are stored with their reasons and
    published as ``raw_events_quarantine``.
    """
    passed, quarantined, issues = Q.validate_raw_events(_raw(spark, tables_dir))
    stored = sinks.write_mart(quarantined, sinks.run_dir(spark, "raw_events_quarantine"))
    sinks.publish_view(stored, "raw_events_quarantine")
    sinks.publish_view(passed, "raw_events_passed")
    return issues


def export_freshness(spark, tables_dir, start: str = "2020-11-01", end: str = "2021-01-31"):
    return Q.export_freshness(_raw(spark, tables_dir), start, end)


# ---- session analyses ------------------------------------------------------


def session_export_roundtrip(spark, tables_dir):
    extract = _extract(spark, tables_dir)
    return sinks.session_csv(extract, sinks.run_dir(spark, "session_export"), extract.schema)


def purchase_validity(spark, tables_dir):
    return N.purchase_validity(_extract(spark, tables_dir))


def country_summary(spark, tables_dir):
    return N.country_summary(_extract(spark, tables_dir))


def top_countries(spark, tables_dir):
    return N.top_countries(_extract(spark, tables_dir))


def engagement_cohort_value(spark, tables_dir):
    return N.engagement_cohort_value(_extract(spark, tables_dir))


def product_view_bins(spark, tables_dir):
    return N.product_view_bins(_extract(spark, tables_dir))


def device_summary(spark, tables_dir):
    return N.device_summary(_extract(spark, tables_dir))


def os_browser_summary(spark, tables_dir):
    return N.os_browser_summary(_extract(spark, tables_dir))


def browser_summary(spark, tables_dir):
    return N.browser_summary(_extract(spark, tables_dir))


def segment_metrics_long(spark, tables_dir):
    return N.segment_metrics_long(N.device_summary(_extract(spark, tables_dir)))


def furthest_stage_counts(spark, tables_dir):
    return N.furthest_stage_counts(_extract(spark, tables_dir))


def daily_stage_share(spark, tables_dir):
    return N.daily_stage_share(_extract(spark, tables_dir))


def landing_paths(spark, tables_dir):
    return N.landing_paths(_extract(spark, tables_dir))


def page_type_share(spark, tables_dir):
    rules = N.load_page_rules(readers.read_page_rules(spark, tables_dir))
    return N.page_type_share(N.landing_paths(_extract(spark, tables_dir)), rules)


def landing_pareto(spark, tables_dir):
    return N.landing_pareto(N.landing_paths(_extract(spark, tables_dir)))


def purchaser_profile(spark, tables_dir):
    return N.purchaser_profile(_extract(spark, tables_dir))


def purchaser_by_device(spark, tables_dir):
    return N.purchaser_by_device(_extract(spark, tables_dir))


def purchaser_by_country(spark, tables_dir):
    return N.purchaser_by_country(_extract(spark, tables_dir))


def purchaser_frequency(spark, tables_dir):
    return N.purchaser_frequency(_extract(spark, tables_dir))


def purchaser_revenue(spark, tables_dir):
    return N.purchaser_revenue(_extract(spark, tables_dir))


# ---- customers, baskets and journeys -------------------------------------------


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate table that is read several times."""
    return sinks.write_mart(df, sinks.run_dir(spark, name))


def product_sales_context(spark, tables_dir, out=None):
    """The dashboard's product table: every purchase line with its session's place, channel, device and product views."""
    from clickflow.plans import marts

    raw = _raw(spark, tables_dir)
    rows, lines = marts.stage_intermediates(spark, raw, sinks.run_dir(spark, "product_sales_context_stage"))
    sess = rows.select(*X.SESSION_COLUMNS)
    wide = X.sessions_wide(X.valid_sessions(sess), X.session_first_geo(raw), P.transactions(lines))
    table = P.product_sales_context(P.product_sales(lines, wide), sess, P.session_item_views(raw))
    return _publish(spark, table, "product_sales_context", out)


def revenue_change_drivers(spark, tables_dir):
    return A.revenue_change_drivers(X.sessions(_raw(spark, tables_dir)))


def customer_rfm(spark, tables_dir):
    """Scores of every customer for recency, frequency and revenue."""
    return K.customer_rfm(_stored(spark, K.user_purchases(X.sessions(_raw(spark, tables_dir))), "user_purchases"))


def products_bought_together(spark, tables_dir):
    """Pairs of products that are bought in one purchase, with their lift."""
    return K.products_bought_together(_stored(spark, K.basket_products(_lines(spark, tables_dir)), "basket_products"))


def user_retention(spark, tables_dir):
    """Weekly retention of the users first seen in each week, by channel."""
    return K.user_retention(_stored(spark, K.user_weeks(_raw(spark, tables_dir)), "user_weeks"))


def time_to_convert(spark, tables_dir):
    """Time from a session's first product view to its next purchase, by channel and device."""
    conversions = J.session_conversions(X.session_events(_raw(spark, tables_dir)))
    return J.time_to_convert(_stored(spark, conversions, "session_conversions"))


def ordered_funnel(spark, tables_dir):
    """Sessions that view, add to cart, check out and buy in this order, by channel, device and country."""
    return J.ordered_funnel(X.session_events(_raw(spark, tables_dir)))


def inactivity_sessions(spark, tables_dir):
    """Visits rebuilt from pauses of over 30 minutes, with events that carry no session id."""
    return J.inactivity_sessions(_raw(spark, tables_dir))


def revenue_attribution(spark, tables_dir):
    """Revenue credited to the sources that brought each user in the 30 days before."""
    return J.revenue_attribution(J.visit_sources(X.session_events(_raw(spark, tables_dir))))


def frequent_page_paths(spark, tables_dir):
    """Routes through the shop's pages that at least one in a thousand sessions takes."""
    return R.frequent_page_paths(_stored(spark, R.session_pages(X.session_events(_raw(spark, tables_dir))), "session_pages"))


# ---- incremental ------------------------------------------------------------


def incremental_daily_page_views(spark, tables_dir):
    """Replay every shard of the export, in order, into an incrementally kept table."""
    from clickflow.streaming import incremental

    store_dir = sinks.run_dir(spark, "daily_page_views_store")
    incremental.backfill(spark, _raw(spark, tables_dir), store_dir)
    return incremental.daily_page_views(spark, store_dir)


def refresh_marts(spark, tables_dir, store=None, runs=3):
    """Keep the session, transaction and daily marts current as shards arrive; returns the daily session metrics.

    With ``store``, one run takes the shards that the store does not hold yet.
    Without it, a new store is filled in several runs, oldest shards first.
    """
    from clickflow.streaming import refresh

    raw = _raw(spark, tables_dir)
    if store is None:
        store = sinks.run_dir(spark, "mart_store")
        shards = [r[0] for r in raw.select("shard").distinct().orderBy("shard").collect()]
        for run in range(runs):
            refresh.refresh_marts(spark, raw, store, shards[run * len(shards) // runs : (run + 1) * len(shards) // runs])
    else:
        refresh.refresh_marts(spark, raw, store)
    return refresh.read_mart(spark, store, "daily_session_metrics")


def expire_user_data(spark, tables_dir, store=None, days=60):
    """Remove users inactive for ``days`` days from the stored export and marts; one row a shard tells what is left.

    Without ``store``, a new one is filled from the whole export first.
    """
    from clickflow.streaming import refresh

    if store is None:
        store = sinks.run_dir(spark, "mart_store")
        refresh.refresh_marts(spark, _raw(spark, tables_dir), store)
    return refresh.expire_users(spark, store, days)


# ---- whole-graph runs ---------------------------------------------------------


def build_all_marts(spark, tables_dir):
    """Stage events, build sessions and purchase lines, write every mart and view."""
    from clickflow.plans import marts

    return marts.build_all_marts(spark, readers.table_path(tables_dir, "web_events"), sinks.run_dir(spark, "marts"))


def schema_tests(spark, tables_dir):
    """The declared not-NULL and unique assertions over staged and mart outputs."""
    from clickflow.plans import marts

    raw = _raw(spark, tables_dir)
    rows, lines = marts.stage_intermediates(spark, raw, sinks.run_dir(spark, "schema_tests"))
    return marts.run_schema_tests(marts.schema_test_models(raw, rows, lines))


def notebook_session_analyses(spark, tables_dir):
    """Build, export and analyse the flat session table in one job."""
    from clickflow.plans import notebook

    return notebook.notebook_session_analyses(
        spark, _raw(spark, tables_dir), readers.read_page_rules(spark, tables_dir), sinks.run_dir(spark, "notebook")
    )
