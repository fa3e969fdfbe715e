"""The session notebook as one distributed job.

Builds the flat purchaser session table from raw events, exports it as
delimited text and reads it back typed (the hand-off format analysts use),
then runs every session analysis on the read-back table. Each result is
written as a table; nothing is collected to the driver except the page
rules, which are configuration.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.operators import analyses as N
from clickflow.operators import sessions as X
from clickflow.sources import sinks


def export_frame(raw: DataFrame) -> DataFrame:
    """The flat session table restricted to the exported columns."""
    return X.purchaser_sessions(X.session_rows(raw)).select(*schemas.SESSION_EXTRACT.fieldNames())


def analyses(extract: DataFrame, rules) -> dict[str, DataFrame]:
    """Every session analysis over an exported session table."""
    paths = N.landing_paths(extract)
    devices = N.device_summary(extract)
    return {
        "purchase_validity": N.purchase_validity(extract),
        "country_summary": N.country_summary(extract),
        "top_countries": N.top_countries(extract),
        "engagement_cohort_value": N.engagement_cohort_value(extract),
        "product_view_bins": N.product_view_bins(extract),
        "device_summary": devices,
        "os_browser_summary": N.os_browser_summary(extract),
        "browser_summary": N.browser_summary(extract),
        "segment_metrics_long": N.segment_metrics_long(devices),
        "furthest_stage_counts": N.furthest_stage_counts(extract),
        "daily_stage_share": N.daily_stage_share(extract),
        "landing_paths": paths,
        "page_type_share": N.page_type_share(paths, rules),
        "landing_pareto": N.landing_pareto(paths),
        "purchaser_profile": N.purchaser_profile(extract),
        "purchaser_by_device": N.purchaser_by_device(extract),
        "purchaser_by_country": N.purchaser_by_country(extract),
        "purchaser_frequency": N.purchaser_frequency(extract),
        "purchaser_revenue": N.purchaser_revenue(extract),
    }


def notebook_session_analyses(
    spark: SparkSession, raw: DataFrame, page_rules: DataFrame, out_dir: str, parallelism: int = 4
) -> DataFrame:
    """Export sessions, run all analyses on the export; return (analysis, path, rows)."""
    extract = sinks.session_csv(export_frame(raw), os.path.join(out_dir, "session_export"), schemas.SESSION_EXTRACT)
    rules = N.load_page_rules(page_rules)
    results = analyses(extract, rules)
    paths = {name: os.path.join(out_dir, "analyses", name) for name in results}
    stored = sinks.write_marts({name: (df, paths[name]) for name, df in results.items()}, parallelism)
    parts = [
        stored[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("analysis"), F.lit(paths[name]).alias("path"), "rows"
        )
        for name in results
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
