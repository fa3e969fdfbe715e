"""Incremental maintenance of the daily page-view table from arriving shards.

Instead of rebuilding the table, each shard contributes page views per date and
user; the dates it touches are then recomputed from all contributions, which
keeps ``unique_users`` exact across shards. Merging a shard again replaces its
own contribution, also on dates it no longer holds, so repeats and restarts
leave the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import columns as C
from clickflow.streaming.versions import StoredTables


def merge_shards(spark: SparkSession, raw: DataFrame, shards: list[str], store_dir: str) -> None:
    """Merge the rows that ``raw`` holds for the named shards into the stored table, in one run."""
    store = StoredTables(spark, store_dir)
    viewed = (F.col("event_name") == C.PAGE_VIEW) & F.col("user_pseudo_id").isNotNull() & F.col("event_date").isNotNull()
    views = raw.where(F.col("shard").isin(shards) & viewed).groupBy(C.event_date().alias("event_date"), "shard", "user_pseudo_id")
    views = views.agg(F.count("*").alias("page_views"))
    touched = store.replace("contributions", views, ["event_date", "shard"], lambda part: part["shard"] in shards)
    dates = {part["event_date"] for part in touched}
    on_dates = lambda part: part["event_date"] in dates
    daily = store.read("contributions", on_dates).groupBy("event_date").agg(
        F.sum("page_views").cast("bigint").alias("total_page_views"), F.count_distinct("user_pseudo_id").alias("unique_users")
    )
    store.replace("daily_page_views", daily, ["event_date"], on_dates)
    store.publish()


def merge_shard(spark: SparkSession, rows: DataFrame, shard: str, store_dir: str) -> None:
    """Merge the raw rows delivered in ``shard`` into the stored table."""
    merge_shards(spark, rows, [shard], store_dir)


def backfill(spark: SparkSession, raw: DataFrame, store_dir: str, shards: list[str] | None = None, shards_per_run: int = 31) -> None:
    """Merge shards of ``raw`` in ascending order, a number of them in each run.

    ``shards`` defaults to every shard present (one value per delivery day).
    """
    if shards is None:
        shards = [r[0] for r in raw.select("shard").distinct().orderBy("shard").collect()]
    for at in range(0, len(shards), shards_per_run):
        merge_shards(spark, raw, shards[at : at + shards_per_run], store_dir)


def daily_page_views(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored daily page-view table."""
    return StoredTables(spark, store_dir).read("daily_page_views")
