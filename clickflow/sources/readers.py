"""Readers for the raw export, the session extract and the page rules."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas

PROJECT_START = "20201101"
PROJECT_END = "20210131"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_events(
    spark: SparkSession, path: str, start: str | None = PROJECT_START, end: str | None = PROJECT_END
) -> DataFrame:
    """Read raw event shards whose ``shard`` lies in ``[start, end]`` (yyyyMMdd).

    The explicit schema avoids an inference pass and pins the nested types.
    The range filters ``shard`` (the delivery day, not the event date), so it
    prunes whole directories when the export is laid out as ``shard=...``
    folders and skips row groups by statistics when it is one table.
    """
    df = spark.read.schema(schemas.WEB_EVENTS).parquet(path)
    if start is not None:
        df = df.where(F.col("shard") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("shard") <= F.lit(end))
    return df


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw export of a table folder (every shard)."""
    return spark.read.schema(schemas.WEB_EVENTS).parquet(table_path(tables_dir, "web_events"))


def read_session_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat session extract of a table folder."""
    return spark.read.schema(schemas.SESSION_EXTRACT).parquet(table_path(tables_dir, "session_extract"))


def read_page_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered landing-page rules of a table folder."""
    return spark.read.schema(schemas.PAGE_RULES).parquet(table_path(tables_dir, "page_rules"))
