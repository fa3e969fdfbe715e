"""Idempotent result tables kept current from arriving data.

Each arrival (a streaming micro-batch or a backfilled shard) first writes its
pre-aggregated *contribution* into a contribution table partitioned by the
result date and by the arrival's id, replacing only its own partitions
(dynamic partition overwrite). The result rows of the dates it touched are
then recomputed from all contributions of those dates and replace those date
partitions of the result table. Re-running an arrival rewrites the same
partitions with the same content, so a restart after a failure at any point
neither loses nor double-counts rows, and late rows simply touch an earlier
date.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def contribution_path(store_dir: str) -> str:
    return os.path.join(store_dir, "contributions")


def result_path(store_dir: str) -> str:
    return os.path.join(store_dir, "result")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def merge_arrival(
    spark: SparkSession,
    store_dir: str,
    contribution: DataFrame,
    arrival_id: str,
    recompute,
    result_schema: T.StructType,
    contribution_schema: T.StructType,
    date_col: str = "event_date",
) -> None:
    """Record one arrival's contribution and refresh the result dates it touched.

    ``contribution`` holds ``date_col`` plus partial aggregates; ``recompute``
    maps all contributions of the touched dates to result rows (with
    ``date_col``). Dates are partition values in both tables, so each step
    replaces only the partitions it owns.
    """
    contrib_dir = contribution_path(store_dir)
    staged = contribution.withColumn("arrival", F.lit(arrival_id))
    _overwrite_partitions(staged, contrib_dir, [date_col, "arrival"])
    # The date folders this arrival wrote name the dates it touched; listing
    # them needs no Spark job and no scan of earlier arrivals.
    folders = _touched_folders(spark, contrib_dir, date_col, arrival_id)
    if not folders:
        return  # the arrival contributed no rows
    reader = spark.read.schema(contribution_schema).option("basePath", contrib_dir)
    fresh = recompute(reader.parquet(*folders))
    _overwrite_partitions(fresh.select(*result_schema.fieldNames()), result_path(store_dir), [date_col])


def _touched_folders(spark: SparkSession, contrib_dir: str, date_col: str, arrival_id: str) -> list[str]:
    """Date folders holding this arrival's contribution (partition values)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(contrib_dir, f"{date_col}=*", f"arrival={arrival_id}"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted({os.path.join(contrib_dir, st.getPath().getParent().getName()) for st in found})


def read_result(spark: SparkSession, store_dir: str, result_schema: T.StructType) -> DataFrame:
    """The current result table, columns in ``result_schema`` order."""
    path = result_path(store_dir)
    return spark.read.schema(result_schema).option("basePath", path).parquet(path).select(*result_schema.fieldNames())
