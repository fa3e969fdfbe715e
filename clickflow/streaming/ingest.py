"""Structured Streaming jobs over daily shard files as they arrive.

The source is a folder that receives one Parquet file (or ``shard=...``
folder) per delivered shard. Progress lives in the query's checkpoint, and
each micro-batch is merged into its result table with
:func:`clickflow.streaming.store.merge_arrival`, keyed by the batch id, so a
stopped job restarted from its checkpoint resumes where it left off without
recounting. Late rows (delivered days after their event date) update the
earlier date's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow import schemas
from clickflow.functions import columns as C
from clickflow.streaming import store

DAILY_EVENT_COUNTS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)
_EVENT_COUNT_PARTS = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("arrival", T.StringType()),
    ]
)

SESSION_REVENUE = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("events", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
_SESSION_REVENUE_PARTS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("arrival", T.StringType()),
    ]
)


def read_shard_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the raw export from a folder of arriving shard files, oldest first."""
    return (
        spark.readStream.schema(schemas.WEB_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


# The columns of a stream are chosen before it is cut into batches: a batch
# reads every column that its stream has, whatever is done with it afterwards.
# A stream must not stop forever on one malformed row, so dates are parsed
# leniently here: an unparseable date counts under a NULL date.
def _count_rows(raw: DataFrame) -> DataFrame:
    return raw.select(C.event_date(strict=False).alias("event_date"), "event_name")


def _count_contribution(batch: DataFrame) -> DataFrame:
    return batch.groupBy("event_date", "event_name").agg(F.count(F.lit(1)).alias("events"))


def _count_result(parts: DataFrame) -> DataFrame:
    return parts.groupBy("event_date", "event_name").agg(F.sum("events").cast("bigint").alias("events"))


def _session_rows(raw: DataFrame) -> DataFrame:
    sid = C.param("ga_session_id", ("int_value",))
    value = C.param("value", ("double_value", "float_value"))
    return raw.select(
        "user_pseudo_id",
        sid.alias("ga_session_id"),
        C.event_date(strict=False).alias("event_date"),
        (F.col("event_name") == F.lit(C.PURCHASE)).alias("is_purchase"),
        value.alias("value"),
    ).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())


def _session_contribution(batch: DataFrame) -> DataFrame:
    return batch.groupBy("user_pseudo_id", "ga_session_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_purchase")).alias("purchases"),
        C.money_sum(F.when(F.col("is_purchase"), F.col("value"))).alias("revenue"),
    )


def _session_result(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_pseudo_id", "ga_session_id", "event_date").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        C.money_sum("revenue").alias("revenue"),
    )


def _start(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    rows,
    contribution,
    recompute,
    result_schema: T.StructType,
    parts_schema: T.StructType,
    files_per_batch: int,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge_arrival(
            batch.sparkSession,
            store_dir,
            contribution(batch),
            f"b{batch_id:010d}",
            recompute,
            result_schema,
            parts_schema,
        )

    writer = (
        rows(read_shard_stream(spark, source_dir, files_per_batch))
        .writeStream.queryName(name)
        .option("checkpointLocation", os.path.join(store_dir, "_checkpoint"))
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_event_counts(
    spark: SparkSession, source_dir: str, store_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Running row counts per parsed event date and event name.

    ``available_now`` processes every file present and stops; otherwise the
    query keeps polling for new shards.
    """
    return _start(
        spark,
        source_dir,
        store_dir,
        _count_rows,
        _count_contribution,
        _count_result,
        DAILY_EVENT_COUNTS,
        _EVENT_COUNT_PARTS,
        files_per_batch,
        available_now,
        "daily_event_counts",
    )


def start_session_revenue(
    spark: SparkSession, source_dir: str, store_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Running events, purchases and revenue per user, own session id and date."""
    return _start(
        spark,
        source_dir,
        store_dir,
        _session_rows,
        _session_contribution,
        _session_result,
        SESSION_REVENUE,
        _SESSION_REVENUE_PARTS,
        files_per_batch,
        available_now,
        "session_revenue",
    )


def daily_event_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current per-date, per-name counts."""
    return store.read_result(spark, store_dir, DAILY_EVENT_COUNTS)


def session_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current per-session tallies."""
    return store.read_result(spark, store_dir, SESSION_REVENUE)
