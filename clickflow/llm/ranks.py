"""Gapless positions within groups of any size, without a group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources import sinks

#: Rows of one input partition that are numbered together.
BLOCK_BITS = 17


def number_within(rows: DataFrame, group: str, position: str) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... within the rows of equal ``group`` (a null is a group of its own).

    Rows are written once with a row number, so that later reads agree on
    it. A block is a stretch of at most 131,072 of them: rows are counted by
    group and block, a running sum over blocks gives each block's first
    position, and only rows of one block are sorted together.
    """
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    numbered = sinks.write_mart(numbered, sinks.run_dir(rows.sparkSession, "positions"))
    numbered = numbered.withColumn("_block", F.shiftright("_row", BLOCK_BITS))
    counts = numbered.groupBy(group, "_block").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_block")) - F.col("_rows")
    first = counts.select(F.col(group).alias("_group"), F.col("_block").alias("_of"), before.alias("_first"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy("_row")) - 1
    return (
        numbered.withColumn("_within", within)
        .join(first, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
        .withColumn(position, F.col("_first") + F.col("_within"))
        .drop("_row", "_block", "_within", "_group", "_of", "_first")
    )
