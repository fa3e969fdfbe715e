"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources import sinks


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Give every linked node its component: columns ``node`` and ``component``, the smallest node reachable.

    Alternates the large-star and small-star steps, which turn every
    component into a star around its smallest node in a logarithmic number
    of passes. Each pass is written to the shared folder, so the plan stays
    short and a lost executor costs no more than its own tasks. A node with
    very many links is pre-aggregated before its rows meet. Links that hold a
    null, or that join a node to itself, are ignored; nodes without links are
    not returned.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = sinks.write_mart(edges, sinks.run_dir(spark, "components"))
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges, state = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = both.join(nearest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.where("high != low").distinct()
        nearest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(nearest, "high")
            .select(F.explode(F.array(F.struct("low", "least"), F.struct(F.col("high").alias("low"), "least"))).alias("link"))
            .select(F.col("link.low").alias("high"), F.col("link.least").alias("low"))
            .where("high != low")
            .distinct()
        )
        edges, after = stored(small)
        if after == state:
            break
        state = after
    smallest = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(smallest)
