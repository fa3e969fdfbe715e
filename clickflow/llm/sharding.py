"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendezvous_shard(key: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, in which a record with this key belongs.

    Every shard draws a number from a hash of the key and its own index,
    shaped by its weight; the highest draw takes the record. A shard's draw
    does not depend on the other shards, so adding one moves only the records
    that it wins, and raising a weight moves records only towards that shard.
    Shares are in proportion to the weights. Records with equal keys share a
    shard; a null is a key value like any other.
    """
    if not weights or any(not w > 0 for w in weights):
        raise ValueError("weights must be positive, one for each shard")
    draws = []
    for shard, weight in enumerate(weights):
        hashed = F.xxhash64(*key, *[part.isNull() for part in key], F.lit(shard))
        uniform = (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / F.lit(float(2**53))
        draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key: Sequence[str], weights: Sequence[float], shard: str = "shard") -> DataFrame:
    """Add the column ``shard`` to records; one pass without a shuffle. An existing column of that name is replaced."""
    return records.withColumn(shard, rendezvous_shard([F.col(k) for k in key], weights))


def write_shards(records: DataFrame, path: str, shard: str = "shard") -> None:
    """Write sharded records as one folder of Parquet files per shard; an existing path is an error."""
    records.write.partitionBy(shard).parquet(path)
