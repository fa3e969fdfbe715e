"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment signatures.

Two fingerprints that differ in at most four bits, cut into three segments,
have a segment in which they differ in at most one bit. Each segment is
therefore indexed once for every one of its bits with that bit blanked out:
the two share at least one of these variants. Fingerprints that share a
variant meet and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import merge_roots, utf8_bytes, whole_runs
from clickflow.llm.components import connected_components
from clickflow.sources import sinks

#: The eight bits of each byte value as eight bytes, lowest bit first.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()

_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set."""
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)  # a byte holds sums up to 255
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text; see :func:`fingerprints`."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle_words, len(words)) - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[part].tolist(), ends[part].tolist())]
        counts += _bit_counts(np.array(hashes, np.uint64))
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The SimHash of every whole text: columns ``doc_id`` and ``fingerprint`` (a long with the 64 bits).

    Words are split at ASCII white space and A-Z are lower-cased. Every
    shingle of ``shingle_words`` words, repeats included, votes with the bits
    of its XXH64 (seed 42); a bit is set if it is set in over half of them. A
    shorter text is one shingle; without words the fingerprint is zero, as it
    is for a null text.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(1))
            data, bounds = data.tobytes(), bounds.tolist()
            values = [simhash(data[a:b], shingle_words) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _variants(fingerprint: str, segments: int) -> list:
    """One key for each bit: its segment with that bit blanked out, and the bit's number."""
    bounds = [round(64 * k / segments) for k in range(segments + 1)]
    keys = []
    for low, high in zip(bounds, bounds[1:]):
        segment = F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1)
        for bit in range(low, high):
            blanked = segment.bitwiseAND(((1 << (high - low)) - 1) ^ (1 << (bit - low)))
            keys.append(blanked + F.lit(bit << 32))
    return keys


def _close_groups(distance: int):
    """Compare all fingerprints that share a key; return for each one that has a link the smallest it is linked to through others of that key."""

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, "key"):
            keys, prints = run["key"].to_numpy(), run["fingerprint"].to_numpy()
            root = np.arange(len(keys))
            at, step, found, waiting = root[:-1], 1, [], 0
            while True:
                at = at[: np.searchsorted(at, len(keys) - step)]
                at = at[keys[at] == keys[at + step]]
                close = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance]  # of a signed number it would count the absolute value
                found.append((close, close + step))
                waiting += len(close)
                if waiting > _PAIRS_AT_ONCE or not len(at):
                    root = merge_roots(root, *map(np.concatenate, zip(*found)))
                    found, waiting = [], 0
                if not len(at):
                    break
                step += 1
            new = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(prints[new]), pa.array(prints[root[new]])], ["left", "right"])

    return linked


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    document id reachable over any number of links, for every row of ``docs``.
    Copies share a fingerprint and are compared once. Fingerprints that share
    a key yield one link each, not all their pairs; the task that compares
    them holds 16 bytes for each. Documents without words share fingerprint
    zero and are linked like any others; a null id never names a component
    unless nothing else is in it. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = fingerprints(docs, shingle_words, id_column, text_column)
    prints = sinks.write_mart(prints, sinks.run_dir(spark, "fingerprints"))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    variants = first.select("fingerprint", F.explode(F.array(*_variants("fingerprint", distance // 2 + 1))).alias("key"))
    links = variants.repartition("key").sortWithinPartitions("key").mapInArrow(_close_groups(distance), "left long, right long")
    groups = connected_components(links)
    named = groups.join(first, groups["node"] == first["fingerprint"]).groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(named, "component").select(F.col("node").alias("fingerprint"), "component_id")
    component = first.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
