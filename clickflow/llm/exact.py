"""Exact duplicates by counting quotient filters, verified byte by byte.

Every partition counts the fingerprints of its texts in a counting quotient
filter: a fingerprint's upper bits, the quotient, are implied by its place, and
only the sorted remainders are stored. Filters are cut into ranges of quotients
and those of one range are merged by their remainders, which adds up the counts
without loss. Only texts whose fingerprint was counted more than once are then
compared as bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import utf8_bytes
from clickflow.sources import sinks

#: Upper bits of a fingerprint: the range whose filters are merged together, then the quotient within it.
RANGE_BITS, QUOTIENT_BITS = 10, 8
_REMAINDER_BITS = 64 - RANGE_BITS - QUOTIENT_BITS
_REMAINDER_BYTES = -(-_REMAINDER_BITS // 8)

#: Upper bits by which texts are sent to verification; a fixed 16 MB go to every task.
_ROUTE_BITS = 27

_FINGERPRINTS_AT_ONCE = 1 << 22
_FILTER = "part int, occupied binary, ends binary, remainders binary, repeated binary, counts binary"
_FIELDS = [name.split()[0] for name in _FILTER.split(", ")]


def filter_parts(fingerprints: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    """Store sorted distinct fingerprints and their counts as one quotient filter for each range.

    ``occupied`` has a bit for each quotient in use and ``ends`` one for the
    last remainder of each; ``repeated`` marks the remainders with a count
    above one, which ``counts`` holds.
    """
    parts = fingerprints >> np.uint64(64 - RANGE_BITS)
    bounds = np.flatnonzero(np.diff(parts)) + 1
    for low, high in zip([0, *bounds], [*bounds, len(parts)] if len(parts) else []):
        quotients = (fingerprints[low:high] >> np.uint64(_REMAINDER_BITS)).astype(np.int64) & ((1 << QUOTIENT_BITS) - 1)
        remainders = (fingerprints[low:high] & np.uint64((1 << _REMAINDER_BITS) - 1)).astype("<u8").view(np.uint8)
        occupied = np.bincount(quotients, minlength=1 << QUOTIENT_BITS) > 0
        ends = np.append(quotients[1:] != quotients[:-1], True)
        times = counts[low:high]
        bits = [np.packbits(b).tobytes() for b in (occupied, ends, times > 1)]
        yield int(parts[low]), *bits[:2], remainders.reshape(-1, 8)[:, :_REMAINDER_BYTES].tobytes(), bits[2], times[times > 1].astype("<i8").tobytes()


def read_part(part: int, occupied: bytes, ends: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts of a filter made by :func:`filter_parts`."""
    size = len(remainders) // _REMAINDER_BYTES
    bits = lambda packed: np.unpackbits(np.frombuffer(packed, np.uint8))[:size].astype(bool)
    run = np.cumsum(np.concatenate(([False], bits(ends)[:-1])))
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))[run] + (part << QUOTIENT_BITS)
    wide = np.zeros((size, 8), np.uint8)
    wide[:, :_REMAINDER_BYTES] = np.frombuffer(remainders, np.uint8).reshape(-1, _REMAINDER_BYTES)
    times = np.ones(size, np.int64)
    times[bits(repeated)] = np.frombuffer(counts, "<i8")
    return (quotients.astype(np.uint64) << np.uint64(_REMAINDER_BITS)) | wide.view("<u8").ravel(), times


def merge_counts(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints and add up the counts of equal ones."""
    order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def _normalised(column: pa.Array) -> Iterator[bytes]:
    data, bounds = utf8_bytes(column)
    data, bounds = data.tobytes().lower(), bounds.tolist()  # bytes know A-Z only
    return (data[a:b] for a, b in zip(bounds, bounds[1:]))


def _hashes(texts: list[bytes], bits: int) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
    return hashes >> np.uint64(64 - bits) << np.uint64(64 - bits)


def repeated_fingerprints(docs: DataFrame, fingerprint_bits: int = 64) -> np.ndarray:
    """Where fingerprints with a count above one lie: a bit for each value of their upper 27 bits.

    Takes a single text column. Filters travel in ranges, so a task merges the
    counts of one range at a time. Only the marks, 16 MB at any number of
    documents, reach the driver.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stored(hashes: list[np.ndarray]) -> pa.RecordBatch:
            rows = list(filter_parts(*np.unique(np.concatenate(hashes), return_counts=True)))
            kinds = [pa.int32(), *[pa.binary()] * 5]
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], _FIELDS)

        waiting, size = [], 0
        for batch in batches:
            waiting.append(_hashes(list(_normalised(batch.column(0))), fingerprint_bits))
            size += batch.num_rows
            if size > _FINGERPRINTS_AT_ONCE:
                yield stored(waiting)
                waiting, size = [], 0
        if size:
            yield stored(waiting)

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for part, filters in groupby(rows, key=itemgetter(0)):
            prints, counts = merge_counts(*map(np.concatenate, zip(*starmap(read_part, filters))))
            places = (prints[counts > 1] >> np.uint64(64 - _ROUTE_BITS)).astype(np.int64) & ((1 << (_ROUTE_BITS - RANGE_BITS)) - 1)
            marks = np.zeros(1 << (_ROUTE_BITS - RANGE_BITS), bool)
            marks[places] = True
            if len(places):
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(marks).tobytes()])], ["part", "marks"])

    filters = docs.mapInArrow(counted, _FILTER).repartition("part").sortWithinPartitions("part")
    found = np.zeros((1 << RANGE_BITS, 1 << (_ROUTE_BITS - RANGE_BITS - 3)), np.uint8)
    for part, marks in filters.mapInArrow(merged, "part int, marks binary").toLocalIterator():
        found[part] = np.frombuffer(marks, np.uint8)
    return found.ravel()


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fingerprint_bits: int = 64, hot_groups: int = 1000
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z; a null counts as empty.

    Returns one row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    largest id of the group), ``group_size``, ``kept`` (whether the row has
    that id) and ``text_sha256`` (binary, of the normalised text). Rows that
    repeat an id together with its text all count and are all kept; a null id
    is kept only where its group has no other. Other columns are ignored, and
    an empty table gives an empty result.

    Copies are combined within each task before texts are shuffled. Groups
    that hold over one in ``hot_groups`` rows, of which there cannot be more
    than that, are sent to all tasks; the rest are joined by their hash.
    ``fingerprint_bits`` changes only how many texts are verified.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    routes = spark.sparkContext.broadcast(repeated_fingerprints(rows.select("text"), fingerprint_bits))

    def routed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_normalised(batch.column(1)))
            place = (_hashes(texts, fingerprint_bits) >> np.uint64(64 - _ROUTE_BITS)).astype(np.int64)
            verify = (routes.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            bodies = pa.array([text if v else None for text, v in zip(texts, verify.tolist())], pa.binary())
            yield pa.record_batch([batch.column(0), digests, pa.array(verify), bodies], ["doc_id", "text_sha256", "verify", "body"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.mapInArrow(routed, f"doc_id {kind}, text_sha256 binary, verify boolean, body binary")
    texts = sinks.write_mart(texts, sinks.run_dir(spark, "exact-texts"))
    groups = texts.where("verify").groupBy("text_sha256", "body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = sinks.write_mart(groups.drop("body"), sinks.run_dir(spark, "exact-groups"))

    hot = F.col("group_size") * hot_groups > texts.count()
    large, own = F.broadcast(groups.where(hot)), texts.where("verify").select("doc_id", "text_sha256")
    single = texts.where("not verify").select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = own.join(large, "text_sha256").unionByName(own.join(large, "text_sha256", "left_anti").join(groups.where(~hot), "text_sha256"))
    return single.unionByName(grouped).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
