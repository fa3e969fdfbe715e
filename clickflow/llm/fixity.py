"""WARC archives and a Merkle audit of their replicas.

The records of an archive are hashed, and so are ordered ranges of records,
range by range, up to one root for each archive. A range begins at a record
whose own hash begins with zeros, not at a fixed offset, so a record that
grows or gets lost changes the range around it and no later one. Two replicas
are compared from the roots down, following only branches that differ, until
the damaged records are found.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources import sinks

_END = "\r\n\r\n"
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_ID = re.compile(rb"\r\nwarc-record-id:[ \t]*<([^>\r\n]*)>", re.IGNORECASE)
_READ = 1 << 12
_START = re.compile(rb"\r\n\r\n(?=WARC/1\.[01]\r\n)")

#: Levels of an archive's tree: records, two levels of ranges, and the root. A range has 16 members on average.
ROOT = 3

_NODE = "level int, archive string, node long, parent long, offset long, length long, record_id string, digest string"


def warc_records(pages: DataFrame, date: str, archive_bytes: int = 1 << 25) -> DataFrame:
    """Lay pages out as WARC/1.1 resource records: columns ``archive``, ``position``, ``page_id`` and ``record``.

    Takes ``page_id``, ``url`` and ``html``; nulls are written as empty.
    ``date`` is the records' WARC-Date. Every row gets a record with an id of
    its own, repeated rows too. Each task fills archives with its rows in
    order; an archive is full once it has ``archive_bytes``, however many or
    few records those are. Nothing is shuffled, so the layout is the same each time
    only if ``pages`` is read from stored files.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    digest = F.md5(F.concat_ws("\n", F.col("position").cast("string"), F.col("page_id").cast("string"), url).cast("binary"))
    uuid = F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(url, r"\s", "%20"),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit(_END), html,
    )

    names = ["position", "page_id", "record"]

    def filled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = before + np.cumsum(batch.column(3).to_numpy())
            number = np.concatenate(([before], ends[:-1])) // archive_bytes
            task = batch.column(0)[0].as_py() >> 33
            before = int(ends[-1])
            yield pa.record_batch([pa.array([f"{task:06d}-{n:06d}" for n in number.tolist()], pa.string()), *batch.columns[:3]], ["archive", *names])

    rows = pages.select("page_id", "url", "html").withColumn("position", F.monotonically_increasing_id())
    rows = rows.select("position", "page_id", record.alias("record"))
    schema = rows.select(F.lit("").alias("archive"), *names).schema
    return rows.withColumn("size", F.octet_length("record").cast("long")).mapInArrow(filled, schema)


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files, one for each ``archive``, in the order of ``position``; an existing path is an error.

    All records of an archive must be in one partition, as :func:`warc_records` leaves them.
    """
    ordered = records.sortWithinPartitions("archive", "position")
    ordered.select("archive", "record").write.partitionBy("archive").option("lineSep", _END).option("compression", "gzip").text(path)


def _unpacked(data: bytes) -> bytes:
    """The content of a WARC file, compressed or not. Of a damaged compressed file all that comes before the damage."""
    content, at = [], 0
    while data.startswith(b"\x1f\x8b", at):
        member = zlib.decompressobj(wbits=31)
        while at < len(data) and not member.eof:
            try:
                content.append(member.decompress(data[at : at + _READ]))
            except zlib.error:
                return b"".join(content)
            at += min(_READ, len(data) - at) - len(member.unused_data)
    return b"".join(content) if at else data


def _split(data: bytes) -> Iterator[tuple[int, int]]:
    """Bounds of the records of a WARC file. A damaged length is passed over by looking for the next record's start."""
    at = 0
    while at < len(data):
        header = data.find(b"\r\n\r\n", at)
        length = _LENGTH.search(data, at, header) if header >= 0 else None
        end = header + 8 + int(length[1]) if length else -1
        if not length or data[end - 4 : end] != b"\r\n\r\n" or not (end == len(data) or data.startswith(b"WARC/", end)):
            following = _START.search(data, at)
            end = following.end() if following else len(data)
        yield at, end
        at = end


def _tree(archive: str, data: bytes) -> Iterator[pa.RecordBatch]:
    """The hash tree of one archive, level by level from its records to its root."""
    bounds = np.array(list(_split(data)), np.int64).reshape(-1, 2)
    if not len(bounds):
        return
    view = memoryview(data)
    digests = [hashlib.sha256(view[a:b]).digest() for a, b in bounds.tolist()]
    ids = [_ID.search(data, a, max(a, data.find(b"\r\n\r\n", a, b))) for a, b in bounds.tolist()]
    ids = [found and found[1].decode(errors="replace") for found in ids]
    zeros = np.array([int.from_bytes(digest[:4], "big") for digest in digests])
    starts = np.arange(len(bounds))  # the first record of each node
    for level in range(ROOT + 1):
        above = np.zeros(len(starts), bool) if level + 1 >= ROOT else zeros[starts] < 1 << (32 - 4 * (level + 1))
        above[0] = True
        first = bounds[starts, 0]
        lengths = np.diff(np.append(first, len(data)))
        columns = [[level] * len(starts), [archive] * len(starts), range(len(starts)), np.cumsum(above) - 1, first, lengths, ids, [d.hex() for d in digests]]
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], [name.split()[0] for name in _NODE.split(", ")])
        edges = [*np.flatnonzero(above).tolist(), len(starts)]
        digests = [hashlib.sha256(b"".join(digests[a:b])).digest() for a, b in zip(edges, edges[1:])]
        starts, ids = starts[above], [None] * len(digests)


def hash_archives(spark: SparkSession, path: str) -> DataFrame:
    """Hash trees of the WARC files below ``path``, compressed or not; offsets count uncompressed bytes.

    One row for each ``node`` of each ``level`` of an ``archive``: level 0 has
    the records with their ``record_id``, :data:`ROOT` one node for the file.
    ``offset`` and ``length`` are the bytes that a node covers, ``parent`` its
    node one level up, and ``digest`` the SHA-256 of a record or of the digests below.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                yield from _tree(archive.as_py(), _unpacked(content.as_py()))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    name = F.regexp_extract("path", "archive=([^/]+)/[^/]*$", 1)
    return files.select(name, "content").mapInArrow(hashed, _NODE)


def _unmatched(nodes: DataFrame) -> DataFrame:
    """Nodes without an equal one in the other replica's copy of their archive."""
    return nodes.withColumn("_more", F.sum("side").over(Window.partitionBy("archive", "digest"))).where("_more != 0").drop("_more")


def audit_archives(spark: SparkSession, path: str, replica_path: str) -> DataFrame:
    """Find every record that differs between an archive folder and its replica.

    Returns ``archive`` and ``record_id`` (null if the header has none);
    ``offset`` and ``length`` in ``path``, ``replica_offset`` and
    ``replica_length`` in ``replica_path`` (null on the side without the
    record); and ``status``: ``changed``, ``missing`` (only in ``path``) or
    ``added`` (only in ``replica_path``). Records of an archive are matched by
    their ids, those with one id in their order. A record that only stands at
    another offset, because one before it grew or is lost, is not reported.
    Equal or empty folders give an empty result.
    """
    sides = [hash_archives(spark, p).withColumn("side", F.lit(side)) for p, side in ((path, 1), (replica_path, -1))]
    trees = sinks.write_mart(sides[0].unionByName(sides[1]), sinks.run_dir(spark, "hash-trees"), ["level"])
    found = None
    for level in range(ROOT, -1, -1):
        nodes = trees.where(F.col("level") == level)
        if found is not None:
            above = found.select("archive", "side", F.col("node").alias("parent"))
            nodes = nodes.join(above, ["archive", "side", "parent"], "left_semi")
        found = _unmatched(nodes)
    in_order = Window.partitionBy("archive", "record_id", "side").orderBy("offset")
    on = lambda side, name: F.max(F.when(F.col("side") == side, F.col(name)))
    pairs = found.withColumn("_time", F.row_number().over(in_order)).groupBy("archive", "record_id", "_time").agg(
        on(1, "offset").alias("offset"), on(1, "length").alias("length"),
        on(-1, "offset").alias("replica_offset"), on(-1, "length").alias("replica_length"),
        on(1, "digest").eqNullSafe(on(-1, "digest")).alias("_same"),
    )
    status = F.when(F.col("replica_offset").isNull(), "missing").when(F.col("offset").isNull(), "added").otherwise("changed")
    return pairs.where("not _same").withColumn("status", status).drop("_time", "_same")
