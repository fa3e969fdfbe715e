"""Removal of byte strings that an earlier document already has, by suffix arrays.

A string of ``length`` bytes is found through its anchor: of the runs of 16
bytes inside it the one with the smallest hash, so the same string has the
same anchor wherever it stands. Consecutive strings mostly share one; the text
that they cover together is the anchor's context.

1. Anchors that only one text has cannot belong to a repeated string. They are
   ruled out, and with them most of a corpus.
2. The contexts of the others are brought together by anchor. Where an anchor
   has a single context, all its strings have the same documents. Different
   contexts go into the suffix array of a shard, in which equal strings are
   neighbours with a common prefix of the full length. If the contexts of one
   anchor fill several shards, their sorted strings are merged by binary search.
   A phrase that stands in very many different contexts is no anchor: each
   string around it is brought together by its own hash.
3. Each document learns which of its strings begin in an earlier one, and the
   bytes under them are cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import utf8_bytes, whole_runs
from clickflow.llm.suffixes import common_prefixes, suffix_array
from clickflow.sources import sinks

_RUN = 16
_BYTES_AT_ONCE = 1 << 19
_SHARD_BYTES = 1 << 21

#: The table of repeated anchors has 2^27 bits whatever the corpus; a fuller table rules out less, but never too much.
_TABLE_BITS = 27
_TABLE_WORDS = 1 << (_TABLE_BITS - 6)

#: With more texts and more different contexts than this, an anchor's strings are compared one by one in many tasks.
_MANY = 1 << 15

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of all texts, piece by piece: their hashes, and where in ``data`` the strings of each begin: first, number."""
    window = length - _RUN + 1
    for low in range(0, len(data) - length + 1, _BYTES_AT_ONCE):
        part = np.ascontiguousarray(data[low : low + _BYTES_AT_ONCE + length - 1])
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        runs = (words[:-8] * _MIX) ^ (words[8:] + (words[:-8] >> np.uint64(32)))
        runs *= np.uint64(0xC2B2AE3D27D4EB4F)
        runs ^= runs >> np.uint64(31)
        runs *= _MIX
        # the smallest of each window by repeated doubling; the place in the low bits makes the leftmost win
        least = (runs & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(runs), dtype=np.uint64)
        size = 1
        while size * 2 <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < window:
            least = np.minimum(least[: size - window], least[window - size :])
        text = np.searchsorted(bounds, low, "right") - 1
        edges = bounds[text + 1 : np.searchsorted(bounds, low + len(part), "right")] - low
        inside = np.ones(len(least), bool)  # strings that do not reach into the next text
        for edge in edges.tolist():
            inside[max(0, edge - length + 1) : edge] = False
        new = np.concatenate(([True], (least[1:] != least[:-1]) | ~inside[:-1]))
        starts = np.flatnonzero(inside & new)
        ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
        yield runs[(least[starts] & np.uint64(0xFFFFFF)).astype(np.int64)] >> np.uint64(24), starts + low, ends - starts


def _repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Two tables of fixed size: every anchor found in two different texts, and those with very many contexts.

    One number goes into the shuffle for each anchor: half of it from the
    anchor's hash and half from the text's.
    """

    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(1))
            keys = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(32)
            for anchors, starts, _ in _anchors(data, bounds, length):
                text = np.searchsorted(bounds, starts, "right") - 1
                yield pa.record_batch([pa.array(np.unique((anchors << np.uint64(32)) | keys[text]).view(np.int64))], ["pair"])

    def distinct(pairs: list[np.ndarray]) -> np.ndarray:
        """Different pairs, of each anchor no more than it takes to know that it has many texts."""
        pairs = np.unique(np.concatenate(pairs))
        anchors = pairs >> 32
        return pairs[np.arange(len(pairs)) - np.searchsorted(anchors, anchors) <= _MANY]

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.int64)], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            size += batch.num_rows
            if size > max(1 << 22, len(held[0])):
                held, size = [distinct(held)], 0
        anchors, texts = np.unique(distinct(held) >> 32, return_counts=True)
        slot = anchors & ((1 << _TABLE_BITS) - 1)
        place = np.unique(np.concatenate((slot[texts > 1], slot[texts > _MANY] + (1 << _TABLE_BITS))))
        words, first = np.unique(place >> 6, return_index=True)
        bits = np.bitwise_or.reduceat(np.int64(1) << (place & 63), first) if len(place) else place
        yield pa.record_batch([pa.array(words), pa.array(bits)], ["word", "bits"])

    pairs = texts.select("text_key", "text").mapInArrow(anchored, "pair long")
    words = pairs.repartition(F.shiftright("pair", 32)).mapInArrow(repeated, "word long, bits long")
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(2 * _TABLE_WORDS, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    if table[_TABLE_WORDS:].any():
        table[_TABLE_WORDS:] = _many_contexts(texts, table[_TABLE_WORDS:], length)
    return table


def _has(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (table[slot >> 6] >> (slot & 63)) & 1 > 0


def _many_contexts(texts: DataFrame, frequent: np.ndarray, length: int) -> np.ndarray:
    """Of the anchors with many texts those with many different contexts, by an estimate that every task adds to."""
    asked = texts.sparkSession.sparkContext.broadcast(frequent)

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(0))
            for anchors, starts, counts in _anchors(data, bounds, length):
                slot = anchors.view(np.int64) & ((1 << _TABLE_BITS) - 1)
                keep = _has(asked.value, slot)
                yield pa.record_batch([pa.array(slot[keep]), pa.array(_hashes(memoryview(data), starts[keep], counts[keep] + length - 1))], ["slot", "context"])

    found = texts.select("text").mapInArrow(contexts, "slot long, context long").groupBy("slot").agg(F.approx_count_distinct("context").alias("n"))
    slot = found.where(F.col("n") > _MANY).select("slot").toArrow()["slot"].to_numpy()
    table = np.zeros(_TABLE_WORDS, np.int64)
    np.bitwise_or.at(table, slot >> 6, np.int64(1) << (slot & 63))
    return table


def _hashes(raw: memoryview, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for the bytes of each context."""
    values = [xxhash.xxh3_64_intdigest(raw[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
    return np.array(values, np.uint64).view(np.int64)


def _places(texts: DataFrame, table: Broadcast, length: int) -> tuple[DataFrame, DataFrame]:
    """Where repeated anchors have strings, and the contexts' bytes.

    A context comes once per batch, with its smallest document there. Around
    an anchor with very many contexts each string is a context of its own, and
    its hash takes the anchor's place. The two are separate passes over the texts, which cost less than to store them.
    """

    def found(batch: pa.RecordBatch) -> tuple[np.ndarray, ...] | None:
        data, bounds = utf8_bytes(batch.column(2))
        pieces = []
        for anchors, starts, counts in _anchors(data, bounds, length):
            slot = anchors.view(np.int64) & ((1 << _TABLE_BITS) - 1)
            keep = _has(table.value, slot)
            anchors, starts, counts = anchors[keep].view(np.int64), starts[keep], counts[keep]
            alone = _has(table.value[_TABLE_WORDS:], slot[keep])
            times = np.where(alone, counts, 1)
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            pieces.append((np.repeat(np.where(alone, -1, anchors), times), np.repeat(starts, times) + within, np.repeat(np.where(alone, 1, counts), times)))
        if not pieces:
            return None
        anchors, starts, counts = map(np.concatenate, zip(*pieces))
        return anchors, np.searchsorted(bounds, starts, "right") - 1, starts, counts, bounds, memoryview(data)

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (all_found := found(batch)) is not None:
                _, rows, starts, counts, bounds, raw = all_found
                ids, versions = (column.take(pa.array(rows)) for column in batch.columns[:2])
                columns = [ids, versions, pa.array(starts - bounds[rows]), pa.array(counts), pa.array(_hashes(raw, starts, counts + length - 1))]
                yield pa.record_batch(columns, ["doc_id", "version", "start", "strings", "context"])

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (all_found := found(batch)) is not None:
                anchors, rows, starts, counts, _, raw = all_found
                context = _hashes(raw, starts, counts + length - 1)
                anchors = np.where(anchors < 0, context, anchors)
                ids = batch.column(0).to_numpy()[rows]
                order = np.lexsort((ids, context))
                first = order[np.diff(context[order], prepend=context[order[:1]] - 1) != 0]
                bodies = [bytes(raw[a : a + n]) for a, n in zip(starts[first].tolist(), (counts[first] + length - 1).tolist())]
                yield pa.record_batch(
                    [pa.array(anchors[first]), pa.array(ids[first]), pa.array(bodies, pa.binary())], ["anchor", "first_id", "body"]
                )

    texts = texts.select("doc_id", "version", "text")
    return (
        texts.mapInArrow(places, "doc_id long, version long, start long, strings long, context long"),
        texts.mapInArrow(contexts, "anchor long, first_id long, body binary"),
    )


class _Shard:
    """The sorted strings of one shard's contexts, with the first document of each."""

    def __init__(self, bodies: list[bytes], firsts: np.ndarray, length: int):
        text = np.frombuffer(b"".join(bodies), np.uint8)
        sizes = np.array([len(body) for body in bodies])
        ends = np.cumsum(sizes)
        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order, length) < length)
        owner = np.searchsorted(ends, order, "right")
        whole = order + length <= ends[owner]  # suffixes that begin a string of their own context
        self.group = np.empty(len(text), np.int64)
        self.group[order] = group
        least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group[whole], firsts[owner[whole]])
        self.least, self.starts, self.strings = least, ends - sizes, sizes - length + 1
        places = np.zeros(group[-1] + 1, np.int64)
        places[group[whole]] = order[whole]
        self.groups = np.unique(group[whole])
        self.sorted = np.lib.stride_tricks.sliding_window_view(text, length)[places[self.groups]].copy().view(f"S{length}").ravel() if len(self.groups) else np.zeros(0, f"S{length}")

    def merge(self, other: _Shard) -> None:
        """Give strings that two shards share the smaller first document of the two, found by binary search."""
        at = np.minimum(np.searchsorted(other.sorted, self.sorted), len(other.sorted) - 1)
        same = other.sorted[at] == self.sorted
        mine, its = self.groups[same], other.groups[at[same]]
        self.least[mine] = other.least[its] = np.minimum(self.least[mine], other.least[its])

    def first_documents(self) -> list[np.ndarray]:
        """For each context the first document of each of its strings."""
        return [self.least[self.group[a : a + n]] for a, n in zip(self.starts.tolist(), self.strings.tolist())]


def _resolved(length: int):
    """Find the first document of every string of the contexts that share an anchor."""

    def shards(bodies: list[bytes], firsts: np.ndarray) -> list[np.ndarray]:
        cuts = np.cumsum([len(body) for body in bodies]) // _SHARD_BYTES
        edges = [0, *(np.flatnonzero(np.diff(cuts)) + 1).tolist(), len(bodies)]
        made = [_Shard(bodies[a:b], firsts[a:b], length) for a, b in zip(edges, edges[1:])]
        for _ in range(2 if len(made) > 1 else 0):  # the second pass tells the shards that were merged first
            for k, shard in enumerate(made):
                for other in made[:k]:
                    shard.merge(other)
        return [first for shard in made for first in shard.first_documents()]

    def resolved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, "anchor"):
            anchor, first = run["anchor"].to_numpy(), run["first_id"].to_numpy()
            data, bounds = utf8_bytes(run["body"].combine_chunks())
            context = _hashes(memoryview(data), bounds[:-1], np.diff(bounds))
            order = np.lexsort((first, context, anchor))
            new = np.concatenate(([True], (np.diff(context[order]) != 0) | (np.diff(anchor[order]) != 0)))
            order = order[new]
            anchor, context, first = anchor[order], context[order], first[order]
            alone = np.concatenate(([True], anchor[1:] != anchor[:-1])) & np.concatenate((anchor[1:] != anchor[:-1], [True]))
            yield pa.record_batch(
                [pa.array(context[alone]), pa.array(first[alone]), pa.nulls(int(alone.sum()), pa.list_(pa.int64()))], ["context", "first_id", "first_ids"]
            )
            if not alone.all():
                bodies = run["body"].take(pa.array(order[~alone])).to_pylist()
                firsts = shards(bodies, first[~alone])
                lowest = pa.array([int(ids[0]) for ids in firsts])
                mixed = [None if (ids == ids[0]).all() else ids for ids in firsts]
                yield pa.record_batch([pa.array(context[~alone]), lowest, pa.array(mixed, pa.list_(pa.int64()))], ["context", "first_id", "first_ids"])

    return resolved


def _without_copies(texts: DataFrame, first_copy: DataFrame) -> DataFrame:
    """Leave out texts that a document with a smaller id has as a whole: they are removed as they are, and tell nothing new.

    The first document of every text sets one of 2^26 bits, a table that is
    small enough to send to every task whatever the corpus. A fuller table
    leaves out fewer copies, but never a first document.
    """
    word = lambda place: place.bitwiseAND((1 << 20) - 1)
    bit = lambda place: F.shiftrightunsigned(place, 58).cast("int")
    place = F.xxhash64("first_copy", "text_key")
    words = first_copy.groupBy(word(place).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(place))).alias("bits"))
    words = sinks.write_mart(words, sinks.run_dir(texts.sparkSession, "first-copies"))
    place = F.xxhash64("doc_id", "text_key")
    found = texts.withColumn("word", word(place)).join(F.broadcast(words), "word")
    return found.where(F.call_function("shiftright", "bits", bit(place)).bitwiseAND(1) == 1).select(*texts.columns)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text by itself, which takes a third less of the shuffle than Spark's own compression."""
    codec = pa.Codec("zstd", compression_level=1)
    for batch in batches:
        data, bounds = utf8_bytes(batch.column(0))
        raw = memoryview(data)
        packed = [codec.compress(raw[a:b], asbytes=True) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        yield pa.record_batch([pa.array(packed, pa.binary()), pa.array(np.diff(bounds)), *batch.columns[1:]], ["packed", "size", *batch.schema.names[1:]])


def _cut(length: int, as_text: bool):
    """Cut the marked bytes out of each packed text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            copy = batch.column(3).to_pylist()
            marks = batch.column(4)
            kept, removed, spans = [], [], []
            for row, (packed, size) in enumerate(zip(batch.column(1), batch.column(2).to_pylist())):
                text = np.frombuffer(codec.decompress(packed.as_buffer(), size) if size else b"", np.uint8)
                depth = np.zeros(size + 1, np.int32)
                if copy[row] and size >= length:
                    depth[0], depth[-1] = 1, -1
                elif marks[row].is_valid and len(marks[row]):
                    found = marks[row].values
                    start = found.field("start").to_numpy()
                    bits = found.field("strings").to_numpy()
                    which, bit = np.nonzero((bits[:, None] >> np.arange(length - _RUN + 1)) & 1)
                    begins = start[which] + bit
                    np.add.at(depth, begins, 1)
                    np.add.at(depth, begins + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(text[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            yield pa.record_batch(
                [batch.column(0), pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary()), batch.column(2), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["carried", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return cut


def remove_repeats(docs: DataFrame, length: int = 50, carry: Sequence[str] = ("doc_id",), as_text: bool = False) -> DataFrame:
    """Remove from every text the bytes under strings of ``length`` bytes that also begin in a document with a smaller id.

    Takes ``doc_id``, a whole number, and ``text`` (null: empty). Strings are
    compared as UTF-8 bytes, never across documents, and judged on the texts as
    given. Returns a row for each input row: the columns named in ``carry`` (an
    equal name gives way to the result), ``kept`` (the remaining bytes, which
    may begin or end inside a character; with ``as_text`` a string without such
    parts), ``n_bytes``, ``n_removed`` and ``n_spans``
    (runs removed). Rows of one id never remove
    each other's text; a null id comes after all others. ``length`` lies
    between 24 and 78.

    Different contexts of one anchor, under 130 bytes each, meet in one task
    only while they are few; the documents that share a context do not.
    """
    if not 24 <= length <= 78:
        raise ValueError("length must lie between 24 and 78")
    spark = docs.sparkSession
    identity = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    text = F.coalesce("text", F.lit(""))
    version = F.col("text_key").bitwiseAND(0xFFFFFF)  # tells rows of one id apart
    texts = docs.select(identity.alias("doc_id"), text.alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text")).withColumn("version", version)
    copies = texts.select("doc_id", "version", "text_key", F.octet_length("text").alias("size"), F.crc32(F.col("text").cast("binary")).alias("crc"))
    first_copy = copies.groupBy("text_key", "size", "crc").agg(F.min("doc_id").alias("first_copy"))
    searched = _without_copies(texts, first_copy)
    table = spark.sparkContext.broadcast(_repeated_anchors(searched, length))
    places, bodies = _places(searched, table, length)
    resolved = bodies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_resolved(length), "context long, first_id long, first_ids array<long>")
    earlier = F.aggregate(
        F.transform("first_ids", lambda x, i: F.when(x < F.col("doc_id"), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))),
        F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b),
    )
    every = F.when(F.col("first_id") < F.col("doc_id"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("strings").cast("int")) - 1).otherwise(F.lit(0).cast("long"))
    marks = (
        places.join(resolved, "context")
        .select("doc_id", "version", F.struct("start", F.when(F.col("first_ids").isNull(), every).otherwise(earlier).alias("strings")).alias("mark"))
        .where("mark.strings != 0")
        .groupBy("doc_id", "version")
        .agg(F.collect_list("mark").alias("marks"))
    )
    copies = copies.distinct().join(first_copy, ["text_key", "size", "crc"]).where("first_copy < doc_id").select("doc_id", "version", F.lit(True).alias("copy"))
    notes = marks.join(copies, ["doc_id", "version"], "full")
    carried = F.struct(*[F.col(c) for c in carry if c not in ("kept", "n_bytes", "n_removed", "n_spans")])
    rows = docs.select(text.alias("text"), carried.alias("carried"), identity.alias("doc_id"), F.xxhash64(text).bitwiseAND(0xFFFFFF).alias("version"))
    rows = rows.mapInArrow(_pack, rows.select(F.lit(b"").alias("packed"), F.lit(0).cast("long").alias("size"), "carried", "doc_id", "version").schema)
    rows = rows.join(notes, ["doc_id", "version"], "left").select("carried", "packed", "size", F.coalesce("copy", F.lit(False)).alias("copy"), "marks")
    schema = rows.select("carried").schema.add("kept", "string" if as_text else "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.mapInArrow(_cut(length, as_text), schema).select("carried.*", "kept", "n_bytes", "n_removed", "n_spans")
