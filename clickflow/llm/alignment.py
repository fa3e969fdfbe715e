"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers report which part of a text each token covers, but not finely
enough to compare them: one counts characters, so tokens that hold a part of a
character overlap; the other gives all bytes of a character to the last of the
byte tokens that spell it. These spans serve as coarse cuts, and tokens that
share one are placed by the lengths of their decoded bytes.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from tokenizers import Tokenizer

from clickflow.llm.packing import _byte_alphabet
from clickflow.sources import sinks

#: Parts of text and links whose alignment a Python worker remembers, and letters of text that are looked up at once.
_REMEMBERED, _LINKS_REMEMBERED, _LETTERS_AT_ONCE = 400_000, 1 << 23, 1 << 20
_PARTS_AT_ONCE = 2048

#: A word with the white space before it; a comma or full stop behind a plain word is a part of its own.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PART = re.compile(rf"[ \n\t]+(?:[{_LATIN}]+(?=[.,]?(?:[ \n\t]|\Z))|[^ \n\t]*)|[.,]")
_OTHER_SPACE = re.compile(r"[^\S \n\t]")

#: Links whose counts are sent to every task; those of rarer ones are joined.
SENT_LINKS = 1_000_000


def _decoded_ends(begins: np.ndarray, stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from coarse spans and the tokens' decoded lengths, all in bytes.

    A cut is certain where a token begins behind all earlier ones and the last
    of them covers something. Between such cuts lengths are added up.
    """
    behind = np.maximum.accumulate(stops)
    certain = np.append(True, (begins[1:] >= behind[:-1]) & (stops[:-1] > begins[:-1]))[: len(begins)]
    before = np.cumsum(sizes) - sizes
    first = np.flatnonzero(certain)[np.cumsum(certain) - 1]
    return begins[first] + before - before[first] + sizes


class Alignment:
    """Tokens of two tokenizers by the parts of a text.

    ``first`` is a byte-level BPE file of the ``tokenizers`` library and
    ``second`` a sentencepiece model that puts a space before a text and spells
    unknown characters in bytes. Neither joins a word with white space behind
    it, so words that come again need not be encoded again. Texts with other
    white space than spaces, tabs and line feeds are encoded as a whole.
    """

    _made: dict[tuple[str, str], Alignment] = {}

    def __init__(self, first: str, second: str):
        letters = _byte_alphabet()
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        added = {token["id"] for token in json.loads(self.first.to_str())["added_tokens"]}
        tokens = [self.first.id_to_token(n) for n in range(self.first.get_vocab_size())]
        self.first_bytes = [b"" if n in added else bytes(map(letters.__getitem__, token)) for n, token in enumerate(tokens)]
        self.width = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(n) for n in range(self.width)]
        if json.loads(self.first.to_str())["pre_tokenizer"]["type"] != "ByteLevel" or any(re.search(rf"[^▁\n\t][▁\n\t]|[{_LATIN}][.,]", piece) for piece in pieces):
            raise ValueError("tokenizers that join words with what is behind them are not supported")
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.first_sizes, self.second_sizes = (np.array([len(token) for token in side]) for side in (self.first_bytes, self.second_bytes))
        self.names = [str(n) for n in range(max(len(tokens), self.width))]
        self._forget()

    @classmethod
    def of(cls, first: str, second: str) -> Alignment:
        """The alignment of this Python worker, kept between tasks."""
        if (first, second) not in cls._made:
            cls._made[first, second] = cls(first, second)
        return cls._made[first, second]

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.sizes, self.links, self.bounds = array("q"), array("q"), array("q", [0])

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids of a text behind a space, each with the ends of the tokens in bytes; None if either leaves other bytes."""
        body = f" {text}".encode()
        found = self.first.encode(f" {text}", add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        pieces = self.second.encode(text, return_type="proto").pieces
        b = np.array([piece.id for piece in pieces], np.int64)
        if b"".join(map(self.first_bytes.__getitem__, a.tolist())) != body or b"".join(map(self.second_bytes.__getitem__, b.tolist())) != body:
            return None
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        if len(body) > len(text) + 1:
            spans = np.append(np.flatnonzero((np.frombuffer(body, np.uint8) & 0xC0) != 0x80), len(body))[spans]
        begins = np.array([piece.begin for piece in pieces], np.int64) + 1
        begins[:1] = 0  # the space before the text
        stops = np.array([piece.end for piece in pieces], np.int64) + 1
        return a, _decoded_ends(*spans.T, self.first_sizes[a]), b, _decoded_ends(begins, stops, self.second_sizes[b])

    def _learn(self, parts: list[str], before: str = "a") -> None:
        """Align parts of texts, encoded at once behind a word, or one whole text; halves the list until parts whose bytes change stand alone."""
        found = self.tokens(before + "".join(parts) if before else parts[0][1:])
        if found is None and len(parts) > 1:
            self._learn(parts[: len(parts) // 2], before)
            self._learn(parts[len(parts) // 2 :], before)
            return
        if found is None:
            self._store(parts[0], None, (0, 0, 0), [])
            return
        a, a_ends, b, b_ends = found
        cuts = np.union1d(a_ends, b_ends)  # each stretch between two cuts is the overlap of two tokens
        links = a[np.searchsorted(a_ends, cuts)] * self.width + b[np.searchsorted(b_ends, cuts)]
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_bounds, b_bounds = ([0, *(np.searchsorted(ends, shared) + 1).tolist()] for ends in (a_ends, b_ends))
        a_names, b_names = ([self.names[n] for n in ids.tolist()] for ids in (a, b))
        groups = [f"{','.join(a_names[i:j])}|{','.join(b_names[k:m])}" for i, j, k, m in zip(a_bounds, a_bounds[1:], b_bounds, b_bounds[1:])]
        ends = np.cumsum([len(before) + bool(before), *(len(part.encode()) for part in parts)])
        bounds = [np.searchsorted(of, ends, "right").tolist() for of in (a_ends, b_ends, shared, cuts)]
        for k, part in enumerate(parts):
            (a0, a1), (b0, b1), (g0, g1), (l0, l1) = ((of[k], of[k + 1]) for of in bounds)
            self._store(part, ";".join(groups[g0:g1]), (a1 - a0, b1 - b0, g1 - g0), links[l0:l1].tolist())

    def _store(self, part: str, groups: str | None, sizes: tuple[int, int, int], links: list[int]) -> None:
        self.places[part] = len(self.groups)
        self.groups.append(groups)
        self.sizes.extend(sizes)
        self.links.extend(links)
        self.bounds.append(len(self.links))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Align whole texts.

        Returns for each text its numbers of first tokens, second tokens and
        groups, and the groups as text; then all texts' distinct links: the
        text's place, the link and how often the text has it.
        """
        whole = {f" {text}" for text in texts if text and _OTHER_SPACE.search(text)}
        parts = [[] if not text else [f" {text}"] if f" {text}" in whole else _PART.findall(f" {text}") for text in texts]
        new = set(chain.from_iterable(parts)).difference(self.places)
        if len(self.places) + len(new) > _REMEMBERED or len(self.links) > _LINKS_REMEMBERED:
            self._forget()
            new = set(chain.from_iterable(parts))
        for part in new & whole:
            self._learn([part], "")
        last = {part for part in new - whole if part in ",." or part.isspace()}  # a part may follow a word, but nothing these
        for part in last:
            self._learn([part])
        joined = list(new - whole - last)
        for at in range(0, len(joined), _PARTS_AT_ONCE):
            self._learn(joined[at : at + _PARTS_AT_ONCE])
        places = [list(map(self.places.__getitem__, own)) for own in parts]
        groups = [[self.groups[k] for k in own] for own in places]
        intact = [None not in own for own in groups]
        groups = [";".join(own) if all_bytes else "" for own, all_bytes in zip(groups, intact)]
        owner = np.repeat(np.arange(len(texts)), [len(own) if all_bytes else 0 for own, all_bytes in zip(places, intact)])
        place = np.fromiter(chain.from_iterable(own for own, all_bytes in zip(places, intact) if all_bytes), np.int64, len(owner))
        sizes = np.zeros((len(texts), 3), np.int64)
        known = np.array(self.sizes, np.int64).reshape(-1, 3)
        for column in range(3):
            sizes[:, column] = np.bincount(owner, known[place, column], len(texts))
        bounds = np.array(self.bounds, np.int64)
        count = bounds[place + 1] - bounds[place]
        at = np.arange(count.sum()) + np.repeat(bounds[place] - np.cumsum(count) + count, count)
        span = len(self.first_bytes) * self.width
        keys, times = np.unique(np.repeat(owner, count) * span + np.array(self.links, np.int64)[at], return_counts=True)
        return sizes, groups, keys // span, keys % span, times


_ALIGNED = "row long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"


def align_tokens(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every whole text, read behind one space.

    Returns for each row ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``, the numbers of tokens of either side, of groups between places
    where both end a token, and of overlapping pairs; ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``; and the distinct ``links``, as (first id) * (size of
    the second vocabulary) + (second id), with their ``times`` in the text. A
    text that is null or empty, or whose bytes a tokenizer changes, has none.
    """

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignment = Alignment.of(first, second)
        for batch in batches:
            texts, low, size = batch.column(1).to_pylist(), 0, 0
            for high, text in enumerate(texts, 1):
                size += len(text or "")
                if size > _LETTERS_AT_ONCE or high == len(texts):
                    sizes, groups, owner, links, times = alignment.align(texts[low:high])
                    bounds = pa.array(np.searchsorted(owner, np.arange(high - low + 1)), pa.int32())
                    lists = [pa.ListArray.from_arrays(bounds, pa.array(v, kind)) for v, kind in ((links, pa.int64()), (times, pa.int32()))]
                    counts = [*sizes.T, sizes[:, 0] + sizes[:, 1] - sizes[:, 2]]
                    columns = [batch.column(0).slice(low, high - low), *(pa.array(np.ascontiguousarray(c)) for c in counts), pa.array(groups, pa.string()), *lists]
                    yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])
                    low, size = high, 0

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(aligned, _ALIGNED.replace("row long", f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"))


def link_counts(aligned: DataFrame, width: int) -> DataFrame:
    """In how many rows each link occurs, and whether no other link of its first id has more: ``link``, ``docs``, ``best``.

    ``width`` is the size of the second vocabulary, which bounds the links of one id.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    counts = counts.withColumn("first", F.floor(F.col("link") / width))
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(most, "first").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, sent_links: int = SENT_LINKS) -> DataFrame:
    """Add to each row ``n_best``, how many of its links are the best of their first id, and ``count_sum``, the sum of their counts.

    The counts of at most ``sent_links`` links, the most frequent, go to every
    task. Rows are joined with the counts of rarer links, if there are any.
    Both inputs are read several times and should be stored tables.
    """
    spark = aligned.sparkSession
    level = F.floor(F.log2("docs") * 8)
    sizes = {row[0]: row[1] for row in counts.groupBy(level).count().collect()}  # a few hundred levels at most
    least, total = None, 0
    for at in sorted(sizes, reverse=True):
        total += sizes[at]
        if total > sent_links:
            break
        least = at
    rest = sum(sizes.values()) > sent_links
    sent = counts.where(level >= least if least is not None else F.lit(False)).toArrow()
    order = np.argsort(sent["link"].to_numpy())
    known = spark.sparkContext.broadcast([sent[name].to_numpy()[order] for name in ("link", "docs", "best")])
    names = [name for name in aligned.columns if name not in ("links", "times")]

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, docs, best = (np.append(column, 0) for column in known.value)
        for batch in batches:
            lists = batch.column("links")
            links, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("links", "times"))
            bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            at = np.searchsorted(link[:-1], links)
            hit = (link[at] == links) & (at < len(link) - 1)
            sums = [np.diff(np.concatenate(([0], np.cumsum(v * times * hit)))[bounds]) for v in (best[at].astype(np.int64), docs[at])]
            missing = np.concatenate(([0], np.cumsum(~hit)))[bounds]
            rare = [pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(v[~hit])) for v in (links, times)]
            columns = [*(batch.column(name) for name in names), *map(pa.array, sums), *rare]
            yield pa.record_batch(columns, [*names, "n_best", "count_sum", "rare_links", "rare_times"])

    longs = ArrayType(LongType())
    kinds = aligned.select(*names).schema.add("n_best", "long").add("count_sum", "long").add("rare_links", longs).add("rare_times", longs)
    rows = aligned.mapInArrow(scored, kinds)
    if not rest:
        return rows.drop("rare_links", "rare_times")
    rows = sinks.write_mart(rows.withColumn("_row", F.monotonically_increasing_id()), sinks.run_dir(spark, "scored-links"))
    rare = rows.select("_row", F.explode(F.arrays_zip("rare_links", "rare_times")).alias("of")).select("_row", F.col("of.rare_links").alias("link"), F.col("of.rare_times").alias("times"))
    rare = rare.join(counts, "link").groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("docs") * F.col("times")).alias("_sum"))
    both = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return rows.join(rare, "_row", "left").select(*names, both("n_best", "_best"), both("count_sum", "_sum"))


def second_vocabulary(path: str) -> int:
    """The number of pieces of a sentencepiece model."""
    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()


def default_tokenizers() -> tuple[str, str]:
    """The two tokenizers compared by default, in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
