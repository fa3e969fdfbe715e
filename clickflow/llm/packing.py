"""Packing of token sequences of fixed length by exact complements.

Documents are cut into pieces of at most ``capacity`` tokens. How pieces are
combined depends on their lengths alone, so the plan is made on the number of
pieces of each length: a gap is filled by one, two or three available lengths
that sum to it exactly, and only where none do by the longest that fits.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import ranks
from clickflow.llm.arrays import utf8_bytes

#: Words whose ids a Python worker remembers.
_REMEMBERED = 400_000


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones stand for themselves, the rest follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenEncoder:
    """Token ids of whole texts as packed 32-bit integers, by a byte-level BPE file of the ``tokenizers`` library.

    The file's vocabulary is run by tiktoken, which gives the same ids in a
    third of the time. Such a tokenizer never joins a word with the space
    behind it, so a text can be encoded word by word and a word that comes
    again need not be encoded again. Texts in which a space is followed by
    more white space, where that rule has exceptions, are encoded as a whole.
    The file's added tokens, such as an end mark, have their own ids wherever a
    text holds them literally.
    """

    #: How byte-level BPE splits a text before it merges bytes.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    _made: dict[str, TokenEncoder] = {}

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        added, letters = {token["content"]: token["id"] for token in stored["added_tokens"]}, _byte_alphabet()
        if any(token[rule] for token in stored["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        ranks = {bytes(map(letters.__getitem__, token)): n for token, n in stored["model"]["vocab"].items() if token not in added}
        self.added = {token: array("I", [n]).tobytes() for token, n in added.items()}
        self.between = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        self.merge = tiktoken.Encoding(os.path.basename(path), pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ids: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> TokenEncoder:
        """The encoder of this Python worker, kept between tasks."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _packed(self, text: str) -> bytes:
        return array("I", self.merge(text)).tobytes()

    def encode(self, text: str) -> bytes:
        parts = self.between.split(text)  # every second one is an added token
        return b"".join(self.added[part] if k % 2 else self._ordinary(part) for k, part in enumerate(parts))

    def _ordinary(self, text: str) -> bytes:
        if re.search(r" \s", text):
            return self._packed(text)
        head, *rest = text.split(" ")
        new = {*rest}.difference(self.ids)
        if len(self.ids) + len(new) > _REMEMBERED:
            self.ids, new = {}, {*rest}
        for word in new:
            self.ids[word] = self._packed(f" {word}")
        return self._packed(head) + b"".join(map(self.ids.__getitem__, rest))


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every whole document and its end mark, cut into pieces of at most ``capacity``.

    Takes ``doc_id`` and ``text`` (null: empty). Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids`` (packed little-endian 32-bit integers). Only longer
    documents are cut, and only their first piece is shorter than the rest.
    ``tokenizer_path`` must exist on every executor.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.of(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(1))
            data, bounds = data.tobytes(), bounds.tolist()
            rows, places, starts, pieces, size = [], [], [], [], 0
            for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                ids = encoder.encode(data[a:b].decode()) + end
                count = len(ids) // 4
                edges = [0, *range(count % capacity or capacity, count + 1, capacity)]
                for place, (low, high) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    places.append(place)
                    starts.append(low)
                    pieces.append(ids[4 * low : 4 * high])
                size += len(ids)
                if size > 1 << 24 or row == len(bounds) - 2:
                    columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(starts, pa.int64())]
                    yield pa.record_batch([*columns, pa.array([len(p) // 4 for p in pieces], pa.int32()), pa.array(pieces, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
                    rows, places, starts, pieces, size = [], [], [], [], 0

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length int, ids binary")


def _exact(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first; None if there are none."""
    if free[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        high = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        fits = high[(free[high] > 0) & (free[total - high] > (high * 2 == total))]
        return [int(fits[0]), int(total - fits[0])] if len(fits) else None

    if found := pair(gap, gap):
        return found
    for high in np.flatnonzero(free[: gap - 1])[::-1].tolist():
        if high * 3 < gap:
            return None
        free[high] -= 1
        found = pair(gap - high, high)
        free[high] += 1
        if found:
            return [high, *found]
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combine pieces into sequences: lists of lengths, each with the number of sequences filled that way.

    ``counts[n]`` is the number of pieces of length n, up to the capacity.
    The longest piece left opens a sequence. Every step uses up a length, so
    the plan has few more entries than there are lengths.
    """
    left, capacity, plan = counts.copy(), len(counts) - 1, []
    while (lengths := np.flatnonzero(left)).size:
        free, filled = left.copy(), [int(lengths[-1])]
        free[filled[0]] -= 1
        while gap := capacity - sum(filled):
            if found := _exact(free, gap):
                filled += found
                break
            fitting = np.flatnonzero(free[: gap + 1])
            if not len(fitting):
                break
            filled.append(int(fitting[-1]))
            free[fitting[-1]] -= 1
        need = np.bincount(filled, minlength=capacity + 1)
        times = int((left[need > 0] // need[need > 0]).min())
        left -= need * times
        plan.append((filled, times))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens: adds ``sequence_id`` and ``offset``.

    Lengths lie between 1 and the capacity. All other columns are kept.
    Offsets in a sequence follow each other without a gap from 0. Only the
    number of pieces of each length, at most ``capacity`` values, reaches the
    driver, and the plan sent back has a few entries for each length. Pieces
    of one length are interchangeable: each takes the place with the number
    that it has among them. An empty table stays empty.
    """
    placed = ranks.number_within(pieces, length, "_rank")
    counts = np.zeros(capacity + 1, np.int64)
    for row in placed.groupBy(length).count().collect():
        if row[0] is None or not 0 < row[0] <= capacity:
            raise ValueError(f"a piece of length {row[0]} does not fit a capacity of {capacity}")
        counts[row[0]] = row[1]
    slots, used, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan_sequences(counts):
        offset = 0
        for size in lengths:
            slots.append((size, used[size], sequences, offset))
            used[size] += times
            offset += size
        sequences += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    by_length = np.searchsorted(slots[:, 0], np.arange(capacity + 2))

    def seated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(length).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            slot = np.empty(len(size), np.int64)
            for n in np.unique(size):
                own = size == n
                first, last = by_length[n], by_length[n + 1]
                slot[own] = first + np.searchsorted(slots[first:last, 1], rank[own], "right") - 1
            sequence = slots[slot, 2] + rank - slots[slot, 1]
            kept = [batch.column(name) for name in columns]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(slots[slot, 3])], [*columns, "sequence_id", "offset"])

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return placed.select(*columns, "_rank").mapInArrow(seated, schema)
