"""Spelling variants of one letter, found in a trie of letter-group counts.

A word is described by how often it has the letters of each group. One added,
missing or replaced letter raises at most one of these counts by one and lowers
at most one by one. Words are therefore arranged in a trie with a level for
each group, and a depth-first search follows a word's own counts with a budget
of one surplus and one deficit. The words it reaches are compared letter by
letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources import sinks

#: Letters of each level of the trie, those that tell most words apart first. The last level has all other letters.
LETTER_GROUPS = ("e", "a", "i", "n", "r", "t", "s", "o", "ul", "dk", "cw", "mg", "hpx", "bfz")
#: The upper levels decide which task searches a part of the trie.
_SHARED_LEVELS = 5
_MOST = 4095  # a longer run of one letter counts as this many there

#: Every letter in lower case (A-Z only) and a space for all else, by Latin-1 code.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_GROUP = np.full(256, len(LETTER_GROUPS))
for _level, _group in enumerate(LETTER_GROUPS):
    _GROUP[list(_group.encode())] = _level

_WORDS_AT_ONCE = 1 << 20
_PAIRS_AT_ONCE = 1 << 11


def split_words(text: str) -> list[bytes]:
    """All runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the one text column of ``docs``: columns ``word`` and ``n``."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stored() -> pa.RecordBatch:
            return pa.record_batch([pa.array([word.decode("latin-1") for word in counts]), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(split_words(text or ""))
                if len(counts) > _WORDS_AT_ONCE:
                    yield stored()
                    counts.clear()
        if counts:
            yield stored()

    return docs.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_counts(words: list[bytes]) -> np.ndarray:
    """A row for each word with its number of letters in each group."""
    groups = len(LETTER_GROUPS) + 1
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return np.bincount(owner * groups + _GROUP[np.frombuffer(b"".join(words), np.uint8)], minlength=len(words) * groups).reshape(-1, groups)


def _ends(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and the last eight letters of each word as numbers, the outermost lowest, and its length."""
    heads = np.array([int.from_bytes(word[:8], "little") for word in words], np.uint64)
    tails = np.array([int.from_bytes(word[-8:], "big") for word in words], np.uint64)
    return heads, tails, np.array([len(word) for word in words])


def _equal_letters(differ: np.ndarray) -> np.ndarray:
    """How many low bytes of each number are zero."""
    return np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3


def _steps() -> np.ndarray:
    """How far another word's shared levels can be off, one of each pair of opposite ways, the word's own place first."""
    unit = np.eye(_SHARED_LEVELS, dtype=np.int64)
    swaps = [unit[a] - unit[b] for a in range(_SHARED_LEVELS) for b in range(a + 1, _SHARED_LEVELS)]
    return np.array([np.zeros(_SHARED_LEVELS, np.int64), *unit, *swaps])


def _one_edit(a: bytes, b: bytes) -> bool:
    """Whether two words differ by one added, missing or replaced letter."""
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[at + 1 :] == b[at + 1 :] or a[at + 1 :] == b[at:] or a[at:] == b[at + 1 :])


class WordTrie:
    """Words arranged by their letter-group counts."""

    def __init__(self, words: list[bytes]):
        counts = group_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        self.counts = counts[self.order]
        self.words = [words[k] for k in self.order.tolist()]
        self.ends = _ends(self.words)

    def near(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given word and a word of the trie one edit apart, by their places in the two lists."""
        self.asked, self.asked_words, self.asked_ends, self.found = group_counts(words), words, _ends(words), []
        if len(words) and len(self.order):
            self._visit(0, 0, len(self.order), np.arange(len(words)), np.ones(len(words), bool), np.ones(len(words), bool))
        pairs = np.array(self.found, np.int64).reshape(-1, 2)
        return pairs[:, 0], self.order[pairs[:, 1]]

    def _visit(self, level: int, low: int, high: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        """Search the words between two places, which agree on the levels above, for the words that can still reach them."""
        if level == self.counts.shape[1] or (high - low) * len(who) <= _PAIRS_AT_ONCE:
            for at in range(0, len(who), max(1, _PAIRS_AT_ONCE // (high - low))):
                self._compare(low, high, who[at : at + max(1, _PAIRS_AT_ONCE // (high - low))])
            return
        column, own = self.counts[low:high, level], self.asked[who, level]
        bounds = [low, *(np.flatnonzero(np.diff(column)) + low + 1).tolist(), high]
        for start, end in zip(bounds, bounds[1:]):
            more = self.counts[start, level] - own
            fits = (more == 0) | ((more == 1) & surplus) | ((more == -1) & deficit)
            if fits.any():
                self._visit(level + 1, start, end, who[fits], (surplus & (more != 1))[fits], (deficit & (more != -1))[fits])

    def _compare(self, low: int, high: int, who: np.ndarray) -> None:
        """Compare the letters of each word between two places with each of the words asked for.

        Words one edit apart agree before and behind it. How many letters agree
        is counted over the first and the last eight; pairs that agree in all of
        either, and those that remain, are compared as a whole.
        """
        asked = [column[who, None] for column in self.asked_ends]
        heads, tails, sizes = (column[low:high] for column in self.ends)
        same_head, same_tail = _equal_letters(asked[0] ^ heads), _equal_letters(asked[1] ^ tails)
        near = (same_head == 8) | (same_tail == 8) | (same_head + same_tail + 1 >= np.maximum(asked[2], sizes))
        row, place = np.nonzero(near)
        for a, p in zip(who[row].tolist(), (place + low).tolist()):
            if _one_edit(self.asked_words[a], self.words[p]):
                self.found.append((a, p))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one letter apart, in both directions: ``word``, ``near`` and the latter's count ``near_n``.

    A part of the trie below its first levels is searched by one task. Every
    word belongs to one part and visits those its budget reaches; of two parts
    that reach each other only one is visited. A task holds the words that
    belong to one part and takes visitors batch by batch.
    """
    steps = _steps()
    scale = (_MOST + 1) ** np.arange(_SHARED_LEVELS)

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = group_counts([word.encode("latin-1") for word in batch.column(0).to_pylist()])
            places = np.minimum(counts[:, :_SHARED_LEVELS], _MOST)[:, None] + steps
            row, step = np.nonzero(((places >= 0) & (places <= _MOST)).all(axis=2))
            columns = [pa.array(places[row, step] @ scale), pa.array(step > 0), *(column.take(pa.array(row)) for column in batch.columns)]
            yield pa.record_batch(columns, ["part", "visits", "word", "n"])

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, trie = [], None, None
        for batch in batches:
            parts, visits = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            bounds = np.flatnonzero((np.diff(parts) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            for low, high in zip([0, *bounds.tolist()], [*bounds.tolist(), len(parts)] if len(parts) else []):
                rows = batch.slice(low, high - low).select(["word", "n"])
                if parts[low] != part:
                    if held:
                        yield from own_pairs(held)
                    held, part, trie = [], parts[low], None
                if not visits[low]:
                    held.append(rows)
                elif held:
                    if trie is None:
                        members = pa.Table.from_batches(held).combine_chunks()
                        trie = WordTrie(encoded(members))
                    asked, place = trie.near(encoded(rows))
                    yield linked(rows, members, asked, place)
                    yield linked(members, rows, place, asked)
        if held:
            yield from own_pairs(held)

    def encoded(rows) -> list[bytes]:
        return [word.encode("latin-1") for word in rows.column("word").to_pylist()]

    def own_pairs(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = pa.Table.from_batches(held).combine_chunks()
        words = encoded(members)
        yield linked(members, members, *WordTrie(words).near(words))

    def linked(left, right, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        pick = lambda rows, name, at: pa.chunked_array([rows.column(name)] if isinstance(rows, pa.RecordBatch) else rows.column(name).chunks, pa.string() if name == "word" else pa.int64()).take(pa.array(at)).combine_chunks()
        return pa.record_batch([pick(left, "word", a), pick(right, "word", b), pick(right, "n", b)], ["word", "near", "near_n"])

    visits = words.select("word", "n").mapInArrow(sent, "part long, visits boolean, word string, n long")
    visits = visits.repartition("part").sortWithinPartitions("part", "visits")
    return visits.mapInArrow(searched, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text_column: str = "text", least_letters: int = 5, least_count: int = 3, dominance: float = 2.0) -> DataFrame:
    """Group the words of all texts with the usual spelling that they vary.

    Words are runs of Latin letters (see :func:`split_words`) with
    ``least_letters`` letters that occur ``least_count`` times overall; a null
    text has none. Returns for each ``word``: its ``form``, the near word
    with the largest count if that is at least ``dominance`` times its own
    (ties: the first in code point order), else null; its ``root``, the last
    of the chain of forms; its count ``n``; ``n_near``, the number of near
    words; and ``form_n``. Other columns are ignored, and a table without
    words gives an empty result.
    """
    spark = docs.sparkSession
    words = word_counts(docs.select(F.col(text_column).alias("text"))).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = sinks.write_mart(words, sinks.run_dir(spark, "words"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= dominance * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    forms = sinks.write_mart(forms, sinks.run_dir(spark, "forms"))
    roots = last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word until it has none; each pass doubles the steps taken.

    Counts grow along a chain, so there are no circles.
    """
    spark = forms.sparkSession
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        forms = sinks.write_mart(forms, sinks.run_dir(spark, "roots"))
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")
