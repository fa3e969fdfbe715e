"""Language identification by prediction by partial matching.

For every language a tree of byte contexts predicts the next byte of a text:
the longest known context gives its counts, and an escape passes what it has
not seen on to the next shorter one. A text's exact code length in bits under
each language's frozen statistics says how well that language explains it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.arrays import utf8_bytes

UNDETERMINED = "und"

_BYTES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Frozen statistics, as tables that numpy can look up for many bytes at once.

    A state is a known context. ``steps[d]`` leads from a state of at most d
    bytes, by the byte before it, to the longest known context of up to d + 1
    bytes; ``bits`` has the code length of each symbol after each final state,
    a column for each language.
    """

    languages: tuple[str, ...]
    symbols: np.ndarray
    steps: tuple[np.ndarray, ...]
    bits: np.ndarray

    @property
    def order(self) -> int:
        return len(self.steps)

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each text under each language; every text begins with ``order`` zero bytes, which cost nothing."""
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        width = len(self.symbols_used)
        for low in range(self.order, len(data), _BYTES_AT_ONCE):
            high = min(low + _BYTES_AT_ONCE, len(data))
            symbol = self.symbols[data[low - self.order : high]]
            state = np.zeros(high - low, np.int32)
            for back, step in enumerate(self.steps, 1):
                state = step[state * width + symbol[self.order - back : len(symbol) - back]]
            bits = self.bits[state * width + symbol[self.order :]]
            first = np.searchsorted(bounds, low, "right") - 1
            last = np.searchsorted(bounds, high, "left")
            texts = np.flatnonzero(np.diff(bounds[first : last + 1])) + first
            starts = np.maximum(bounds[texts] - low, 0)
            total[texts] += np.add.reduceat(bits, starts, axis=0, dtype=np.float64)
        return total

    @property
    def symbols_used(self) -> range:
        return range(int(self.symbols.max()) + 1)


def _padded(data: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``order`` zero bytes before each text."""
    return np.insert(data, np.repeat(bounds[:-1], order), 0), bounds + order * np.arange(len(bounds))


def training_counts(labelled: DataFrame, order: int, texts_per_language: int, counts_per_language: int) -> pa.Table:
    """How often each byte follows each context of ``order`` bytes, by language.

    Learns from at most ``texts_per_language`` whole texts of each language,
    chosen by a hash of their id, and keeps the ``counts_per_language`` most
    frequent counts of each; both bound what reaches the driver, and neither
    lets one language displace another.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("_place", F.row_number().over(by_hash))
    chosen = chosen.where(F.col("_place") <= texts_per_language).select("doc_id").distinct()
    texts = labelled.join(F.broadcast(chosen), "doc_id", "left_semi")  # at most texts_per_language ids of each language
    texts = texts.select("lang", "text")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _padded(*utf8_bytes(batch.column(1)), order)
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs.tolist()):
                codes = []
                for row in np.flatnonzero(langs == lang):
                    text = data[bounds[row] : bounds[row + 1]].astype(np.int64)
                    codes.append(sum(text[order - back : len(text) - back] << (8 * back) for back in range(order + 1)))
                codes, counts = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    counts = texts.mapInArrow(counted, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    return counts.withColumn("_place", F.row_number().over(by_count)).where(F.col("_place") <= counts_per_language).drop("_place").toArrow()


def _places_by_language(lang: np.ndarray, context: np.ndarray, n: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    """Each context's best place when every language orders its eligible contexts by frequency."""
    own = eligible[context]
    pairs, index = np.unique(lang[own] * len(eligible) + context[own], return_inverse=True)
    of, at = np.divmod(pairs, len(eligible))
    order = np.lexsort((at, -np.bincount(index, n[own], len(pairs)), of))
    best = np.full(len(eligible), np.iinfo(np.int64).max)
    np.minimum.at(best, at[order], np.arange(len(order)) - np.searchsorted(of, of[order]))
    return best


def train(
    labelled: DataFrame, order: int = 3, texts_per_language: int = 400, counts_per_language: int = 500_000, max_contexts: int = 20_000
) -> LanguageModel | None:
    """Fit a model on ``doc_id``, ``text`` and ``lang``; rows with a null or empty text or a null lang teach nothing.

    Statistics come from the bounded sample described in
    :func:`training_counts`; at each length ``max_contexts`` contexts are kept,
    every language's most frequent ones before any language's rarer ones. Returns None if there is nothing to learn from.
    """
    rows = training_counts(labelled.where("lang is not null and text != ''"), order, texts_per_language, counts_per_language)
    if not rows.num_rows:
        return None
    languages, lang = np.unique(rows["lang"].to_numpy().astype(str), return_inverse=True)
    code, n = rows["code"].to_numpy(), rows["n"].to_numpy()
    known = np.union1d(code & 255, [0])
    symbols = np.full(256, len(known), np.int32)
    symbols[known] = np.arange(len(known))
    width = len(known) + 1  # the last symbol stands for all bytes never seen
    unseen = 256 - len(known)
    shape = (width, len(languages))
    chance = np.full((1, *shape), 1 / 256)
    chance[:, -1] = max(unseen, 1) / 256
    chances, steps, contexts, offset = [], [], np.zeros(1, np.int64), 0
    for depth in range(order + 1):
        if depth:
            found, index = np.unique((code >> 8) & ((1 << 8 * depth) - 1), return_inverse=True)
            has_parent = np.isin(found & ((1 << 8 * (depth - 1)) - 1), contexts)
            keep = np.sort(np.lexsort((found, _places_by_language(lang, index, n, has_parent)))[: min(max_contexts, has_parent.sum())])
            parent = np.searchsorted(contexts, found[keep] & ((1 << 8 * (depth - 1)) - 1))
            size = offset + len(contexts)
            step = np.repeat(np.arange(size, dtype=np.int32)[:, None], width, axis=1)
            step[offset + parent, symbols[found[keep] >> 8 * (depth - 1)]] = size + np.arange(len(keep))
            steps.append(step.ravel())
            contexts, offset, shorter = found[keep], size, chance[parent]
        else:
            shorter = chance
        here = (code >> 8) & ((1 << 8 * depth) - 1)
        at = np.minimum(np.searchsorted(contexts, here), len(contexts) - 1)
        own = contexts[at] == here
        counts = np.zeros((len(contexts), *shape))
        np.add.at(counts, (at[own], symbols[code[own] & 255], lang[own]), n[own])
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        rest = np.where(counts > 0, 0, shorter)
        left = rest.sum(axis=1, keepdims=True)
        chance = np.where(total > 0, (counts + kinds * rest / left) / np.maximum(total + kinds, 1), shorter)
        chances.append(chance)
    bits = -np.log2(np.concatenate(chances))
    bits[:, -1] += np.log2(max(unseen, 1))
    bits[:, 0] = 0  # the zero bytes before each text
    return LanguageModel(tuple(languages.tolist()), symbols, tuple(steps), bits.reshape(-1, len(languages)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text from ``text`` alone.

    Returns the columns named in ``carry`` (an equal name gives way to the
    result), ``lang_pred`` (``und`` for a null text, one without a letter, or
    without a model), ``score`` (the language's share of the likelihood, 0 for
    ``und``) and ``bits_per_byte`` (the text's code length under that
    language, null for ``und``). Of equally good languages the alphabetically
    first is taken. Every row is returned, repeated ones too.
    """
    results = {"lang_pred": "string", "score": "double", "bits_per_byte": "double"}
    carried = [c for c in carry if c not in results]
    if model is None:
        unknown = [F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)]
        return docs.select(*carried, *[value.cast(kind).alias(name) for value, (name, kind) in zip(unknown, results.items())])
    frozen = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = frozen.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(0))
            bits = model.code_lengths(*_padded(data, bounds, model.order))
            known = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            least = bits.min(axis=1)
            share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            columns = [
                pa.array(names[np.where(known, bits.argmin(axis=1), len(names) - 1)], pa.string()),
                pa.array(np.where(known, share, 0.0)),
                pa.array(least / np.maximum(np.diff(bounds), 1), mask=~known),
            ]
            yield pa.record_batch([*batch.columns[2:], *columns], [*carried, *results])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = docs.select(*carried).schema
    for name, kind in results.items():
        schema = schema.add(name, kind)
    rows = docs.select(F.col("text").alias("_text"), has_letter.alias("_has_letter"), *carried)
    return rows.mapInArrow(predicted, schema)
