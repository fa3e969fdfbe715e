"""License notices in texts, retrieved by MinHash over overlapping windows and verified by containment."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.arrays import utf8_bytes
from clickflow.llm.licenses import NOTICES

SHINGLE_WORDS = 5

#: ASCII letters in lower case, digits and all bytes of other characters make words; the rest separates them.
_WORDS = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

#: A tag names a license or an expression of several.
_ID = rb"[(]*[A-Za-z0-9][A-Za-z0-9.+-]*[)]*"
_TAG = re.compile(rb"(?i:SPDX-License-Identifier:)[ \t]*(" + _ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + _ID + rb")*)")
_TAGGED = re.compile(r"(?:\bWITH\s+\S+)|\b(?:AND|OR)\b(?=\s)|([A-Za-z0-9][A-Za-z0-9.+-]*)")
_OLD_NAME = re.compile(r"([AL]?GPL-\d\.\d)(\+?)")

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def tagged_licenses(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Licenses named by SPDX tags, with the bounds of the tag. Exceptions to a license are not licenses."""
    for tag in _TAG.finditer(text):
        for name in filter(None, _TAGGED.findall(tag[1].decode())):
            name = name.rstrip(".-")
            if old := _OLD_NAME.fullmatch(name):
                name = old[1] + ("-or-later" if old[2] else "-only")
            if name not in ("NONE", "NOASSERTION"):
                yield name, *tag.span()


class NoticeIndex:
    """Notices indexed by MinHash bands.

    A window has as many shingles as a notice and windows begin every eighth
    of that, so the best window on a true match shares at least 0.6 of all
    shingles that it and the notice have, even with a fifth of the notice
    changed. ``bands`` bands of ``rows`` values then collide with probability
    1 - (1 - 0.6^rows)^bands: 0.9992 for 16 bands of 2.
    """

    def __init__(self, notices: Mapping[str, Sequence[str]], bands: int = 16, rows: int = 2):
        self.bands, self.rows = bands, rows
        self.factors = np.random.default_rng(11).integers(1, 1 << 63, (bands * rows, 1)).astype(np.uint64) | np.uint64(1)
        self.words: dict[bytes, int] = {}
        self.notices: list[tuple[str, np.ndarray]] = []
        for name in sorted(notices):
            for text in notices[name]:
                words = text.encode().translate(_WORDS).split()
                if len(words) < SHINGLE_WORDS:
                    raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words: {text!r}")
                ids = [self.words.setdefault(word, len(self.words) + 1) for word in words]
                self.notices.append((name, np.unique(self.shingles(np.array(ids)))))
        self.known = np.unique(np.concatenate([shingles for _, shingles in self.notices]))
        self.sizes = sorted({len(shingles) for _, shingles in self.notices})
        self.buckets: dict[tuple[int, int, int], list[int]] = {}
        for index, (_, shingles) in enumerate(self.notices):
            for band, key in enumerate(self.band_keys(shingles)):
                self.buckets.setdefault((len(shingles), band, key), []).append(index)

    @staticmethod
    def shingles(ids: np.ndarray) -> np.ndarray:
        """A hash of each run of five words; one with a word that no notice has is told apart by its place only."""
        count = len(ids) - SHINGLE_WORDS + 1
        code, whole = np.zeros(count, np.uint64), np.ones(count, bool)
        for k in range(SHINGLE_WORDS):
            part = ids[k : k + count]
            code = _mixed(code + part.astype(np.uint64) + np.uint64(1))
            whole &= part > 0
        return np.where(whole, code | np.uint64(1), _mixed(np.arange(count, dtype=np.uint64) + np.uint64(1)) & ~np.uint64(1))

    def band_keys(self, shingles: np.ndarray) -> list[int]:
        least = _mixed(shingles * self.factors).min(axis=1)
        return [hash(tuple(band)) for band in least.reshape(self.bands, self.rows).tolist()]

    def matches(self, words: Sequence[bytes], containment: float) -> list[tuple[str, int, int, float]]:
        """Notices in a text: (name, first word, word behind the last, share of the notice's shingles)."""
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        seen = np.flatnonzero(ids)
        if len(seen) < SHINGLE_WORDS or not (seen[SHINGLE_WORDS - 1 :] - seen[: 1 - SHINGLE_WORDS] == SHINGLE_WORDS - 1).any():
            return []
        shingles = self.shingles(ids)
        hits = np.flatnonzero(np.isin(shingles, self.known))
        found: dict[tuple[int, int, int], float] = {}
        for size in self.sizes if len(hits) else ():
            step = max(1, size // 8)
            last = np.unique(hits // step)
            windows = np.unique((last[:, None] - np.arange(-(-size // step) + 1)).ravel())
            for start in (windows[windows >= 0] * step).tolist():
                window = shingles[start : start + size]
                keys = self.band_keys(window)
                for index in {i for band, key in enumerate(keys) for i in self.buckets.get((size, band, key), ())}:
                    low = max(0, start - step)
                    notice = self.notices[index][1]
                    inside = low + np.flatnonzero(np.isin(shingles[low : start + size + step], notice))
                    share = len(np.unique(shingles[inside])) / len(notice)
                    if share >= containment:
                        found[index, int(inside[0]), int(inside[-1]) + SHINGLE_WORDS] = share
        best: list[tuple[str, int, int, float]] = []
        held = lambda x: round(x[1] * len(self.notices[x[0][0]][1]))
        for (index, first, end), share in sorted(found.items(), key=lambda x: (-held(x), -x[1], x[0])):
            if all(end <= b[1] or first >= b[2] for b in best):  # of overlapping notices the one with most of its wording counts
                best.append((self.notices[index][0], first, end, share))
        return sorted(best, key=lambda match: match[1])


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Find license notices in whole texts; case, punctuation and line breaks do not matter.

    Takes ``doc_id`` and ``text``. Returns a row for each notice found:
    ``doc_id``, ``license``, ``start`` and ``end`` (character offsets of the
    words matched) and ``containment``, the share of the notice's five-word
    shingles that the place holds. Of overlapping notices the one is reported
    of which the place holds most shingles, then the largest share. Each
    license in an SPDX tag gives a row with the tag's place. Texts without a notice, empty and null ones give no row.
    """

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(1))
            raw, bounds = data.tobytes(), bounds.tolist()
            data = raw.translate(_WORDS)
            rows: list[int] = []
            found: list[tuple[str, int, int, float]] = []
            for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if b"spdx" in data[a:b]:
                    for name, first, end in tagged_licenses(raw[a:b]):
                        rows.append(row)
                        found.append((name, len(raw[a : a + first].decode()), len(raw[a : a + end].decode()), 1.0))
                if matches := index.matches(data[a:b].split(), containment):
                    spans = [word.span() for word in re.finditer(rb"[^ ]+", data[a:b])]
                    chars = lambda end: len(raw[a : a + end].decode(errors="ignore"))
                    for name, first, end, share in matches:
                        rows.append(row)
                        found.append((name, chars(spans[first][0]), chars(spans[end - 1][1]), share))
            names, starts, ends, shares = zip(*found) if found else ((), (), (), ())
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(shares, pa.float64())],
                ["doc_id", "license", "start", "end", "containment"],
            )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"doc_id {kind}, license string, start long, end long, containment double")
