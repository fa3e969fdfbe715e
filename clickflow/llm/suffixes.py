"""Suffix arrays and common prefixes of byte strings in numpy."""

from __future__ import annotations

import numpy as np

_WORD = 8


def _words(text: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes that begin at each place, as an integer; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(_WORD, np.uint8)])
    return np.ndarray(len(text), kind, padded, strides=(1,))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in lexicographic order, by Larsson-Sadakane refinement.

    Suffixes are sorted by their first eight bytes. Then groups that are still
    equal are sorted by the rank of what follows, which doubles the length
    compared each time; groups that are settled are not touched again.
    """
    first = _words(text, ">u8").astype(np.uint64)
    order = np.argsort(first, kind="stable")
    ordered = first[order]
    starts = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(text) else np.zeros(0, bool)
    rank = np.zeros(len(text) + 1, np.int64)  # the empty suffix has rank 0
    group = np.maximum.accumulate(np.where(starts, np.arange(len(text)), 0)) + 1
    rank[order] = group
    length = _WORD
    open_places = np.flatnonzero(~(starts & np.append(starts[1:], True)))
    while len(open_places):
        suffixes = order[open_places]
        follows = rank[np.minimum(suffixes + length, len(text))]
        key = (rank[suffixes] << 32) | follows
        inner = np.argsort(key, kind="stable")
        suffixes, key = suffixes[inner], key[inner]
        order[open_places] = suffixes
        starts = np.concatenate(([True], key[1:] != key[:-1]))
        group = open_places[np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))] + 1
        rank[suffixes] = group
        open_places = open_places[~(starts & np.append(starts[1:], True))]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes, up to ``limit``, that each suffix in ``order`` shares with the one before it, by Kasai's rule.

    If a suffix shares h bytes with its neighbour, the suffix one place on
    shares at least h - 1 with its own. The text is cut into rows, and all
    rows advance together, each place beginning with what the last one left.
    """
    count = len(text)
    neighbour = np.full(count, -1, np.int64)
    neighbour[order[1:]] = order[:-1]
    words = _words(np.concatenate([text, np.zeros(limit + _WORD, np.uint8)]), "<u8")
    shared = np.zeros(count, np.int64)
    width = max(limit, int(np.sqrt(count)) // 8)
    heads = np.arange(0, count, width)
    left = np.zeros(len(heads), np.int64)
    for step in range(width):
        places = heads + step
        if len(places) and places[-1] >= count:
            places, heads, left = places[:-1], heads[:-1], left[:-1]
        other = neighbour[places]
        got = np.where(other >= 0, np.maximum(left - 1, 0), 0)
        active = np.flatnonzero((other >= 0) & (got < limit))
        while len(active):
            differ = words[places[active] + got[active]] ^ words[other[active] + got[active]]
            equal = np.bitwise_count((differ & -differ) - np.uint64(1)) // 8  # low bytes without a difference
            got[active] += np.where(differ == 0, _WORD, equal)
            active = active[(differ == 0) & (got[active] < limit)]
        got = np.minimum(got, np.minimum(limit, count - np.maximum(places, other)))
        shared[places] = left = got
    return shared[order]
