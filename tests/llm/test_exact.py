"""Exact duplicates against a plain grouping. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from clickflow.llm import exact


def plain_groups(pairs):
    groups = defaultdict(list)
    for doc_id, text in pairs:
        groups[(text or "").encode().lower()].append(doc_id)
    out = []
    for doc_id, text in pairs:
        body = (text or "").encode().lower()
        keep = max((d for d in groups[body] if d is not None), default=None)
        out.append((doc_id, keep, len(groups[body]), doc_id == keep, hashlib.sha256(body).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bits", [64, 3])  # with 3 bits nearly all fingerprints collide
def test_matches_plain_grouping(rows, bits):
    texts = [None, "", "A b", "a B", "a b ", "É", "é", "long " * 30_000, "LONG " * 30_000, *[f"text {k % 17}" for k in range(80)], *["hot"] * 60]
    pairs = [*enumerate(texts, -3), (5, texts[8]), (None, "A b"), (None, "alone")]
    docs = rows("doc_id long, text string, keep_id string, body int", *[(d, t, "x", 1) for d, t in pairs])
    found = exact.exact_duplicates(docs, fingerprint_bits=bits, hot_groups=5).collect()
    assert sorted([(*r[:4], r.text_sha256.hex()) for r in found], key=repr) == plain_groups(pairs)


def test_empty_table(rows):
    assert exact.exact_duplicates(rows("doc_id long, text string", (1, "x")).limit(0)).count() == 0


def test_filters_keep_and_merge_all_counts():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 3000, np.uint64, endpoint=False)
    prints[:500] = prints[500:1000]
    prints[1000:1200] = prints[1000] + np.arange(200, dtype=np.uint64) % 7
    halves = []
    for half in (prints[:1100], prints[1100:]):
        parts = [exact.read_part(*part) for part in exact.filter_parts(*np.unique(half, return_counts=True))]
        halves += parts
        assert all(np.array_equal(a, b) for a, b in zip(map(np.concatenate, zip(*parts)), np.unique(half, return_counts=True)))
    merged = exact.merge_counts(*map(np.concatenate, zip(*halves)))
    assert all(np.array_equal(a, b) for a, b in zip(merged, np.unique(prints, return_counts=True)))
