"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from clickflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cut = {b[:k] + b[k + 1 :] for k in range(len(b))}
    if len(a) < len(b):
        return a in cut
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def plain_variants(texts):
    lower = lambda run: "".join(c.lower() if c.isascii() else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words(seed: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeinrstoubé÷Ç") for _ in range(rng.randint(4, 12))) for _ in range(60)]
    for _ in range(240):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "zz", "ÿ", word[at] * 2]) + word[at + rng.randint(0, 1) :])
    return words + ["aaaaaaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaaaaa", "e" * 5000, "e" * 4999, "e" * 5001]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(rows, seed):
    rng = random.Random(seed)
    words = made_up_words(seed)
    texts = [None, "", "12 一丁 -", *[rng.choice([" ", "\n", "9", "Ā"]).join(rng.choice([w, w.upper()]) for w in words for _ in range(rng.choice([0, 1, 3, 9]))) for _ in range(6)], "chainab " * 3 + "chainabc " * 7 + "chainabcd " * 15 + "chainabcde " * 40]
    found = spelling.spelling_variants(rows("doc_id long, text string, word string, n int", *[(k, t, "x", 1) for k, t in enumerate(texts)])).collect()
    expected = plain_variants(texts)
    assert len(expected) > 100 and any(form != root for _, form, root, *_ in expected if form)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_empty_table_and_no_words(rows):
    docs = rows("doc_id long, text string", (1, "few"), (2, None))
    assert spelling.spelling_variants(docs).count() == spelling.spelling_variants(docs.limit(0)).count() == 0
