"""Aligned tokens against the tokenizers' own output for whole texts. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from clickflow.llm import alignment

PARTS = ["the", " ", " ", "  ", "\n", "\t", "\r", "é", "東", "🎉", ".", ",", "...", "),", "'s", "x²", "Ab", "<s>", "</s>", "<|endoftext|>", "▁", "\0", "ꙮ", "𓀀", "3.14", "don't", "\x1c", "ﬁ", "\xa0", " of", " of,"]


@pytest.fixture(scope="module")
def both():
    return alignment.Alignment(*alignment.default_tokenizers())


def plain_alignment(both, text):
    """Tokens with their decoded bytes laid end to end."""
    body, sides = f" {text}".encode(), []
    if not text:
        return None
    ids = both.first.encode(f" {text}", add_special_tokens=False).ids, both.second.encode(text)
    for own, decoded in zip(ids, (both.first_bytes, both.second_bytes)):
        if b"".join(decoded[n] for n in own) != body:
            return None
        ends, at = [], 0
        for n in own:
            at += len(decoded[n])
            ends.append(at)
        sides.append([(n, low, high) for n, low, high in zip(own, [0, *ends], ends)])
    a, b = sides
    links = [(x * both.width + y) for x, low, high in a for y, start, end in b if low < end and start < high]
    groups, held = [], ([], [])
    for cut in sorted({end for side in sides for *_, end in side}):
        for own, side in zip(held, sides):
            own += [n for n, _, end in side if end == cut]
        if all(any(end == cut for *_, end in side) for side in sides):
            groups.append("|".join(",".join(map(str, own)) for own in held))
            held = ([], [])
    return len(a), len(b), len(groups), len(links), ";".join(groups), Counter(links)


def made_up_texts(count):
    rng = random.Random(count)
    return [None, "", " ", *("".join(rng.choice(PARTS) for _ in range(rng.randint(1, 9))) for _ in range(count))]


def test_texts_cut_into_parts_match_whole_texts(both):
    texts = made_up_texts(3000)
    sizes, groups, owner, links, times = both.align(texts)
    found = [Counter() for _ in texts]
    for k, link, n in zip(owner.tolist(), links.tolist(), times.tolist()):
        found[k][link] = n
    for k, text in enumerate(texts):
        expected = plain_alignment(both, text) or (0, 0, 0, 0, "", Counter())
        assert (*sizes[k].tolist(), sum(found[k].values()), groups[k], found[k]) == expected, repr(text)


@pytest.mark.parametrize("sent_links", [1_000_000, 40, 0])
def test_counts_of_links(rows, both, scratch_table, sent_links):
    texts = made_up_texts(150)
    docs = rows("doc_id long, text string, links string, n_a int", *[(k // 2, text, "x", 1) for k, text in enumerate(texts)])
    aligned = scratch_table(alignment.align_tokens(docs, *alignment.default_tokenizers()))
    counts = scratch_table(alignment.link_counts(aligned, both.width))
    found = alignment.score_links(aligned, counts, sent_links).collect()
    plain = [plain_alignment(both, text) or (0, 0, 0, 0, "", Counter()) for text in texts]
    docs_with = Counter(link for *_, links in plain for link in links)
    best = {}
    for link, n in docs_with.items():
        best[link // both.width] = max(n, best.get(link // both.width, 0))
    expected = []
    for k, (*row, links) in enumerate(plain):
        n_best = sum(n for link, n in links.items() if docs_with[link] == best[link // both.width])
        expected.append((k // 2, *row, n_best, sum(docs_with[link] * n for link, n in links.items())))
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_empty_table(rows, scratch_table):
    docs = rows("doc_id long, text string", (1, "x")).limit(0)
    aligned = scratch_table(alignment.align_tokens(docs, *alignment.default_tokenizers()))
    assert alignment.score_links(aligned, alignment.link_counts(aligned, 32_000)).count() == 0
