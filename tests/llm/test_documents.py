"""Operators on document texts against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from clickflow.llm import decontaminate, language, license_scan, repeats, simhash
from clickflow.llm.suffixes import common_prefixes, suffix_array

DOCS = "doc_id long, text string, key string, bucket int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnorstué") for _ in range(rng.randint(2, 9))) for _ in range(words))


def with_extras(pairs):
    return [(doc_id, text, "x", 1) for doc_id, text in pairs]


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(rows):
    base = prose(1, 400).split()
    texts = [prose(seed, 60) for seed in range(20)] + [None, "", " \n", "Two words", "two WORDS", prose(3, 60)]
    for k in range(25):  # near copies with one word changed
        texts.append(" ".join([*base[:k * 9], "zz", *base[k * 9 + 1 :]]))
    pairs = list(enumerate(texts, 5))
    result = simhash.near_duplicates(rows(DOCS, *with_extras(pairs))).collect()
    prints = {doc_id: plain_simhash(text) for doc_id, text in pairs}
    component = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[b] = min(component[a], component[b])
    assert {r.doc_id: r.fingerprint % 2**64 for r in result} == prints
    assert {r.doc_id: r.component_id for r in result} == component


def test_fingerprints_that_differ_in_any_bit_are_linked():
    import pyarrow as pa

    base = np.uint64(0x123456789ABCDEF1)
    prints = np.array([base, *(base ^ (np.uint64(1) << np.uint64(bit)) for bit in range(64)), ~base], np.uint64).view(np.int64)
    batch = pa.record_batch([pa.array(np.full(66, 5)), pa.array(prints)], ["key", "fingerprint"])
    for part in simhash._close_groups(1)([batch]):
        assert set(part["left"].to_pylist()) | set(part["right"].to_pylist()) == set(prints[:65].tolist())


def plain_repeats(pairs, length):
    out = {}
    for doc_id, text in pairs:
        data = (text or "").encode()
        earlier = [(other or "").encode() for d, other in pairs if d < doc_id]
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if any(data[i : i + length] in other for other in earlier):
                gone[i : i + length] = b"\1" * length
        out[doc_id] = (bytes(c for c, g in zip(data, gone) if not g), sum(gone))
    return out


def test_strings_never_reach_into_the_next_text(monkeypatch):
    monkeypatch.setattr(repeats, "_BYTES_AT_ONCE", 128)
    rng = np.random.default_rng(3)
    bounds = np.concatenate(([0], np.cumsum(rng.integers(0, 150, 200))))
    data = rng.integers(97, 123, bounds[-1]).astype(np.uint8)
    found = [start + k for _, starts, counts in repeats._anchors(data, bounds, 50) for start, n in zip(starts.tolist(), counts.tolist()) for k in range(n)]
    assert found == [k for a, b in zip(bounds.tolist(), bounds[1:].tolist()) for k in range(a, b - 49)]


def test_repeats_match_brute_force(rows):
    passage, other = prose(90, 30), prose(91, 25)
    pairs = [(9, None), (3, ""), (4, passage), (12, passage), (2, "short"), (20, "a" * 300), (21, "a" * 120 + "b")]
    for k in range(14):
        words = prose(k, 20)
        pairs.append((30 + k * 7 % 13, f"{words[:40]} {passage[k * 5 :]} {words[40:]} {other[: 160 - 7 * k]}é{k}"))
    pairs = list(dict(pairs).items())
    result = repeats.remove_repeats(rows(DOCS, *with_extras(pairs)), carry=["doc_id", "key", "bucket"]).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in result} == plain_repeats(pairs, 50)
    assert all(r.key == "x" for r in result)


def test_shards_of_one_anchor_are_merged(monkeypatch):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 200)
    texts = [prose(k % 4, 30).encode()[: 60 + k] for k in range(12)]
    firsts = np.arange(100, 112)[::-1].copy()
    import pyarrow as pa

    batch = pa.record_batch(
        [pa.array([7] * 12), pa.array(firsts), pa.array(texts, pa.binary())], ["anchor", "first_id", "body"]
    )
    texts = {xxhash.xxh3_64_intdigest(text): text for text in texts}
    for part in repeats._resolved(50)([batch]):
        for row in part.to_pylist():
            text = texts[row["context"] % 2**64]
            expected = [min(f for f, t in zip(firsts, texts.values()) if text[i : i + 50] in t) for i in range(len(text) - 49)]
            assert (row["first_ids"] or [row["first_id"]] * len(expected)) == expected


def test_contexts_of_a_common_phrase_are_spread(spark, rows, monkeypatch):
    monkeypatch.setattr(repeats, "_MANY", 10, raising=False)
    pairs = [(k, f"{prose(k % 30, 12)} printed by the morning post {prose(k % 25, 12)}") for k in range(40)]
    docs = rows(DOCS, *with_extras(pairs))
    texts = docs.selectExpr("doc_id", "text", "xxhash64(text) text_key", "doc_id version")
    table = spark.sparkContext.broadcast(repeats._repeated_anchors(texts, 50))
    contexts = repeats._places(texts, table, 50)[1].groupBy("anchor").agg({"body": "approx_count_distinct"})
    assert max(row[1] for row in contexts.collect()) <= 12
    result = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in result} == plain_repeats(pairs, 50)


@pytest.mark.parametrize(("size", "letters"), [(0, 2), (1, 2), (60, 1), (400, 2), (900, 3)])
def test_suffix_array(size, letters):
    text = np.random.default_rng(size).integers(97, 97 + letters, size).astype(np.uint8)
    data = text.tobytes()
    order = suffix_array(text)
    assert order.tolist() == sorted(range(size), key=lambda i: data[i:])
    shared = common_prefixes(text, order, 50)
    for k in range(1, size):
        a, b = data[order[k - 1] :][:50], data[order[k] :][:50]
        assert shared[k] == next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_passages_are_found_exactly_and_with_edits(rows):
    items = [(k, prose(200 + k, 25 + k)) for k in range(12)]
    docs, expected = [(500, None), (501, ""), (502, prose(7, 3000))], set()
    for k, text in items:
        docs.append((k, f"{prose(k, 40)}\n{text.upper() if text.isascii() else text} {prose(k + 50, 40)}"))
        edited = text[:70] + "x" + text[71:]
        docs.append((100 + k, f"{prose(k + 20, 10)} {edited} end"))
        expected |= {(k, k), (100 + k, k)}
    table = rows("item_id long, text string, doc_id int", *[(i, t, 0) for i, t in items], (99, None, 0), (98, "short", 0))
    found = decontaminate.find_passages(rows(DOCS, *with_extras(docs)), table).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= expected
    assert {(d, i) for d, i in expected if d < 100} <= pairs
    assert len(pairs) >= 0.9 * len(expected)


def plain_distance(sought, text):
    """The smallest edit distance to any part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for at, letter in enumerate(sought, 1):
        before, row = row, [at]
        for k, other in enumerate(text, 1):
            row.append(min(before[k] + 1, row[-1] + 1, before[k - 1] + (letter != other)))
    return min(row)


def test_closest_part_of_a_text():
    rng = random.Random(9)
    for _ in range(400):
        sought, text = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 20))) for low in (1, 0))
        distance, start = decontaminate.closest_part(sought, text, 20)
        assert distance == plain_distance(sought, text)
        assert distance == min(plain_edits(sought, text[start:end]) for end in range(start, len(text) + 1))


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for at, x in enumerate(a, 1):
        before, row = row, [at]
        for k, y in enumerate(b, 1):
            row.append(min(before[k] + 1, row[-1] + 1, before[k - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("kind", ["missing", "added", "replaced"])
def test_passages_with_any_kind_of_edit_are_found(rows, kind):
    items, docs = [(k, prose(600 + k, 40)) for k in range(60)], []
    for k, text in items:
        edited = list(text)
        for at in random.Random(k).sample(range(len(text)), len(text) // 25):
            edited[at] = {"missing": "", "added": text[at] + "z", "replaced": "z"}[kind]
        docs.append((k, f"{prose(k, 30)} {''.join(edited)} {prose(k + 60, 30)}"))
    found = decontaminate.find_passages(rows(DOCS, *with_extras(docs)), rows("item_id long, text string", *items)).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 54


def test_a_passage_that_very_many_texts_share(rows):
    passage = prose(700, 40)
    docs = [(k, f"{prose(k % 50, 9)} {passage} {prose(k % 31, 9)}") for k in range(2000)]
    found = decontaminate.find_passages(rows(DOCS, *with_extras(docs)), rows("item_id long, text string", (1, passage))).collect()
    assert {(r.doc_id, r.distance) for r in found} == {(k, 0) for k in range(2000)} and len(found) == 2000


def test_passages_inside_text_without_spaces_are_found(rows):
    signs = lambda seed, count: "".join(chr(random.Random(seed * 1000 + k).randrange(0x4E00, 0x9000)) for k in range(count))
    latin = prose(300, 20)
    docs = [(k, signs(k, 50 + k) + signs(100 + k, 40) + signs(200 + k, 60)) for k in range(5)] + [(9, f"{prose(8, 20)} ({latin})")]
    items = rows("item_id long, text string", *[(k, signs(100 + k, 40)) for k in range(5)], (9, latin))
    found = decontaminate.find_passages(rows(DOCS, *with_extras(docs)), items).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(k, k, 0) for k in (0, 1, 2, 3, 4, 9)}
    assert all(r.start == 3 * (50 + r.doc_id) for r in found if r.doc_id < 9)


def test_passages_with_all_edits_in_one_part_are_found(rows):
    items = [(k, prose(400 + k, 40)) for k in range(60)]
    docs = []
    for k, text in items:
        part = len(text) // 3
        letters = [at for at in range(part * (k % 3), part * (k % 3 + 1)) if text[at] not in " é"]
        edited = list(text)
        for at in random.Random(k).sample(letters, len(text) // 20):
            edited[at] = "z"
        docs.append((k, f"{prose(k, 30)} {''.join(edited)} {prose(k + 60, 30)}"))
    found = decontaminate.find_passages(rows(DOCS, *with_extras(docs)), rows("item_id long, text string", *items)).collect()
    assert {r.doc_id for r in found if r.doc_id == r.item_id} == {r.doc_id for r in found}
    counts = [sum(r.doc_id % 3 == third for r in found) for third in range(3)]
    print("found of 20, by the third with the edits:", counts)
    assert min(counts) >= 19


def test_language_of_held_out_texts(rows):
    words = {"aa": "the of and to with from", "bb": "der die und das nicht mit", "cc": "le la les des une pour"}
    rng = random.Random(5)
    text = lambda lang: " ".join(rng.choice(words[lang].split()) for _ in range(30))
    labelled = rows("doc_id long, text string, lang string", *[(k, text(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 20)], (900, None, "aa"), (901, "zz", None))
    model = language.train(labelled)
    held_out = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 10)]
    odd = [(100, None, "x"), (101, "12 34!", "x"), (102, "", "x")]
    result = language.identify(rows("doc_id long, text string, score string", *held_out, *odd), model).collect()
    predicted = {r.doc_id: (r.lang_pred, r.score) for r in result}
    assert all(predicted[k][0] == lang for k, _, lang in held_out)
    assert all(predicted[k] == ("und", 0.0) for k, _, _ in odd)
    assert language.train(labelled.limit(0)) is None


def test_a_language_with_few_texts_keeps_its_counts(rows):
    large = [(k, prose(k, 200), lang) for k, lang in enumerate(["aa", "bb"] * 10)]
    labelled = rows("doc_id long, text string, lang string", *large, (100, "xyz wvu xkq", "cc"))
    counts = language.training_counts(labelled, 3, 400, 50).to_pandas().groupby("lang").size()
    assert counts.to_dict() == {"aa": 50, "bb": 50, "cc": 11}
    model = language.train(labelled, max_contexts=30)
    assert language.identify(rows("doc_id long, text string", (1, "wvu xyz")), model).first().lang_pred == "cc"


def test_code_lengths_add_up_to_one(rows):
    model = language.train(rows("doc_id long, text string, lang string", (1, "abracadabra", "aa"), (2, "banana", "bb")), order=2)
    data = np.array([[0, 0, 97, 98, byte] for byte in range(1, 256)], np.uint8)
    whole = model.code_lengths(data.ravel(), np.arange(256) * 5) - model.code_lengths(np.array([0, 0, 97, 98], np.uint8), np.array([0, 4]))
    assert np.allclose(np.exp2(-whole).sum(axis=0), 1, atol=0.01)


def test_license_notices(rows):
    mit = license_scan.NOTICES["MIT"][1]
    docs = [(1, f"{prose(1, 50)}\nReleased under the MIT License.\n{prose(2, 50)}"), (2, mit.replace(" ", "\n").upper()), (3, mit.replace("sublicense", "rent")), (4, None), (5, ""), (6, prose(3, 500))]
    found = license_scan.scan_licenses(rows(DOCS, *with_extras(docs))).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "MIT"), (3, "MIT")}
    start = docs[0][1].index("Released")
    assert [(r.start, r.end) for r in found if r.doc_id == 1] == [(start, start + len("Released under the MIT License"))]


def test_similar_licenses_are_told_apart():
    index = license_scan.NoticeIndex(license_scan.NOTICES)
    names = lambda text: [match[0] for match in index.matches(text.encode().translate(license_scan._WORDS).split(), 0.8)]
    for name, notices in license_scan.NOTICES.items():
        for notice in notices:
            assert set(names(f"{prose(1, 9)} {notice} {prose(2, 9)}")) == {name}, notice
    named = license_scan.NOTICES["BSD-3-Clause"][1].replace("the copyright holder nor", "Example Inc. nor").replace(" Redistributions", " * 1. Redistributions")
    assert names(named) == ["BSD-3-Clause"]
    assert names("This project is licensed under the MIT License") == ["MIT"]
    tags = b"// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR MIT\n# SPDX-License-Identifier: ISC."
    assert [name for name, *_ in license_scan.tagged_licenses(tags)] == ["GPL-2.0-or-later", "MIT", "ISC"]


def test_empty_tables(rows):
    empty = rows(DOCS, (1, "x", "x", 1)).limit(0)
    items = rows("item_id long, text string", (1, prose(1, 30)))
    for result in (simhash.near_duplicates(empty), repeats.remove_repeats(empty), decontaminate.find_passages(empty, items), license_scan.scan_licenses(empty), decontaminate.find_passages(rows(DOCS, (1, "x", "x", 1)), items.limit(0))):
        assert result.count() == 0
