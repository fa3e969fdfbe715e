"""The corpus pipeline's stages. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from clickflow.llm import packing

PASSAGE = " ".join("".join(random.Random(k).choices("abcdefghij", k=6)) for k in range(30))


@pytest.fixture
def tables_dir(rows, scratch):
    rows("item_id long, text string", (1, PASSAGE), (2, None)).write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("lang", ["aa", None])
def test_stages_keep_a_documents_own_columns(spark, rows, tables_dir, lang):
    prose = lambda seed: " ".join("".join(random.Random(seed * 99 + k).choices("klmnopqrstuv", k=7)) for k in range(40))
    texts = {1: prose(1), 2: prose(2), 3: prose(2), 4: f"{prose(1)[:120]} {prose(4)}", 5: f"{prose(5)} {PASSAGE}", 6: None, 7: "", 8: "12 34"}
    schema = "doc_id long, text string, lang string, n_chars long, score string, kept string, n_bytes string, document string"
    docs = rows(schema, *[(k, text, lang, -1, "s", "k", "b", "d") for k, text in texts.items()], (None, prose(9), None, None, "s", "k", "b", "d"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables_dir).count() == 0
        docs = stage(spark, docs, tables_dir).checkpoint()
        found = docs.collect()
        assert docs.columns == [part.split()[0] for part in schema.split(", ")]
        assert {(r.score, r.kept, r.n_bytes, r.document) for r in found} == {("s", "k", "b", "d")}
        left[name] = {r.doc_id: r.text for r in found}
    assert left["language"].keys() == {1, 2, 3, 4, 5, None}
    assert left["near duplicates"].keys() == {1, 2, 4, 5, None}
    assert left["repeated text"][4].strip() == prose(4) and left["repeated text"][2] == prose(2)
    assert left["benchmark passages"].keys() == {1, 2, 4, None}


def test_sequences_hold_the_tokens_of_every_document(spark, rows):
    texts = {1: "one two three", 2: "word " * 5000, 3: ""}
    docs = rows("doc_id long, text string", *texts.items(), (None, "no id"), (None, "nor here"))
    pieces = corpus_pipeline.training_sequences(spark, docs, "").toPandas()
    encoder = packing.TokenEncoder.of(packing.default_tokenizer())
    for doc_id, text in texts.items():
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert b"".join(own.ids) == encoder.encode(text) + bytes(4)
    assert {bytes(ids) for ids in pieces[pieces.doc_id.isna()].ids} == {encoder.encode(text) + bytes(4) for text in ("no id", "nor here")}
    assert (pieces.length == pieces.ids.map(len) // 4).all()
