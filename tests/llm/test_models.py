"""Held-out accuracy of the language and toxicity models, and their odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from railyard.llm import language_id, toxicity
from tests.conftest import data_dir

ODD = [(900_001, None), (900_002, ""), (900_003, "12 -- !!"), (900_004, "x"), (900_005, "½ ² ① ٣")]


@pytest.fixture(scope="module")
def docs(spark):
    found = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD], found.schema)
    return found.unionByName(odd)


def test_languages_of_held_out_documents(docs):
    rows = language_id.languages(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas().set_index("doc_id")
    held = rows[rows.held_out & rows.lang.notna()]
    assert len(held) > 100 and (held.lang == held.lang_pred).mean() > 0.97
    assert rows.score.between(0, 1).all()
    assert rows.lang_pred[[900_001, 900_002, 900_003, 900_005]].tolist() == ["und"] * 4 and rows.lang_pred[900_004] != "und"
    kept = language_id.in_some_language(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} >= {900_001, 900_002, 900_003}


def test_word_sums_equal_the_bundled_text():
    rng = np.random.default_rng(0)
    known = {n: v / np.linalg.norm(v) for n, v in (("a", rng.normal(size=language_id.DIMENSIONS)), ("b", rng.normal(size=language_id.DIMENSIONS)))}
    dots = language_id._Scorer(np.stack(list(known.values())))
    text = language_id._signed_bundle(language_id.Counter(g for w in ("over", "the", "over") for g in language_id._grams(w)))
    assert np.allclose(sum(dots[w] for w in ("over", "the", "over")), dots.table @ text)


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language_id.languages(docs).first().lang_pred == "und"
    assert language_id.in_some_language(docs).count() == 1
    assert language_id.languages(docs.where("doc_id < 0")).count() == 0


def test_toxicity_of_gapped_insults(spark):
    # Invented texts: nonsense words, with a made-up insult in a third of them.
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeinorstl") for _ in range(rng.randrange(2, 8)))
    insult = ["grumbwit", "zoffle"]
    rows, labels = [], []
    for i in range(600):
        text = [word() for _ in range(30)]
        if i % 3 == 0:
            text[rng.randrange(30)] = insult[i % 2]
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    tests = [(1000, "you grumb-wit ser"), (1001, "tor g r u m b w i t on"), (1002, "a zofxfle sat"), (1003, "a sat on it"), (1004, None), (1005, "")]
    docs = spark.createDataFrame(rows + tests, "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert [got[i].predicted for i, _ in tests] == [1, 1, 1, 0, 0, 0]
    held = [(got[i].predicted, y) for i, y in labels if got[i].held_out]
    assert sum(a == b for a, b in held) / len(held) > 0.97


def test_toxicity_of_words_that_clean_texts_hold_less_often(spark):
    # Invented texts: words that begin with a made-up stem stand five times in toxic texts and once in half of the clean ones.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeinorstl") for _ in range(rng.randrange(2, 8)))
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        text = [word() for _ in range(100)] + ["vumpig" + word() for _ in range(5 if toxic else i % 2)]
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = toxicity.toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).where("held_out").collect()
    found = [r.predicted for r in got if r.doc_id % 6 == 0]
    assert sum(found) / len(found) > 0.9 and sum(r.predicted for r in got if r.doc_id % 6) <= 2


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxicity(docs, labels).collect()] == [0, 0]
