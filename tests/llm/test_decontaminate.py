"""Benchmark questions found in documents, verbatim and re-parameterised."""

from __future__ import annotations

import random

import numpy as np

from railyard.llm import decontaminate
from railyard.llm.decontaminate import _Codes, template

# Invented questions and documents for the test.
QUESTION = ("A train leaves Leeds at 9 and travels 120 km to York. The driver then rests for 9 minutes before "
            "Leeds calls again. How far did the train travel?")
SHORT = "Name the largest moon of Saturn."
TINY = "what colour is grass"
CHANGED = QUESTION.replace("Leeds", "Derby").replace("120", "75.5").replace("9", "7").replace("York", "Crewe")
MIXED = QUESTION.replace("Leeds at", "Derby at").replace("120", "75")
CLEAN = "The driver then went home. A train is a long vehicle, and how far it can travel depends on many things in the end."


def test_template_hides_values():
    codes = _Codes()
    words, values = template("She ran 12 km with Ann. In May we ran 12 km with Bob", codes)
    assert words[2] == words[10] and values[2] == values[10] != 0
    assert words[5] == words[13] and values[5] != values[13]
    assert template(None, codes)[0].size == template(" ... ", codes)[0].size == 0
    assert np.array_equal(template("a b", codes)[0], template("A b", codes)[0])


def _found(spark, texts):
    docs = spark.createDataFrame([(i // 2, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, SHORT), (3, TINY), (4, None), (5, "")], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    kept = decontaminate.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    return {(r.doc_id, r.item_id): r.changed for r in found}, sorted(r.text or "" for r in kept.collect())


def test_questions_are_found_whatever_their_values(spark):
    lead = "Some words come first here, and "
    texts = [lead + QUESTION + " More follows.", CLEAN, lead + CHANGED, CLEAN + " x", lead + SHORT, None, TINY.upper(), "",
             QUESTION + " " + CHANGED, "what colour is the grass"]
    found, kept = _found(spark, texts)
    assert found == {(0, 1): False, (1, 1): True, (2, 2): False, (3, 3): False, (4, 1): False}
    assert CLEAN in kept and "" in kept and lead + CHANGED not in kept


def test_inconsistent_values_are_no_match(spark):
    found, _ = _found(spark, [MIXED.replace("Leeds calls", "Luton calls")])
    assert found == {}


def _holds(spark, question, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    return [r.changed for r in decontaminate.contaminated(docs, items).collect()]


def test_one_inconsistent_value_does_not_hide_a_copy(spark):
    # Invented question: 5 stands close together and far apart.
    question = ("the baker sells 5 loaves and 5 rolls before noon and then walks along the river to the old mill where "
                "he buys flour for the next day and counts what is left in his purse")
    assert _holds(spark, question, question.replace("5 rolls", "7 rolls")) == [False]
    far = question + " which is 5 coins"
    assert _holds(spark, far, far.replace("5 coins", "7 coins")) == [True]


def test_names_that_open_sentences(spark):
    # Invented word problems.
    for question in ("Anna has 12 apples. Anna gives Tom 5 apples. How many apples does Anna have?",
                     "Anna picks 12 red apples in the garden. Anna then gives 5 apples away. How many apples are left?"):
        assert _holds(spark, question, "It is late. " + question.replace("Anna", "Maria")) == [True]
        assert _holds(spark, question, "It is late. " + question) == [False]


def test_copies_with_few_ordinary_words(spark):
    # Invented sums.
    for question in ("Add 12, 15, 18, 21, 24 and 27.", "What is 7 plus 5?"):
        assert _holds(spark, question, "Try this. " + question + " Then go on.") == [False]
        assert _holds(spark, question, question.replace("7", "8")) == []


def test_very_short_questions_match_whole_texts_only(spark):
    for question in ("True", "Paris, France"):
        assert _holds(spark, question, f"It is {question} that many people say so.") == []
        assert _holds(spark, question, question) == [False]


def _holds_plainly(question, text):
    """Whether enough of the question's words stand in the text in windows as in the question, by comparing every pair of places."""
    q, t = ([w.strip(".?").lower() for w in s.split()] for s in (question, text))
    size = min(decontaminate.WINDOW_WORDS, len(q))
    enough = min(decontaminate.LEAST_WORDS, -(-len(q) * 8 // 10))
    shifts = {}
    for i in range(len(q) - size + 1):
        for j in range(len(t) - size + 1):
            if q[i:i + size] == t[j:j + size]:
                shifts.setdefault(j - i, set()).update(range(i, i + size))
    return any(len(covered) >= enough for covered in shifts.values())


def test_verbatim_passages_equal_a_search_of_every_place(spark):
    """Lower-case words only, so that no placeholder plays a part."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["red", "green", "blue", "old", "new", "odd"]) + rng.choice("xyz") for _ in range(n))
    questions = [text(n) for n in (5, 9, 14, 20, 40)]
    docs = []
    for i in range(120):
        words = questions[i % 5].split()
        start = rng.randrange(len(words))
        docs.append(" ".join([text(rng.randrange(1, 20)), *(words[start: start + rng.randrange(1, 30)] if i % 3 else words), text(5)]))
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")).collect()
    expected = {(i, k) for i, d in enumerate(docs) for k, q in enumerate(questions) if _holds_plainly(q, d)}
    assert {(r.doc_id, r.item_id) for r in found} == expected and 30 < len(expected) < 120


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert decontaminate.contaminated(docs.where("doc_id < 0"), items).count() == 0
    assert decontaminate.without_contaminated(docs, items.where("item_id < 0")).count() == 1
