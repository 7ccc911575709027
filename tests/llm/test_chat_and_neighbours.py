"""Maximal conversations and nearest neighbours against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from railyard.llm import chat, neighbours


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    rng = random.Random(7)
    said = {}
    for i in range(40):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "no", "", None])) for _ in range(rng.randrange(1, 5))]
        said[i] = turns
    said[50] = [("user", "a <|end|> b"), (None, "x")]
    said[51] = said[50][:1]
    rows = [(c, t, role, text) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    got = chat.maximal_conversations(spark.createDataFrame(rows + rows[:9], "conv_id long, turn int, role string, text string")).collect()
    kept = {c for c, t in said.items()
            if not any(len(o) > len(t) and o[: len(t)] == t or o == t and d < c for d, o in said.items())}
    assert {r.conv_id: r.n_turns for r in got} == {c: len(said[c]) for c in kept}
    text = next(r.text for r in got if r.conv_id == 50)
    assert text == "<|user|>\na < |end|> b\n<|end|>\n<|unknown|>\nx\n<|end|>\n"


def test_a_long_conversation_is_rendered_in_parts(spark, monkeypatch):
    # Made-up chat turns; most have no conversation id and share one turn number.
    monkeypatch.setattr(chat, "PART_CHARACTERS", 1000)
    rows = [(None, 0, "user", f"line {i:05}") for i in range(3000)] + [(1, 0, "user", "line 00000"), (2, 0, "user", "other")]
    got = chat.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    parts = sorted((r for r in got if r.conv_id is None), key=lambda r: r.part)
    assert [r.part for r in parts] == list(range(30)) and {r.n_turns for r in parts} == {3000}
    assert "".join(r.text for r in parts) == "".join(f"<|user|>\nline {i:05}\n<|end|>\n" for i in range(3000))
    assert [(r.conv_id, r.part) for r in got if r.conv_id is not None] == [(2, 0)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 24))
    x[700:900] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (None, x[0].tolist())]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = unit @ unit[q]
        near[q] = -2
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - near[r.vec_id]) < 1e-12 for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(1500), -near.round(12)))[:5].tolist()))
    assert len(got) == 150 and hits / 150 >= 0.9
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 800), key=lambda r: r.rank)] == [700, 701, 702, 703, 704]


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.1]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in neighbours.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [2, 1]
    assert neighbours.nearest(df.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0
