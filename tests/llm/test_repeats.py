"""Removal of repeated byte strings and word windows against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from railyard.llm import suffix_dedup, suffix_trees
from railyard.llm.repeats import Repeats, with_spans


def _covered(units, windows, length):
    gone = [False] * len(units)
    for i in range(len(units) - length + 1):
        if windows[tuple(units[i:i + length])] > 1:
            gone[i:i + length] = [True] * length
    return gone


def _expected(texts, split, length):
    units = [split(t) for t in texts]
    windows = Counter(tuple(u[i:i + length]) for u in units for i in range(len(u) - length + 1))
    return [(u, _covered(u, windows, length)) for u in units]


def _corpus():
    # Invented text: random letters with shared passages, edits, periodic runs and odd rows.
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcé \n") for _ in range(n))
    passage, other = noise(90), noise(60)
    edited = passage[:45] + "#" + passage[46:]
    texts = [noise(40) + passage + noise(30), passage, edited, other + edited, noise(5) + other, other + other,
             "ab" * 60, "zab" + "ab" * 30, "", None, "a", noise(300), passage, passage, noise(10) + passage[10:70]]
    return texts + [passage[:50] + noise(20) for _ in range(30)] + [noise(rng.randrange(80)) for _ in range(40)]


def _rows(spark, texts):
    # Two rows share each id, and a further column has a name used inside.
    return spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, seed long").repartition(4)


@pytest.mark.parametrize("max_group", [None, 3])
def test_bytes_match_brute_force(spark, max_group):
    texts = _corpus()
    length = 24
    how = suffix_dedup.repeats(length, max_group)
    got = {r.seed: r.repeated_spans for r in with_spans(_rows(spark, texts), how).collect()}
    assert len(got) == len(texts)
    for i, (data, gone) in enumerate(_expected(texts, lambda t: list((t or "").encode()), length)):
        assert suffix_dedup.covered(len(data), got[i]).tolist() == gone, i


@pytest.mark.parametrize("max_group", [None, 3])
def test_words_match_brute_force(spark, max_group):
    rng = random.Random(9)
    noise = lambda n: " ".join(rng.choice("the of Über an\tit on".split(" ")) for _ in range(n))
    passage = noise(40)
    texts = [noise(9) + " " + passage, passage + "\n" + noise(7), passage.replace("of", "OF", 1), "", None, " \t", "one",
             "ha " * 40, "ha ha " + "ha " * 30, noise(200)] + [" ".join(passage.split()[:14]) + " " + noise(6) for _ in range(20)]
    length = 8
    how = suffix_trees.repeats(length, max_group)
    got = {r.seed: r.repeated_spans for r in with_spans(_rows(spark, texts), how).collect()}
    for i, (data, gone) in enumerate(_expected(texts, lambda t: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()), length)):
        assert suffix_trees.covered(len(data), got[i]).tolist() == gone, i


def test_digest_and_cut_text(spark):
    texts = _corpus()
    rows = _rows(spark, texts)
    expected = _expected(texts, lambda t: list((t or "").encode()), 24)
    digest = suffix_dedup.removal_digest(rows, 24)
    assert digest.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    want = Counter((i // 2, len(u), sum(g), sum(b and not a for a, b in zip([False, *g], g)),
                    hashlib.sha256(bytes(x for x, y in zip(u, g) if not y)).hexdigest()) for i, (u, g) in enumerate(expected))
    assert Counter(map(tuple, digest.collect())) == want
    cut = suffix_dedup.without_repeats(rows, 24)
    assert cut.schema == rows.schema
    for r in cut.collect():
        data, gone = expected[r.seed]
        if texts[r.seed] is None:
            assert r.text is None
        else:
            assert len(r.text.encode()) >= gone.count(False)
            assert len(r.text.encode()) <= gone.count(False) + 2 * sum(np.diff(gone) != 0)


def test_empty_table(spark):
    rows = _rows(spark, ["a"]).where("doc_id < 0")
    assert suffix_dedup.removal_digest(rows).count() == 0
    assert suffix_trees.removal_digest(rows).count() == 0
    assert suffix_trees.without_repeats(rows).columns == rows.columns


def test_colliding_hashes_fall_back_to_bytes(monkeypatch):
    from railyard.llm import sequences
    monkeypatch.setattr(sequences, "byte_tokens", lambda data: np.ones(data.size, np.uint64))
    solve = suffix_dedup.suffix_sort_solver(6)
    pieces = [np.frombuffer(t, np.uint8) for t in (b"xabcdefg", b"yabcdefh", b"zabcdxfg")]
    found = solve(pieces, np.array([3, 3, 3]), np.array([2, 2, 2]))
    assert [f.tolist() for f in found] == [[False, True, False], [False, True, False], [False] * 3]
