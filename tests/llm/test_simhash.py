"""SimHash fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from railyard.llm import simhash


def test_short_texts_and_case():
    import xxhash
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two Words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint("É b\tc") == xxhash.xxh64_intdigest("É b c", 42)


@pytest.mark.parametrize("skewed", [False, True])
def test_plan_reaches_every_near_pair(skewed):
    rng = np.random.default_rng(1)
    bits = rng.random((3000, 64)) < (np.linspace(0.02, 0.98, 64) if skewed else 0.5)
    both = bits.T.astype(float) @ bits
    plan = simhash.search_plan(10_000_000, both * 10_000_000 / 3000, 3)
    for _ in range(2000):
        change = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(simhash._signed(change & (mask % 2 ** 64)) in flips for mask, flips in plan)


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 6)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(10):
            base[rng.randrange(120)] = word()
            texts.append(" ".join(base))
    texts += ["", None, "one", "ONE", texts[0], texts[0]]
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = {i: simhash.fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in range(len(rows)):
        before = dict(group)
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
        if before == group:
            break
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(rows) - 20
    kept = simhash.one_of_each_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.one_of_each_group(docs).count() == 0
