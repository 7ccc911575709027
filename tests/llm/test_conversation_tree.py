"""The tree of conversations against a plain-Python tree; the radix tree against a dict."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from railyard.llm.conversation_tree import conversation_tree
from railyard.llm.radix import RadixTree

_TURNS = "conv_id long, turn int, role string, text string, depth string, node int"


@given(st.dictionaries(st.binary(max_size=6) | st.binary(min_size=2, max_size=2), st.integers(), max_size=400))
def test_radix_tree_holds_every_key(entries):
    tree = RadixTree()
    for key, entry in entries.items():
        tree.insert(key, None)
        tree.insert(key, entry)
    keys, found = [], {}
    for node, parent, end in tree.preorder():
        above = keys[parent] if parent >= 0 else b""
        byte = b"" if parent < 0 else next(bytes([b]) for b in range(256) if tree.preorder()[parent][0].child(b) is node)
        keys.append(above + byte + node.path)
        assert len(keys[-1]) == end
        if node.entry is not None:
            found[keys[-1]] = node.entry
    assert found == entries


def test_radix_tree_grows_its_layouts():
    tree, keys = RadixTree(), [bytes([7, b, 1]) for b in random.Random(1).sample(range(256), 256)]
    for n, key in enumerate(keys, 1):
        tree.insert(key, n)
        if n in (2, 16, 17, 48, 49, 256):
            assert [node.entry for node, *_ in tree.preorder() if node.entry] == [
                i for _, i in sorted(((k, i) for i, k in enumerate(keys[:n], 1)), reverse=True)]


def _expected(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        ids = sorted(members[node])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + (len(ids) - 1) * words
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        out[ids[0], len(node)] = (min(members[node[:-1]]) if node else None, len(ids), len(below[node]), leaves[node], saved[node],
                                  hashlib.sha256(ends.encode()).hexdigest())
    return out


def _tree(df, **kw):
    rows = conversation_tree(df, **kw).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.fixture
def small_batches(spark):
    """Several batches per task, so that nodes lie across batches and tasks."""
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("3", "false")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("seed", range(4))
def test_tree_of_made_up_conversations(spark, small_batches, seed):
    # Made-up chat turns; many conversations begin alike, and a third of all are equal.
    rng = random.Random(seed)
    said = [("user", "hi there"), ("assistant", ""), ("user", "one  two\tthree"), ("", "hi there")]
    conversations = {i: tuple(rng.choice(said) for _ in range(rng.randrange(7))) for i in rng.sample(range(-500, 1 << 20), 300)}
    conversations |= {2_000_000 + i: (said[0],) * 5 for i in range(150)}
    conversations[-900] = tuple(said[i % 2] for i in range(2000))
    conversations[-901] = conversations[-900][:1500] + (said[3],)
    rows = [(c, t, role or None, text or None, "clash", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "", 0)], _TURNS)
    ids = spark.createDataFrame([(c, "clash") for c in [*conversations, None, -900]], "conv_id long, words string")
    assert _tree(turns, conversations=ids) == _expected(conversations)
    assert _tree(turns) == _expected({c: t for c, t in conversations.items() if t})


def test_null_turn_numbers_come_first_and_repeated_turns_count(spark):
    # Made-up chat turns.
    rows = [(1, None, "user", "a", "", 0), (1, 1, "user", "b", "", 0), (1, 1, "user", "b", "", 0), (2, 0, "user", "a", "", 0)]
    a, b = ("user", "a"), ("user", "b")
    assert _tree(spark.createDataFrame(rows, _TURNS)) == _expected({1: (a, b, b), 2: (a,)})


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], _TURNS)).collect() == []
