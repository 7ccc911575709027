"""Token alignment against a statement of its rules that looks at every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railyard.llm import token_alignment
from railyard.llm.token_ids import byte_of_character

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.booleans(), st.booleans()), max_size=60))
def test_groups_end_where_both_sides_end(steps):
    a, b, at = [], [], 0
    for size, in_a, in_b in [*steps, (1, True, True)]:
        at += size
        a += [at] * in_a
        b += [at] * in_b
    got_a, got_b = token_alignment.group_ends(np.array(a), np.array(b))
    both = sorted(set(a) & set(b))
    assert got_a.tolist() == [a.index(end) + 1 for end in both]
    assert got_b.tolist() == [b.index(end) + 1 for end in both]


def _spans(tokens):
    spans, at = [], 0
    for i, data in tokens:
        spans.append((i, at, at + len(data)))
        at += len(data)
    return spans


def _expected(rows):
    """Groups and links by comparing every token of one side with every token of the other."""
    plain, pieces, byte = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), byte_of_character()
    plain.encode_special_tokens = True
    found, count = [], Counter()
    for key, text in rows:
        encoded = plain.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte[c] for c in plain.id_to_token(i))) for i in encoded.ids]
        b = []
        for i in pieces.encode(text or ""):
            piece = pieces.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(d for _, d in a) != whole or b"".join(d for _, d in b) != whole:
            found.append((key, 0, 0, [], []))
            continue
        a, b = _spans(a), _spans(b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        ends, groups, start = sorted({e for _, _, e in a} & {e for _, _, e in b}), [], 0
        for end in ends:
            groups.append(tuple(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        found.append((key, len(a), len(b), groups, links))
        count.update(links)
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    for key, n_a, n_b, groups, links in found:
        text = ";".join("|".join(g) for g in groups)
        yield (key, n_a, n_b, len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_counts_equal_those_of_every_pair_of_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 500)
    rng = random.Random(5)
    words = ["the", "train", "unbelievable", "Zug", "l'été", "naïve", "12345", "</s>", "<|endoftext|>", "<0x41>", "漢字", "\U0001f682", "a  b", "\tx", "ﬁn"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "  ", "\n", "x", "x", "▁", "a▁b", "\x00", " lead", "tail ", "é", "the train " * 3000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0, "pairs") for i, t in rows], "doc_id long, text string, block int, pairs string").repartition(3)
    got = token_alignment.alignments(docs, BYTES, PIECES)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    short = [r for r in rows if len(r[1] or "") < 10_000]
    found = {r[0]: tuple(r) for r in got.select(columns).collect()}
    assert len(found) == len(rows) and found[rows[-1][0]][1] > 5_000
    shorter = token_alignment.alignments(docs.where("length(coalesce(text, '')) < 10000"), BYTES, PIECES).select(columns)
    assert sorted(map(tuple, shorter.collect())) == sorted(_expected(short))


def test_empty_table(spark):
    assert token_alignment.alignments(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count() == 0
