"""Token ids, packing and token files against whole-text encoding and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railyard.llm import packing, token_files
from railyard.llm.token_ids import TextEncoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODERS = {p: TextEncoder(p) for p in (BYTES, WORDS)}


@cache
def _plain(path):
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return plain


def _whole(path, text):
    return _plain(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_those_of_the_whole_text(path):
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from(list("aB .,'\n\t\r é́ΣσİS<|>1中\x1c\x00 ")) | st.characters(codec="utf-8"), max_size=40)
           | st.sampled_from(["<|endoftext|>", "a <|endoftext|> b", "it's  5 km", " lead", "tail ", "  "]))
    def check(text):
        assert np.frombuffer(ENCODERS[path].encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids

    check()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_of_long_runs_and_of_every_alphabet(path):
    """Also characters of the newest Unicode versions, and words and spaces of thousands of characters."""
    texts = [f"A{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}" for c in range(1, 0x110000, 97) if not 0xD800 <= c < 0xE000]
    texts += ["x" * 5000 + " y", "a" + " " * 5000 + "b", "é" * 1999, "-" * 3000, "\u1c89 \ua7cb", "İΣ ΑΣ ας", "'tis it's ,'s ''s 12²½"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ENCODERS[path].encode(texts)] == [_whole(path, t) for t in texts]


def _docs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randrange(1, 9)))
    texts = [" ".join(word() for _ in range(rng.choice([3, 40, 300, 900, 5000]))) for _ in range(150)] + [None, "", "x", "x"]
    rows = [((i * 37) % 1009 if i % 50 else 5000 + i // 100, t, 1) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)


def test_packing_places_every_id_once(spark):
    rows, docs = _docs(spark)
    got = packing.packed(docs, BYTES).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    texts = defaultdict(list)
    for key, text, _ in rows:
        texts[key].append(_whole(BYTES, text) + [1])
    for key, all_ids in texts.items():
        if len(all_ids) == 1:
            at = 0
            for r in sorted(by_doc[key], key=lambda r: r.start):
                assert (r.start, r.doc_tokens) == (at, len(all_ids[0]))
                assert r.ids_crc32 == zlib.crc32(np.array(all_ids[0][at: at + r.length], "<u4").tobytes())
                at += r.length
            assert at == len(all_ids[0])
    assert sum(r.length for r in got) == sum(len(i) for x in texts.values() for i in x)
    short = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= pieces[0].tier
        short += at < pieces[0].tier
    assert short <= 3


@pytest.mark.parametrize("text", [None, "", "ok", "three short words"])
def test_packing_many_short_texts(spark, text):
    n = len(_whole(BYTES, text)) + 1
    docs = spark.createDataFrame([(i, text) for i in range(700)], "doc_id long, text string").coalesce(1)
    got = packing.packed(docs, BYTES).collect()
    assert sum(r.length for r in got) == 700 * n and {r.doc_id for r in got} == set(range(700))
    ends = defaultdict(int)
    for r in got:
        ends[r.sequence_id, r.tier] += r.length
    assert sum(filled < tier for (_, tier), filled in ends.items()) <= 1


def test_token_files_round_trip(spark):
    rows, docs = _docs(spark)
    got = sorted(map(tuple, token_files.written_and_read(docs, WORDS).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted(k for k, _, _ in rows)
    at, expected = 0, defaultdict(set)
    for key, text, _ in rows:
        expected[key].add(zlib.crc32(np.array(_whole(WORDS, text) + [1], "<u4").tobytes()))
    for key, start, n, crc in got:
        assert start == at and crc in expected[key]
        at += n


def test_wrong_dictionary_is_refused():
    codec = token_files.Codec(b"", 2)
    frames = [codec.compressor().compress(codec.serialized(np.arange(n, dtype="<u4"))) for n in (0, 5)]
    box = codec.container(frames)
    assert codec.reader(box)(1).tolist() == [0, 1, 2, 3, 4] and codec.reader(box)(0).size == 0
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.Codec(b"other", 2).reader(box)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(docs, BYTES).count() == 0
    assert token_files.written_and_read(docs, WORDS).count() == 0
