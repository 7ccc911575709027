"""Quality rules: measures against plain Python, and boilerplate against counted lines."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from railyard.llm import quality_rules
from tests.conftest import data_dir

_SCHEMA = "doc_id long, text string, source string, host string, size int"


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def _got(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measures_of_given_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    got = Counter((r.doc_id, *_got(r)) for r in quality_rules.verdicts(docs).collect())
    assert got == Counter((r.doc_id, *_measures(r.text)) for r in docs.collect())


def test_measures_of_odd_texts(spark):
    texts = [None, "", " \n\t ", "a", "\x0b\x0cä b\r\nb", "x " * 9, "1 2 3 4 5 6 7 8 " * 2 + "9", "a b   c 😀", "<|x|>\n<|x|>\n <|x|>",
             "word " * 200_000 + "end", " ".join(map(str, range(50_000)))]
    rows = [(i, t, None, "clash", 1) for i, t in enumerate(texts)] + [(None, "a b", "h", None, None)]
    got = quality_rules.verdicts(spark.createDataFrame(rows, _SCHEMA)).collect()
    assert {r.doc_id: _got(r) for r in got} == {i: _measures(t) for i, t, *_ in rows}
    assert all(r.base_failed and not r.kept for r in got if r.n_words < 20)


def _site(spark):
    """Made-up pages: on one host every page has a menu, and some hold little else."""
    rows = []
    for i in range(60):
        own = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25))
        menu = f"Home | News {i} |  Contact us about our many fine offers and prices of today"
        rows.append((i, f"{menu}\n\n{own}" if i % 4 else f"{menu}\n{menu}\nshort text number {'abcdefghijklmnop'[i // 4]}", "shop", "clash", 1))
        rows.append((100 + i, f"{own}\n{menu}" if i < 5 else own, "blog", "clash", 1))
    copies = [(1000 + i, "This page stands here many times over, and that alone is no boilerplate at all: it is what it is.\nA second line.", "shop", "", 0)
              for i in range(500)]
    return rows, copies, spark.createDataFrame(rows + copies, _SCHEMA)


def test_documents_depleted_of_boilerplate_are_rejected(spark):
    rows, copies, docs = _site(spark)
    kept = {r.doc_id: r.kept for r in quality_rules.verdicts(docs).collect()}
    assert kept == {i: source == "blog" or i % 4 > 0 for i, _, source, *_ in rows} | {r[0]: True for r in copies}


def test_lines_above_the_limit_are_removed(spark):
    rows, copies, docs = _site(spark)
    got = quality_rules.without_boilerplate(docs)
    assert got.columns == docs.columns
    counts = defaultdict(set)
    key = lambda line: re.sub(r"[\s0-9]+", "", line.lower())
    for _, text, source, *_ in rows + copies:
        for line in text.split("\n"):
            counts[source, key(line)].add(text)
    expected = {i: "\n".join(line for line in text.split("\n") if not key(line) or len(counts[source, key(line)]) < 10)
                for i, text, source, *_ in rows + copies}
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_no_documents(spark):
    empty = spark.createDataFrame([], _SCHEMA)
    assert quality_rules.verdicts(empty).collect() == [] and quality_rules.without_boilerplate(empty).collect() == []
