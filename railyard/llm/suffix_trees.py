"""Remove word sequences that occur more than once in a corpus, by suffix trees.

Suffixes are split by prefix into groups that fit in a task's memory: by the
words of their seed (see ``repeats``), or by a whole window of words where so
many suffixes share a seed that the short prefix would not do.  Each group's
suffix tree is built top-down, level by level: a node holds the suffixes that
share a prefix, and the next word splits it into its children.  Leaves take no
further part.  A node with two or more suffixes at the depth of a window is a
repeated window; where such windows adjoin, they form the maximal repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railyard.llm.repeats import Repeats, covered, with_spans

WINDOW_WORDS = 35
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def suffix_tree_solver(length: int):
    """Solver for ``repeats``: which windows of each fragment repeat."""

    def solve(fragments: list[np.ndarray], windows: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        sizes = np.array([f.size for f in fragments])
        _, letters = np.unique(np.concatenate(fragments), return_inverse=True)
        width = int(letters.max()) + 1
        slot = np.append(0, np.cumsum(windows))
        begin = np.cumsum(sizes) - sizes
        start = np.repeat(begin, windows) + np.arange(slot[-1]) - np.repeat(slot[:-1], windows)
        suffix, node = np.arange(slot[-1]), np.zeros(slot[-1], np.int64)
        for depth in range(length):
            _, node, count = np.unique(node * width + letters[start[suffix] + depth], return_inverse=True, return_counts=True)
            inner = count[node] > 1
            suffix, node = suffix[inner], node[inner]
        repeated = np.zeros(slot[-1], dtype=bool)
        repeated[suffix] = True
        return np.split(repeated, slot[1:-1])

    return solve


def repeats(length: int = WINDOW_WORDS, max_group: int | None = None) -> Repeats:
    """Repeats of ``length`` words; seeds are a quarter as long."""
    return Repeats("words", length, max(1, length // 4), suffix_tree_solver(length), max_group)


def _words(text: str | None, spans: list[dict] | None) -> tuple[list[bytes], np.ndarray]:
    words = _WORD.findall((text or "").encode())
    return words, covered(len(words), spans)


def without_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words that a repeated window of ``length`` words covers.

    A window counts as repeated if its words also start anywhere else in the
    table, in the same text or another; all copies go.  Where words go, the
    rest is joined by single spaces; other texts, nulls included, and other
    columns stay as they are.
    """
    marked = with_spans(docs, repeats(length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeated_spans").to_pylist()):
                if text and spans:
                    words, gone = _words(text, spans)
                    text = b" ".join(w for w, g in zip(words, gone) if not g).decode()
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["repeated_spans"])

    return marked.mapInArrow(cut, docs.schema)


def removal_digest(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per text: its words, the words that repeats cover, and a SHA-256 of the rest joined by spaces."""
    marked = with_spans(docs.select("doc_id", "text"), repeats(length))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, sha = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeated_spans").to_pylist()):
                words, gone = _words(text, spans)
                kept = [w for w, g in zip(words, gone) if not g] if spans else words
                total.append(len(words))
                removed.append(len(words) - len(kept))
                sha.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(sha, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(digest, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")
