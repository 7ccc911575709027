"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of three letters in
a row is the product of theirs, each rotated by its place (*binding*); a text
is the sum of these (*bundling*), and so is a language, over all its texts.  A
text belongs to the language whose profile has the greatest cosine with it.

As bundling is a sum, a text's dot product with a profile is the sum of its
words' dot products, which each process computes once per distinct word.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 2048
REMEMBERED = 150_000
_LETTERS = re.compile(r"[^\W\d_]+")


@cache
def _letter(letter: str, place: int) -> np.ndarray:
    signs = np.random.default_rng(zlib.crc32(letter.encode())).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1
    return np.roll(signs.astype(np.int8), place)


@lru_cache(8192)
def _bound(gram: str) -> np.ndarray:
    return _letter(gram[0], 0) * _letter(gram[1], 1) * _letter(gram[2], 2)


def _grams(word: str) -> list[str]:
    word = f" {word} "
    return [word[i:i + 3] for i in range(len(word) - 2)]


def _signed_bundle(counts: Counter) -> np.ndarray:
    out = np.zeros(DIMENSIONS)
    grams = list(counts)
    for at in range(0, len(grams), 1024):
        part = grams[at: at + 1024]
        out += np.array([counts[g] for g in part], np.float64) @ np.stack([_bound(g) for g in part]).astype(np.float64)
    return out


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id; no profile learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per language of ``docs`` (text, lang); rows with a null in either teach nothing."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(_LETTERS.findall(text.lower()))
            for lang, found in words.items():
                grams: Counter = Counter()
                for word, n in found.items():
                    for gram in _grams(word):
                        grams[gram] += n
                sums[lang] = sums.get(lang, 0) + _signed_bundle(grams)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)],
                                             names=["lang", "place", "total"])

    cells = (docs.where("text is not null and lang is not null").select("text", "lang")
             .mapInArrow(bundle, "lang string, place long, total double")
             .groupBy("lang", "place").agg(F.sum("total").alias("total")).toPandas())
    found = {lang: rows.sort_values("place")["total"].to_numpy() for lang, rows in cells.groupby("lang")}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if np.any(v)}


class _Scorer(dict):
    """Word -> its bundle's dot product with every profile."""

    def __init__(self, table: np.ndarray):
        super().__init__()
        self.table, self.grams = table, {}

    def __missing__(self, word: str) -> np.ndarray:
        total = np.zeros(len(self.table))
        for gram in _grams(word):
            found = self.grams.get(gram)
            if found is None:
                found = self.grams[gram] = self.table @ _bound(gram)
            total = total + found
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = total
        return total


def _predictor(known: dict[str, np.ndarray]):
    """A function from a text to (language, score)."""
    langs = list(known)
    dots = _Scorer(np.stack(list(known.values())) if langs else np.zeros((1, DIMENSIONS)))

    def predict(text: str | None) -> tuple[str, float]:
        words = _LETTERS.findall(text.lower()) if text else ()
        # Fractions, superscripts and the like pass the pattern, but are no letters.
        if not langs or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        near = np.sum(list(map(dots.__getitem__, words)), axis=0)
        best = int(near.argmax())
        return langs[best], float(near[best] / np.maximum(near, 0).sum()) if near[best] > 0 else 0.0

    return predict


def identified(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) of each row.

    The score is the best profile's share of the positive cosines with all
    profiles; the text's own length cancels out.  A null text, or one without
    letters, is ``und`` with score 0, and so is every text if nothing is known.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = _predictor(known)
        for batch in batches:
            found = [predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")


def languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score), with profiles learnt from the rows that are not held out."""
    known = profiles(docs.where(~held_out(F.col("doc_id"))))
    return identified(docs, known).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def in_some_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text ``languages`` gives a language; all others are ``und`` and go.

    If no row has a ``lang`` to learn from, nothing can be told and all rows stay.
    """
    known = profiles(docs.where(~held_out(F.col("doc_id"))))
    if not known:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = _predictor(known)
        for batch in batches:
            yield batch.filter(pa.array([predict(t)[0] != UNKNOWN for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
