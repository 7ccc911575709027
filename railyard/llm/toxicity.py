"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel compares a word with an insult by the three-letter subsequences they
share, each weighted down by the letters it skips, so that ``id-iot`` and
``i.d.i.o.t`` still resemble ``idiot``.  Landmarks are strings more frequent in
toxic texts than in clean ones, picked from the labelled texts.  A text is
described by its greatest kernel value with each landmark, which finds a single
insult, and by the share of further words that resemble the landmark, which
finds words that clean texts hold too, but less often.  Both are put through the
Nyström map and judged by a linear machine whose margin is turned into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.language_id import held_out

#: Labelled texts to learn from, of at most so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 8000, 40_000
LANDMARKS = 128
#: Of the toxic texts, so many must share a landmark; rarer strings come from copied texts.
LEAST_SHARE = 0.02
_DECAY = 0.7
#: Kernel values below this part of a landmark's own are noise.
_FLOOR = 0.5
#: A string that clean texts hold too must be more frequent in toxic ones by so many standard errors.
_LEAST_ERRORS = 4.0
#: Words above this part of a landmark's own value count in its share, all but the first.
_CLOSE = 0.9
#: The share is full when one word of so many counts.
_WORDS_PER_CLOSE = 30
_GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_REMEMBERED = 300_000
_MARKS = re.compile(r"[\W\d_]+")
_SPELT = re.compile(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)")


def words(text: str | None) -> Counter[str]:
    """How often the text has each word, also without marks inside; single characters in a row also count as one word."""
    low = (text or "").lower()
    found = Counter(low.split())
    for word, n in [(w, n) for w, n in found.items() if not w.isalpha()]:
        if (plain := _MARKS.sub("", word)) != word:
            found[plain] += n
    found.update("".join(run.split()) for run in _SPELT.findall(low))
    return found


def _subsequences(padded: list[str]):
    """(text number, letters as one number, weight) of every three-letter subsequence within five letters."""
    letters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(padded)), [len(p) for p in padded])
    for second, third in _GAPS:
        n = letters.size - third
        if n > 0:
            same = owner[:n] == owner[third:]
            code = letters[:n] << np.uint64(42) | letters[second: second + n] << np.uint64(21) | letters[third:]
            yield owner[:n][same], code[same], _DECAY ** (third - 2)


class Kernel:
    """Kernel values of words with fixed landmarks, as parts of the landmarks' own."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        cells: Counter = Counter()
        for owner, code, weight in _subsequences(landmarks):
            for o, c in zip(owner.tolist(), code.tolist()):
                cells[c, o] += weight
        self.codes = np.array(sorted({c for c, _ in cells}), np.uint64)
        self.weights = np.zeros((self.codes.size, len(landmarks)), np.float32)
        for (c, o), w in cells.items():
            self.weights[np.searchsorted(self.codes, np.uint64(c)), o] = w
        self.own = (self.weights ** 2).sum(axis=0)

    def between(self) -> np.ndarray:
        """The landmarks' kernel values with one another."""
        return self.weights.T @ self.weights

    def values(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.landmarks)), np.float32)
        for owner, code, weight in _subsequences([f" {t} " for t in texts]):
            at = np.minimum(np.searchsorted(self.codes, code), self.codes.size - 1)
            hit = self.codes[at] == code
            owner, at = owner[hit], at[hit]
            if owner.size:
                first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                out[owner[first]] += weight * np.add.reduceat(self.weights[at], first, axis=0)
        return out / self.own


@dataclass
class Model:
    """Landmarks, Nyström map, weights (the last is the bias) and the margin's calibration."""

    kernel: Kernel | None
    nystrom: np.ndarray
    weights: np.ndarray
    slope: float
    base: float

    def describer(self):
        """A function from texts to rows of greatest kernel values and shares of words; it remembers words."""
        known: dict[str, np.ndarray | None] = {}

        def describe(texts: list[str | None]) -> np.ndarray:
            found = [words(t) for t in texts]
            if len(known) > _REMEMBERED:
                known.clear()
            new = sorted(set().union(*found).difference(known))
            for at in range(0, len(new), 4096):
                part = new[at: at + 4096]
                values = self.kernel.values(part)
                values[values < _FLOOR] = 0
                for word, row, loud in zip(part, values, values.any(axis=1).tolist()):
                    known[word] = row.copy() if loud else None
            n = len(self.kernel.landmarks)
            out = np.zeros((len(texts), 2 * n), np.float32)
            for i, some in enumerate(found):
                loud = [(v, times) for w, times in some.items() if (v := known[w]) is not None]
                if loud:
                    values = np.minimum([v for v, _ in loud], 1)
                    out[i, :n] = values.max(axis=0)
                    close = np.array([times for _, times in loud]) @ (values > _CLOSE)
                    out[i, n:] = np.minimum(np.maximum(close - 1, 0) * (_WORDS_PER_CLOSE / some.total()), 1)
            return out

        return describe

    def scores(self, described: np.ndarray) -> np.ndarray:
        margin = described @ self.nystrom @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.base, -30, 30)))


def _grams(word: str) -> set[str]:
    padded = f" {word} "
    return {padded[i: i + 5] for i in range(max(1, len(padded) - 4))}


def _levels(text: Counter[str], among: set[str] | None = None) -> dict[str, float]:
    """How much a text uses each string: 1 for once, and 1 more for each doubling."""
    often: Counter[str] = Counter()
    for word, n in text.items():
        if len(word) > 2:
            for gram in _grams(word) if among is None else _grams(word) & among:
                often[gram] += n
    return {g: math.log2(1 + n) for g, n in often.items()}


def _landmarks(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Five-letter strings (a space marks a word's edge) that toxic texts use more than chance allows.

    The one with the greatest excess is taken first and all words with it are
    set aside, so that the next one stands for another insult.
    """
    n_bad, n_clean = int(toxic.sum()), int((~toxic).sum())
    held: Counter[str] = Counter()
    for text, bad in zip(texts, toxic):
        if bad:
            held.update(_levels(words(text)).keys())
    chance = n_bad / len(texts)
    least = max(3.0, LEAST_SHARE * n_bad, np.log(0.01 / max(1, len(held))) / np.log(chance))
    common = {g for g, n in held.items() if n >= least}
    # Texts with the string, sum of levels and sum of their squares, of clean and of toxic texts.
    sums = {g: ([0, 0.0, 0.0], [0, 0.0, 0.0]) for g in common}
    for text, bad in zip(texts, toxic):
        for gram, level in _levels(words(text), common).items():
            of = sums[gram][int(bad)]
            of[0] += 1
            of[1] += level
            of[2] += level * level

    def typical(of: np.ndarray) -> bool:
        mean = of[:, 1] / (n_clean, n_bad)
        error = math.sqrt(((of[:, 2] / (n_clean, n_bad) - mean ** 2) / (n_clean, n_bad)).sum())
        return of[0, 0] * chance <= 0.02 * of[1, 0] or mean[1] - mean[0] > _LEAST_ERRORS * error

    chosen = {g for g, of in sums.items() if typical(np.array(of))}
    left = [(1.0 if bad else -n_bad / n_clean, {w: n for w, n in words(text).items() if len(w) > 2 and _grams(w) & chosen})
            for text, bad in zip(texts, toxic)]
    excess: Counter[str] = Counter()
    for sign, text in left:
        for gram, level in _levels(text, chosen).items():
            excess[gram] += sign * level
    out: list[str] = []
    while len(out) < LANDMARKS:
        best = max(excess, key=lambda g: (excess[g], g), default=None)
        if best is None or excess[best] < least:
            break
        out.append(best)
        for i, (sign, text) in enumerate(left):
            rest = {w: n for w, n in text.items() if best not in f" {w} "}
            if len(rest) < len(text):
                for gram, level in _levels(text, chosen).items():
                    excess[gram] -= sign * level
                for gram, level in _levels(rest, chosen).items():
                    excess[gram] += sign * level
                left[i] = sign, rest
        del excess[best]
    return out


def _machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps on its support vectors."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        support = x[y * (x @ w) < 1]
        target = y[y * (x @ w) < 1]
        new = np.linalg.solve(support.T @ support + 0.1 * np.eye(len(w)), support.T @ target)
        if np.allclose(new, w, atol=1e-9):
            break
        w = (w + new) / 2 if _ > 20 else new
    return w


def trained(labelled: DataFrame) -> Model:
    """A model of ``labelled`` (doc_id, text, toxic 0 or 1); without both labels its score is the share of ones."""
    usable = labelled.where("text is not null and toxic is not null").where(F.length("text") <= SAMPLE_CHARACTERS)
    every = max(1, usable.count() // SAMPLE_DOCUMENTS)
    sample = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text", F.col("toxic").cast("int").alias("toxic"))
              .limit(2 * SAMPLE_DOCUMENTS).toPandas())
    texts, toxic = sample["text"].tolist(), sample["toxic"].to_numpy() == 1
    found = _landmarks(texts, toxic) if toxic.any() and not toxic.all() else []
    if not found:
        share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return Model(None, np.zeros((0, 0)), np.zeros(1), 0.0, float(np.log(share / (1 - share))))
    kernel = Kernel(found)
    between = kernel.between()
    scale = np.sqrt(np.diag(between))
    values, vectors = np.linalg.eigh(between / np.outer(scale, scale))
    nystrom = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    model = Model(kernel, np.kron(np.eye(2), nystrom), np.zeros(2 * len(found) + 1), 1.0, 0.0)
    described, y = model.describer()(texts), np.where(toxic, 1.0, -1.0)
    model.weights = _machine(described @ model.nystrom, y)
    margin = described @ model.nystrom @ model.weights[:-1] + model.weights[-1]
    for _ in range(200):  # logistic calibration, slightly regularised
        p = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.base, -30, 30)))
        a, r = np.column_stack([margin, np.ones(len(margin))]), toxic - p
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ r - 0.1 * np.array([model.slope - 1, model.base]))
        model.slope, model.base = model.slope + float(np.clip(step[0], -1, 1)), model.base + float(np.clip(step[1], -1, 1))
    return model


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    ``labels`` (doc_id, toxic) of the fifth of ids that is held out teach
    nothing.  Null and empty texts are scored like texts without any insult.
    """
    teach = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    model = trained(docs.select("doc_id", "text").join(teach, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = model.describer() if model.kernel else lambda texts: np.zeros((len(texts), 0))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = model.scores(describe(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.astype(np.float64))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
