"""Near-duplicate texts by SimHash, found with the generalised pigeonhole principle.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles.  Two fingerprints within ``distance`` bits must, for any
split of the bits into partitions and any thresholds ``t`` with
``sum(t + 1) = distance + 1``, agree up to ``t`` bits in some partition.
Correlated bits are put together, so that the partitions are as independent as
possible, and a dynamic programme picks the thresholds for which the fewest
probes and candidates are expected, given the bit frequencies of the whole
corpus.  Each fingerprint then probes the keys within ``t`` bits of its own,
and every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.components import connected_components
from railyard.session import written

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_BLOCK = 1 << 14
#: A partition is never probed with more keys than this per fingerprint.
_MOST_PROBES = 600


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint; 0 without words.  A-Z count as a-z, and a text
    of fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ones, n = np.zeros(BITS, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(at, min(n, at + _BLOCK))],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, fingerprint long")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column("fingerprint").to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n))],
                                         names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(partial, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    table = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def partitions(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Bits in ``groups`` groups of nearly equal size, correlated bits together."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), groups)):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            nearest = max(sorted(left), key=lambda b: related[b, group].sum())
            group.append(nearest)
            left.remove(nearest)
        out.append(sorted(group))
    return out


def thresholds(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """(expected work, threshold per group); -1 leaves a group out."""
    mean = np.diag(both) / max(n, 1)
    best = {0: (0.0, [])}
    for group in groups:
        within = np.zeros(len(group) + 1)  # chance that two fingerprints differ in so many of the group's bits
        within[0] = 1
        for bit in group:
            unlike = 2 * mean[bit] * (1 - mean[bit])
            within[1:] = within[1:] * (1 - unlike) + within[:-1] * unlike
            within[0] *= 1 - unlike
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance + 1 - used):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                work = cost + n * probes + n * n / 2 * within[:t + 1].sum() if probes <= _MOST_PROBES else inf
                if work < after.get(used + t + 1, (inf, []))[0]:
                    after[used + t + 1] = (work, [*chosen, t])
        best = after
    return best.get(distance + 1, (inf, []))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def search_plan(n: int, both: np.ndarray, distance: int) -> list[tuple[int, list[int]]]:
    """(mask of the group's bits, what to flip in a key before each probe) of every group that is searched."""
    options = [(thresholds(n, both, groups, distance), groups)
               for groups in (partitions(n, both, k) for k in range(1, distance + 2))]
    (_, chosen), groups = min(options, key=lambda x: x[0][0])
    return [(_signed(sum(1 << b for b in group)),
             [_signed(sum(1 << b for b in flip)) for k in range(t + 1) for flip in combinations(group, k)])
            for group, t in zip(groups, chosen) if t >= 0]


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) of every two rows of ``prints`` (first, fingerprint) within ``distance`` bits.

    Fingerprints must be distinct; ``a`` and ``b`` are their ``first``.
    """
    n, both = _bit_counts(prints)
    pairs = None
    for mask, flips in search_plan(n, both, distance):
        key = F.col("fingerprint").bitwiseAND(F.lit(mask))
        kept = prints.select(key.alias("key"), F.col("first").alias("a"), F.col("fingerprint").alias("left"))
        probes = prints.select(F.explode(F.array(*(key.bitwiseXOR(F.lit(f)) for f in flips))).alias("key"),
                               F.col("first").alias("b"), F.col("fingerprint").alias("right"))
        found = (kept.join(probes, "key")
                 .where((F.col("left") < F.col("right"))
                        & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= distance)).select("a", "b"))
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Texts whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Equal
    fingerprints are searched once, however many rows share them.  Texts
    without words, nulls included, have fingerprint 0 and are linked like any
    other; a row with a null ``doc_id`` takes part if a row with an id has its
    fingerprint, else its component is null.
    """
    rows = written(fingerprints(docs, shingle), "simhash")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first is not null"), "simhash")
    groups = connected_components(links(prints, distance))
    named = written(prints.join(groups, prints["first"] == groups["node"], "left")
                    .select("fingerprint", F.coalesce("component", "first").alias("component_id")), "simhash")
    return rows.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The row of ``docs`` with the smallest ``doc_id`` of every near-duplicate group.

    Of several rows with that ``doc_id`` one stays, and so do rows with a null
    ``doc_id``, which cannot be told apart.
    """
    found = near_duplicates(docs, shingle, distance)
    kept = written(found.where("doc_id = component_id").groupBy("doc_id").count()
                   .select(F.col("doc_id").alias("_kept_id"), (F.col("count") > 1).alias("_many")), "simhash")
    once = docs.join(kept.where("not _many"), F.col("doc_id") == F.col("_kept_id")).select(*(docs[c] for c in docs.columns))
    many = docs.join(kept.where("_many"), F.col("doc_id") == F.col("_kept_id")).select(*(docs[c] for c in docs.columns))
    return once.unionByName(many.dropDuplicates(["doc_id"])).unionByName(docs.where("doc_id is null"))
