"""Find every stretch of ``length`` units that starts more than once in a corpus.

The units are bytes or words.  Positions are far too many to shuffle, so each
window of ``length`` units is represented by its *seed*: the stretch of
``seed`` units inside it with the least hash, the leftmost on ties.  The choice
depends on the window's content alone, so equal windows have equal seeds at
equal offsets.  Neighbouring windows share a seed; such a run of windows with
its text is a *fragment*, and about one fragment arises per
``(length - seed) / 2`` units.

1. Fragments whose seed occurs once hold no repeat and are dropped.
2. If all fragments of a seed are equal, every window in them repeats.
3. The rest, mostly the ends of shared passages and places of edits, are sent
   once per distinct text to tasks grouped by seed, where a ``solver`` (a
   suffix sort or a suffix tree) tells which of their windows repeat.
4. A seed with more than ``max_group`` distinct fragments would make a task
   too large; its windows are counted one by one in a distributed aggregation.

Counts are combined before every shuffle, and joins with the fragments of a
frequent seed can be split, so no step gathers one seed's occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm import sequences as seq
from railyard.session import written

#: Texts shorter than this are handled together.
_GATHER_BYTES = 1 << 19
_PLACE_BITS = np.uint64(21)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat, and how the hard fragments are solved.

    ``solver(fragments, windows, offsets)`` takes the fragments' units, how many
    windows each has and where its seed stands, and returns one boolean array
    per fragment: which windows repeat.
    """

    unit: str  # "bytes" or "words"
    length: int
    seed: int
    solver: Callable[[list[np.ndarray], np.ndarray, np.ndarray], list[np.ndarray]]
    max_group: int | None = None

    @property
    def together(self) -> int:
        """Fragments solved at once: their text, under two windows each, fits one array of hashes."""
        return self.max_group or seq.PIECE // (2 * self.length)


def _runs(tokens: np.ndarray, owner: np.ndarray, last: np.ndarray, how: Repeats):
    """Runs of windows with one seed: (owner, first window, windows, seed hash, fragment hash, seed's offset).

    ``owner`` numbers each token's text, ``last`` is the end of that text.
    """
    n, length, k = tokens.size, how.length, how.seed
    if n < length:
        return None
    p = seq.prefix_hashes(tokens)
    at = np.arange(n - k + 1)
    h = seq.mixed(seq.stretch_hash(p, at, at + k))
    best = seq.sliding_min((h & ~_PLACE) | at.astype(np.uint64), length - k + 1)
    place = (best & _PLACE).astype(np.int64)
    at = np.arange(n - length + 1)
    valid = at + length <= last[: at.size]
    change = np.ones(at.size, dtype=bool)
    change[1:] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1]) | (owner[1: at.size] != owner[: at.size - 1])
    first = np.flatnonzero(change)
    end = np.append(first[1:], at.size)
    keep = valid[first]
    first, end = first[keep], end[keep]
    place = place[first]
    return (owner[first], first, end - first, h[place], seq.mixed(seq.stretch_hash(p, first, end - 1 + length)),
            place - first)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def _pieces(texts: list[bytes], how: Repeats):
    """(rows, their first units, tokens, lengths, byte starts, byte ends): short texts together, long ones in overlapping parts."""
    rows, parts, total = [], [], 0

    def gathered():
        data = [np.frombuffer(x, np.uint8) for x in parts]
        if how.unit == "bytes":
            sizes = np.array([x.size for x in data])
            return list(rows), np.zeros(len(rows), np.int64), seq.byte_tokens(np.concatenate(data)), sizes, None, None
        found = [seq.words(x) for x in data]
        return (list(rows), np.zeros(len(rows), np.int64), np.concatenate([f[0] for f in found]),
                np.array([f[0].size for f in found]), np.concatenate([f[1] for f in found]),
                np.concatenate([f[2] for f in found]))

    for row, text in enumerate(texts):
        if len(text) < how.length:
            continue
        if len(text) > seq.PIECE // 2:
            data = np.frombuffer(text, np.uint8)
            tokens, start, end = (data, None, None) if how.unit == "bytes" else seq.words(data)
            step = seq.PIECE // 2
            for at in range(0, max(tokens.size - how.length + 1, 0), step):
                part = slice(at, at + step + how.length - 1)
                piece = seq.byte_tokens(tokens[part]) if start is None else tokens[part]
                yield ([row], np.array([at]), piece, np.array([piece.size]), None if start is None else start[part],
                       None if end is None else end[part])
            continue
        rows.append(row)
        parts.append(text)
        total += len(text)
        if total >= _GATHER_BYTES:
            yield gathered()
            rows, parts, total = [], [], 0
    if rows:
        yield gathered()


def _find(how: Repeats):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, base, tokens, sizes, starts, ends in _pieces(_texts(batch.column("text")), how):
                owner = np.repeat(np.arange(len(rows)), sizes)
                stop = np.cumsum(sizes)
                runs = _runs(tokens, owner, stop[owner], how) if owner.size else None
                if runs is None:
                    continue
                own, first, windows, seed, fragment, offset = runs
                keys = batch.select(["doc_id", "tag"]).take(pa.array(np.asarray(rows)[own]))
                begin = (stop - sizes)[own]
                at = first - begin + base[own]
                if starts is None:
                    byte_at, byte_end = at, at + windows + how.length - 1
                else:
                    byte_at, byte_end = starts[first], ends[first + windows + how.length - 2]
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(seed.view(np.int64)), pa.array(fragment.view(np.int64)), pa.array(at),
                     pa.array(windows.astype(np.int32)), pa.array(offset.astype(np.int32)), pa.array(byte_at),
                     pa.array((byte_end - byte_at).astype(np.int32))],
                    names=["doc_id", "tag", "seed", "fragment", "at", "windows", "offset", "byte_at", "byte_len"])
    return find


def _tokens(text: bytes, how: Repeats) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return data if how.unit == "bytes" else seq.words(data)[0]


def _ranges(repeated: np.ndarray) -> list[dict]:
    edge = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2])]


def _solve(how: Repeats):
    """Whole seeds at a time, some thousand fragments together."""

    def solved(rows: list[tuple]) -> pa.RecordBatch:
        seeds, fragments, texts, windows, offsets = zip(*rows)
        found = how.solver([_tokens(t, how) for t in texts], np.array(windows), np.array(offsets))
        return pa.RecordBatch.from_arrays(
            [pa.array(seeds, pa.int64()), pa.array(fragments, pa.int64()),
             pa.array([_ranges(f) for f in found], pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
            names=["seed", "fragment", "ranges"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("seed", "fragment", "piece", "windows", "offset")]
            for row in zip(*columns):
                if len(held) >= how.together and row[0] != held[-1][0]:
                    yield solved(held)
                    held = []
                held.append(row)
        if held:
            yield solved(held)
    return solve


def _windows(how: Repeats):
    """Every window of the fragments with two independent 64-bit hashes."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, fragment, text, n in zip(*(batch.column(c).to_pylist() for c in ("seed", "fragment", "piece", "windows"))):
                tokens = _tokens(text, how)
                tokens = seq.byte_tokens(tokens) if how.unit == "bytes" else tokens
                at = np.arange(n)
                both = [seq.stretch_hash(seq.prefix_hashes(t), at, at + how.length).view(np.int64)
                        for t in (tokens, seq.mixed(tokens))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, seed)), pa.array(np.full(n, fragment)), pa.array(at.astype(np.int32)),
                     *map(pa.array, both)], names=["seed", "fragment", "first", "a", "b"])
    return windows


def repeated_spans(docs: DataFrame, how: Repeats) -> DataFrame:
    """(doc_id, tag, spans): the units of each text that repeated windows cover.

    ``docs`` has ``doc_id``, ``text`` and ``tag`` (a hash of the text, which
    tells rows of one ``doc_id`` apart).  ``spans`` lists overlapping
    ``{first, end}`` ranges; texts without a repeat have no row.  A null text
    counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = written(
        docs.select("doc_id", "tag", "text").mapInArrow(
            _find(how), f"doc_id {kind}, tag long, seed long, fragment long, at long, windows int, offset int, "
                        "byte_at long, byte_len int"),
        "repeats")
    # Written, so that the join below can split a seed that much of the corpus shares.
    seeds = written(found.groupBy("seed")
                    .agg(F.count("*").alias("n"), F.min("fragment").alias("low"), F.max("fragment").alias("high"))
                    .where("n > 1").select("seed", (F.col("low") == F.col("high")).alias("alike")), "repeats")
    shared = written(found.join(seeds, "seed"), "repeats")
    mixed = shared.where("not alike")
    distinct = mixed.groupBy("seed", "fragment").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "tag", "byte_at", "byte_len", "windows", "offset")).alias("one"))
    single = distinct.select("seed", "fragment", "copies", "one.*")
    text = docs.select(F.col("doc_id").alias("text_id"), F.col("tag").alias("text_tag"), "text")
    pieces = written(
        single.join(text, F.col("doc_id").eqNullSafe(F.col("text_id")) & (F.col("tag") == F.col("text_tag")))
        .select("seed", "fragment", "copies", "windows", "offset",
                F.substring(F.col("text").cast("binary"), F.col("byte_at").cast("int") + 1, F.col("byte_len")).alias("piece")),
        "repeats")
    crowd = pieces.groupBy("seed").count().where(F.col("count") > how.together).select("seed")
    ranges = "ranges array<struct<first:int,end:int>>"
    solved = (pieces.join(crowd, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed")
              .mapInArrow(_solve(how), f"seed long, fragment long, {ranges}")
              .select("seed", "fragment", F.explode("ranges").alias("range"))
              .select("seed", "fragment", "range.*"))
    singles = pieces.join(crowd, "seed", "left_semi").mapInArrow(
        _windows(how), "seed long, fragment long, first int, a long, b long")
    twice = singles.groupBy("a", "b").count().where("count > 1").select("a", "b")
    counted = singles.join(twice, ["a", "b"]).select("seed", "fragment", "first", (F.col("first") + 1).alias("end"))
    copied = pieces.where("copies > 1").select("seed", "fragment", F.lit(0).alias("first"), F.col("windows").alias("end"))
    hits = solved.unionByName(counted).unionByName(copied)
    ends = F.col("at") + F.col("end") + (how.length - 1)
    spans = (mixed.join(hits, ["seed", "fragment"])
             .select("doc_id", "tag", (F.col("at") + F.col("first")).alias("first"), ends.alias("end"))
             .unionByName(shared.where("alike").select(
                 "doc_id", "tag", F.col("at").alias("first"),
                 (F.col("at") + F.col("windows") + (how.length - 1)).alias("end"))))
    return spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def covered(size: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``size`` units the spans cover."""
    if not spans:
        return np.zeros(size, dtype=bool)
    step = np.zeros(size + 1, dtype=np.int32)
    np.add.at(step, [s["first"] for s in spans], 1)
    np.add.at(step, [s["end"] for s in spans], -1)
    return np.cumsum(step[:-1]) > 0


def with_spans(docs: DataFrame, how: Repeats) -> DataFrame:
    """``docs`` with one more column ``repeated_spans`` (null: none)."""
    tagged = docs.withColumn("_text_tag", F.xxhash64("text"))
    spans = repeated_spans(tagged.select("doc_id", F.col("_text_tag").alias("tag"), "text"), how).select(
        F.col("doc_id").alias("_span_id"), F.col("tag").alias("_span_tag"), F.col("spans").alias("repeated_spans"))
    return (tagged.join(spans, F.col("doc_id").eqNullSafe(F.col("_span_id")) & (F.col("_text_tag") == F.col("_span_tag")), "left")
            .drop("_text_tag", "_span_id", "_span_tag"))
