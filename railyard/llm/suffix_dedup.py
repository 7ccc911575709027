"""Remove byte strings that occur more than once in a corpus, by suffix sorting.

``repeats`` gathers the fragments of text in which a repeat may begin or end.
Here each group of them is put in suffix order: suffixes are compared by their
longest common extension, which a binary search over prefix polynomial hashes
finds in a logarithmic number of steps, and the order is built by merge sort.
The common extensions of neighbours are then verified byte by byte, so that a
hash collision cannot change the result.

A window of ``length`` bytes with its seed at offset ``d`` occurs twice exactly
if two fragments agree on ``length - d`` bytes from the seed on (neighbours in
suffix order) and on the ``d`` bytes before it (neighbours in the order of the
reversed texts).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railyard.llm import sequences as seq
from railyard.llm.repeats import Repeats, covered, with_spans

MIN_BYTES = 200


class _Suffixes:
    """Suffixes ``[start, end)`` of one byte array, compared by hashed prefixes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.start, self.end = data, start, end
        self.prefix = seq.prefix_hashes(seq.byte_tokens(data))
        padded = np.append(data, np.zeros(8, np.uint8))
        head = np.zeros(start.size, np.uint64)
        for k in range(8):
            head = (head << np.uint64(8)) | np.where(start + k < end, padded[start + k], 0).astype(np.uint64)
        self.head = head

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Longest common extension of suffixes i and j, by binary search."""
        a, b = self.start[i], self.start[j]
        low, high = np.zeros(i.size, np.int64), np.minimum(self.end[i] - a, self.end[j] - b)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            equal = seq.stretch_hash(self.prefix, a, a + middle) == seq.stretch_hash(self.prefix, b, b + middle)
            low = np.where(open_ & equal, middle, low)
            high = np.where(open_ & ~equal, middle - 1, high)
        return low

    def before(self, i: np.ndarray, j: np.ndarray, ties: bool) -> np.ndarray:
        """Whether suffix i sorts before suffix j (or equals it, with ``ties``)."""
        out = self.head[i] < self.head[j]
        same = np.flatnonzero(self.head[i] == self.head[j])
        if same.size:
            i, j = i[same], j[same]
            n = self.common(i, j)
            a, b = self.start[i] + n, self.start[j] + n
            done_a, done_b = a >= self.end[i], b >= self.end[j]
            top = self.data.size - 1
            out[same] = np.where(done_a | done_b, done_a & (~done_b | ties),
                                 self.data[np.minimum(a, top)] < self.data[np.minimum(b, top)])
        return out

    def order(self) -> np.ndarray:
        """Merge sort, all pairs of runs of one width at once."""
        n = self.start.size
        order, at, width = np.arange(n), np.arange(n), 1
        while width < n:
            run = at // width
            sibling = (run ^ 1) * width
            low, high = np.minimum(sibling, n), np.minimum(sibling + width, n)
            base, ties = low.copy(), (run & 1) == 1
            while (going := np.flatnonzero(low < high)).size:
                middle = (low[going] + high[going]) // 2
                other, own = order[middle], order[going]
                # An element of the right run goes behind equal ones of the left run.
                right = ties[going]
                ahead = np.empty(going.size, bool)
                ahead[right] = self.before(other[right], own[right], True)
                ahead[~right] = self.before(other[~right], own[~right], False)
                low[going] = np.where(ahead, middle + 1, low[going])
                high[going] = np.where(ahead, high[going], middle)
            merged = np.empty_like(order)
            merged[(run // 2) * 2 * width + at % width + low - base] = order
            order, width = merged, width * 2
        return order

    def sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """(order, common extension with the one before), checked byte by byte."""
        order = self.order()
        shared = np.zeros(order.size, np.int64)
        shared[1:] = self.common(order[1:], order[:-1])
        if not self._verified(order, shared):  # a hash collision: compare the bytes themselves
            texts = [self.data[a:b].tobytes() for a, b in zip(self.start, self.end)]
            order = np.array(sorted(range(len(texts)), key=texts.__getitem__))
            for k in range(1, order.size):
                a, b = texts[order[k - 1]], texts[order[k]]
                n = min(len(a), len(b))
                unlike = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
                shared[k] = unlike[0] if unlike.size else n
        return order, shared

    def _verified(self, order: np.ndarray, shared: np.ndarray) -> bool:
        total = np.concatenate([[0], np.cumsum(shared[1:])])
        within = np.arange(total[-1]) - np.repeat(total[:-1], shared[1:])
        a = np.repeat(self.start[order[1:]], shared[1:]) + within
        b = np.repeat(self.start[order[:-1]], shared[1:]) + within
        return bool((self.data[a] == self.data[b]).all())


def _classes(order: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """Number the suffixes so that those agreeing on ``least`` units are alike."""
    out = np.empty(order.size, np.int64)
    out[order] = np.cumsum(shared < least)
    return out


def suffix_sort_solver(length: int):
    """Solver for ``repeats``: which windows of each fragment repeat."""

    def solve(fragments: list[np.ndarray], windows: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        total = np.cumsum([f.size for f in fragments])
        begin = np.append(0, total[:-1])
        data = np.concatenate(fragments)
        place = begin + offsets
        forward, ahead = _Suffixes(data, place, total).sorted()
        backward, behind = _Suffixes(data[::-1].copy(), data.size - place, data.size - begin).sorted()
        slot = np.append(0, np.cumsum(windows))
        repeated = np.zeros(slot[-1], dtype=bool)
        for d in range(int(offsets.max()) + 1):
            first = offsets - d
            here = np.flatnonzero((first >= 0) & (first < windows))
            if here.size > 1:
                key = _classes(forward, ahead, length - d)[here] * len(fragments) + _classes(backward, behind, d)[here]
                _, which, count = np.unique(key, return_inverse=True, return_counts=True)
                twice = here[count[which] > 1]
                repeated[slot[twice] + first[twice]] = True
        return np.split(repeated, slot[1:-1])

    return solve


def repeats(length: int = MIN_BYTES, max_group: int | None = None) -> Repeats:
    """Repeats of ``length`` bytes; seeds are a quarter as long."""
    return Repeats("bytes", length, max(1, length // 4), suffix_sort_solver(length), max_group)


def _kept(text: str | None, spans: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return data, covered(data.size, spans)


def without_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """``docs`` with every byte removed that a repeated ``length``-byte string covers.

    A string counts as repeated if it starts anywhere else in the table, in the
    same text or another; all copies go.  A character of several bytes goes
    only if all its bytes do.  Null texts stay null, other columns unchanged.
    """
    marked = with_spans(docs, repeats(length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeated_spans").to_pylist()):
                if text and spans:
                    data, gone = _kept(text, spans)
                    starts = np.flatnonzero((data & 0xC0) != 0x80)
                    whole = np.logical_and.reduceat(gone, starts)
                    text = data[~np.repeat(whole, np.diff(np.append(starts, data.size)))].tobytes().decode()
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["repeated_spans"])

    return marked.mapInArrow(cut, docs.schema)


def removal_digest(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Per text: its bytes, the bytes and maximal runs that repeats cover, and a SHA-256 of the rest."""
    marked = with_spans(docs.select("doc_id", "text"), repeats(length))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeated_spans").to_pylist()):
                data, gone = _kept(text, spans)
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((data.size, int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            size, removed, runs, sha = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(sha, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(digest, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
