"""Align the tokens of two tokenizers, and count over the corpus which tokens stand for each other.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte, a
group ends.  Mostly one token faces one token, so that the two lists of ends
agree when one is shifted against the other: such stretches are measured by
comparing longer and longer pieces and passed in one step.  Only where the lists
part is a group followed token by token, which gives the next shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railyard.llm.token_ids import byte_of_character, encoder
from railyard.session import written

#: Documents that are looked up together have about so many links; only a longer document has more.
BLOCK_LINKS = 1 << 20
#: Texts are aligned together up to about so many characters.
_TOGETHER = 1 << 20


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before the end of each group.

    ``a`` and ``b`` are the ends of the tokens, ascending, with the same last end.
    """
    # Followed by something that never agrees, so that no stretch goes past the last token.
    list_a, list_b, all_a, all_b = a.tolist(), b.tolist(), a.tobytes() + b"a", b.tobytes() + b"b"
    width, n_a = a.itemsize, len(list_a)
    stretches = []
    i = j = 0
    while i < n_a:
        # Token by token to the end of the group, which may be the first token's.
        end_a, end_b = list_a[i], list_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = list_a[i]
            else:
                j += 1
                end_b = list_b[j]
        # From here the ends agree for a while: double the step, then halve it.
        start = at = (i + 1) * width
        shift, step = (j - i) * width, width
        while all_a[at: at + step] == all_b[at + shift: at + shift + step]:
            at += step
            step += step
        while step > width:
            step >>= 1
            if all_a[at: at + step] == all_b[at + shift: at + shift + step]:
                at += step
        run = 1 + (at - start) // width
        stretches += i, j, run
        i += run
        j += run
    start_a, start_b, runs = np.array(stretches, np.int64).reshape(-1, 3).T
    within = np.arange(1, runs.sum() + 1) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.repeat(start_a, runs) + within, np.repeat(start_b, runs) + within


class _Tokens:
    """Ids and bytes of one vocabulary's tokens."""

    def __init__(self, data: list[bytes]):
        self.data, self.sizes = data, np.array([len(d) for d in data])

    def spell(self, ids: np.ndarray, data: bytes) -> bool:
        return b"".join(map(self.data.__getitem__, ids.tolist())) == data


class Aligner:
    """Encodes texts with a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model that adds a space in front (B)."""

    def __init__(self, path_a: str, path_b: str):
        self._a, self._b = encoder(path_a), SentencePieceProcessor(model_file=path_b)
        byte, vocabulary = byte_of_character(), Tokenizer.from_file(path_a).get_vocab(with_added_tokens=False)
        data = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            data[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.a = _Tokens(data)
        n = self.size_b = self._b.get_piece_size()
        self.b = _Tokens([bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i) else
                          self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(n)])
        # What the groups are written with: every id of A, then of B, inside a group and at its end.
        self._written = [f"{i}{sep}" for size, seps in ((len(data), ",|"), (n, ",;")) for i in range(size) for sep in seps]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both lists of ids of each text, empty where either does not spell a space and the text."""
        spaced = [" " + t for t in texts]
        none, out = np.zeros(0, np.int64), []
        for text, a, b in zip(spaced, self._a.encode(spaced), self._b.encode(texts, num_threads=1)):
            a, b, data = np.frombuffer(a, "<u4").astype(np.int64), np.array(b, np.int64), text.encode()
            out.append((a, b) if len(data) > 1 and self.b.spell(b, data) and self.a.spell(a, data) else (none, none))
        return out

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, np.ndarray, str]]:
        """Per text: tokens of A and of B, groups, links (A's id times B's number of ids, plus B's id) and the groups' digest."""
        pairs = self.encode(texts)
        a, b = (np.concatenate([p[side] for p in pairs]) for side in (0, 1))
        size_a, size_b = self.a.sizes[a], self.b.sizes[b]
        ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
        in_a, in_b = group_ends(ends_a, ends_b)
        # Each stretch between neighbouring ends, of whichever side, is covered by one token of each: a link.
        ends_here = np.zeros((2, int(ends_a[-1]) if a.size else 0), bool)
        ends_here[0, ends_a - 1] = ends_here[1, ends_b - 1] = True
        of_a, of_b = ends_here[:, np.flatnonzero(ends_here[0] | ends_here[1])]
        links = a[np.cumsum(of_a) - of_a] * self.size_b + b[np.cumsum(of_b) - of_b]
        # Tokens in the order in which the groups are written.
        last_a, last_b = np.zeros(a.size, np.int64), np.zeros(b.size, np.int64)
        last_a[in_a - 1] = last_b[in_b - 1] = 1
        before_a, before_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text = np.empty(a.size + b.size, np.int64)
        text[np.arange(a.size) + np.append(0, in_b)[before_a]] = 2 * a + last_a
        text[np.arange(b.size) + in_a[before_b]] = 2 * (self.a.sizes.size + b) + last_b
        at_a = at_b = at_group = at_link = 0
        groups_before = np.append(0, np.cumsum(last_a))
        for ids_a, ids_b in pairs:
            to_a, to_b = at_a + ids_a.size, at_b + ids_b.size
            groups = int(groups_before[to_a]) - at_group
            to_link = at_link + ids_a.size + ids_b.size - groups
            digest = hashlib.sha256("".join(map(self._written.__getitem__, text[at_a + at_b: to_a + to_b].tolist()))[:-1].encode()).hexdigest()
            yield ids_a.size, ids_b.size, groups, links[at_link: to_link], digest if ids_a.size else ""
            at_a, at_b, at_group, at_link = to_a, to_b, at_group + groups, to_link


@cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


_ALIGNED = "block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
_COUNTED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches, each with texts of about ``_TOGETHER`` characters."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array([len(t or "") for t in batch.column("text").to_pylist()], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _TOGETHER)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def alignments(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per document: how its tokens in A and in B face each other.

    A is a byte-level ``tokenizers`` file, which gets the text behind a space,
    and B a ``sentencepiece`` model that adds that space itself.  Columns:
    doc_id; n_a and n_b, tokens; n_groups, the stretches between bytes where
    tokens of both end; n_links, pairs of tokens that share bytes; n_best, links
    to the id of A that B's id is linked with most often in all documents (ties
    count); count_sum, how often the links' ids are linked in all documents,
    summed; groups_sha256, a digest of the groups.

    Texts that are null or empty, or that either tokenizer does not give back
    unchanged, have no tokens: zeros and an empty digest.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held = _aligner(path_a, path_b), TaskContext.get().partitionId() << 32, 0
        for batch in _together(batches):
            rows = []
            for n_a, n_b, groups, links, digest in aligner.align([t or "" for t in batch.column("text").to_pylist()]):
                rows.append((block, n_a, n_b, groups, links.size, digest, *np.unique(links, return_counts=True)))
                held += links.size
                if held >= BLOCK_LINKS:
                    block, held = block + 1, 0
            long, longs = pa.int64(), pa.list_(pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (long, long, long, long, long, pa.string(), longs, longs))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=[
                "doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[np.ndarray, ...] = ()
        for batch in batches:
            pairs, times, known, best = (batch.column(c) for c in ("pairs", "times", "known", "best"))
            sums = np.zeros((2, batch.num_rows), np.int64)
            is_table = batch.column("is_table").to_pylist()
            for i, table in enumerate(is_table):
                if table:  # comes before the documents of its block
                    counts = tuple(c[i].values.to_numpy(zero_copy_only=False) for c in (pairs, known, best))
                elif len(pairs[i]):
                    at, n = np.searchsorted(counts[0], pairs[i].values.to_numpy()), times[i].values.to_numpy()
                    sums[:, i] = n @ counts[2][at], n @ counts[1][at]
            found = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *map(pa.array, sums), batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
            yield found.filter(pa.array([not t for t in is_table]))

    aligned = written(docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {_ALIGNED}"), "token_alignment")
    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    in_block = (aligned.select("block", F.inline(F.arrays_zip("pairs", "times"))).groupBy("block", F.col("pairs").alias("pair"))
                .agg(F.sum("times").alias("n")))
    known = in_block.groupBy("pair").agg(F.sum("n").alias("known")).withColumn("b", F.col("pair") % size_b)
    most = known.groupBy("b").agg(F.max("known").alias("most"))
    ranked = known.join(most, "b").select("pair", "known", (F.col("known") == F.col("most")).cast("long").alias("best"))
    # At most one row per link of the block.
    tables = (in_block.join(ranked, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "known", "best"))).alias("t"))
              .select("block", F.col("t.pair").alias("pairs"), F.col("t.known").alias("known"), F.col("t.best").alias("best"), F.lit(True).alias("is_table")))
    return (aligned.withColumn("is_table", F.lit(False)).unionByName(tables, allowMissingColumns=True)
            .repartition("block").sortWithinPartitions("block", F.desc("is_table")).mapInArrow(look_up, f"doc_id {kind}, {_COUNTED}"))
