"""Pack documents into training sequences of several lengths, almost without padding.

Every length is a power of two (a *tier*).  A document goes to the shortest
tier that holds it; a longer one than the longest tier first fills sequences of
its own.  Each tier is packed with its largest documents that still fit; the
gap at the end of a sequence is filled with documents of shorter tiers, the
last of which is cut where the sequence ends.  So only what a task has left at
its end is padded.  Sequences are grouped into steps of one length and one
number of tokens, so that all steps cost about the same.

Each task packs the documents it reads: nothing is shuffled, and the work
grows with the input however many documents there are.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from railyard.llm.token_ids import END_ID, encoder

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
#: So many documents of a tier wait to be packed, or more where they are too short for a sequence.
_POOL = 64


class _Packer:
    """Packs pieces ``(length, serial, key, start, ids, document's tokens)`` into full sequences."""

    def __init__(self, tiers: tuple[int, ...], base: int):
        self.tiers, self.base = sorted(tiers), base
        self.pools: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.waiting = dict.fromkeys(self.tiers, 0)
        self.serial = self.sequences = self.steps = 0
        self.open_step = {t: (0, 0) for t in self.tiers}
        self.rows: list[tuple] = []

    def _emit(self, tier: int, pieces: list[tuple]) -> None:
        step, filled = self.open_step[tier]
        if filled % STEP_TOKENS == 0:
            self.steps += 1
            step, filled = self.steps, 0
        self.open_step[tier] = (step, filled + tier)
        offset = 0
        for length, _, key, start, ids, total in pieces:
            self.rows.append((key, start, length, zlib.crc32(ids), total, self.base + self.sequences, offset, tier, self.base + step))
            offset += length
        self.sequences += 1

    def _hold(self, piece: tuple) -> None:
        tier = next(t for t in self.tiers if piece[0] <= t)
        insort(self.pools[tier], piece)
        self.waiting[tier] += piece[0]

    def _piece(self, key, start: int, ids: bytes, total: int) -> tuple:
        self.serial += 1
        return len(ids) // 4, self.serial, key, start, ids, total

    def add(self, key, ids: bytes) -> None:
        total, longest, start = len(ids) // 4, self.tiers[-1], 0
        while total - start >= longest:
            self._emit(longest, [self._piece(key, start, ids[4 * start: 4 * (start + longest)], total)])
            start += longest
        if start < total:
            self._hold(self._piece(key, start, ids[4 * start:], total))
        ready = 0
        for tier in self.tiers:
            ready += self.waiting[tier]
            while len(self.pools[tier]) > _POOL and ready >= tier:
                self._fill(tier)
                ready -= tier

    def _fill(self, tier: int) -> None:
        """One full sequence of ``tier``; the pools of it and shorter tiers hold enough."""
        pieces, room = [], tier
        for source in reversed(self.tiers[: self.tiers.index(tier) + 1]):
            pool = self.pools[source]
            while room and (fits := bisect_right(pool, (room, float("inf")))):
                piece = pool.pop(fits - 1)
                self.waiting[source] -= piece[0]
                pieces.append(piece)
                room -= piece[0]
        if room:
            # Nothing fits whole: cut the smallest document that waits.
            source = next(t for t in self.tiers if self.pools[t])
            length, _, key, start, ids, total = self.pools[source].pop(0)
            self.waiting[source] -= length
            pieces.append(self._piece(key, start, ids[: 4 * room], total))
            self._hold(self._piece(key, start + room, ids[4 * room:], total))
        self._emit(tier, pieces)

    def finish(self) -> None:
        """Full sequences while they last, the longest first, then one that is padded."""
        for tier in reversed(self.tiers):
            while sum(self.waiting.values()) >= tier:
                self._fill(tier)
        rest = [p for t in self.tiers for p in self.pools[t]]
        if rest:
            self._emit(self.tiers[-1], rest)


def packed(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id, offset, tier (the sequence's length) and step (its
    step group).  ``tokenizer`` is the path of a ``tokenizers`` file; every
    document ends with id 1, so that null and empty texts have one id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = _Packer(tiers, TaskContext.get().partitionId() << 36)
        end = END_ID.to_bytes(4, "little")

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.rows) if packer.rows else [()] * len(out)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

        out = None
        for batch in batches:
            out = out or pa.schema([pa.field("doc_id", batch.schema.field("doc_id").type), *(
                pa.field(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"))])
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for key, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                    packer.add(key, ids + end)
                yield rows()
        if out:
            packer.finish()
            yield rows()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "tier long, step long")
