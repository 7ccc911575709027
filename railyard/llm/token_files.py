"""Token ids in compact containers from which single short documents can be read.

Short id arrays compress badly alone, so all share a zstandard dictionary
trained on serialized arrays.  Documents lie in ascending order of ``doc_id``;
a container holds some of them:

* ``TIDZ``, version (1 byte), bytes per id (1), number of documents (4);
* the XXH64 of the dictionary (8), by which a reader refuses a wrong one;
* the offset index: one 8-byte offset per document and the end;
* one zstandard frame per document.

All numbers are little-endian.  Containers are rows of a Parquet table, so
that any storage Spark can write holds them, beside the ids of their documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.token_ids import END_ID, encoder
from railyard.session import new_work_dir

DICTIONARY_BYTES = 1 << 16
#: Documents, of at most so many characters, on which the dictionary is trained.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1000, 8000
CONTAINER_IDS = 1 << 20
_HEAD = struct.Struct("<4sBBIQ")
_MAGIC, _VERSION = b"TIDZ", 1


@dataclass(frozen=True)
class Codec:
    """Writes and reads containers with one dictionary; ``width`` is 2 or 4 bytes per id."""

    dictionary: bytes
    width: int

    @property
    def digest(self) -> int:
        return xxhash.xxh64_intdigest(self.dictionary)

    def _shared(self):
        return {"dict_data": zstandard.ZstdCompressionDict(self.dictionary)} if self.dictionary else {}

    def compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, **self._shared())

    def container(self, frames: list[bytes]) -> bytes:
        ends = np.cumsum([0, *map(len, frames)]).astype("<u8") + np.uint64(_HEAD.size + 8 * (len(frames) + 1))
        return b"".join([_HEAD.pack(_MAGIC, _VERSION, self.width, len(frames), self.digest), ends.tobytes(), *frames])

    def serialized(self, ids: np.ndarray) -> bytes:
        return ids.astype(f"<u{self.width}").tobytes()

    def reader(self, container: bytes):
        """A function from a document's place in the container to its ids."""
        magic, version, width, n, digest = _HEAD.unpack_from(container)
        if (magic, version) != (_MAGIC, _VERSION):
            raise ValueError("not a container of token ids")
        if digest != self.digest:
            raise ValueError("the container was written with another dictionary")
        offsets = np.frombuffer(container, "<u8", n + 1, _HEAD.size).tolist()
        frames = zstandard.ZstdDecompressor(**self._shared())
        return lambda i: np.frombuffer(frames.decompress(container[offsets[i]: offsets[i + 1]]), f"<u{width}").astype("<u4")


def trained_codec(docs: DataFrame, tokenizer: str) -> Codec:
    """A codec whose dictionary is trained on a bounded sample of short documents."""
    known = encoder(tokenizer)
    width = 2 if known.size <= 1 << 16 else 4
    every = max(1, docs.count() // SAMPLE_DOCUMENTS)
    sample = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).where(F.length("text").between(1, SAMPLE_CHARACTERS))
              .select("text").limit(2 * SAMPLE_DOCUMENTS).collect())
    plain = Codec(b"", width)
    arrays = [plain.serialized(np.frombuffer(x, "<u4")) for x in known.encode([r.text for r in sample])]
    try:
        return Codec(zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes(), width)
    except zstandard.ZstdError:  # too few documents to learn from
        return plain


def write_ids(docs: DataFrame, tokenizer: str, path: str) -> Codec:
    """Write the ids of every document (end id included) to ``path`` in ascending order of ``doc_id``.

    Null texts count as empty; rows of one ``doc_id`` lie side by side, and a
    null ``doc_id`` comes first.
    """
    codec = trained_codec(docs, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compress, part = encoder(tokenizer).encode, codec.compressor().compress, TaskContext.get().partitionId()
        keys, frames, held, number = [], [], 0, 0

        def container() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([keys], pa.list_(kind)), pa.array([held]),
                 pa.array([codec.container(frames)], pa.binary())], names=["part", "number", "doc_ids", "n_ids", "container"])

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                for key, data in zip(some.column("doc_id").to_pylist(), encode(some.column("text").to_pylist())):
                    ids = np.append(np.frombuffer(data, "<u4"), np.uint32(END_ID))
                    keys.append(key)
                    frames.append(compress(codec.serialized(ids)))
                    held += ids.size
                    if held >= CONTAINER_IDS:
                        yield container()
                        keys, frames, held, number = [], [], 0, number + 1
        if keys:
            yield container()

    kind_name = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(pack, f"part long, number long, doc_ids array<{kind_name}>, n_ids long, container binary")
     .write.parquet(path))
    return codec


def read_ids(spark, path: str, codec: Codec) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the containers at ``path``.

    ``start`` counts the ids of all documents before it.
    """
    table = spark.read.parquet(path)
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    inside = table.select("part", "number", "n_ids").select(
        "part", "number", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")).alias("within"))
    starts = inside.join(before, "part").select("part", "number", (F.col("base") + F.col("within")).alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, first = batch.column("doc_ids")[i].values, batch.column("first")[i].as_py()
                read = codec.reader(batch.column("container")[i].as_py())
                found = [(ids.size, zlib.crc32(ids.tobytes())) for ids in map(read, range(len(keys)))]
                sizes = np.array([n for n, _ in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(first + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([c for _, c in found], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = table.schema["doc_ids"].dataType.elementType.simpleString()
    return (table.join(starts, ["part", "number"]).select("doc_ids", "first", "container")
            .mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))


def written_and_read(docs: DataFrame, tokenizer: str) -> DataFrame:
    """What ``read_ids`` finds in files that ``write_ids`` made of ``docs``."""
    path = new_work_dir(docs.sparkSession, "token_ids")
    return read_ids(docs.sparkSession, path, write_ids(docs, tokenizer, path))
