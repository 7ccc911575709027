"""The tree of all conversations: one node for each distinct beginning.

A conversation is written as the ids of its turns, 16 bytes each, one after the
other.  These keys are sorted over all tasks, and each task puts its share, a
batch at a time, into an adaptive radix tree.  Of that tree only depths at which
a turn ends are nodes of the result, also where they lie inside a compressed path.

Nodes on the way to a batch's first or last key may have members in other
batches as well.  All figures of a node are sums (or the least id), so those few
nodes are added up; what two neighbouring batches both counted is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.radix import RadixTree, common_length
from railyard.session import written

#: Bytes of a turn's id.
WIDTH = 16
#: Conversations are dealt to tasks by so many bytes of their key: 256 turns.
_DEALT_BY = 256 * WIDTH
#: Ids of equal conversations are joined in blocks of so many successive numbers.
_BLOCK = 1 << 16

_NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[(n, pa.int64()) for n in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")], ("ends_sha256", pa.string())])
_NODE_TYPES = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_EDGE = pa.struct([("part", pa.int64()), ("first", pa.binary()), ("last", pa.binary()), ("words", pa.list_(pa.int64()))])
_EDGE_TYPES = "part long, first binary, last binary, words array<long>"


def _node_ids(key: bytes) -> list[bytes]:
    """An id for every beginning of a conversation, the empty one first."""
    digest, ids = hashlib.md5(), []
    for at in range(0, len(key) + 1, WIDTH):
        ids.append(digest.digest())
        digest.update(key[at: at + WIDTH])
    return ids


def _counted_twice(last: bytes, first: bytes, words: list[int]) -> pa.RecordBatch:
    """What to take off the nodes that ``last`` and the key after it, ``first``, have in common; ``words`` are those of ``first``."""
    shared = common_length(last, first) // WIDTH
    saved = list(accumulate(reversed([0, *words[:shared]])))[::-1]
    n = shared + 1
    return pa.RecordBatch.from_arrays([
        pa.array(_node_ids(first[: shared * WIDTH]), pa.binary()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
        pa.nulls(n, pa.int64()), pa.array([0] * n), pa.array([-1] * shared + [0]), pa.array([-(len(last) == shared * WIDTH)] * n),
        pa.array(saved), pa.nulls(n, pa.string())], schema=_NODE)


def _nodes(runs: list[tuple]) -> pa.RecordBatch:
    """The nodes of some successive distinct conversations ``(key, words, number, least id, digest of ids)``.

    Nodes that other conversations may share have an id of their own in ``node``;
    their children name it in ``parent``.
    """
    tree = RadixTree()
    for i, run in enumerate(runs):
        tree.insert(run[0], i)
    found, last = tree.preorder(), len(runs) - 1
    first_ids, last_ids = _node_ids(runs[0][0]), _node_ids(runs[-1][0])
    # Per tree node, over what lies below it: members, least id, leaves, saved words, topmost rows, first and last conversation.
    sums = [[0, float("inf"), 0, 0, [], last, 0] for _ in found]
    rows, above = [], []
    for i in range(len(found) - 1, -1, -1):
        node, parent, end = found[i]
        n, least, leaves, saved, tops, low, high = sums[i]
        if node.entry is not None:
            _, _, own, own_least, _ = runs[node.entry]
            n, least, low, high = n + own, min(least, own_least), min(low, node.entry), max(high, node.entry)
        words = runs[low][1]
        for depth in range(end // WIDTH, (found[parent][2] if parent >= 0 else -1) // WIDTH, -1):
            leaves = leaves or 1
            saved += (n - 1) * words[depth - 1] if depth else 0
            for row in tops:
                above[row] = len(rows)
            ids = first_ids if low == 0 else last_ids if high == last else None
            ends = runs[node.entry][4] if node.entry is not None and depth * WIDTH == end else None
            rows.append((ids and ids[depth], ids and depth and ids[depth - 1] or None, least, depth, None, n, len(tops), leaves, saved, ends))
            above.append(None)
            tops = [len(rows) - 1]
        if parent >= 0:
            total = sums[parent]
            total[0] += n
            total[1] = min(total[1], least)
            total[2] += leaves
            total[3] += saved
            total[4] += tops
            total[5] = min(total[5], low)
            total[6] = max(total[6], high)
        sums[i] = None
    columns = [list(c) for c in zip(*rows)]
    for row, parent in enumerate(above):
        if parent is not None and columns[0][row] is None:
            if columns[0][parent] is None:
                columns[4][row] = columns[2][parent]
            else:
                columns[1][row] = columns[0][parent]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODE)], schema=_NODE)


def _with_edge(nodes: pa.RecordBatch, edge: dict | None = None) -> pa.RecordBatch:
    edges = pa.nulls(nodes.num_rows, _EDGE) if edge is None else pa.array([edge], _EDGE)
    return pa.RecordBatch.from_arrays([*nodes.columns, edges], names=[*_NODE.names, "edge"])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's sorted conversations, and a row with its first and last key."""
    current, start, before = None, None, None  # the run that may go on, the first run, the last key of the batch before
    for batch in batches:
        runs = []
        for key, words, n, least, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "words", "n", "least", "ids"))):
            if current and current[0] == key:
                current[2] += n
                current[3] = min(current[3], least)
                current[4].update(b"," + ids.encode())
            else:
                if current:
                    runs.append(current)
                current = [key, words, n, least, hashlib.sha256(ids.encode())]
        start = start or (runs[0] if runs else current)
        if runs:
            yield from _finished(runs, before)
            before = runs[-1][0]
    if current:
        yield from _finished([current], before)
        edge = {"part": TaskContext.get().partitionId(), "first": start[0], "last": current[0], "words": start[1]}
        yield _with_edge(pa.RecordBatch.from_arrays([pa.nulls(1, f.type) for f in _NODE], schema=_NODE), edge)


def _finished(runs: list[list], before: bytes | None) -> Iterator[pa.RecordBatch]:
    if before is not None:
        yield _with_edge(_counted_twice(before, runs[0][0], runs[0][1]))
    yield _with_edge(_nodes([(*run[:4], run[4].hexdigest()) for run in runs]))


def _across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _counted_twice(row["before"], row["first"], row["words"])


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key, words) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.md5(F.concat(F.md5(role), text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    keys = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "id", "words"))).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))
    if conversations is None:
        return keys
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return everyone.join(keys, "conv_id", "left").select(
        "conv_id", F.coalesce("key", F.lit(b"")).alias("key"), F.coalesce("words", F.array().cast("array<bigint>")).alias("words"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (the root, depth 0) on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; turns are ordered by ``turn``, null first, and those of one number
    in a fixed order.  Null roles and texts count as empty, and turns without a
    ``conv_id`` are left out.  ``conversations``, if given, lists the ids of all
    conversations, so that those without turns count as well.

    Columns: conv_id (the smallest that begins so: with depth, it names the
    node), depth, parent_conv_id, n_convs, n_children, n_leaves (in the subtree,
    the node included), saved_tokens (words that sharing the subtree's turns
    saves) and ends_sha256 (digest of the ids of conversations that end here).

    A row holds the ids of a conversation's turns, not their texts.
    """
    block = F.floor(F.col("conv_id") / _BLOCK)
    equal = _keys(turns, conversations).groupBy("key", block.alias("block")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    grown = written(equal.repartitionByRange(F.substring("key", 1, _DEALT_BY)).sortWithinPartitions("key", "block")
                    .mapInArrow(_grow, f"{_NODE_TYPES}, edge struct<{_EDGE_TYPES}>"), "conversation_tree")
    nodes = grown.where("edge is null").drop("edge")
    # One row per task.
    edges = grown.where("edge is not null").select("edge.*").withColumn("before", F.lag("last").over(Window.orderBy("part")))
    shared = nodes.where("node is not null").unionByName(
        edges.where("before is not null").select("before", "first", "words").mapInArrow(_across_tasks, _NODE_TYPES))
    merged = shared.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    merged = written(merged, "conversation_tree")
    everything = nodes.where("node is null").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    settled = everything.where("parent is null").withColumn("of_parent", F.col("parent_conv_id"))
    others = everything.where("parent is not null").join(parents, "parent")
    return settled.unionByName(others).select(
        "conv_id", "depth", F.col("of_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
