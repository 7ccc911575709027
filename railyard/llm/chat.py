"""Render logged conversations once, though the log holds their every snapshot.

A chat service logs a conversation again after each turn, so that most logged
conversations are prefixes of longer ones.  Hashes of the turns and their
places, combined up to each turn, name every prefix; conversations whose whole
is a proper prefix of another, or equal to one with a smaller id, are left out
by joins on those hashes.

Turns stay rows.  They are sorted over all tasks, and each task's share of a
conversation is a block: counts and hashes run within blocks, and the totals of
earlier blocks are added, so that no task needs a whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import written

#: A conversation is rendered in parts that begin after so many characters each.
PART_CHARACTERS = 1 << 24
#: Turns are dealt by so many first characters of their text.
_DEALT_BY = 200


def _same(left: DataFrame, right: DataFrame) -> Column:
    """Whether two rows belong to one block."""
    return left["conv_id"].eqNullSafe(right["conv_id"]) & (left["block"] == right["block"])


def _joined(left: DataFrame, blocks: DataFrame) -> DataFrame:
    return left.join(blocks, _same(left, blocks)).drop(blocks["conv_id"]).drop(blocks["block"])


def _ordered(turns: DataFrame) -> DataFrame:
    """The distinct turns with ``id``, which rises in their order, and their ``block``."""
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    # A null is hashed as a mark of its own, so that it differs from an empty string.
    said = (F.col("role").isNull(), F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit("")))
    return written(
        rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, _DEALT_BY))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("block", F.shiftright("id", 33))
        .withColumn("said_a", F.xxhash64(*said)).withColumn("said_b", F.xxhash64(F.lit(1), *said)), "chat")


def _prefixes(rows: DataFrame) -> DataFrame:
    """(conv_id, block, id, n_turns, place, part, a, b): each turn's place, and the hashes of all turns up to it."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    so_far = Window.partitionBy("conv_id", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    narrow = rows.select("conv_id", "block", "id", "said_a", "said_b", size.alias("size"))
    blocks = (narrow.groupBy("conv_id", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.sum("size").alias("total"))
              .select("conv_id", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                      F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("size_before"), F.sum("n").over(whole).alias("n_turns")))
    place = F.col("id") - F.col("first") + F.col("n_before") + 1
    placed = (_joined(narrow, blocks).withColumn("place", place)
              .withColumn("a", F.xxhash64("place", "said_a", "said_b")).withColumn("b", F.xxhash64("said_b", "said_a", "place")))
    hashed = written(placed.select(
        "conv_id", "block", "id", "n_turns", "place",
        F.floor((F.col("size_before") + F.sum("size").over(so_far) - F.col("size")) / PART_CHARACTERS).alias("part"),
        F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b")), "chat")
    totals = (hashed.groupBy("conv_id", "block").agg(F.max_by("a", "id").alias("a"), F.max_by("b", "id").alias("b"))
              .select("conv_id", "block", F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("a_before"),
                      F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("b_before")))
    return _joined(hashed, totals).select("conv_id", "block", "id", "n_turns", "place", "part", F.col("a").bitwiseXOR(F.col("a_before")).alias("a"),
                                          F.col("b").bitwiseXOR(F.col("b_before")).alias("b"))


def _rendered(turn: Column) -> Column:
    """``<|role|>``, the text and ``<|end|>``; marks within a text are broken up, so that none can be forged."""
    plain = lambda c, default: F.replace(F.coalesce(c, F.lit(default)), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), plain(turn["role"], "unknown"), F.lit("|>\n"), plain(turn["text"], ""), F.lit("\n<|end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, part, text) of each conversation that no longer one begins with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Repeated rows
    count once; different rows of one turn stand in order of role and text.  A
    null role is rendered as ``unknown``, a null text as empty, and rows with a
    null ``conv_id`` form one conversation.  Of equal conversations the one
    with the smallest id stays.  ``part`` is 0 but for conversations of over
    ``PART_CHARACTERS`` characters, whose text goes on in further rows.
    """
    rows = _ordered(turns)
    prefixes = written(_prefixes(rows), "chat")
    longer = prefixes.where("place < n_turns").select("a", "b").distinct()
    first = prefixes.where("place = n_turns").groupBy("a", "b").agg(F.min("conv_id").alias("kept_id"))
    kept = first.join(longer, ["a", "b"], "left_anti").select("kept_id")
    blocks = prefixes.select("conv_id", "block").distinct().join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")
    parts = prefixes.join(blocks, _same(prefixes, blocks), "left_semi").select("id", "n_turns", "part")
    return (rows.select("conv_id", "id", _rendered({"role": F.col("role"), "text": F.col("text")}).alias("said")).join(parts, "id")
            .groupBy("conv_id", "n_turns", "part").agg(F.array_sort(F.collect_list(F.struct("id", "said"))).alias("turns"))
            .select("conv_id", F.col("n_turns").cast("int").alias("n_turns"), F.col("part").cast("int").alias("part"),
                    F.array_join("turns.said", "").alias("text")))
