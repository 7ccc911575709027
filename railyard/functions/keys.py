"""Identifiers derived from movement fields: surrogate keys, lake object names,
train identity parts and message labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.functions.time import london_stamp
from railyard.schema import MESSAGE_LABELS

# Text that stands for a NULL part in a surrogate key; it must match the keys
# already stored in the warehouse.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

LAKE_PREFIX = "train_mov/"


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced."""
    texts = [F.coalesce(p.cast("string"), F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def lake_object_key(toc_id: Column, actual_ms: Column) -> Column:
    """``train_mov/{toc}/{stamp}-{toc}.json``: one folder per operator."""
    toc = toc_id.cast("string")
    return F.concat(F.lit(LAKE_PREFIX), toc, F.lit("/"), london_stamp(actual_ms), F.lit("-"), toc, F.lit(".json"))


def flat_object_key(toc_text: Column, actual_ms: Column) -> Column:
    """``train_mov/{stamp}-{toc}.json``: the flat layout without operator folders."""
    return F.concat(F.lit(LAKE_PREFIX), london_stamp(actual_ms), F.lit("-"), toc_text, F.lit(".json"))


def headcode(train_id: Column) -> Column:
    """Characters 3 to 6 of a train identity: its reporting headcode."""
    return F.substring(train_id, 3, 4)


def headcode_marker(train_id: Column) -> Column:
    """Character 7 of a train identity, NULL when the identity is shorter."""
    return F.when(F.length(train_id) >= 7, F.substring(train_id, 7, 1))


def message_label(msg_type: Column) -> Column:
    """Name of a feed message type, NULL for unknown or missing codes."""
    pairs = []
    for code, label in MESSAGE_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.when(msg_type.isNotNull(), F.try_element_at(F.create_map(*pairs), msg_type))
