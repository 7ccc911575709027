"""Staging: de-duplicated movements, typed movements and staged lookups."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.casts import epoch_ms_to_timestamp, integer_or_null, parse_flag
from railyard.functions.keys import surrogate_key
from railyard.schema import BOOLEAN_FIELDS, DEDUP_KEYS, MOVEMENT_FIELDS, TIMESTAMP_FIELDS


def _ascending_nulls_last(names):
    return [F.col(n).asc_nulls_last() for n in names]


def dedup_movements(movements: DataFrame, keys=DEDUP_KEYS, first_by: str = "actual_timestamp") -> DataFrame:
    """Keep one row per ``keys`` (NULLs equal): the least ``first_by``, ties
    broken by the other columns in table order, ascending with NULLs last.

    The ordering covers every column, so the survivor does not depend on how
    the input is partitioned.  ``row_number() ... = 1`` lets Catalyst insert a
    partial group limit before the shuffle, so a key with millions of rows
    sends at most one row per input partition across the network.
    """
    others = [c for c in movements.columns if c not in keys and c != first_by]
    order = _ascending_nulls_last([first_by, *others])
    w = Window.partitionBy(*keys).orderBy(*order)
    return movements.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1)


def stg_movements(movements: DataFrame) -> DataFrame:
    """Staged movements: one report per train and planned time, the surrogate
    key ``trainid`` first and ``rn`` (always 1) last."""
    deduped = dedup_movements(movements)
    rest = [c for c in movements.columns]
    return deduped.select(
        surrogate_key(F.col("train_id"), F.col("planned_timestamp")).alias("trainid"),
        *rest,
        F.col("rn").cast("long").alias("rn"),
    )


def type_movements(staged: DataFrame, keep_other_columns: bool = False) -> DataFrame:
    """The 29 movement columns with epoch times as UTC timestamps (seconds) and
    text flags as booleans; ``auto_expected`` stays text."""
    cols = []
    for name in MOVEMENT_FIELDS:
        c = F.col(name)
        if name in TIMESTAMP_FIELDS:
            c = epoch_ms_to_timestamp(c)
        elif name in BOOLEAN_FIELDS:
            c = parse_flag(c)
        cols.append(c.alias(name))
    if keep_other_columns:
        cols += [F.col(c) for c in staged.columns if c not in MOVEMENT_FIELDS]
    return staged.select(*cols)


def typed_movements(movements: DataFrame) -> DataFrame:
    """Staged and typed movements: the 29 movement columns only."""
    return type_movements(dedup_movements(movements))


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Lower-case snake-case column names, as seeds with header variants need."""
    def norm(name: str) -> str:
        return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")
    return df.select(*[F.col(f"`{c}`").alias(norm(c)) for c in df.columns])


def stg_rail_loc_code(rail_loc_code: DataFrame) -> DataFrame:
    """Location lookup with ``stannox`` as an integer: bad codes (the repeated
    header, '', '1.5', 'n/a') become NULL and their rows stay."""
    locs = normalise_column_names(rail_loc_code)
    return locs.select(
        "crs", "tiploc", "description",
        integer_or_null(F.col("stannox").cast("string"), allow_space=True).alias("stannox"),
    )


def location_codes(rail_loc_code: DataFrame) -> DataFrame:
    """``code`` and ``description`` of every location, for joins: a code with
    white space around it names no location, although the staged table shows its number."""
    locs = normalise_column_names(rail_loc_code)
    return locs.select(integer_or_null(F.col("stannox").cast("string")).alias("code"), "description")


def stg_toc(toc: DataFrame) -> DataFrame:
    """Operator lookup, names normalised; ``whitelisted`` is not filtered on."""
    return normalise_column_names(toc)


def stg_stanox_location(ukrail_locations: DataFrame) -> DataFrame:
    """Coordinate lookup, names normalised."""
    return normalise_column_names(ukrail_locations)
