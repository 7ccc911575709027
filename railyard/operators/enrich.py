"""Enrichment: the ``dim_movements`` fact table and the lookup diagnostics.

How the lookups are joined is the planner's choice, by its estimate of their
size and ``spark.sql.autoBroadcastJoinThreshold``.  The join conditions suit
both ways: where a lookup is shuffled, rows without a code spread over all
partitions, and adaptive execution splits those of a dominant code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.staging import (
    dedup_movements,
    location_codes,
    stg_stanox_location,
    stg_toc,
    type_movements,
)
from railyard.schema import DEDUP_KEYS, MOVEMENT_FIELDS, UNMAPPED_COMPANY


@dataclass(frozen=True)
class Lookups:
    """Staged lookups keyed by integer code, NULL codes removed."""

    locations: DataFrame  # code, description
    operators: DataFrame  # code, company_name
    coordinates: DataFrame  # code, latitude, longitude

    @classmethod
    def stage(cls, toc: DataFrame, rail_loc_code: DataFrame, ukrail_locations: DataFrame,
              one_row_per_code: bool = False) -> "Lookups":
        """Stage the three lookups, with ``one_row_per_code`` without repeated codes.
        Numbers may be text, as seed files have them."""
        locations = location_codes(rail_loc_code).filter(F.col("code").isNotNull())
        operators = stg_toc(toc).select(
            F.col("toc").try_cast("long").alias("code"), "company_name").filter(F.col("code").isNotNull())
        coordinates = stg_stanox_location(ukrail_locations).select(
            F.col("stanox").try_cast("long").alias("code"), F.col("latitude").try_cast("double").alias("latitude"),
            F.col("longitude").try_cast("double").alias("longitude")).filter(F.col("code").isNotNull())
        if one_row_per_code:
            locations = _one_row_per_code(locations)
            operators = _one_row_per_code(operators)
            coordinates = _one_row_per_code(coordinates)
        return cls(locations=locations, operators=operators, coordinates=coordinates)


def _one_row_per_code(df: DataFrame) -> DataFrame:
    """The least row per code, by its other columns: a deterministic choice."""
    others = [c for c in df.columns if c != "code"]
    picked = df.groupBy("code").agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select("code", *[F.col(f"_row.{c}").alias(c) for c in others])


def _has_code(code: F.Column, lookup: str) -> F.Column:
    """Join condition: ``code`` is the lookup's; NULL matches nothing.

    The second equality only matters to a shuffle: it sends each row without a
    code to a partition of its own choice instead of all to one.
    """
    found = F.col(f"{lookup}.code")
    return (code == found) & (F.coalesce(code, F.xxhash64("t.train_id", "t.planned_timestamp")) == found)


def enrich(typed: DataFrame, lookups: Lookups, keep: Sequence[str] = ()) -> DataFrame:
    """Left-join movements, typed or not, to the three lookups; further columns to ``keep`` come last.

    Duplicate lookup codes multiply rows, unmatched rows keep NULLs.  Code 0
    of an operator or an original location means that there is none.
    """
    original = lookups.locations.alias("orig")
    location = lookups.locations.alias("loc")
    operator = lookups.operators.alias("op")
    coords = lookups.coordinates.alias("coord")
    t = typed.alias("t")
    joined = (
        t
        .join(original, _has_code(F.nullif(F.col("t.original_loc_stanox"), F.lit(0)), "orig"), "left")
        .join(location, _has_code(F.col("t.loc_stanox"), "loc"), "left")
        .join(operator, _has_code(F.nullif(F.col("t.toc_id"), F.lit(0)), "op"), "left")
        .join(coords, _has_code(F.col("t.loc_stanox"), "coord"), "left")
    )
    return joined.select(
        *[F.col(f"t.{c}") for c in MOVEMENT_FIELDS],
        F.col("orig.description").alias("original_loc"),
        F.col("loc.description").alias("loc"),
        F.coalesce(F.col("op.company_name"), F.lit(UNMAPPED_COMPANY)).alias("company_name"),
        F.col("coord.latitude").alias("latitude"),
        F.col("coord.longitude").alias("longitude"),
        *[F.col(f"t.{c}") for c in keep],
    )


def dim_movements(movements: DataFrame, lookups: Lookups) -> DataFrame:
    """Staged, typed and enriched movements: the 34-column fact table."""
    return enrich(type_movements(dedup_movements(movements)), lookups)


def preview_rows(movements: DataFrame, lookups: Lookups, n: int = 2) -> DataFrame:
    """``n`` rows of ``dim_movements`` (all, if it has fewer); which ones is open.

    The first ``n`` trains and planned times are looked up one by one, which
    ends in the first rows read, and only their movements are staged and joined.
    """
    left, chosen = movements.select(*DEDUP_KEYS), F.lit(False)
    for _ in range(n):
        key = left.where(~chosen).first()
        if key is None:
            break
        same = [F.col(k).eqNullSafe(F.lit(key[k])) for k in DEDUP_KEYS]
        chosen = chosen | reduce(and_, same)
    return dim_movements(movements.where(chosen), lookups).limit(n)


def unmatched_codes(staged: DataFrame, lookups: Lookups) -> DataFrame:
    """Codes of staged movements that a lookup cannot match, with row counts.

    One pass over the staged rows: each is joined to the distinct code set of
    every lookup (no row multiplication), then its unmatched codes are
    exploded and counted with a map-side partial aggregation.
    """
    def codes(df: DataFrame, alias: str) -> DataFrame:
        return df.select(F.col("code").alias(alias)).distinct()

    s = staged.select("toc_id", "loc_stanox", "original_loc_stanox")
    j = (
        s.join(codes(lookups.operators, "_op"), F.col("toc_id") == F.col("_op"), "left")
        .join(codes(lookups.locations, "_loc"), F.col("loc_stanox") == F.col("_loc"), "left")
        .join(codes(lookups.locations, "_orig"), F.col("original_loc_stanox") == F.col("_orig"), "left")
        .join(codes(lookups.coordinates, "_coord"), F.col("loc_stanox") == F.col("_coord"), "left")
    )

    def miss(kind: str, code: str, unmatched) -> F.Column:
        return F.when(unmatched, F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code")))

    misses = F.array(
        miss("operator", "toc_id", F.col("_op").isNull() | (F.col("toc_id") == 0)),
        miss("location", "loc_stanox", F.col("_loc").isNull()),
        miss("original_location", "original_loc_stanox",
             F.col("_orig").isNull() & (F.col("original_loc_stanox").isNull() | (F.col("original_loc_stanox") != 0))),
        miss("coordinates", "loc_stanox", F.col("_coord").isNull()),
    )
    exploded = j.select(F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("m"))
    return exploded.groupBy(F.col("m.kind").alias("kind"), F.col("m.code").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"))


def lookup_key_conflicts(toc: DataFrame, rail_loc_code: DataFrame, ukrail_locations: DataFrame) -> DataFrame:
    """Lookup codes held by more than one row of their lookup."""
    parts = [
        stg_toc(toc).select(F.lit("toc").alias("lookup"), F.col("toc").cast("long").alias("code")),
        location_codes(rail_loc_code).select(F.lit("rail_loc_code").alias("lookup"), "code"),
        stg_stanox_location(ukrail_locations).select(F.lit("ukrail_locations").alias("lookup"),
                                                     F.col("stanox").cast("long").alias("code")),
    ]
    allcodes = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("code").isNotNull())
    return allcodes.groupBy("lookup", "code").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
