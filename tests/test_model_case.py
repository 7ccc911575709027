"""A nine-row case worked out by hand: de-duplication, sentinel keys, the
join guards and duplicate lookup codes.  All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard.operators import enrich, reports, staging
from railyard.schema import raw_movement_schema

ROWS = [
    # train_id, planned, actual, status, toc, loc, original_loc
    ("152D94M829", 1680128580000, 1680128700000, "LATE", 20, 2071, 0),
    ("152D94M829", 1680128580000, 1680128640000, "LATE", 20, 2071, 0),
    ("152D94M829", 1680129180000, 1680129180999, "ON TIME", 20, 2042, 2071),
    ("152D94M829", 0, 1680129600000, "OFF ROUTE", 20, 99999, 0),
    ("152D94M829", 0, 1680129900000, "OFF ROUTE", 20, 2042, 0),
    ("401B01MX29", 1680128580000, 1680128520000, "EARLY", 88, 40320, 0),
    ("021C02MX29", 1680128580000, 1680128880000, "LATE", 0, 2071, 0),
    ("021D03MX29", 1680128580000, 1680128880000, "LATE", 41, 2071, 0),
    ("021E04MX29", 1680128340000, 1680128640000, "LATE", 20, 2042, 0),
]


@pytest.fixture(scope="module")
def case(spark):
    names = [f.name for f in raw_movement_schema().fields]
    data = []
    for t, planned, actual, status, toc, loc, orig in ROWS:
        row = {n: None for n in names}
        row.update(train_id=t, planned_timestamp=planned, actual_timestamp=actual, variation_status=status,
                   toc_id=toc, loc_stanox=loc, original_loc_stanox=orig, event_type="ARRIVAL")
        data.append(tuple(row[n] for n in names))
    movements = spark.createDataFrame(data, raw_movement_schema())
    toc = spark.createDataFrame(
        [("North", "A", 20, "NO", "Y"), ("Unmapped", "B", 41, "UM", "N"),
         ("G1", "C", 88, "G1", "Y"), ("G2", "C", 88, "G2", "Y"), ("G3", "C", 88, "G3", "Y")],
        "company_name string, business_code string, toc bigint, atoc_code string, whitelisted string")
    locs = spark.createDataFrame(
        [("AAA", "T1", "ONE", "02071"), ("BBB", "T2", "TWO", "02042"),
         ("CCC", "T3", "THREE A", "40320"), ("DDD", "T4", "THREE B", "40320")],
        "crs string, tiploc string, description string, stannox string")
    coords = spark.createDataFrame([(2071, 51.5, -0.1)], "stanox bigint, latitude double, longitude double")
    lookups = enrich.Lookups.stage(toc, locs, coords)
    return movements, lookups


def test_staged_and_enriched_counts(case):
    movements, lookups = case
    staged = staging.stg_movements(movements)
    assert staged.count() == 7
    first = staged.filter((F.col("train_id") == "152D94M829") & (F.col("planned_timestamp") == 1680128580000)).first()
    assert first.actual_timestamp == 1680128640000 and first.rn == 1
    dim = enrich.dim_movements(movements, lookups)
    assert dim.count() == 12


def test_status_counts_and_shares(case):
    movements, lookups = case
    dim = enrich.dim_movements(movements, lookups)
    counts = {r.variation_status: r.variation_status_count for r in reports.status_counts(dim).collect()}
    assert counts == {"EARLY": 6, "LATE": 4, "OFF ROUTE": 1, "ON TIME": 1}
    shares = {(r.company_name, r.variation_status): r.percentage_of_variation
              for r in reports.daily_delays(dim).collect()}
    assert shares[("North", "LATE")] == 0.5
    assert shares[("North", "ON TIME")] == 0.25
    assert shares[("North", "OFF ROUTE")] == 0.25
    for company in ("G1", "G2", "G3", "unmapped", "Unmapped"):
        assert sum(v for (c, _), v in shares.items() if c == company) == 1.0
    late = {r.company_name for r in reports.late_operators(dim).collect()}
    assert late == {"unmapped", "Unmapped"}


def test_unique_lookups_do_not_multiply(case):
    movements, toc_lookups = case
    dim = enrich.dim_movements(movements, toc_lookups)
    assert dim.filter(F.col("train_id") == "401B01MX29").count() == 6
    unique = enrich.Lookups(
        locations=enrich._one_row_per_code(toc_lookups.locations),
        operators=enrich._one_row_per_code(toc_lookups.operators),
        coordinates=enrich._one_row_per_code(toc_lookups.coordinates))
    assert enrich.dim_movements(movements, unique).count() == 7


def test_dedup_is_idempotent_and_partition_independent(case):
    movements, _ = case
    once = staging.dedup_movements(movements).drop("rn")
    twice = staging.dedup_movements(once).drop("rn")
    spread = staging.dedup_movements(movements.repartition(5)).drop("rn")
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(spread.collect())


def test_codes_with_spaces_name_no_location(spark, case):
    locations = spark.createDataFrame([("AAA", "T1", "ONE", " 02071"), ("BBB", "T2", "TWO", "+02042")],
                                      "crs string, tiploc string, description string, stannox string")
    assert [tuple(r) for r in staging.location_codes(locations).collect()] == [(None, "ONE"), (2042, "TWO")]
    assert [r.stannox for r in staging.stg_rail_loc_code(locations).collect()] == [2071, 2042]


@pytest.mark.parametrize("n", [0, 1, 4, 20])
def test_preview_takes_rows_of_the_enriched_table(case, n):
    movements, lookups = case
    every = enrich.dim_movements(movements, lookups).collect()
    preview = enrich.preview_rows(movements, lookups, n).collect()
    assert len(preview) == min(n, len(every)) and all(row in every for row in preview)
