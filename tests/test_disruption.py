"""Cancellations, missing reports, compaction and the forecast against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from railyard import jobs
from railyard.operators import forecast
from railyard.plans.compact import compact_records
from railyard.schema import MOVEMENT_FIELDS
from railyard.sources.tables import read_table
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DAY = 86_400_000
FIRST, LAST = -62_135_596_800_000, 253_402_300_799_999


def _time(ms):
    return None if ms is None or not FIRST <= ms <= LAST else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def feed_case(request, spark):
    folder = data_dir(request.param)
    frames = [(r.frame_id, r.payload) for r in read_table(spark, folder, "feed_frames").collect()]
    exploded, accepted, _ = bf.feed_rows(frames)
    moves = [dict(zip(MOVEMENT_FIELDS, m[2:])) for m in accepted]
    return folder, exploded, [m for m in moves if FIRST <= m["actual_timestamp"] <= LAST]


def test_cancellations(spark, feed_case):
    folder, exploded, moves = feed_case
    found, back, moved = set(), defaultdict(list), defaultdict(list)
    for _, _, kind, _, body in exploded:
        ms = bf.parse_int((body or {}).get("event_timestamp"), False)
        if kind in ("0002", "0005") and body.get("train_id") is not None and _time(ms):
            if kind == "0002":
                found.add((body["train_id"], ms, body.get("toc_id"), body.get("loc_stanox"), body.get("canx_reason_code")))
            else:
                back[body["train_id"]].append(ms)
    for m in moves:
        moved[m["train_id"]].append(m["actual_timestamp"])
    later = lambda times, ms: [t for t in times if ms < t <= ms + DAY]
    expected = [(train, _time(ms), *rest, _time(min(later(back[train], ms), default=None)), bool(later(moved[train], ms)))
                for train, ms, *rest in found]
    assert_same_rows(jobs.cancellations(spark, folder).collect(), expected, "cancellations")


def test_missing_reports(spark, feed_case):
    folder, _, moves = feed_case
    once = [dict(m) for m in {tuple(m.items()) for m in moves}]
    seen = defaultdict(list)
    for m in once:
        seen[m["train_id"], m["loc_stanox"]].append(m)
    expected = []
    for m in once:
        ms, place = m["actual_timestamp"], m["next_report_stanox"]
        if place and not any(o is not m and abs(o["actual_timestamp"] - ms) <= DAY for o in seen[m["train_id"], place]):
            expected.append((m["train_id"], m["toc_id"], m["loc_stanox"], _time(ms), place, _time(ms + 60_000 * m["next_report_run_time"])))
    assert_same_rows(jobs.missing_reports(spark, folder).collect(), expected, "missing_reports")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_compacted_lake(spark, tables):
    folder, work = data_dir(tables), tempfile.mkdtemp(prefix="run-")
    scanned = jobs.lake_scan(spark, folder)
    got = compact_records(scanned, f"{work}/first").collect()
    records, sources = defaultdict(set), defaultdict(set)
    rows = [tuple(r) for r in scanned.collect()]
    for path, _, *values in rows:
        by_name = dict(zip(MOVEMENT_FIELDS, values))
        toc, ms = (0 if by_name[k] in (None, "") else bf.parse_int(by_name[k], False) for k in ("toc_id", "actual_timestamp"))
        key = toc, None if _time(ms) is None else bf.london_naive(ms).date()
        records[key].add(tuple(values))
        sources[key].add(path)
    assert_same_rows(got, [(*k, len(v), len(sources[k])) for k, v in records.items()], "compact_lake")
    # Compacted once more, old objects still there, the lake holds the same records.
    first = spark.read.parquet(f"{work}/first").select(F.lit("compacted").alias("path"), *MOVEMENT_FIELDS)
    again = compact_records(first.unionByName(scanned.select("path", *MOVEMENT_FIELDS)), f"{work}/second").collect()
    assert Counter((r.toc_id, r.london_date, r.records) for r in again) == Counter((r.toc_id, r.london_date, r.records) for r in got)
    assert_same_rows(spark.read.parquet(f"{work}/second").select(*MOVEMENT_FIELDS).collect(), {r[2:] for r in rows}, "records")


@pytest.mark.parametrize("share", [0.0, 0.5, 0.8, 0.99])
def test_value_at_a_position(spark, share):
    values = [7, 7, 7, -5, 60_000, 60_001, 86_400_000, 86_400_001, 10**12, 10**12]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert forecast.value_at(df, "v", share) == sorted(values)[int(share * len(values))]
    assert forecast.value_at(df.limit(0), "v", share) is None


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast(spark, tables):
    staged = jobs.stg_movements(spark, data_dir(tables))
    got = {(r.train_id, r.planned_timestamp): r for r in forecast.late_forecast(staged).collect()}
    rows = sorted(((r.planned_timestamp, r.train_id or "", r.variation_status) for r in staged.where("planned_timestamp > 0").collect()), key=lambda r: r[0])
    cut = rows[int(0.8 * len(rows))][0]
    assert len(got) == sum(r[0] >= cut for r in rows) and all(0 < r.p_late < 1 for r in got.values())
    known = [r[2] == "LATE" for r in rows if r[0] < cut and r[2] is not None]
    always = sum(known) / len(known)
    loss = lambda pairs: -sum(math.log(p if late else 1 - p) for late, p in pairs)
    pairs = [(r.late, r.p_late) for r in got.values() if r.late is not None]
    if len(known) >= 1000:
        assert loss(pairs) <= 1.02 * loss([(late, always) for late, _ in pairs])
    # What turns out later changes no forecast.
    hidden = staged.withColumn("variation_status", F.when(F.col("planned_timestamp") >= cut, "LATE").otherwise(F.col("variation_status")))
    for r in forecast.late_forecast(hidden).collect():
        assert math.isclose(r.p_late, got[r.train_id, r.planned_timestamp].p_late)
