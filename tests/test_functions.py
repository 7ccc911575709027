"""Hand-worked cases for the column functions and small operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railyard.functions.casts import (
    blank_to_null,
    epoch_ms_to_timestamp,
    int_or_zero,
    integer_or_null,
    parse_flag,
    strict_int,
    text_or_none,
)
from railyard.functions.keys import headcode, headcode_marker, lake_object_key, message_label, surrogate_key
from railyard.functions.time import london_iso_with_offset, london_stamp, london_wall_time
from railyard.operators import quality


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_london_stamps_cross_both_clock_changes(spark):
    ms = [0, 1679792399000, 1679792400000, 1698539400000, 1698543000000]
    assert one_column(spark, ms, "bigint", london_stamp) == [
        "19700101-010000", "20230326-005959", "20230326-020000", "20231029-013000", "20231029-013000"]


def test_london_wall_time_keeps_milliseconds(spark):
    assert one_column(spark, [1680128640123], "bigint", london_wall_time) == [
        dt.datetime(2023, 3, 29, 23, 24, 0, 123000)]


def test_preview_time_shows_offset_and_fraction_only_when_non_zero(spark):
    assert one_column(spark, [1680128640000, 1680128640123, 1700000000000], "bigint", london_iso_with_offset) == [
        "2023-03-29 23:24:00+01:00", "2023-03-29 23:24:00.123000+01:00", "2023-11-14 22:13:20+00:00"]


def test_lake_object_key(spark):
    df = spark.createDataFrame([(20, 1680128640000)], "toc bigint, ms bigint")
    assert df.select(lake_object_key(F.col("toc"), F.col("ms"))).first()[0] == "train_mov/20/20230329-232400-20.json"


def test_epoch_ms_to_timestamp_drops_milliseconds(spark):
    got = one_column(spark, [1680129180999, 0, None], "bigint", epoch_ms_to_timestamp)
    assert got == [dt.datetime(2023, 3, 29, 22, 33, 0), dt.datetime(1970, 1, 1), None]


def test_parse_flag(spark):
    assert one_column(spark, ["true", "FALSE", "yes", "None", None], "string", parse_flag) == [
        True, False, None, None, None]


def test_integer_parsing(spark):
    values = ["00123", "Stannox", "1.5", "", " 7 ", "+5", "-3", "n/a", "99999999999999999999", None]
    assert one_column(spark, values, "string", lambda c: integer_or_null(c, allow_space=True)) == [
        123, None, None, None, 7, 5, -3, None, None, None]
    assert one_column(spark, values, "string", integer_or_null) == [
        123, None, None, None, None, 5, -3, None, None, None]


def test_ingest_coercions(spark):
    assert one_column(spark, ["", None, "02071", "x", "  "], "string", int_or_zero) == [0, 0, 2071, None, None]
    assert one_column(spark, ["", None, "12"], "string", strict_int) == [None, None, 12]
    assert one_column(spark, [None, "a"], "string", text_or_none) == ["None", "a"]


def test_blank_to_null_trims_nothing(spark):
    assert one_column(spark, ["", " 1", "None"], "string", blank_to_null) == [None, " 1", "None"]


def test_train_id_parts(spark):
    assert one_column(spark, ["152D94M829", "ab", "abcdef"], "string", headcode) == ["2D94", "", "cdef"]
    assert one_column(spark, ["152D94M829", "abcdef"], "string", headcode_marker) == ["M", None]


def test_message_labels(spark):
    assert one_column(spark, ["0003", "0004", "0009", None], "string", message_label) == [
        "movement", "_unidentified", None, None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("152D94M829", 1680128580000), ("152D94M829", None)], "t string, p bigint")
    got = [r[0] for r in df.select(surrogate_key(F.col("t"), F.col("p"))).collect()]
    assert got == ["eb3e8c31461462737c5283ce4139046a", "38069296089e8bf1b0fb0918876deff3"]


def test_checks_fail_only_null_and_unlisted_values(spark):
    staged = spark.createDataFrame(
        [("k1", "T1", 1, None, "LATE"), ("k2", "T2", 2, "PASS", "LATE"), ("k3", "T3", 3, "ARRIVAL", "late")],
        "trainid string, train_id string, planned_timestamp bigint, event_type string, variation_status string")
    nn = quality.check_not_null(staged).collect()
    assert [(r.column_name, r.train_id) for r in nn] == [("event_type", "T1")]
    av = sorted(map(tuple, quality.check_accepted_values(staged).collect()))
    assert av == [("event_type", "PASS", 1), ("variation_status", "late", 1)]
    report = {r.check_name: (r.failing_rows, r.failing_values, r.passed)
              for r in quality.data_quality_report(staged).collect()}
    assert report == {
        "not_null_event_type": (1, 0, False), "accepted_values_event_type": (1, 1, False),
        "not_null_variation_status": (0, 0, True), "accepted_values_variation_status": (1, 1, False)}


def test_freshness(spark):
    loaded = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0),)], "record_loaded_at timestamp")
    fresh = quality.check_freshness(loaded, dt.datetime(2026, 1, 1, 5, 0)).first()
    stale = quality.check_freshness(loaded, dt.datetime(2026, 1, 1, 7, 30)).first()
    assert (fresh.age_hours, fresh.stale) == (5.0, False)
    assert (stale.age_hours, stale.stale) == (7.5, True)
    empty = quality.check_freshness(loaded.limit(0), dt.datetime(2026, 1, 1)).first()
    assert (empty.last_loaded_at, empty.age_hours, empty.stale) == (None, None, True)
