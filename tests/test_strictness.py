"""Broken JSON, absurd times and other session time zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard.functions import casts, json, time

# Deliberately corrupted frames, made up for the test.
BROKEN = ['[{"header":{}}]}', '[{"header":{}}]} junk', '[{"header":{}}],"x":1', '[{"header":{}}],"v":[{}]', "[{'header':{}}]",
          '[{"header":{"a":NaN}}]', '[{"header":{}}]}[{}]', '[{"header":{}}', ""]


def test_only_whole_arrays_parse(spark):
    rows = [(t, False) for t in BROKEN] + [(t, True) for t in ("[]", ' [{"header":{"a":"], \\"x\\":1"}}] ', '[{"header":{"a":[1], "b":"2"}}]')]
    df = spark.createDataFrame(rows, "t string, good boolean")
    for r in df.select("t", "good", json.parse_frame(F.col("t")).isNotNull().alias("frame"),
                       json.parse_record_array(F.col("t")).isNotNull().alias("records")).collect():
        assert (r.frame, r.records) == (r.good, r.good), r.t


def test_newline_is_no_part_of_an_integer(spark):
    df = spark.createDataFrame([("123\n",), ("123",)], "t string")
    assert [r[0] for r in df.select(casts.integer_or_null(F.col("t"))).collect()] == [None, 123]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 London time on a day when that hour does not exist in New York.
        df = spark.createDataFrame([(1772937000000,), (99999999999999999,)], "ms long")
        rows = df.select(time.london_stamp(F.col("ms")), casts.epoch_ms_to_timestamp(F.col("ms")).isNull()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert list(map(tuple, rows)) == [("20260308-023000", False), (None, True)]
