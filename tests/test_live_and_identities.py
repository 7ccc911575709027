"""The live board, the whole live load and identity groups against plain statements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from railyard import jobs
from railyard.operators.journeys import identity_groups
from railyard.schema import MOVEMENT_FIELDS
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_board_counts_each_movement_once(spark, folder):
    seen = {tuple(r) for r in jobs.coerce_movements(spark, folder).select(*MOVEMENT_FIELDS).collect()}
    at, toc, status = (MOVEMENT_FIELDS.index(n) for n in ("actual_timestamp", "toc_id", "variation_status"))
    expected = defaultdict(Counter)
    for row in seen:
        if -62_135_596_800_000 <= row[at] <= 253_402_300_799_999:
            expected[row[toc], row[at] // 3_600_000 * 3600].update(["all", row[status]])
    board = jobs.live_punctuality(spark, folder).withColumn("hour_start", F.unix_seconds("hour_start"))
    assert_same_rows(board.collect(), [(*k, *(c[s] for s in ("all", "LATE", "EARLY", "ON TIME", "OFF ROUTE")))
                                       for k, c in expected.items()], "board")


def test_live_load_ends_with_every_accepted_movement_and_repeats_nothing(spark, folder, tmp_path):
    def cleaned(name, value):
        if name == "route":
            return int(value) if value.isascii() and value.lstrip("+-").isdigit() else None
        return None if value == "" else value

    expected = [tuple(cleaned(n, r[n]) for n in MOVEMENT_FIELDS) for r in jobs.coerce_movements(spark, folder).collect()
                if -62_135_596_800_000 <= r.actual_timestamp <= 253_402_300_799_999]
    for _ in range(2):
        loaded = jobs.load_feed(spark, folder, str(tmp_path))
        assert_same_rows(loaded.select(*MOVEMENT_FIELDS).collect(), expected, "live load")
    assert loaded.where("object_key is null or object_key not like 'train_mov/%.json'").count() == 0


def test_identity_groups_follow_chains_within_a_month(spark):
    july, august = 1_751_400_000_000, 1_754_200_000_000
    rows = [("a", "b", july), ("c", "b", july), ("c", "d", july), ("c", "d", july), ("e", None, july), ("e", "", july),
            ("None", "f", july), ("d", "z", august), (None, None, august), ("g", "g", august), ("x", "y", None), ("x", "y", 10**17)]
    groups = identity_groups(spark.createDataFrame(rows, "train_id string, current_train_id string, actual_timestamp long"))
    got = {(r.month.month, r.identity): (r.group_identity, r.group_size) for r in groups.collect()}
    assert got == {**{(7, i): ("a", 4) for i in "abcd"}, (7, "e"): ("e", 1), (7, "f"): ("f", 1),
                   (8, "d"): ("d", 2), (8, "z"): ("d", 2), (8, "g"): ("g", 1)}
