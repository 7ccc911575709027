"""Feed, lake and topic jobs against plain-Python statements of their rules,
over whole test tables, plus the counting laws that tie the jobs together."""

from __future__ import annotations

import pytest

from railyard import jobs
from railyard.schema import MOVEMENT_FIELDS
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def feed_expected(spark, folder):
    frames = [(r.frame_id, r.payload) for r in spark.read.parquet(f"{folder}/feed_frames.parquet").collect()]
    return bf.feed_rows(frames)


def test_explode_frames(spark, folder, feed_expected):
    exploded, _, _ = feed_expected
    assert_same_rows(rows(jobs.explode_frames(spark, folder)), exploded, "explode_frames")


def test_coerce_movements(spark, folder, feed_expected):
    _, accepted, _ = feed_expected
    assert_same_rows(rows(jobs.coerce_movements(spark, folder)), accepted, "coerce_movements")


def test_quarantine(spark, folder, feed_expected):
    _, _, rejects = feed_expected
    assert_same_rows(rows(jobs.quarantine_malformed(spark, folder)), rejects, "quarantine_malformed")


def test_feed_progress_law(spark, folder):
    progress = {r.msg_type: r for r in jobs.feed_progress(spark, folder).collect()}
    movement = progress["0003"]
    assert movement.accepted + movement.rejected == movement.messages
    assert progress["*frame*"].messages == progress["*frame*"].rejected


@pytest.fixture(scope="module")
def lake_expected(spark, folder):
    objects = [(r.path, r.content) for r in spark.read.parquet(f"{folder}/lake_files.parquet").collect()]
    return objects, *bf.lake_scan(objects)


def test_lake_scan(spark, folder, lake_expected):
    _, scanned, _ = lake_expected
    assert_same_rows(rows(jobs.lake_scan(spark, folder)), scanned, "lake_scan")


def test_load_rejects_and_law(spark, folder, lake_expected):
    objects, scanned, rejects = lake_expected
    assert_same_rows(rows(jobs.load_rejects(spark, folder)), rejects, "load_rejects")
    read_paths = {r[0] for r in scanned}
    empty_arrays = {p for p, c in objects if bf.lake_records(c) == []}
    assert len(read_paths | empty_arrays) + len(rejects) == len(objects)


def test_backfill_cleans_every_record(spark, folder, lake_expected):
    _, scanned, _ = lake_expected
    assert_same_rows(rows(jobs.lake_backfill(spark, folder)), [bf.clean(r) for r in scanned], "lake_backfill")


def test_stream_lake_load_equals_backfill(spark, folder):
    assert_same_rows(rows(jobs.stream_lake_load(spark, folder)), rows(jobs.lake_backfill(spark, folder)),
                     "stream_lake_load")


def test_cast_losses(spark, folder, lake_expected):
    _, scanned, _ = lake_expected
    from collections import defaultdict
    from railyard.schema import LOADER_INTEGER_FIELDS
    lost = defaultdict(list)
    for r in scanned:
        for k, v in zip(MOVEMENT_FIELDS, r[2:]):
            if k in LOADER_INTEGER_FIELDS and v not in (None, "") and bf.parse_int(v, False) is None:
                lost[k].append(v)
    expected = [(k, len(v), len(set(v))) for k, v in lost.items()]
    assert_same_rows(rows(jobs.cast_losses(spark, folder)), expected, "cast_losses")


@pytest.fixture(scope="module")
def topic_expected(spark, folder):
    recs = spark.read.parquet(f"{folder}/movement_topic.parquet").collect()
    decoded = []
    for r in recs:
        if r.value is None:
            continue
        d = bf.decode(bytes(r.value))
        if d is not None:
            decoded.append((r, d))
    return recs, decoded


def _filled(d):
    return [("None" if d[k] is None else d[k]) if k not in bf.COERCION or bf.COERCION[k] == "text"
            else (0 if d[k] is None else d[k]) for k in MOVEMENT_FIELDS]


def test_decode_records(spark, folder, topic_expected):
    _, decoded = topic_expected
    got = [tuple(r)[:2] + tuple(r)[3:] for r in jobs.decode_records(spark, folder).collect()]
    expected = [(r.partition, r.offset, *_filled(d)) for r, d in decoded]
    assert_same_rows(got, expected, "decode_records")


def test_stream_progress_law(spark, folder, topic_expected):
    recs, decoded = topic_expected
    report = jobs.stream_progress(spark, folder).collect()
    for r in report:
        assert r.records == r.tombstones + r.delivered + r.failed
    assert sum(r.delivered for r in report) == len(decoded)
    assert sum(r.records for r in report) == len(recs)


def test_topic_to_lake_and_last_write(spark, folder, topic_expected):
    _, decoded = topic_expected

    def key(d):
        rec = dict(zip(MOVEMENT_FIELDS, _filled(d)))
        stamp = bf.london_stamp(rec["actual_timestamp"])
        return f"train_mov/{rec['toc_id']}/{stamp}-{rec['toc_id']}.json"

    expected = [(r.partition, r.offset, key(d), *_filled(d)) for r, d in decoded]
    assert_same_rows(rows(jobs.topic_to_lake(spark, folder)), expected, "topic_to_lake")
    last = {}
    for r, d in decoded:
        k = key(d)
        rank = (r.timestamp, r.partition, r.offset)
        if k not in last or rank > last[k][0]:
            last[k] = (rank, (k, r.partition, r.offset, *_filled(d)))
    assert_same_rows(rows(jobs.lake_last_write(spark, folder)), [v for _, v in last.values()], "lake_last_write")


def test_encode_records_round_trip(spark, folder):
    movements = spark.read.parquet(f"{folder}/movements.parquet").filter("train_id is not null").collect()
    encoded = jobs.encode_records(spark, folder).collect()
    got = []
    for r in encoded:
        d = bf.decode(bytes(r.value))
        got.append(tuple(d[k] if k != "route" else (None if d[k] is None else int(d[k])) for k in MOVEMENT_FIELDS))
        name = r.train_id.encode()
        assert bytes(r.key) == b"\x00\x00\x00\x00\x01" + bytes([len(name) * 2]) + name
    expected = [tuple(m[k] for k in MOVEMENT_FIELDS) for m in movements]
    assert_same_rows(got, expected, "encode_records")


def test_feed_to_topic_records_decode_to_coerced_rows(spark, folder, feed_expected):
    _, accepted, _ = feed_expected
    got = []
    for r in jobs.feed_to_topic(spark, folder).collect():
        d = bf.decode(bytes(r.value))
        got.append((r.frame_id, r.position, *[d[k] for k in MOVEMENT_FIELDS]))
    assert_same_rows(got, accepted, "feed_to_topic")


def test_feed_preview_lines(spark, folder, feed_expected):
    exploded, _, _ = feed_expected
    expected = []
    for frame_id, pos, msg_type, _, body in exploded:
        line = bf.preview_line(msg_type, body)
        if line is not None:
            expected.append((frame_id, pos, line))
    assert_same_rows(rows(jobs.feed_preview(spark, folder)), expected, "feed_preview")


def test_movement_review(spark, folder, feed_expected):
    exploded, _, _ = feed_expected
    expected = []
    for frame_id, pos, msg_type, _, body in exploded:
        if msg_type != "0003":
            continue
        b = body or {}
        ms = bf.parse_int(b.get("actual_timestamp"), True)
        expected.append((frame_id, pos, msg_type, b.get("event_type"), b.get("toc_id"), b.get("variation_status"),
                         None if ms is None else bf.london_naive(ms)))
    assert_same_rows(rows(jobs.movement_review(spark, folder)), expected, "movement_review")


def test_stream_raw_to_lake(spark, folder, feed_expected):
    exploded, _, _ = feed_expected
    expected = []
    for frame_id, pos, msg_type, _, body in exploded:
        if msg_type != "0003":
            continue
        b = body or {}
        ms = bf.parse_int(b.get("actual_timestamp"), True)
        if ms is None:
            continue
        key = f"train_mov/{bf.london_stamp(ms)}-{b.get('toc_id') or ''}.json"
        expected.append((frame_id, pos, key, *[b.get(k) for k in MOVEMENT_FIELDS]))
    assert_same_rows(rows(jobs.stream_raw_to_lake(spark, folder)), expected, "stream_raw_to_lake")


def test_stream_to_table(spark, folder, feed_expected):
    exploded, _, _ = feed_expected
    text_kept = {"gbtt_timestamp", "original_loc_stanox", "original_loc_timestamp"}
    expected = []
    for frame_id, pos, msg_type, _, body in exploded:
        if msg_type != "0003":
            continue
        b = body or {}
        out = []
        for k in MOVEMENT_FIELDS:
            v = b.get(k)
            v = None if v == "" else v
            if k not in text_kept and (bf.COERCION[k] != "text" or k == "route"):
                v = bf.parse_int(v, True)
            out.append(v)
        expected.append((frame_id, pos, *out))
    assert_same_rows(rows(jobs.stream_to_table(spark, folder)), expected, "stream_to_table")


def test_operator_scan_and_incremental_load(spark, folder, lake_expected):
    objects, scanned, _ = lake_expected
    mine = [bf.clean(r) for r in scanned if r[0].startswith("train_mov/79/")]
    assert_same_rows(rows(jobs.operator_lake_scan(spark, folder)), mine, "operator_lake_scan")
    seen = {r.name for r in spark.read.parquet(f"{folder}/load_manifest.parquet").collect()}
    pending = [bf.clean(r) for r in scanned if r[0] not in seen]
    assert_same_rows(rows(jobs.lake_incremental_load(spark, folder)), pending, "lake_incremental_load")
