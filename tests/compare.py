"""Order-insensitive comparison of Spark results with DuckDB or Python rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("movements", "toc", "rail_loc_code", "ukrail_locations", "feed_frames",
          "lake_files", "load_manifest", "movement_topic", "movement_corrections")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    if a != e:
        only_a = list((a - e).elements())[:5]
        only_e = list((e - a).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"  only in actual: {only_a}\n  only in expected: {only_e}")
