"""Plain-Python statements of the feed, lake and topic rules, written
independently of the Spark code, for comparing whole tables row by row."""

from __future__ import annotations

import json
import re
from zoneinfo import ZoneInfo
import datetime as dt

from railyard.schema import AVRO_VALUE_ORDER, COERCION, LOADER_INTEGER_FIELDS, MOVEMENT_FIELDS

LABELS = {"0001": "activation", "0002": "cancellation", "0003": "movement", "0004": "_unidentified",
          "0005": "reinstatement", "0006": "origin change", "0007": "identity change",
          "0008": "_location change"}
LONDON = ZoneInfo("Europe/London")
INT64 = (-(2**63), 2**63 - 1)


def _integer(literal):
    """Plain integers as numbers; any other number stays as it is written."""
    return literal if literal == "-0" else int(literal)


DECODER = json.JSONDecoder(parse_float=str, parse_int=_integer)


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def parse_int(text, spaces):
    if text is None:
        return None
    pattern = r"\s*[+-]?[0-9]+\s*" if spaces else r"[+-]?[0-9]+"
    if not re.fullmatch(pattern, text, flags=re.ASCII):
        return None
    v = int(text)
    return v if INT64[0] <= v <= INT64[1] else None


# ---------------------------------------------------------------- feed

def frame_messages(payload):
    try:
        v = DECODER.decode(payload)
    except (ValueError, TypeError):
        return None
    if not isinstance(v, list) or any(not isinstance(m, dict) for m in v):
        return None
    out = []
    for m in v:
        header = m.get("header") if isinstance(m.get("header"), dict) else None
        body = m.get("body") if isinstance(m.get("body"), dict) else None
        msg_type = as_text(header.get("msg_type")) if header else None
        out.append((msg_type, None if body is None else {k: as_text(x) for k, x in body.items()}))
    return out


def coerce(body):
    """(record, reason) of a movement body."""
    if body is None or any(k not in body for k in MOVEMENT_FIELDS):
        return None, "missing_field"
    rec = {}
    for k in MOVEMENT_FIELDS:
        v = body[k]
        rule = COERCION[k]
        if rule == "text":
            rec[k] = "None" if v is None else v
        elif rule == "int_or_zero":
            rec[k] = 0 if v in (None, "") else parse_int(v, True)
        else:
            rec[k] = parse_int(v, True)
        if rule != "text" and rec[k] is None:
            return None, "bad_integer"
    return rec, None


def feed_rows(frames):
    """explode rows, accepted records, rejects."""
    exploded, accepted, rejects = [], [], []
    for frame_id, payload in frames:
        msgs = frame_messages(payload)
        if msgs is None:
            rejects.append((frame_id, None, "unparseable"))
            continue
        for pos, (msg_type, body) in enumerate(msgs):
            exploded.append((frame_id, pos, msg_type, LABELS.get(msg_type), body))
            if msg_type == "0003":
                rec, reason = coerce(body)
                if reason:
                    rejects.append((frame_id, pos, reason))
                else:
                    accepted.append((frame_id, pos, *[rec[k] for k in MOVEMENT_FIELDS]))
    return exploded, accepted, rejects


# ---------------------------------------------------------------- lake

def lake_records(content):
    """Records of one or more JSON arrays written back to back, or None."""
    if content is None:
        return None
    i, n, records, arrays = 0, len(content), [], 0
    while True:
        while i < n and content[i] in " \t\n\r":
            i += 1
        if i >= n:
            break
        try:
            v, i = DECODER.raw_decode(content, i)
        except ValueError:
            return None
        if not isinstance(v, list) or any(not isinstance(r, dict) for r in v):
            return None
        records.extend(v)
        arrays += 1
    return records if arrays else None


def lake_scan(objects):
    scanned, rejects = [], []
    for path, content in objects:
        recs = lake_records(content)
        if recs is None:
            rejects.append((path, "unparseable"))
        elif any(any(k not in r for k in MOVEMENT_FIELDS) for r in recs):
            rejects.append((path, "missing_field"))
        else:
            for i, r in enumerate(recs):
                scanned.append((path, i, *[as_text(r[k]) for k in MOVEMENT_FIELDS]))
    return scanned, rejects


def clean(row):
    path, idx, *values = row
    out = []
    for k, v in zip(MOVEMENT_FIELDS, values):
        v = None if v == "" else v
        out.append(parse_int(v, False) if k in LOADER_INTEGER_FIELDS else v)
    return (path, idx, *out)


# ---------------------------------------------------------------- topic

def _long(buf, pos):
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos


def decode(value):
    """Decoded field values in Avro order, or None if malformed."""
    try:
        if value[0] != 0:
            return None
        pos, out = 5, {}
        for name in AVRO_VALUE_ORDER:
            branch, pos = _long(value, pos)
            if branch == 0:
                out[name] = None
            elif branch != 1:
                return None
            elif COERCION[name] != "text":
                out[name], pos = _long(value, pos)
            else:
                size, pos = _long(value, pos)
                if size < 0 or pos + size > len(value):
                    return None
                out[name] = bytes(value[pos:pos + size]).decode("utf-8")
                pos += size
        return out if pos == len(value) else None
    except (IndexError, UnicodeDecodeError):
        return None


def london_stamp(ms):
    t = dt.datetime.fromtimestamp(ms // 1000, tz=dt.timezone.utc).astimezone(LONDON)
    return t.strftime("%Y%m%d-%H%M%S")


def preview_line(msg_type, body):
    """The console summary line of one message, or None when it has none."""
    if body is None or body.get("train_id") is None or msg_type not in LABELS:
        return None
    t = body["train_id"]
    raw = body.get("actual_timestamp", 0)
    ms = raw if isinstance(raw, int) else parse_int(raw, True)
    if ms is None:
        return None
    when = dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).astimezone(LONDON)
    text = lambda k: "" if body.get(k) is None else body[k]
    return "{} ({} {}) {:<13s} {:<2s} {:<6s} {:<3s} {} {}".format(
        t, t[2:6], t[6:7], LABELS[msg_type], text("toc_id"), "@" + text("loc_stanox"),
        text("platform"), when, text("variation_status"))


def london_naive(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).astimezone(LONDON).replace(tzinfo=None)
