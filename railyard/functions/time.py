"""Epoch-millisecond times as UTC instants and as Europe/London wall-clock time.

The expressions go through ``TIMESTAMP_NTZ`` values and ``convert_timezone``,
so the results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.functions.casts import ms_in_range

LONDON = "Europe/London"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_time(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less UTC timestamp (milliseconds kept);
    NULL outside the years 1 to 9999."""
    return F.timestamp_add("MILLISECOND", ms_in_range(ms), _epoch_ntz())


def london_wall_time(ms: Column) -> Column:
    """Epoch milliseconds as zone-less Europe/London wall-clock time.

    The two instants of the autumn repeated hour map to one wall time.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(LONDON), utc_wall_time(ms))


def london_offset_minutes(ms: Column) -> Column:
    """London wall time minus UTC in minutes: 60 in summer time, else 0."""
    return F.timestamp_diff("MINUTE", utc_wall_time(ms), london_wall_time(ms)).cast("int")


def _seconds(wall: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less time, whatever the session's time zone."""
    return F.substring(wall.cast("string"), 1, 19)


def london_stamp(ms: Column) -> Column:
    """``yyyyMMdd-HHmmss`` of the London wall time, fraction of a second dropped."""
    # As text first: formatting a zone-less time would pass through the session's time zone.
    return F.translate(_seconds(london_wall_time(ms)), " -:", "-")


def london_iso_with_offset(ms: Column) -> Column:
    """London wall time as ``yyyy-MM-dd HH:mm:ss[.ffffff]+hh:mm``.

    The fraction appears only when it is not zero, as Python prints datetimes.
    """
    millis = F.pmod(ms.cast("long"), F.lit(1000))
    offset = london_offset_minutes(ms)
    fraction = F.when(millis != 0, F.concat(F.lit("."), F.lpad((millis * 1000).cast("string"), 6, "0"))).otherwise(F.lit(""))
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hours = F.lpad((F.abs(offset) / 60).cast("int").cast("string"), 2, "0")
    minutes = F.lpad(F.pmod(F.abs(offset), F.lit(60)).cast("string"), 2, "0")
    return F.concat(
        _seconds(london_wall_time(ms)), fraction, sign, hours, F.lit(":"), minutes
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_day_label(ts: Column) -> Column:
    """``dd-MM-yyyy`` of an instant in UTC, with no London conversion."""
    return F.date_format(utc_date(ts), "dd-MM-yyyy")
