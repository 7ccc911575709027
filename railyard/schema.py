"""The movement record: one field table from which every schema derives.

A movement report (an arrival, departure or pass) has 29 fields.  On the feed
every value is text; the ingest coerces each field by one of three rules, the
loader stores 13 of them as 64-bit integers, and the topic encodes them as Avro
unions in an order of their own.  All of that is captured once here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    # Coercion applied by the ingest: "text" keeps text (NULL -> 'None'),
    # "int_or_zero" treats '' and NULL as 0, "strict_int" requires an integer.
    coerce: str
    # True when the raw table stores the field as BIGINT.
    is_long: bool


# The 29 movement fields in record order, with the ingest coercion of each.
FIELDS: tuple[Field, ...] = (
    Field("event_type", "text", False),
    Field("gbtt_timestamp", "int_or_zero", True),
    Field("original_loc_stanox", "int_or_zero", True),
    Field("planned_timestamp", "int_or_zero", True),
    Field("timetable_variation", "strict_int", True),
    Field("original_loc_timestamp", "int_or_zero", True),
    Field("current_train_id", "text", False),
    Field("delay_monitoring_point", "text", False),
    Field("next_report_run_time", "int_or_zero", True),
    Field("reporting_stanox", "int_or_zero", True),
    Field("actual_timestamp", "int_or_zero", True),
    Field("correction_ind", "text", False),
    Field("event_source", "text", False),
    Field("train_file_address", "text", False),
    Field("platform", "text", False),
    Field("division_code", "int_or_zero", True),
    Field("train_terminated", "text", False),
    Field("train_id", "text", False),
    Field("offroute_ind", "text", False),
    Field("variation_status", "text", False),
    Field("train_service_code", "strict_int", True),
    Field("toc_id", "int_or_zero", True),
    Field("loc_stanox", "int_or_zero", True),
    Field("auto_expected", "text", False),
    Field("direction_ind", "text", False),
    Field("route", "text", False),
    Field("planned_event_type", "text", False),
    Field("next_report_stanox", "int_or_zero", True),
    Field("line_ind", "text", False),
)

MOVEMENT_FIELDS: tuple[str, ...] = tuple(f.name for f in FIELDS)
LONG_FIELDS: tuple[str, ...] = tuple(f.name for f in FIELDS if f.is_long)
TEXT_FIELDS: tuple[str, ...] = tuple(f.name for f in FIELDS if not f.is_long)
COERCION: dict[str, str] = {f.name: f.coerce for f in FIELDS}

# The loader also casts route (a one-character code) to a number.
LOADER_INTEGER_FIELDS: tuple[str, ...] = LONG_FIELDS + ("route",)

# Field order of the Avro value record on the topic; the encoded bytes depend on it.
AVRO_VALUE_ORDER: tuple[str, ...] = (
    "event_type", "gbtt_timestamp", "original_loc_stanox", "planned_timestamp",
    "actual_timestamp", "auto_expected", "correction_ind", "current_train_id",
    "delay_monitoring_point", "direction_ind", "division_code", "event_source",
    "line_ind", "loc_stanox", "next_report_run_time", "next_report_stanox",
    "offroute_ind", "original_loc_timestamp", "planned_event_type", "platform",
    "reporting_stanox", "route", "timetable_variation", "toc_id",
    "train_file_address", "train_id", "train_service_code", "train_terminated",
    "variation_status",
)

# Schema ids written in the 5-byte header of topic keys and values.
KEY_SCHEMA_ID = 1
VALUE_SCHEMA_ID = 2
TOPIC = "train_movements"

# The epoch-millisecond fields that the models turn into timestamps.
TIMESTAMP_FIELDS: tuple[str, ...] = (
    "gbtt_timestamp", "planned_timestamp", "original_loc_timestamp", "actual_timestamp",
)
# The text flags that the models turn into booleans; auto_expected stays text.
BOOLEAN_FIELDS: tuple[str, ...] = (
    "delay_monitoring_point", "correction_ind", "train_terminated", "offroute_ind",
)

# Accepted values of the two checked columns of the staged movements.
ACCEPTED_EVENT_TYPES: tuple[str, ...] = ("ARRIVAL", "DEPARTURE")
ACCEPTED_VARIATION_STATUSES: tuple[str, ...] = ("ON TIME", "EARLY", "LATE", "OFF ROUTE")

# Feed message types and their names; only movements (0003) are stored.
MESSAGE_LABELS: dict[str, str] = {
    "0001": "activation",
    "0002": "cancellation",
    "0003": "movement",
    "0004": "_unidentified",
    "0005": "reinstatement",
    "0006": "origin change",
    "0007": "identity change",
    "0008": "_location change",
}
MOVEMENT_MSG_TYPE = "0003"

# Keys of the de-duplication: one report per train and planned time.
DEDUP_KEYS: tuple[str, ...] = ("train_id", "planned_timestamp")

# Fallback operator name for movements whose operator code finds no lookup row.
UNMAPPED_COMPANY = "unmapped"

# Text written for a NULL text field by the ingest coercion.
NULL_TEXT = "None"


def _spark_type(is_long: bool) -> T.DataType:
    return T.LongType() if is_long else T.StringType()


def raw_movement_schema(with_loaded_at: bool = True) -> T.StructType:
    """Schema of the raw ``movements`` table (route stored as a number)."""
    fields = [
        T.StructField(f.name, T.LongType() if (f.is_long or f.name == "route") else T.StringType())
        for f in FIELDS
    ]
    if with_loaded_at:
        fields.append(T.StructField("record_loaded_at", T.TimestampType()))
    return T.StructType(fields)


def coerced_movement_schema() -> T.StructType:
    """Schema of a coerced movement record (route kept as text)."""
    return T.StructType([T.StructField(f.name, _spark_type(f.is_long)) for f in FIELDS])


def text_movement_schema() -> T.StructType:
    """Every movement field as text, as read from JSON."""
    return T.StructType([T.StructField(n, T.StringType()) for n in MOVEMENT_FIELDS])


FEED_FRAME_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

LAKE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

MANIFEST_SCHEMA = T.StructType([T.StructField("name", T.StringType())])
