"""Key and time derivations over the raw movements table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.keys import headcode, headcode_marker, lake_object_key, surrogate_key
from railyard.functions.time import london_offset_minutes, london_stamp, london_wall_time
from railyard.schema import DEDUP_KEYS


def surrogate_keys(movements: DataFrame) -> DataFrame:
    """The surrogate key of every distinct (train_id, planned_timestamp)."""
    pairs = movements.select(*DEDUP_KEYS).distinct()
    return pairs.withColumn("trainid", surrogate_key(F.col("train_id"), F.col("planned_timestamp")))


def duplicate_keys(movements: DataFrame) -> DataFrame:
    """(train_id, planned_timestamp) keys with more than one row, with their
    row count and number of distinct non-NULL actual times."""
    per_time = movements.groupBy(*DEDUP_KEYS, "actual_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_time.groupBy(*DEDUP_KEYS).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count("actual_timestamp").alias("actual_times"))
    return per_key.filter(F.col("rows") > 1)


def train_id_parts(movements: DataFrame) -> DataFrame:
    """Reporting headcode (characters 3-6) and the marker after it, per train id."""
    ids = movements.select("train_id").filter(F.col("train_id").isNotNull()).distinct()
    return ids.select("train_id", headcode(F.col("train_id")).alias("headcode"),
                      headcode_marker(F.col("train_id")).alias("marker"))


def london_time(movements: DataFrame) -> DataFrame:
    """London wall time, UTC offset and date parts of every distinct event time."""
    ms = movements.select("actual_timestamp").filter(F.col("actual_timestamp").isNotNull()).distinct()
    local = london_wall_time(F.col("actual_timestamp"))
    return ms.select(
        "actual_timestamp",
        local.alias("london_time"),
        london_offset_minutes(F.col("actual_timestamp")).alias("utc_offset_minutes"),
    ).select(
        "actual_timestamp", "london_time", "utc_offset_minutes",
        F.to_date("london_time").alias("london_date"),
        F.year("london_time").alias("year"),
        F.month("london_time").alias("month"),
        F.dayofmonth("london_time").alias("day"),
    )


def lake_object_keys(movements: DataFrame) -> DataFrame:
    """Lake object name of every distinct (toc_id, actual_timestamp)."""
    pairs = (movements.select("toc_id", "actual_timestamp")
             .filter(F.col("toc_id").isNotNull() & F.col("actual_timestamp").isNotNull()).distinct())
    return pairs.select(
        "toc_id", "actual_timestamp",
        london_stamp(F.col("actual_timestamp")).alias("london_stamp"),
        lake_object_key(F.col("toc_id"), F.col("actual_timestamp")).alias("object_key"))
