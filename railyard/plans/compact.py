"""Compaction of a lake of one-record objects into a few large files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.casts import blank_to_null, integer_or_null
from railyard.functions.time import london_wall_time
from railyard.schema import MOVEMENT_FIELDS
from railyard.session import written


def compact_records(scanned: DataFrame, target: str) -> DataFrame:
    """Write the records of ``lake.lake_scan`` to the folder ``target``, each once,
    and return what it now holds.

    Records are equal if all 29 fields are, as text; they are written unchanged,
    in one folder per operator (``operator=N``) and in it one per London day, a
    large day in several files.  Rejected objects have no records and stay where
    they are.  Returned per operator and day: ``records``, and the objects that
    held at least one of them.  ``scanned`` may hold compacted records as well.
    """
    def number(name: str):
        text = blank_to_null(F.col(name))
        return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(integer_or_null(text))

    keys = ["operator", "london_date"]
    dated = written(scanned.select("path", *MOVEMENT_FIELDS, number("toc_id").alias("operator"),
                                   london_wall_time(number("actual_timestamp")).cast("date").alias("london_date")), "compact")
    once = dated.select(*MOVEMENT_FIELDS, *keys).distinct()
    once.hint("rebalance", *keys).write.mode("errorifexists").partitionBy(*keys).parquet(target)
    records = scanned.sparkSession.read.schema(once.schema).parquet(target).groupBy(*keys).agg(F.count("*").alias("records"))
    sources = dated.select(*keys, "path").distinct().groupBy(*keys).agg(F.count("*").alias("source_objects"))
    both = records.withColumn("source_objects", F.lit(0)).unionByName(sources.withColumn("records", F.lit(0)))
    return both.groupBy(F.col("operator").alias("toc_id"), "london_date").agg(F.sum("records").alias("records"), F.sum("source_objects").alias("source_objects"))
