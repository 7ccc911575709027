"""Warehouse tables stored as Parquet, one ``{name}.parquet`` per table in a folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Session setting: into how many partitions ``spread`` cuts its input.
PARSE_PARTITIONS = "railyard.parse.partitions"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the setting ``railyard.parse.partitions``
    names, and unchanged without it.

    Set it where the input is a few large row groups, each of which would be
    parsed by one core; it costs a shuffle of the whole input.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_parse_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of raw texts or bytes (frames, lake objects, topic
    records) whose rows are parsed one by one."""
    return spread(read_table(spark, folder, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read table ``name`` if it exists, else None (a missing manifest is empty)."""
    return read_if_present(spark, table_path(folder, name))
