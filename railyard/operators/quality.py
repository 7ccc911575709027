"""Data-quality checks on the staged movements and the raw table.

The two checked columns each have a not-null and an accepted-values check.
Checks scan their input once: the failing items of both columns are built per
row and exploded, rather than filtering the staged table once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.schema import ACCEPTED_EVENT_TYPES, ACCEPTED_VARIATION_STATUSES

# Checked column -> its accepted values.
CHECKS: dict[str, tuple[str, ...]] = {
    "event_type": ACCEPTED_EVENT_TYPES,
    "variation_status": ACCEPTED_VARIATION_STATUSES,
}

FRESHNESS_HOURS = 6.0


def _not_accepted(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*CHECKS[column])


def check_not_null(staged: DataFrame) -> DataFrame:
    """Staged rows whose checked column is NULL; the check passes when empty."""
    failing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CHECKS])
    return staged.select(
        F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("column_name"),
        "trainid", "train_id", "planned_timestamp")


def check_accepted_values(staged: DataFrame) -> DataFrame:
    """Each non-NULL value outside the accepted set, with its staged-row count."""
    failing = F.array(*[
        F.when(_not_accepted(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in CHECKS])
    bad = staged.select(F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("f"))
    return bad.groupBy(F.col("f.column_name").alias("column_name"), F.col("f.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_records"))


def data_quality_report(staged: DataFrame) -> DataFrame:
    """The four checks in one pass: failing rows, distinct failing values, passed.

    The staged rows are first reduced to counts per (event_type,
    variation_status) pair, a handful of rows however large the table, and
    every figure is computed from those counts.
    """
    pairs = staged.groupBy(*CHECKS).agg(F.count(F.lit(1)).alias("_n"))
    aggs = []
    for c in CHECKS:
        aggs.append(F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(f"nn_{c}"))
        aggs.append(F.sum(F.when(_not_accepted(c), F.col("_n")).otherwise(0)).alias(f"av_{c}"))
        aggs.append(F.count_distinct(F.when(_not_accepted(c), F.col(c))).alias(f"avd_{c}"))
    one = pairs.agg(*aggs)
    rows = []
    for c in CHECKS:
        rows.append(F.struct(F.lit(f"not_null_{c}").alias("check_name"),
                             F.col(f"nn_{c}").cast("long").alias("failing_rows"),
                             F.lit(0).cast("long").alias("failing_values")))
        rows.append(F.struct(F.lit(f"accepted_values_{c}").alias("check_name"),
                             F.col(f"av_{c}").cast("long").alias("failing_rows"),
                             F.col(f"avd_{c}").cast("long").alias("failing_values")))
    report = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return report.withColumn("failing_rows", F.coalesce("failing_rows", F.lit(0).cast("long"))).withColumn(
        "passed", F.col("failing_rows") == 0)


def check_freshness(movements: DataFrame, now) -> DataFrame:
    """Is the newest ``record_loaded_at`` within six hours of ``now``?

    ``now`` is a Python datetime or a timestamp Column supplied by the caller.
    An empty table is stale.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    last = movements.agg(F.max("record_loaded_at").alias("last_loaded_at"))
    age = (F.unix_micros(now_col) - F.unix_micros(F.col("last_loaded_at"))) / F.lit(3_600_000_000.0)
    return last.select(
        now_col.alias("now"), "last_loaded_at", age.alias("age_hours")).withColumn(
        "stale", F.coalesce(F.col("age_hours") > FRESHNESS_HOURS, F.lit(True)))
