"""Forecast of late movements from how often earlier ones were late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is known beforehand, from coarse to fine: each step refines the chance found before.
STEPS = (("toc_id",), ("toc_id", "loc_stanox"), ("toc_id", "loc_stanox", "hour"))


def value_at(df: DataFrame, column: str, share: float) -> int | None:
    """The value at position ``floor(share * n)`` of an integer column in
    ascending order, from 0; None for an empty table.

    Rows are counted per day, then per minute of the day found, then per
    millisecond of the minute found, so only a few counts reach the driver.
    """
    within, position = df, None
    for width in (86_400_000, 60_000, 1):
        slot = F.floor(F.col(column) / width).alias("slot")
        counts = sorted(within.groupBy(slot).count().collect())
        if position is None:
            position = int(share * sum(n for _, n in counts))
        for slot_found, n in counts:
            if position < n:
                break
            position -= n
        else:
            return None
        within = within.where(slot == slot_found)
    return slot_found


def late_forecast(staged: DataFrame, share: float = 0.8, weight: float = 50.0) -> DataFrame:
    """For the last movements by planned time, the chance of each to be late.

    The first ``share`` of them is history.  The chance starts at the late share
    of all history and is refined step by step: by operator, location and hour
    of day, where each finer share counts as ``weight`` rows of the coarser one
    besides its own.  Only what is known beforehand decides.
    """
    planned = staged.where("planned_timestamp > 0").select(
        "train_id", "planned_timestamp", "toc_id", "loc_stanox", (F.col("variation_status") == "LATE").alias("late"),
        F.pmod(F.floor(F.col("planned_timestamp") / 3_600_000), F.lit(24)).alias("hour"))
    cut = F.lit(value_at(planned, "planned_timestamp", share)).cast("long")
    history = planned.where((F.col("planned_timestamp") < cut) & F.col("late").isNotNull())
    n, late = history.agg(F.count("*"), F.count_if("late")).first()
    result = planned.where(F.col("planned_timestamp") >= cut).withColumn("p_late", F.lit((late + 1) / (n + 2)))
    for step, keys in enumerate(STEPS):
        shares = history.groupBy(*(F.col(k).alias(f"{k}_{step}") for k in keys)).agg(F.count("*").alias(f"n_{step}"), F.count_if("late").alias(f"late_{step}"))
        same = [F.col(k).eqNullSafe(F.col(f"{k}_{step}")) for k in keys]
        rows, of_them = (F.coalesce(f"{c}_{step}", F.lit(0)) for c in ("n", "late"))
        result = result.join(shares, same, "left").withColumn("p_late", (of_them + weight * F.col("p_late")) / (rows + weight))
    return result.select("train_id", "planned_timestamp", "late", "p_late")
