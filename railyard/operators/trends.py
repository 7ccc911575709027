"""How punctuality develops, and what later corrections change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.time import london_wall_time
from railyard.schema import DEDUP_KEYS, UNMAPPED_COMPANY


def late_minutes_trend(staged: DataFrame, toc: DataFrame) -> DataFrame:
    """Per operator and London day, its movements and the mean and 95th percentile of minutes late.

    Minutes are counted per value before the shuffle, so a dominant operator
    costs no more than others.  Names are joined to the finished rows.
    """
    late = F.col("variation_status") == "LATE"
    minutes = F.when(late, F.col("timetable_variation"))
    days = (staged.groupBy("toc_id", london_wall_time(F.col("actual_timestamp")).cast("date").alias("london_date"))
            .agg(F.count("*").alias("movements"), F.count_if(late).alias("late_movements"),
                 F.avg(minutes).alias("mean_minutes_late"), F.percentile(minutes, F.lit(0.95)).alias("p95_minutes_late")))
    names = toc.groupBy(F.col("toc").cast("long").alias("code")).agg(F.min("company_name").alias("company_name"))
    return (days.join(names, (F.col("toc_id") == F.col("code")) & (F.col("toc_id") != 0), "left")
            .select("toc_id", "london_date", F.coalesce("company_name", F.lit(UNMAPPED_COMPANY)).alias("company_name"),
                    "movements", "late_movements", "mean_minutes_late", "p95_minutes_late"))


def correction_effect(staged: DataFrame, movements: DataFrame, corrections: DataFrame) -> DataFrame:
    """Staged movements by their status before and after the correction loaded last.

    Corrections are the rows of both tables marked as such.  Of several for one
    train and planned time the one loaded last counts, then the earliest event,
    then the least other columns.  Without a correction the status stays.
    """
    first = [*DEDUP_KEYS, "record_loaded_at", "actual_timestamp"]
    order = [F.col("record_loaded_at").desc(), *(F.col(c).asc_nulls_last() for c in (
        "actual_timestamp", *(c for c in movements.columns if c not in first)))]
    newest = (movements.unionByName(corrections).where(F.lower("correction_ind") == "true")
              .withColumn("place", F.row_number().over(Window.partitionBy(*DEDUP_KEYS).orderBy(*order))).where("place = 1")
              .select(*(F.col(k).alias(f"corrected_{k}") for k in DEDUP_KEYS), F.struct("variation_status").alias("correction")))
    same = [F.col(k).eqNullSafe(F.col(f"corrected_{k}")) for k in DEDUP_KEYS]
    before = F.col("variation_status")
    after = F.when(F.col("correction").isNull(), before).otherwise(F.col("correction.variation_status"))
    return (staged.join(newest, same, "left")
            .groupBy(before.alias("status_before"), after.alias("status_after")).agg(F.count("*").alias("movements"))
            .select("status_before", "status_after", (~F.col("status_before").eqNullSafe(F.col("status_after"))).alias("changed"),
                    "movements"))


def status_history(movements: DataFrame, corrections: DataFrame) -> DataFrame:
    """What was held true of each movement, from when to when.

    A movement is a train and a planned time, both given.  The report loaded
    last counts, marked as a correction or not; of those loaded at one time the
    one of the latest event, then of the least other columns.  Successive
    reports that say the same are one row; the last row, without an end, is current.
    """
    reports = (movements.unionByName(corrections).where("train_id is not null and planned_timestamp > 0")
               .groupBy(*(c for c in movements.columns if c != "record_loaded_at")).agg(F.min("record_loaded_at").alias("valid_from")))
    others = [c for c in movements.columns if c not in (*DEDUP_KEYS, "record_loaded_at", "actual_timestamp")]
    one_time = Window.partitionBy(*DEDUP_KEYS, "valid_from").orderBy(
        F.col("actual_timestamp").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in others))
    in_time = Window.partitionBy(*DEDUP_KEYS).orderBy("valid_from")
    state = F.struct("variation_status", "timetable_variation")
    changes = (reports.withColumn("place", F.row_number().over(one_time)).where("place = 1")
               .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(in_time))).where("changed"))
    return changes.select(*DEDUP_KEYS, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "variation_status", "timetable_variation")
