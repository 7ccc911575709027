"""Trains followed over their reports: journeys, delays between locations, identities.

Train identities recur every month, and one may hold a large part of all
movements.  So no step sorts all rows of a train in one task: they are split
by day, which is enough because nothing here spans a gap of over 24 hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.casts import epoch_ms_to_timestamp, ms_in_range
from railyard.functions.time import utc_wall_time
from railyard.operators.components import connected_components
from railyard.schema import NULL_TEXT

DAY_MS = 86_400_000


def train_journeys(staged: DataFrame) -> DataFrame:
    """One row per train run: its ends, its reports and how late it ended.

    A run is cut where the next event is more than 24 hours after the one
    before, so all events of one train on one day belong to one run.  Rows
    without a train, or with an event time outside the years 1 to 9999, are
    left out.
    """
    at = F.col("actual_timestamp")
    place = (at, F.col("planned_timestamp").isNull().alias("unplanned"), F.col("planned_timestamp"))
    days = (staged.where(F.col("train_id").isNotNull() & ms_in_range(at).isNotNull())
            .groupBy("train_id", F.floor(at / DAY_MS).alias("day"))
            .agg(F.min(F.struct(*place, "toc_id", "loc_stanox")).alias("first"),
                 F.max(F.struct(*place, "loc_stanox", "variation_status", "timetable_variation")).alias("last"),
                 F.count("*").alias("reports"),
                 F.count_if(F.col("variation_status") == "LATE").alias("late_reports"),
                 F.max(F.coalesce(F.lower("train_terminated") == "true", F.lit(False))).alias("terminated")))
    in_order = Window.partitionBy("train_id").orderBy("day")
    gap = F.col("first.actual_timestamp") - F.lag("last.actual_timestamp").over(in_order)
    runs = (days.withColumn("starts", F.coalesce(gap > DAY_MS, F.lit(False)).cast("int"))
            .withColumn("run", F.sum("starts").over(in_order))
            .groupBy("train_id", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("reports").alias("reports"),
                 F.sum("late_reports").alias("late_reports"), F.max("terminated").alias("terminated")))
    return runs.select(
        "train_id",
        epoch_ms_to_timestamp(F.col("first.actual_timestamp")).alias("started_at"),
        epoch_ms_to_timestamp(F.col("last.actual_timestamp")).alias("ended_at"),
        "first.toc_id", F.col("first.loc_stanox").alias("origin_stanox"), F.col("last.loc_stanox").alias("destination_stanox"),
        "reports", "late_reports", F.col("last.variation_status").alias("final_status"),
        F.col("last.timetable_variation").alias("final_variation"), "terminated")


def segment_delays(staged: DataFrame) -> DataFrame:
    """Minutes lost (negative: made up) between successive reporting locations of a train.

    Two reports in planned order form a leg if at most 24 hours lie between
    their planned times.  Legs without a location at either end are left out,
    not bridged.
    """
    planned, day = F.col("planned_timestamp"), F.floor(F.col("planned_timestamp") / DAY_MS)
    # Each row also ends legs that started the day before.
    rows = (staged.where((planned > 0) & F.col("train_id").isNotNull() & F.col("actual_timestamp").isNotNull())
            .select("train_id", "planned_timestamp", F.col("loc_stanox").alias("from_stanox"),
                    ((F.col("actual_timestamp") - planned) / 60_000).alias("delay"), day.alias("own_day"))
            .withColumn("day", F.explode(F.array("own_day", F.col("own_day") - 1))))
    in_order = Window.partitionBy("train_id", "day").orderBy("planned_timestamp")
    legs = rows.select(
        "from_stanox", F.lead("from_stanox").over(in_order).alias("to_stanox"), (F.col("day") == F.col("own_day")).alias("starts"),
        (F.lead("planned_timestamp").over(in_order) - planned).alias("apart"),
        (F.lead("delay").over(in_order) - F.col("delay")).alias("lost"))
    return (legs.where("starts and apart <= 86400000 and from_stanox != 0 and to_stanox != 0")
            .groupBy("from_stanox", "to_stanox")
            .agg(F.count("*").alias("legs"), F.count_if(F.col("lost") > 0).alias("legs_losing_time"),
                 F.avg("lost").alias("mean_minutes_lost")))


def identity_groups(movements: DataFrame) -> DataFrame:
    """All identities that one train carried in a month, through any chain of changes.

    A movement that names two identities links them.  NULL, '' and 'None' name
    no train; an identity without links is a group of one.
    """
    def named(column: str):
        return F.when(~F.col(column).isin("", NULL_TEXT), F.struct("month", F.col(column).alias("identity")))

    months = movements.withColumn("month", F.trunc(utc_wall_time(F.col("actual_timestamp")).cast("date"), "month"))
    links = months.where("month is not null").select(named("train_id").alias("a"), named("current_train_id").alias("b")).distinct()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    members = (nodes.join(connected_components(links), "node", "left")
               .select("node", F.coalesce("component", "node").alias("component")))
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component").select(
        "node.month", "node.identity", F.col("component.identity").alias("group_identity"), "group_size")
