"""What goes wrong on the day: cancelled trains, reports that never came, delays passed on.

One train identity or location may hold a large part of all rows, over many
days.  Rows are therefore put together by day, or by quarter of an hour, and what
lies just across the border is added as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.casts import integer_or_null, ms_in_range
from railyard.operators.journeys import DAY_MS
from railyard.schema import MOVEMENT_FIELDS
from railyard.sources import feed

CANCELLATION, REINSTATEMENT = "0002", "0005"


def cancellations(frames: DataFrame) -> DataFrame:
    """Every cancellation in the feed, with the first reinstatement of the train
    and whether it moved, both within the 24 hours after.

    Messages without a train or a time in the years 1 to 9999 are left out;
    delivered again, a cancellation counts once.
    """
    of_body = lambda key: F.when(F.col("msg_type") == CANCELLATION, F.try_element_at("body", F.lit(key)))
    moved = F.col("record").isNotNull()
    written = F.when(F.col("msg_type").isin(CANCELLATION, REINSTATEMENT), integer_or_null(F.try_element_at("body", F.lit("event_timestamp"))))
    events = feed.classify_messages(frames).where(moved | F.col("msg_type").isin(CANCELLATION, REINSTATEMENT)).select(
        F.when(moved, "moved").when(F.col("msg_type") == CANCELLATION, "cancelled").otherwise("reinstated").alias("kind"),
        F.when(moved, F.col("record.train_id")).otherwise(F.try_element_at("body", F.lit("train_id"))).alias("train_id"),
        ms_in_range(F.when(moved, F.col("record.actual_timestamp")).otherwise(written)).alias("ms"),
        of_body("toc_id").alias("toc_id"), of_body("loc_stanox").alias("loc_stanox"), of_body("canx_reason_code").alias("reason_code"))
    events = (events.where(F.col("train_id").isNotNull() & F.col("ms").isNotNull()).distinct()
              .withColumn("day", F.floor(F.col("ms") / DAY_MS)))
    times = {kind: F.min(F.when(F.col("kind") == kind, F.col("ms"))) for kind in ("reinstated", "moved")}
    next_day = events.where("kind != 'cancelled'").groupBy("train_id", (F.col("day") - 1).alias("day")).agg(
        *[first.alias(f"{kind}_next_day") for kind, first in times.items()])
    later = Window.partitionBy("train_id", "day").orderBy(F.desc("ms")).rangeBetween(Window.unboundedPreceding, -1)
    cancelled = events.select("*", *[first.over(later).alias(f"{kind}_at") for kind, first in times.items()]).where("kind = 'cancelled'")

    def first_within_a_day(kind: str):
        tomorrow = F.col(f"{kind}_next_day")
        return F.coalesce(F.col(f"{kind}_at"), F.when(tomorrow <= F.col("ms") + DAY_MS, tomorrow))

    return cancelled.join(next_day, ["train_id", "day"], "left").select(
        "train_id", F.timestamp_millis("ms").alias("cancelled_at"), "toc_id", "loc_stanox", "reason_code",
        F.timestamp_millis(first_within_a_day("reinstated")).alias("reinstated_at"),
        first_within_a_day("moved").isNotNull().alias("moved_afterwards"))


def missing_reports(frames: DataFrame) -> DataFrame:
    """Movements that announced a next location from which no report of the train
    came, within 24 hours before or after.

    A movement delivered again counts once, and one without an event time in
    the years 1 to 9999 not at all.
    """
    ms = F.col("actual_timestamp")
    moves = (feed.coerce_movements(frames).where(ms_in_range(ms).isNotNull()).select(*MOVEMENT_FIELDS).distinct()
             .withColumn("day", F.floor(ms / DAY_MS)))
    days = moves.groupBy("train_id", "loc_stanox", "day").agg(F.count("*").alias("n"), F.min(ms).alias("first"), F.max(ms).alias("last"))
    # Seen from one day: its own reports, the last ones of the day before and the first ones of the day after.
    seen = F.array(*[F.struct((F.col("day") + shift).alias("day"), *[
        (F.col(c) if shift == of else F.lit(None).cast("long")).alias(c) for c, of in (("n", 0), ("last", 1), ("first", -1))])
        for shift in (-1, 0, 1)])
    around = days.select("train_id", F.col("loc_stanox").alias("next_report_stanox"), F.inline(seen)).groupBy(
        "train_id", "next_report_stanox", "day").agg(F.max("n").alias("n"), F.max("last").alias("last"), F.max("first").alias("first"))
    itself = (F.col("loc_stanox") == F.col("next_report_stanox")).cast("int")
    came = (F.col("n") > itself) | (F.col("last") >= ms - DAY_MS) | (F.col("first") <= ms + DAY_MS)
    due = ms_in_range(F.try_add(ms, F.try_multiply(F.col("next_report_run_time"), F.lit(60_000))))
    announced = moves.where("next_report_stanox != 0").join(around, ["train_id", "next_report_stanox", "day"], "left")
    return announced.where(~F.coalesce(came, F.lit(False))).select(
        "train_id", "toc_id", F.col("loc_stanox").alias("last_stanox"), F.timestamp_millis(ms).alias("last_seen_at"),
        F.col("next_report_stanox").alias("expected_stanox"), F.timestamp_millis(due).alias("due_at"))


def knock_on_delays(staged: DataFrame, minutes: int = 15) -> DataFrame:
    """Per pair of operators, how often a train is late behind another late one.

    A movement's leader is the last one of another train at its location, at
    most ``minutes`` earlier; of several at one time, the least train and then
    the least planned time.  Movements without a leader are left out.
    """
    span = minutes * 60_000
    moves = staged.where("train_id is not null and actual_timestamp is not null and loc_stanox != 0").select(
        "loc_stanox", "train_id", "planned_timestamp", "toc_id", F.col("actual_timestamp").alias("ms"),
        F.coalesce(F.col("variation_status") == "LATE", F.lit(False)).alias("late"), F.floor(F.col("actual_timestamp") / span).alias("slot"))
    ahead = moves.select(
        "loc_stanox", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"), F.col("ms").alias("leader_ms"), F.col("train_id").alias("leader"),
        F.struct((-F.col("ms")).alias("ms"), "train_id", F.col("planned_timestamp").isNull().alias("unplanned"), "planned_timestamp",
                 "toc_id", "late").alias("row"))
    before = (F.col("leader_ms") < F.col("ms")) & (F.col("leader_ms") >= F.col("ms") - span) & (F.col("leader") != F.col("train_id"))
    led = (moves.join(ahead, ["loc_stanox", "slot"]).where(before)
           .groupBy("loc_stanox", "slot", "train_id", "planned_timestamp", "toc_id", "late").agg(F.min("row").alias("leader")))
    ahead_late, late = F.col("leader.late"), F.col("late")
    return led.groupBy(F.col("leader.toc_id").alias("leading_toc"), F.col("toc_id").alias("following_toc")).agg(
        F.count("*").alias("pairs"), F.count_if(ahead_late).alias("leader_late"), F.count_if(ahead_late & late).alias("both_late"),
        F.count_if(~ahead_late & late).alias("only_follower_late"))
