"""Dashboard and operator-share reports over the enriched movements.

Every report first aggregates with ``groupBy`` (partial aggregation on the map
side, so a dominant operator or status costs no more than any other), and only
then applies windows, which therefore run over a few hundred aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.time import london_wall_time, utc_date, utc_day_label

STATUS = "variation_status"
COMPANY = "company_name"


def status_counts(dim: DataFrame) -> DataFrame:
    """Rows per non-NULL status; NULL statuses are dropped."""
    return (dim.filter(F.col(STATUS).isNotNull()).groupBy(STATUS)
            .agg(F.count(F.lit(1)).alias("variation_status_count")))


def company_status_counts(dim: DataFrame) -> DataFrame:
    """Rows per operator and non-NULL status; absent pairs get no row."""
    return (dim.filter(F.col(STATUS).isNotNull()).groupBy(COMPANY, STATUS)
            .agg(F.count(F.lit(1)).alias("variation_status_count")))


def status_share(dim: DataFrame) -> DataFrame:
    """Each status's count and share of all rows with a status (the pie chart)."""
    counts = status_counts(dim)
    total = F.sum("variation_status_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("variation_status_count") / total)


def sorted_status_counts(dim: DataFrame) -> DataFrame:
    """Status counts numbered in ascending status order (binary order)."""
    counts = status_counts(dim)
    return counts.select(
        F.row_number().over(Window.orderBy(F.col(STATUS).asc())).alias("position"),
        STATUS, "variation_status_count")


def partition_counts(dim: DataFrame) -> DataFrame:
    """Rows per operator and status (NULL status its own group) and per operator."""
    return _pair_counts(dim, F.count(F.lit(1)))


def _pair_counts(dim: DataFrame, rows: Column) -> DataFrame:
    pairs = dim.groupBy(COMPANY, STATUS).agg(rows.alias("pair_rows"))
    return pairs.withColumn("company_rows", F.sum("pair_rows").over(Window.partitionBy(COMPANY)).cast("long"))


def daily_delays(dim: DataFrame) -> DataFrame:
    """Share of each operator's rows per status, from 0 to 1 (row-weighted)."""
    return shares(dim, F.count(F.lit(1)))


def shares(dim: DataFrame, rows: Column) -> DataFrame:
    """``daily_delays``, the aggregate ``rows`` counting the movements."""
    return _pair_counts(dim, rows).select(
        (F.col("pair_rows") / F.col("company_rows")).alias("percentage_of_variation"), STATUS, COMPANY)


def daily_delays_by_date(dim: DataFrame) -> DataFrame:
    """Per UTC event date, each operator's share of rows per status."""
    keyed = dim.withColumn("event_date", utc_date(F.col("actual_timestamp")))
    pairs = keyed.groupBy("event_date", COMPANY, STATUS).agg(F.count(F.lit(1)).alias("_n"))
    day_total = F.sum("_n").over(Window.partitionBy("event_date", COMPANY))
    return pairs.select("event_date", COMPANY, STATUS, (F.col("_n") / day_total).alias("percentage_of_variation"))


def companies_by_total(dim: DataFrame) -> DataFrame:
    """Operator and status counts with the operator's total and its rank by
    total (largest first, ties by name), as the stacked bar chart orders them."""
    counts = company_status_counts(dim)
    with_total = counts.withColumn(
        "company_total", F.sum("variation_status_count").over(Window.partitionBy(COMPANY)).cast("long"))
    rank = F.dense_rank().over(Window.orderBy(F.col("company_total").desc(), F.col(COMPANY).asc()))
    return with_total.withColumn("position", rank.cast("int"))


def late_shares(dim: DataFrame) -> DataFrame:
    """Per operator, the share of its rows whose status is exactly 'LATE'."""
    return dim.groupBy(COMPANY).agg(
        (F.count_if(F.col(STATUS) == "LATE") / F.count(F.lit(1))).alias("late_share"))


def late_operators(dim: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Operators with a late share strictly above ``threshold``."""
    return late_shares(dim).filter(F.col("late_share") > F.lit(threshold))


def top_late_operators(dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` operators with the highest late share, ties by name."""
    ranked = late_shares(dim).withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("late_share").desc(), F.col(COMPANY).asc())))
    return ranked.filter(F.col("position") <= k).select("position", COMPANY, "late_share")


def reporting_period(dim: DataFrame) -> DataFrame:
    """First and last planned time after the 1970 sentinel, with UTC day labels."""
    planned = F.col("planned_timestamp")
    counted = dim.filter(planned > F.timestamp_seconds(F.lit(0)))
    period = counted.agg(F.min(planned).alias("start_date"), F.max(planned).alias("end_date"))
    return period.select(
        "start_date", "end_date",
        utc_day_label(F.col("start_date")).alias("start_label"),
        utc_day_label(F.col("end_date")).alias("end_label"))


def record_count(dim: DataFrame) -> DataFrame:
    """Total enriched rows, NULL statuses included."""
    return dim.agg(F.count(F.lit(1)).alias("records"))


def late_minutes_by_operator(dim: DataFrame) -> DataFrame:
    """Per operator, its movements exactly 'LATE' and their mean and greatest
    minutes behind schedule (``timetable_variation``; NULL minutes are left out)."""
    late = dim.filter(F.col(STATUS) == "LATE")
    return late.groupBy(COMPANY).agg(
        F.count(F.lit(1)).alias("late_movements"),
        F.avg("timetable_variation").alias("mean_minutes_late"),
        F.max("timetable_variation").alias("max_minutes_late"))


def operator_location_hotspots(dim: DataFrame, min_movements: int = 20, k: int = 3) -> DataFrame:
    """Per operator, the ``k`` named locations with the highest late share among
    those with at least ``min_movements`` movements (ties by location name).

    The ranking window runs over one row per operator and location, after a
    partially aggregated ``groupBy``, so a dominant operator costs no more.
    """
    named = dim.filter(F.col("loc").isNotNull())
    per_loc = named.groupBy(COMPANY, "loc").agg(
        F.count(F.lit(1)).alias("movements"),
        (F.count_if(F.col(STATUS) == "LATE") / F.count(F.lit(1))).alias("late_share"))
    busy = per_loc.filter(F.col("movements") >= min_movements)
    rank = F.row_number().over(Window.partitionBy(COMPANY).orderBy(F.col("late_share").desc(), F.col("loc").asc()))
    return busy.withColumn("position", rank.cast("int")).filter(F.col("position") <= k)


def punctuality_by_hour(dim: DataFrame) -> DataFrame:
    """Per London hour of day of the event time, the movements and the shares
    that are late, early, on time and off route (NULL statuses count in the
    total only); rows without an event time are left out."""
    hour = F.hour(london_wall_time(F.unix_millis(F.col("actual_timestamp"))))
    timed = dim.filter(F.col("actual_timestamp").isNotNull()).withColumn("hour", hour.cast("int"))
    total = F.count(F.lit(1))
    return timed.groupBy("hour").agg(
        total.alias("movements"),
        (F.count_if(F.col(STATUS) == "LATE") / total).alias("late_share"),
        (F.count_if(F.col(STATUS) == "EARLY") / total).alias("early_share"),
        (F.count_if(F.col(STATUS) == "ON TIME") / total).alias("on_time_share"),
        (F.count_if(F.col(STATUS) == "OFF ROUTE") / total).alias("off_route_share"))
