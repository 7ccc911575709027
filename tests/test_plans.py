"""The physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from railyard import jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enrichment_broadcasts_lookups_and_limits_before_the_shuffle(spark):
    plan = plan_of(jobs.daily_delays(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    # A partial top-1 per key runs before the de-duplication shuffle.
    assert plan.count("WindowGroupLimit") >= 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.duplicate_keys(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<planned_timestamp:bigint,actual_timestamp:bigint,train_id:string>" in plan


def test_reports_aggregate_before_any_window(spark):
    plan = plan_of(jobs.companies_by_total(spark, data_dir("sf0.01")))
    first_window = plan.index("Window")
    assert "HashAggregate" in plan[first_window:]


def test_hot_key_is_cut_before_the_shuffle(spark):
    from pyspark.sql import functions as F
    from railyard.operators import staging
    from railyard.schema import raw_movement_schema
    names = [f.name for f in raw_movement_schema().fields]
    # Made-up movements: 9,000 rows, a third of them reports of one train and planned time.
    base = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT0000000")).otherwise(F.format_string("T%09d", F.col("id"))).alias("train_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).cast("long").alias("planned_timestamp"),
        (F.lit(1_700_000_000_000) - F.col("id")).alias("actual_timestamp"))
    rows = base.select(*[F.col(n) if n in base.columns else F.lit(None).cast(f.dataType).alias(n)
                         for n, f in zip(names, raw_movement_schema().fields)]).repartition(8)
    staged = staging.dedup_movements(rows)
    hot = staged.filter(F.col("train_id") == "HOT0000000").collect()
    assert len(hot) == 1 and hot[0].actual_timestamp == 1_700_000_000_000 - 8997
    assert staged.count() == 6001
    plan = plan_of(staged)
    exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange:]  # the partial limit sits below the shuffle


def test_shuffled_lookups_give_the_same_rows(spark):
    folder = data_dir("sf0.001")
    broadcast = sorted(map(tuple, jobs.dim_movements(spark, folder).collect()), key=repr)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = jobs.dim_movements(spark, folder)
        plan = plan_of(shuffled)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert sorted(map(tuple, shuffled.collect()), key=repr) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_records_are_decoded_once(spark):
    plan = plan_of(jobs.decode_records(spark, data_dir("sf0.001")))
    nodes = plan[:plan.index("(1)")]
    assert nodes.count("ArrowEvalPython") == 2  # values, and the keys of those that decode


def test_messages_are_only_coerced_where_records_are_needed(spark):
    folder = data_dir("sf0.001")
    assert "gbtt_timestamp" not in plan_of(jobs.explode_frames(spark, folder))
    assert "gbtt_timestamp" in plan_of(jobs.coerce_movements(spark, folder))
