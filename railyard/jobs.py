"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and
returns a DataFrame.

``folder`` holds one ``{table}.parquet`` per table (``movements``, ``toc``,
``rail_loc_code``, ``ukrail_locations``, ``feed_frames``, ``lake_files``,
``load_manifest``, ``movement_topic``).  Jobs with side effects (loads and
streams) write under the session's checkpoint folder and return what they
wrote, read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.operators import disruption, enrich, forecast, journeys, quality, raw, reports, staging, trends
from railyard.plans import compact, loads, refresh
from railyard.schema import MOVEMENT_FIELDS, TOPIC_SCHEMA, text_movement_schema
from railyard.session import new_work_dir
from railyard.sources import feed, lake, topic
from railyard.sources.tables import read_optional_table, read_parse_input, read_table
from railyard.streaming import jobs as streams


def _movements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movements")


def _lookups(spark: SparkSession, folder: str, one_row_per_code: bool = False) -> enrich.Lookups:
    return enrich.Lookups.stage(
        read_table(spark, folder, "toc"),
        read_table(spark, folder, "rail_loc_code"),
        read_table(spark, folder, "ukrail_locations"),
        one_row_per_code=one_row_per_code,
    )


def _dim(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.dim_movements(_movements(spark, folder), _lookups(spark, folder))


# ------------------------------------------------------------------ models


def stg_movements(spark: SparkSession, folder: str) -> DataFrame:
    """One report per train and planned time (the earliest actual time wins), with its surrogate key."""
    return staging.stg_movements(_movements(spark, folder))


def typed_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Staged movements with epoch times as UTC timestamps and text flags as booleans."""
    return staging.typed_movements(_movements(spark, folder))


def dim_movements(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched fact table: typed movements with location names, operator name and coordinates."""
    return _dim(spark, folder)


def dim_movements_unique_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table with each lookup first cut to one row per code, so no movement is multiplied."""
    return enrich.dim_movements(_movements(spark, folder), _lookups(spark, folder, one_row_per_code=True))


def stg_rail_loc_code(spark: SparkSession, folder: str) -> DataFrame:
    """The location lookup with its code as an integer (bad codes NULL, rows kept)."""
    return staging.stg_rail_loc_code(read_table(spark, folder, "rail_loc_code"))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of staged movements that a lookup cannot match, with how many rows carry them."""
    staged = staging.dedup_movements(_movements(spark, folder))
    return enrich.unmatched_codes(staged, _lookups(spark, folder))


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes held by more than one row, which multiply enriched movements."""
    return enrich.lookup_key_conflicts(
        read_table(spark, folder, "toc"), read_table(spark, folder, "rail_loc_code"),
        read_table(spark, folder, "ukrail_locations"))


# ------------------------------------------------------------------ reports


def daily_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's share of enriched movements per status (early, late, on time, off route)."""
    return reports.daily_delays(_dim(spark, folder))


def daily_delays_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The operator shares per status for each UTC event date."""
    return reports.daily_delays_by_date(_dim(spark, folder))


def partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per operator and status and per operator, behind the operator shares."""
    return reports.partition_counts(_dim(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched movements per status, as the dashboard's status chart shows."""
    return reports.status_counts(_dim(spark, folder))


def company_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched movements per operator and status, behind the stacked bar chart."""
    return reports.company_status_counts(_dim(spark, folder))


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each status's count and share of all movements with a status, behind the pie chart."""
    return reports.status_share(_dim(spark, folder))


def sorted_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts in the order the dashboard lists them."""
    return reports.sorted_status_counts(_dim(spark, folder))


def companies_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """Operator and status counts ranked by operator total, as the stacked bar chart orders them."""
    return reports.companies_by_total(_dim(spark, folder))


def late_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Operators with more than half of their enriched movements late."""
    return reports.late_operators(_dim(spark, folder), threshold=0.5)


def top_late_operators(spark: SparkSession, folder: str) -> DataFrame:
    """The five operators with the highest share of late movements."""
    return reports.top_late_operators(_dim(spark, folder), k=5)


def reporting_period(spark: SparkSession, folder: str) -> DataFrame:
    """First and last planned time covered, with day labels for the dashboard header."""
    return reports.reporting_period(_dim(spark, folder))


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total enriched movement records."""
    return reports.record_count(_dim(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A two-row preview of the enriched table."""
    return enrich.preview_rows(_movements(spark, folder), _lookups(spark, folder), n=2)


def late_minutes_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator, its late movements and their mean and greatest minutes late."""
    return reports.late_minutes_by_operator(dim_movements_unique_lookups(spark, folder))


def operator_location_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator, the busy locations with the highest late share."""
    return reports.operator_location_hotspots(dim_movements_unique_lookups(spark, folder), min_movements=20, k=3)


def punctuality_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Movements and status shares per London hour of day."""
    return reports.punctuality_by_hour(typed_movements(spark, folder))


def late_minutes_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator and London day, the mean and 95th-percentile minutes late, for a punctuality trend."""
    return trends.late_minutes_trend(staging.dedup_movements(_movements(spark, folder)), read_table(spark, folder, "toc"))


def correction_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How many staged movements change status once corrections replace the earliest report."""
    movements = _movements(spark, folder)
    return trends.correction_effect(staging.dedup_movements(movements), movements, read_table(spark, folder, "movement_corrections"))


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was held true of each movement from when to when, to reproduce past figures."""
    return trends.status_history(_movements(spark, folder), read_table(spark, folder, "movement_corrections"))


def late_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of the latest planned movements to run late, learnt from earlier ones."""
    return forecast.late_forecast(staging.dedup_movements(_movements(spark, folder)))


# ------------------------------------------------------------------ trains


def knock_on_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of operators, how often a train is late right behind another late one."""
    return disruption.knock_on_delays(staging.dedup_movements(_movements(spark, folder)))


def train_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per train run with its ends, reports and final lateness, to count trains and not only reports."""
    return journeys.train_journeys(staging.dedup_movements(_movements(spark, folder)))


def segment_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes lost or made up between successive reporting locations, to show where trains lose time."""
    return journeys.segment_delays(staging.dedup_movements(_movements(spark, folder)))


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Identities that one train carried in a month, to follow trains that change identity under way."""
    return journeys.identity_groups(_movements(spark, folder))


# ------------------------------------------------------------------ quality


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged movements whose event type or status is NULL."""
    return quality.check_not_null(staging.stg_movements(_movements(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Event types and statuses outside the accepted values, with counts."""
    return quality.check_accepted_values(staging.dedup_movements(_movements(spark, folder)))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four staged-movement checks in one pass: failing rows, values, pass or fail."""
    return quality.data_quality_report(staging.dedup_movements(_movements(spark, folder)))


def check_freshness(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Has anything been loaded into the raw table in the six hours before
    ``now`` (the current time unless given)?"""
    return quality.check_freshness(_movements(spark, folder), F.current_timestamp() if now is None else now)


# ------------------------------------------------------------------ raw table


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The surrogate key of every train and planned-time pair."""
    return raw.surrogate_keys(_movements(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Train and planned-time keys reported more than once, with their rows and event times."""
    return raw.duplicate_keys(_movements(spark, folder))


def train_id_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting headcode and the character after it, per train identity."""
    return raw.train_id_parts(_movements(spark, folder))


def london_time(spark: SparkSession, folder: str) -> DataFrame:
    """London wall-clock time, UTC offset and date parts of every event time."""
    return raw.london_time(_movements(spark, folder))


def lake_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The lake object name of every operator and event time."""
    return raw.lake_object_keys(_movements(spark, folder))


# ------------------------------------------------------------------ feed

def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_parse_input(spark, folder, "feed_frames")


def explode_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message of every parseable feed frame, with its type, label and body."""
    return feed.explode_frames(_frames(spark, folder))


def coerce_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Typed movement records from the feed, coerced as the ingest does."""
    return feed.coerce_movements(_frames(spark, folder))


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed frames and movement messages the ingest rejects, with the reason."""
    return feed.quarantine_malformed(_frames(spark, folder))


def feed_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The console summary line of every feed message that names a train."""
    return feed.feed_preview(_frames(spark, folder))


def movement_review(spark: SparkSession, folder: str) -> DataFrame:
    """Review columns of each movement message, event time in London wall-clock time."""
    return feed.movement_review(_frames(spark, folder))


def feed_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per type, movements accepted and rejected, and unparseable frames."""
    return feed.feed_progress(_frames(spark, folder))


def cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled trains, and whether each was reinstated or moved afterwards."""
    return disruption.cancellations(_frames(spark, folder))


def missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that trains announced for their next location but that never came."""
    return disruption.missing_reports(_frames(spark, folder))


def feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the feed frames; return the published records."""
    work = new_work_dir(spark, "feed_to_topic")
    streams.feed_to_topic(streams.frame_stream(spark, folder), f"{work}/topic", f"{work}/rejects",
                          f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/topic").select("frame_id", "position", "train_id", "key", "value")


def relay_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every feed frame unchanged as an unkeyed topic record; return what was published."""
    work = new_work_dir(spark, "relay_frames")
    streams.relay_frames(streams.frame_stream(spark, folder), f"{work}/topic", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/topic").select("frame_id", "key", "value")


def stream_raw_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uncoerced movement bodies into flat JSON Lines lake files; return what was written."""
    work = new_work_dir(spark, "stream_raw_to_lake")
    streams.stream_raw_to_lake(streams.frame_stream(spark, folder), f"{work}/lake", f"{work}/checkpoint")
    schema = T.StructType([T.StructField("frame_id", T.LongType()), T.StructField("position", T.IntegerType()),
                           T.StructField("object_key", T.StringType()), *text_movement_schema().fields])
    return spark.read.schema(schema).json(f"{work}/lake").select(*[f.name for f in schema.fields])


def stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream movement messages into a table, blanks NULL and numbers cast; return the table."""
    work = new_work_dir(spark, "stream_to_table")
    streams.stream_to_table(streams.frame_stream(spark, folder), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").drop("batch")


def live_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a punctuality board per operator and hour; return the board once caught up."""
    work = new_work_dir(spark, "live_punctuality")
    streams.live_punctuality(streams.frame_stream(spark, folder), f"{work}/board", f"{work}/checkpoint")
    versions = spark.read.parquet(f"{work}/board")
    return versions.join(versions.agg(F.max("version").alias("version")), "version").drop("version")


def load_feed(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Bring topic, lake and movements table under ``work`` up to date with the feed; return the table."""
    streams.feed_to_topic(streams.frame_stream(spark, folder), f"{work}/topic", f"{work}/rejects/feed", f"{work}/checkpoints/topic")
    streams.topic_to_lake(streams.published_stream(spark, f"{work}/topic"), f"{work}/lake", f"{work}/checkpoints/lake")
    streams.lake_to_table(spark, f"{work}/lake", f"{work}/movements", f"{work}/rejects/lake", f"{work}/checkpoints/table")
    return spark.read.parquet(f"{work}/movements").drop("batch")


def feed_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The whole live load, from feed frames over topic and lake to the movements table, starting empty."""
    return load_feed(spark, folder, new_work_dir(spark, "feed_to_warehouse"))


# ------------------------------------------------------------------ lake

def _lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_parse_input(spark, folder, "lake_files")


def _manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_optional_table(spark, folder, "load_manifest")


def lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake object's records as text, legacy back-to-back arrays included."""
    return lake.lake_scan(_lake(spark, folder))


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lake objects the loader cannot use, with the reason."""
    return lake.load_rejects(_lake(spark, folder))


def cast_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per integer column, lake values the loader's casts would turn into NULL."""
    return lake.cast_losses(_lake(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lake objects the next load must process."""
    return lake.pending_objects(_lake(spark, folder), _manifest(spark, folder)).select("path")


def manifest_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Names new in the lake listing and names only in the manifest."""
    return lake.manifest_delta(_lake(spark, folder), _manifest(spark, folder))


def operator_lake_scan(spark: SparkSession, folder: str, toc_id: int = 79) -> DataFrame:
    """Cleaned records of one operator's lake folder only."""
    return lake.load_rows(lake.operator_objects(_lake(spark, folder), toc_id))


def lake_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the raw table from every lake object; return the rows loaded."""
    state = new_work_dir(spark, "lake_backfill")
    rows = loads.backfill(spark, _lake(spark, folder), state)
    return rows.select("path", "record_index", *MOVEMENT_FIELDS)


def lake_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lake objects not yet in the manifest; return the rows appended."""
    state = new_work_dir(spark, "lake_incremental_load")
    n = loads.load_objects(spark, _lake(spark, folder), state, initial_manifest=_manifest(spark, folder))
    return loads.rows_of_load(spark, state, n).select("path", "record_index", *MOVEMENT_FIELDS)


def compact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the lake into a few files per operator and London day; return what each holds."""
    return compact.compact_records(lake.lake_scan(_lake(spark, folder)), f"{new_work_dir(spark, 'compact_lake')}/lake")


def lake_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Copy staged JSON objects the ledger has not seen into the lake; return the copies."""
    work = new_work_dir(spark, "lake_sync")
    return loads.sync_objects(spark, _lake(spark, folder), f"{work}/lake", f"{work}/ledger",
                              initial_ledger=_manifest(spark, folder))


def load_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Lake objects loaded with JSON-inferred types and no cleaning."""
    return loads.load_inferred(spark, _lake(spark, folder), new_work_dir(spark, "load_inferred"))


def stream_lake_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lake into the raw table, each object once; return the rows loaded."""
    work = new_work_dir(spark, "stream_lake_load")
    streams.stream_lake_load(streams.lake_object_stream(spark, folder), f"{work}/loaded", f"{work}/checkpoint")
    return lake.loaded_rows(spark.read.parquet(f"{work}/loaded")).select("path", "record_index", *MOVEMENT_FIELDS)


def refresh_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load new lake objects, then rebuild the enriched table and operator shares over all history."""
    return refresh.refresh(spark, folder, new_work_dir(spark, "refresh_models"))


# ------------------------------------------------------------------ topic

def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_parse_input(spark, folder, "movement_topic")


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed movement rows decoded from every topic record."""
    return topic.decode_records(_topic(spark, folder))


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw movements as keyed Avro topic records."""
    return topic.encode_movements(read_parse_input(spark, folder, "movements"))


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, tombstones, delivered and failed values, last offset."""
    return topic.delivery_report(_topic(spark, folder))


def lake_last_write(spark: SparkSession, folder: str) -> DataFrame:
    """The lake as per-object overwrites left it: the last record written per object name."""
    return topic.lake_last_write(_topic(spark, folder))


def topic_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream topic records into the JSON lake, one folder per operator; return what was written."""
    work = new_work_dir(spark, "topic_to_lake")
    streams.topic_to_lake(streams.topic_stream(spark, folder), f"{work}/lake", f"{work}/checkpoint",
                          report_dir=f"{work}/delivery")
    return streams.read_json_lake(spark, f"{work}/lake")


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the topic-to-lake stream after its first batch, then run it again
    from its checkpoint until caught up; return what both runs wrote.

    The topic is first landed as several files, so that the stop leaves some unread.
    """
    work = new_work_dir(spark, "stream_resume")
    read_table(spark, folder, "movement_topic").repartition(4, "partition", "offset").write.parquet(f"{work}/topic")

    def run(options: streams.RunOptions) -> streams.StreamingQuery:
        records = streams.table_stream(spark, f"{work}/topic", "", TOPIC_SCHEMA, max_files_per_trigger=1)
        return streams.topic_to_lake(records, f"{work}/lake", f"{work}/checkpoint", options)

    streams.stop_after_first_batch(run(streams.RunOptions(available_now=False, processing_time="1 day")))
    run(streams.RunOptions())
    return streams.read_json_lake(spark, f"{work}/lake").select("partition", "offset", "object_key")


def topic_tail_from_latest(spark: SparkSession, folder: str, partition: int = 0, latest: int = -1) -> DataFrame:
    """Land the records that came to one assigned partition after offset
    ``latest``, its newest when the consumer attached (-1: it was empty)."""
    work = new_work_dir(spark, "topic_tail_from_latest")
    streams.tail_to_lake(streams.topic_stream(spark, folder), partition, latest, f"{work}/lake", f"{work}/checkpoint")
    return streams.read_json_lake(spark, f"{work}/lake")
