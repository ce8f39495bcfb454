"""Queries that ingest the feed into bronze and audit the loaded data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwatch.functions.events import FEED_FIELDS
from tillwatch.operators import lateness, profiles, quality
from tillwatch.plans import inputs
from tillwatch.sources import json_feed, raw
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.layers import build_bronze_stage
from tillwatch.streaming.stage import check_caught_up, run_available

# A restart looks up every file of the last micro-batch again, so split a backlog across batches.
_FILES_PER_BATCH = 20_000


def _ingest(
    spark: SparkSession, data_dir: str, land_files: Callable[[DataFrame, Folder], None]
) -> DataFrame:
    landing_dir = scratch_folder(spark, "inbox")
    landing_dir.create()
    # Opening a stream lists its directory, so open it while the directory is still empty.
    events = json_feed.stream_json(
        spark, landing_dir.path, max_files_per_batch=_FILES_PER_BATCH
    )
    land_files(raw.feed_lines(spark, data_dir), landing_dir)
    table = Warehouse.scratch(spark, "ingest").bronze
    stage = build_bronze_stage(events, table)
    run_available(stage)
    check_caught_up(stage)
    return table.read()


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as files, stream them into bronze exactly once, and return the events."""
    return _ingest(spark, data_dir, json_feed.land_lines).select(*FEED_FIELDS)


def bronze_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed file's size and row count, derived from bronze's lineage columns."""
    bronze = _ingest(spark, data_dir, json_feed.land_named_files)
    files = bronze.groupBy("source_file", "source_file_size").agg(
        count("*").alias("n_rows")
    )
    file_name = json_feed.extract_file_name("source_file").alias("file_name")
    return files.select(file_name, "source_file_size", "n_rows")


def bronze_schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's first day, then restart with ``Channel`` added to the schema for the rest."""
    first_day, later_days = inputs.split_feed_by_first_day(spark, data_dir)
    loads = [
        (first_day, FEED_FIELDS),
        (later_days, FEED_FIELDS | {"Channel": "string"}),
    ]
    landing_dir = scratch_folder(spark, "inbox")
    table = Warehouse.scratch(spark, "evolve").bronze
    for load_no, (lines, fields) in enumerate(loads, start=1):
        json_feed.land_lines(lines, landing_dir)
        events = json_feed.stream_json(spark, landing_dir.path, fields)
        run_available(
            build_bronze_stage(events.withColumn("load_no", lit(load_no)), table)
        )
    return table.read().select("load_no", *FEED_FIELDS, "Channel")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw order lines into bronze one ingest date at a time and return the table history."""
    deliveries = Deliveries.daily(raw.order_events(spark, data_dir), "ingested_at")
    table = Warehouse.scratch(spark, "loads").bronze
    deliveries.feed(build_bronze_stage(deliveries.stream, table))
    load_date = col("notes")["load_date"].cast("date").alias("load_date")
    return table.history().select(
        "version", "operation", load_date, "rows_written", "table_rows"
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw order lines."""
    return profiles.row_count(raw.order_events(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw order lines: row, file and invoice counts, and the ingest time range."""
    return profiles.bronze_profile(raw.order_events(spark, data_dir))


def latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested order lines with their lineage."""
    return profiles.latest_ingested(raw.order_events(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed file's data quality issues that ingestion would null out or ignore."""
    return quality.feed_file_audit(raw.feed_lines(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed freshness as hourly percentiles of the lag from event time to ingest time."""
    return lateness.ingest_lag(raw.order_events(spark, data_dir))


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps of 15 minutes or more."""
    return lateness.ingest_gaps(raw.order_events(spark, data_dir))
