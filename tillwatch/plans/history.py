"""Queries that load the CSV history and prepare stored events for replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillwatch import jobs
from tillwatch.operators import customers, ordering
from tillwatch.sources import csv_history, raw
from tillwatch.sources.json_feed import FeedExport
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.warehouse import Warehouse


def _land_history_csv(spark: SparkSession, data_dir: str) -> str:
    lines = raw.history_lines(spark, data_dir)
    return csv_history.land_csv(lines, scratch_folder(spark, "history")).path


def history_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history as Latin-1 CSV with a header and return all records as strings."""
    return csv_history.validate_csv(spark, _land_history_csv(spark, data_dir))


def history_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history with numbers and dates parsed. Malformed values become null."""
    return csv_history.scan_csv_typed(spark, _land_history_csv(spark, data_dir))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the history, keeping the original dates, and return daily KPIs."""
    warehouse = Warehouse.scratch(spark, "backfill")
    return jobs.backfill_history(raw.history_lines(spark, data_dir), warehouse)


def history_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as a shuffled JSON Lines feed with rebased times, and read it back."""
    export = FeedExport(scratch_folder(spark, "replay"))
    return jobs.export_replay(raw.history_lines(spark, data_dir), export)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw order line a position in a reproducible random order."""
    arrival_ids = raw.order_events(spark, data_dir).select("arrival_id")
    return ordering.seeded_shuffle(arrival_ids, "arrival_id")


def replay_batches_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw order line a replay batch and timestamp in event-time order, nulls last."""
    events = raw.order_events(spark, data_dir).select("arrival_id", "invoice_date")
    ranked = ordering.with_row_number(
        events, [asc_nulls_last("invoice_date"), "arrival_id"], "rank"
    )
    batched = ordering.assign_batches(ranked.drop("invoice_date"), "rank")
    return ordering.rebase_event_time(batched, "replay_time")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each customer's recency, frequency and monetary (RFM) scores."""
    scores = customers.rfm_scores(
        jobs.clean_history(raw.history_lines(spark, data_dir))
    )
    return Warehouse.scratch(spark, "customers").publish("customer_rfm", scores)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend by month for each monthly cohort of new customers."""
    return customers.cohort_retention(
        jobs.clean_history(raw.history_lines(spark, data_dir))
    )
