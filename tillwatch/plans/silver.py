"""Queries that build silver and audit the rejected order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import jobs
from tillwatch.functions import clock
from tillwatch.operators import cleaning, orders, profiles, quality
from tillwatch.plans import inputs
from tillwatch.schemas import LINE_KEY
from tillwatch.session import sized_tasks
from tillwatch.sources import raw
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.silver import SilverStage
from tillwatch.streaming.stage import Stage, check_caught_up, run_available


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order lines into silver in a single run and return the table."""
    table = Warehouse.scratch(spark, "clean").silver
    stage = SilverStage(raw.stream_order_events(spark, data_dir), table)
    run_available(stage)
    check_caught_up(stage)
    silver = table.read()
    jobs.check_unique_lines(silver)
    return silver


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver in one batch and return the table."""
    warehouse = Warehouse.scratch(spark, "rebuild")
    return jobs.rebuild_silver(raw.order_events(spark, data_dir), warehouse)


def dedup_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys emitted by Spark's watermarked deduplication, restarted per ingest date."""
    valid = cleaning.valid_lines(raw.order_events(spark, data_dir))
    keys = valid.select(
        clock.utc_date("ingested_at").alias("pass_date"), *LINE_KEY, "event_time"
    )
    deliveries = Deliveries(keys, "pass_date")
    table = Warehouse.scratch(spark, "dedup").table("first_seen")
    deliveries.feed(Stage(cleaning.dedup_lines(deliveries.stream), table))
    return table.read()


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's control totals."""
    return profiles.silver_profile(inputs.silver(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (invoice, product) keys among valid lines. Fail if any remain in silver."""
    events = raw.order_events(spark, data_dir)
    with sized_tasks(spark, events.count()):
        jobs.check_unique_lines(inputs.silver(spark, data_dir))
        return materialize(profiles.duplicate_keys(cleaning.valid_lines(events)))


def rejected_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that silver rejects and return each with the first rule it fails."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    rejected = jobs.quarantine_rejects(raw.order_events(spark, data_dir), warehouse)
    return rejected.select(
        "arrival_id", *LINE_KEY, "source_file", "reason", "kept_arrival_id"
    )


def quality_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines remaining after each cleaning rule, per ingest date and country."""
    return quality.quality_funnel(raw.order_events(spark, data_dir))


def dedup_loss_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication drops per product, and how much was not an exact duplicate."""
    return quality.dedup_loss(raw.order_events(spark, data_dir))


def net_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue before and after cancellations."""
    return quality.net_revenue(raw.order_events(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to its most likely original sale and report the units reversed."""
    return orders.match_cancellations(raw.order_events(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes and countries that are spelling variants of a more common value."""
    return quality.spelling_variants(inputs.silver(spark, data_dir))
