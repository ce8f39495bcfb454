"""Sales KPI queries: streaming, batch and rollups to other grains."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import jobs
from tillwatch.operators import rollups, windows
from tillwatch.plans import inputs
from tillwatch.rules import Rules
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.layers import kpi_stage, build_orders_stage
from tillwatch.streaming.stage import check_caught_up, run_available
from tillwatch.streaming.upserts import CorrectedKpiStage


def gold_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver to the KPI table in one run. Return closed windows with approximate counts."""
    warehouse = Warehouse.scratch(spark, "kpi")
    stage = kpi_stage(
        inputs.silver_stream(data_dir, warehouse, warehouse.kpi), warehouse.kpi
    )
    run_available(stage)
    check_caught_up(stage)
    return warehouse.kpi.read()


def kpi_late_data_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exact KPIs one ingest date at a time. Only open windows accept late data."""
    deliveries = inputs.silver_deliveries(spark, data_dir)
    table = Warehouse.scratch(spark, "late_kpi").kpi
    deliveries.feed(kpi_stage(deliveries.stream, table, Rules(exact_counts=True)))
    return table.read().drop("window_end", "avg_ticket", "n_distinct_customers")


def kpi_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each ingest date into a corrected KPI table, where late data restates past windows."""
    deliveries = inputs.silver_deliveries(spark, data_dir)
    stage = CorrectedKpiStage(
        deliveries.stream, Warehouse.scratch(spark, "corrected_kpis")
    )
    deliveries.feed(stage)
    return stage.kpis.read()


def order_assembly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each sales date into an orders table, emitting orders as their invoices go idle."""
    deliveries = inputs.silver_by_sales_date(spark, data_dir)
    table = Warehouse.scratch(spark, "orders").table(
        "orders", dated_by="first_event_time"
    )
    stage = build_orders_stage(deliveries.stream, table)
    deliveries.feed(stage)
    check_caught_up(stage)
    return table.read()


def kpi_window_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs per minute, country and guest status, including open windows."""
    return windows.kpi_window(inputs.silver(spark, data_dir), exact=True)


def kpi_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the minute-grain KPI table used by the sales reports."""
    return jobs.publish_kpi_minute(
        inputs.kpi(spark, data_dir), Warehouse.scratch(spark, "minutes")
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each country's KPIs by hour, by day and overall, with exact counts at every grain."""
    return rollups.kpi_rollup(inputs.silver(spark, data_dir))


def distinct_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and estimate distinct orders, customers and products at every grain."""
    sketches = rollups.hourly_sketches(inputs.silver(spark, data_dir))
    stored_sketches = Warehouse.scratch(spark, "sketches").publish(
        "hourly_sketches", sketches
    )
    return rollups.distinct_rollup(stored_sketches)


def ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of order value per country and guest status."""
    return rollups.ticket_percentiles(inputs.silver(spark, data_dir))


def revenue_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled revenue per closed minute, its 15-minute rolling sum and running total."""
    return rollups.revenue_trend(inputs.silver(spark, data_dir))
