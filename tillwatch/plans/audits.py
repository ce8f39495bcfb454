"""Audits that explain differences in layer totals: open windows, late data and double counting."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import cleaning, lateness, reconciliation
from tillwatch.plans import inputs
from tillwatch.sources import raw
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.layers import kpi_stage


def silver_gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into the KPI table by ingest date and reconcile revenue between the two."""
    deliveries = inputs.silver_deliveries(spark, data_dir)
    table = Warehouse.scratch(spark, "reconcile").kpi
    deliveries.feed(kpi_stage(deliveries.stream, table))
    return reconciliation.reconcile(deliveries.delivered(), table.read())


def gold_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both gold tables and compare their revenue per two-minute window and country."""
    warehouse = inputs.build_gold_warehouse(spark, data_dir)
    return reconciliation.gold_cross_check(
        warehouse.kpi.read(), warehouse.reorder.read()
    )


def order_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's overcount in summed orders and its effect on average order value."""
    latest_sale_time = inputs.latest_sale(spark, data_dir)
    return reconciliation.order_overcount(
        inputs.silver(spark, data_dir), latest_sale_time
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order lines that arrive behind a layer's watermark."""
    return lateness.late_rows(cleaning.valid_lines(raw.order_events(spark, data_dir)))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five KPI watermark delays by revenue dropped as late and revenue still pending."""
    return lateness.delay_sweep(inputs.silver(spark, data_dir))


def order_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate order count error, to decide whether exact counts are worth the cost."""
    return reconciliation.estimate_error(inputs.silver(spark, data_dir))
