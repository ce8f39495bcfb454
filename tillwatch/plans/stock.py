"""Stock reports: each product's remaining stock and when it ran low."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import jobs
from tillwatch.models.demand_forecast import forecast_next_day
from tillwatch.operators import inventory
from tillwatch.plans import inputs
from tillwatch.schemas import LINE_KEY
from tillwatch.sources import raw
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.upserts import StockStatusStage

# The silver columns needed to compute sales per product.
_SALES_COLUMNS = (*LINE_KEY, "description", "quantity", "total_amount", "event_time")


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the per-product table of sales, remaining stock and alert level."""
    silver = inputs.silver(spark, data_dir)
    stock = raw.stock_levels(spark, data_dir)
    return jobs.publish_stock_status(silver, stock, Warehouse.scratch(spark, "stock"))


def stock_status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stock status one ingest date at a time and return the current row per product."""
    lines = inputs.silver(spark, data_dir).select(*_SALES_COLUMNS, "bronze_ingested_at")
    deliveries = Deliveries.daily(lines, "bronze_ingested_at")
    warehouse = Warehouse.scratch(spark, "live_stock")
    stage = StockStatusStage(
        deliveries.stream, raw.stock_levels(spark, data_dir), warehouse
    )
    deliveries.feed(stage)
    return stage.status.read().drop("description", "stock_consumed_pct", "alert_reason")


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-stock alerts per level."""
    return inventory.alerts_by_level(inputs.stock_status(spark, data_dir))


def lowest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the least remaining stock among those with an alert."""
    return inventory.lowest_stock(inputs.stock_status(spark, data_dir))


def alert_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every low-stock alert with its sales, remaining stock, level and reason."""
    return inventory.alert_detail(inputs.stock_status(spark, data_dir))


def alerts_with_stock_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reorder alert with the stock remaining at that time, to identify urgent ones."""
    stock = raw.stock_levels(spark, data_dir)
    return inventory.alerts_with_stock_left(inputs.reorder(spark, data_dir), stock)


def stock_band_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each product first reached each low-stock level."""
    stock = raw.stock_levels(spark, data_dir)
    return inventory.band_crossings(inputs.silver(spark, data_dir), stock)


def stock_sheet_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the manual stock sheet for missing products and entries that need a recount."""
    stock = raw.stock_levels(spark, data_dir)
    return inventory.stock_sheet_faults(inputs.silver(spark, data_dir), stock)


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reorder quantity so that stock covers a week of forecast demand."""
    silver = materialize(inputs.silver(spark, data_dir).select(*_SALES_COLUMNS))
    status = inventory.stock_status(silver, raw.stock_levels(spark, data_dir))
    return inventory.reorder_plan(status, forecast_next_day(silver))
