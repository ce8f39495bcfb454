"""Shared query inputs: the layers of a data directory as lazy DataFrames, streams or tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwatch import jobs
from tillwatch.functions import clock
from tillwatch.operators import cleaning, inventory, quality, windows
from tillwatch.sources import raw
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.deliveries import Deliveries

# The silver columns that the gold aggregations do not read.
_COLUMNS_UNUSED_BY_GOLD = ("description", "unit_price", "bronze_source_file")


def split_feed_by_first_day(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into the lines that landed on the earliest UTC date and the rest."""
    lines = raw.feed_lines(spark, data_dir)
    landing_date = clock.utc_date("landed_at")
    is_first_day = landing_date == lit(lines.agg(F.min(landing_date)).first()[0])
    return lines.filter(is_first_day), lines.filter(~is_first_day)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines."""
    return cleaning.clean_orders(raw.order_events(spark, data_dir))


def silver_stream(data_dir: str, warehouse: Warehouse, consumer: Table) -> DataFrame:
    """Append the cleaned order lines to the silver table and open a stream for ``consumer``."""
    warehouse.silver.append(silver(warehouse.spark, data_dir))
    return warehouse.silver.read_stream(consumer)


def silver_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Return the cleaned order lines as input for gold, with one delivery per ingest date."""
    return Deliveries.daily(
        silver(spark, data_dir).drop(*_COLUMNS_UNUSED_BY_GOLD), "bronze_ingested_at"
    )


def silver_by_sales_date(spark: SparkSession, data_dir: str) -> Deliveries:
    """Return the cleaned order lines with one delivery per sales date, mostly in stored order."""
    with quality.kept_and_dropped(raw.order_events(spark, data_dir), lit(False)) as (
        accepted,
        _,
    ):
        lines = cleaning.as_silver(accepted).drop(
            *_COLUMNS_UNUSED_BY_GOLD, "bronze_ingested_at"
        )
        return Deliveries.daily(lines, "event_time")


def latest_sale(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the cleaned lines' latest event time, which determines which windows are closed."""
    return cleaning.latest_sale_time(raw.order_events(spark, data_dir))


def kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed KPI windows with exact counts."""
    kpi_windows = windows.kpi_window(silver(spark, data_dir), exact=True)
    return windows.closed_windows(kpi_windows, latest_sale(spark, data_dir))


def reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed demand windows."""
    demand_windows = windows.reorder_window(silver(spark, data_dir))
    return windows.closed_windows(demand_windows, latest_sale(spark, data_dir))


def build_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build both gold tables in a new scratch warehouse and return it."""
    warehouse = Warehouse.scratch(spark, "gold")
    lines = silver(spark, data_dir).drop(*_COLUMNS_UNUSED_BY_GOLD, "bronze_ingested_at")
    jobs.rebuild_gold(materialize(lines), warehouse)
    return warehouse


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock status of each product with sales."""
    return inventory.stock_status(
        silver(spark, data_dir), raw.stock_levels(spark, data_dir)
    )
