"""Queries for demand per product and country, reorder alerts and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, unix_seconds, when

from tillwatch.models.alert_warning import backtest_alert_predictions
from tillwatch.models.demand_forecast import backtest_forecast
from tillwatch.operators import alerts, baskets, cleaning, rollups, windows
from tillwatch.plans import inputs
from tillwatch.rules import Rules
from tillwatch.sources import raw
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.drill import run_until_crash
from tillwatch.streaming.layers import reorder_stage
from tillwatch.streaming.stage import Stage, check_caught_up, run_available


def gold_reorder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into the reorder table in a single run and return its closed windows."""
    warehouse = Warehouse.scratch(spark, "reorder")
    silver = inputs.silver_stream(data_dir, warehouse, warehouse.reorder)
    stage = reorder_stage(silver, warehouse.reorder)
    run_available(stage)
    check_caught_up(stage)
    return warehouse.reorder.read()


def reorder_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reorder alerts over two-minute windows that slide every minute."""
    warehouse = Warehouse.scratch(spark, "sliding")
    table = warehouse.table("sliding_alerts")
    silver = windows.with_watermark(
        inputs.silver_stream(data_dir, warehouse, table), Rules.gold_delay
    )
    run_available(Stage(windows.sliding_alerts(silver), table))
    return table.read()


def reorder_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and recovery of the reorder stream, and return the resulting table.

    Sales are split by event time into two runs. The first run that writes windows is forced
    to crash before its progress is checkpointed, and is then restarted.
    """
    event_ts = unix_seconds("event_time")
    cutoff = (
        cleaning.valid_lines(raw.order_events(spark, data_dir))
        .agg(avg(event_ts))
        .scalar()
    )
    lines = inputs.silver(spark, data_dir).select(
        *windows.DEMAND_GROUP_KEYS, "quantity", "total_amount", "event_time"
    )
    deliveries = Deliveries(
        lines, when(event_ts <= cutoff, "earlier").otherwise("later")
    )
    stage = reorder_stage(
        deliveries.stream, Warehouse.scratch(spark, "recovery").reorder
    )
    crashed = False
    for _ in deliveries:
        crashed = crashed or run_until_crash(stage)
        run_available(stage)
    return stage.table.read()


def reorder_window_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and reorder flag per product, country and two-minute window, open or closed."""
    return windows.reorder_window(inputs.silver(spark, data_dir))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder table's control totals and alert count."""
    return alerts.alert_summary(inputs.reorder(spark, data_dir))


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share, units and revenue of reorder rows by alert status."""
    return alerts.alert_breakdown(inputs.reorder(spark, data_dir))


def alert_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of reorder rows with and without an alert."""
    return alerts.alert_share(inputs.reorder(spark, data_dir))


def latest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest reorder rows, highest demand first."""
    return alerts.latest_demand(inputs.reorder(spark, data_dir))


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest reorder alerts."""
    return alerts.top_alerts(inputs.reorder(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerts for each product and country into episodes."""
    return alerts.alert_episodes(inputs.reorder(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the alerts that sixteen combinations of unit and order thresholds would raise."""
    return alerts.threshold_sweep(inputs.reorder(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by demand for each country and day."""
    return rollups.top_products(inputs.silver(spark, data_dir))


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products that are bought together and so may need reordering together."""
    return baskets.co_purchase_groups(
        cleaning.valid_lines(raw.order_events(spark, data_dir))
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's demand forecast on the latest sales day, training on earlier days."""
    return backtest_forecast(inputs.silver(spark, data_dir))


def next_window_alert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-window alert for the latest day's reorder rows."""
    demand = windows.reorder_window(inputs.silver(spark, data_dir))
    return backtest_alert_predictions(demand, inputs.latest_sale(spark, data_dir))
