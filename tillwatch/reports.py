"""Registry of the reports that run on a warehouse's stored tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.models.alert_warning import predict_next_window_alerts
from tillwatch.models.demand_forecast import forecast_next_day
from tillwatch.operators import (
    alerts,
    baskets,
    inventory,
    lateness,
    profiles,
    quality,
    reconciliation,
    rollups,
    sales,
)
from tillwatch.operators.cleaning import valid_lines, with_arrival_id
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.upserts import get_corrected_kpis_table, get_live_stock_table


def _read_kpi_minute(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("kpi_minute").read()


def _read_stock_status(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("stock_status").read()


def _read_bronze_with_arrival_id(warehouse: Warehouse) -> DataFrame:
    return with_arrival_id(warehouse.bronze.read())


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    # Ingestion and data quality.
    "bronze_profile": lambda wh: profiles.bronze_profile(wh.bronze.read()),
    "latest_ingested": lambda wh: profiles.latest_ingested(wh.bronze.read()),
    "ingest_lag": lambda wh: lateness.ingest_lag(wh.bronze.read()),
    "ingest_gaps": lambda wh: lateness.ingest_gaps(wh.bronze.read()),
    "quality_funnel": lambda wh: quality.quality_funnel(wh.bronze.read()),
    "net_revenue": lambda wh: quality.net_revenue(wh.bronze.read()),
    "dedup_loss": lambda wh: quality.dedup_loss(_read_bronze_with_arrival_id(wh)),
    "late_rows": lambda wh: lateness.late_rows(
        valid_lines(_read_bronze_with_arrival_id(wh)), wh.rules
    ),
    "silver_profile": lambda wh: profiles.silver_profile(wh.silver.read()),
    "duplicate_keys": lambda wh: profiles.duplicate_keys(wh.silver.read()),
    "spelling_variants": lambda wh: quality.spelling_variants(wh.silver.read()),
    # Sales.
    "total_revenue": lambda wh: sales.total_revenue(_read_kpi_minute(wh)),
    "total_orders": lambda wh: sales.total_orders(_read_kpi_minute(wh)),
    "total_units": lambda wh: sales.total_units(_read_kpi_minute(wh)),
    "revenue_per_minute": lambda wh: sales.revenue_per_minute(_read_kpi_minute(wh)),
    "orders_per_minute": lambda wh: sales.orders_per_minute(_read_kpi_minute(wh)),
    "units_per_minute": lambda wh: sales.units_per_minute(_read_kpi_minute(wh)),
    "guest_orders_per_minute": lambda wh: sales.guest_orders_per_minute(
        _read_kpi_minute(wh)
    ),
    "kpi_summary": lambda wh: sales.kpi_summary(wh.kpi.read()),
    "latest_kpis": lambda wh: sales.latest_kpis(wh.kpi.read()),
    "revenue_by_country": lambda wh: sales.revenue_by_country(wh.kpi.read()),
    "guest_split": lambda wh: sales.guest_split(wh.kpi.read()),
    "corrected_kpis": lambda wh: get_corrected_kpis_table(wh).read(),
    "kpi_rollup": lambda wh: rollups.kpi_rollup(wh.silver.read()),
    "ticket_percentiles": lambda wh: rollups.ticket_percentiles(wh.silver.read()),
    "revenue_trend": lambda wh: rollups.revenue_trend(wh.silver.read(), wh.rules),
    # Demand.
    "alert_summary": lambda wh: alerts.alert_summary(wh.reorder.read()),
    "alert_breakdown": lambda wh: alerts.alert_breakdown(wh.reorder.read()),
    "alert_episodes": lambda wh: alerts.alert_episodes(wh.reorder.read(), wh.rules),
    "latest_demand": lambda wh: alerts.latest_demand(wh.reorder.read()),
    "top_alerts": lambda wh: alerts.top_alerts(wh.reorder.read()),
    "threshold_sweep": lambda wh: alerts.threshold_sweep(wh.reorder.read()),
    "next_window_warnings": lambda wh: predict_next_window_alerts(
        wh.reorder.read(), wh.rules
    ),
    "top_products": lambda wh: rollups.top_products(wh.silver.read()),
    "co_purchase_groups": lambda wh: baskets.co_purchase_groups(wh.silver.read()),
    # Stock.
    "alerts_by_level": lambda wh: inventory.alerts_by_level(_read_stock_status(wh)),
    "lowest_stock": lambda wh: inventory.lowest_stock(_read_stock_status(wh)),
    "alert_detail": lambda wh: inventory.alert_detail(_read_stock_status(wh)),
    "live_stock": lambda wh: get_live_stock_table(wh).read(),
    "reorder_plan": lambda wh: inventory.reorder_plan(
        _read_stock_status(wh), forecast_next_day(wh.silver.read())
    ),
    # Cross-layer reconciliation.
    "delay_sweep": lambda wh: lateness.delay_sweep(wh.silver.read(), wh.rules),
    "reconcile": lambda wh: reconciliation.reconcile(
        wh.silver.read(), wh.kpi.read(), wh.rules
    ),
    "gold_cross_check": lambda wh: reconciliation.gold_cross_check(
        wh.kpi.read(), wh.reorder.read(), wh.rules
    ),
}
