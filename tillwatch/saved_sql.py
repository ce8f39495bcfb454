"""The ten saved sales and stock reports, defined as Spark SQL queries on warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame

from tillwatch import jobs
from tillwatch.session import run_in_parallel
from tillwatch.sources.warehouse import Warehouse

_TIME_SERIES_SQL = (
    "SELECT window_start, {} FROM {{db}}.kpi_minute ORDER BY window_start"
)
_FROM_LOW_STOCK = "FROM {db}.stock_status WHERE alert_level != 'OK'"
_ORDER_BY_URGENCY = "ORDER BY estimated_stock_left, units_sold_total DESC, stock_code"

SAVED_SQL = {
    "total_revenue": """
        SELECT sum(rint(gross_revenue * 100)) / 100 revenue_total FROM {db}.kpi_minute""",
    "total_orders": "SELECT sum(orders_count) orders_total FROM {db}.kpi_minute",
    "total_units": "SELECT sum(units_sold) units_total FROM {db}.kpi_minute",
    "revenue_per_minute": _TIME_SERIES_SQL.format("gross_revenue"),
    "orders_per_minute": _TIME_SERIES_SQL.format("orders_count"),
    "units_per_minute": _TIME_SERIES_SQL.format("units_sold"),
    "guest_orders_per_minute": _TIME_SERIES_SQL.format("guest_orders"),
    "alerts_by_level": f"""
        SELECT alert_level, count(*) n_alerts {_FROM_LOW_STOCK}
        GROUP BY alert_level ORDER BY n_alerts DESC, alert_level""",
    "lowest_stock": f"""
        SELECT stock_code, description, estimated_stock_left, stock_consumed_pct, units_sold_total,
               alert_level
        {_FROM_LOW_STOCK} {_ORDER_BY_URGENCY} LIMIT 10""",
    "alert_detail": f"SELECT * {_FROM_LOW_STOCK} {_ORDER_BY_URGENCY}",
}

OVERVIEW_COLUMNS = """
    bronze_rows long, silver_rows long, quarantined_rows long, late_rows long, revenue_total double,
    units_total long, product_orders long, n_critical long, n_high long, n_medium long
"""

_OVERVIEW_SQL = """
    SELECT (SELECT count(*) FROM {db}.bronze) bronze_rows,
           (SELECT count(*) FROM {db}.silver) silver_rows,
           (SELECT count(*) FROM {db}.quarantine) quarantined_rows,
           (SELECT count_if(reason = 'late') FROM {db}.quarantine) late_rows,
           (SELECT revenue_total FROM {db}.report_total_revenue) revenue_total,
           (SELECT units_total FROM {db}.report_total_units) units_total,
           *
    FROM (
        SELECT coalesce(sum(orders_count), 0) product_orders,
               count_if(alert_level = 'CRITICAL') n_critical,
               count_if(alert_level = 'HIGH') n_high,
               count_if(alert_level = 'MEDIUM') n_medium
        FROM {db}.stock_status
    )
"""


def run_saved_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a saved report against the last published ``kpi_minute`` and ``stock_status`` tables."""
    return warehouse.spark.sql(SAVED_SQL[name].format(db=warehouse.database))


def refresh_saved_reports(
    warehouse: Warehouse, stock: DataFrame | None = None
) -> DataFrame:
    """Rebuild all ``report_*`` tables from the layer tables as currently registered in the catalog.

    Returns one row of ``OVERVIEW_COLUMNS``: row counts per layer and summary metrics.
    """
    spark = warehouse.spark
    run_in_parallel(
        spark,
        [
            lambda: jobs.publish_kpi_minute(spark.table(warehouse.kpi.name), warehouse),
            lambda: jobs.publish_stock_status(
                spark.table(warehouse.silver.name), stock, warehouse
            ),
        ],
    )
    reports = {
        f"report_{name}": run_saved_report(warehouse, name) for name in SAVED_SQL
    }
    run_in_parallel(
        spark, [partial(warehouse.publish, *report) for report in reports.items()]
    )
    return spark.sql(_OVERVIEW_SQL.format(db=warehouse.database))
