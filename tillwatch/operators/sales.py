"""Sales reports over the KPI table and its per-minute rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from tillwatch.functions import money
from tillwatch.functions.columns import value_if_or_zero
from tillwatch.operators.windows import KPI_GROUP_KEYS, WINDOW_COLUMNS


def kpi_minute(kpi: DataFrame) -> DataFrame:
    """Roll up KPIs to one row per window, across all countries and customers."""
    return kpi.groupBy(*WINDOW_COLUMNS).agg(
        money.total("revenue").alias("gross_revenue"),
        F.sum("n_orders").alias("orders_count"),
        F.sum("units_sold").alias("units_sold"),
        F.sum(value_if_or_zero("is_guest", "n_orders")).alias("guest_orders"),
    )


def total_revenue(minute_kpis: DataFrame) -> DataFrame:
    """Return total revenue, or null for empty input."""
    return minute_kpis.agg(money.total("gross_revenue").alias("revenue_total"))


def total_orders(minute_kpis: DataFrame) -> DataFrame:
    """Return the sum of the per-window order counts, or null for empty input."""
    return minute_kpis.agg(F.sum("orders_count").alias("orders_total"))


def total_units(minute_kpis: DataFrame) -> DataFrame:
    """Return total units sold, or null for empty input."""
    return minute_kpis.agg(F.sum("units_sold").alias("units_total"))


def revenue_per_minute(minute_kpis: DataFrame) -> DataFrame:
    """Return revenue as a time series."""
    return _select_time_series(minute_kpis, "gross_revenue")


def orders_per_minute(minute_kpis: DataFrame) -> DataFrame:
    """Return order counts as a time series."""
    return _select_time_series(minute_kpis, "orders_count")


def units_per_minute(minute_kpis: DataFrame) -> DataFrame:
    """Return units sold as a time series."""
    return _select_time_series(minute_kpis, "units_sold")


def guest_orders_per_minute(minute_kpis: DataFrame) -> DataFrame:
    """Return guest orders as a time series, with 0 for minutes with only registered customers."""
    return _select_time_series(minute_kpis, "guest_orders")


def _select_time_series(minute_kpis: DataFrame, measure_col: str) -> DataFrame:
    return minute_kpis.select("window_start", measure_col).orderBy("window_start")


def revenue_by_country(kpi: DataFrame) -> DataFrame:
    """Sum revenue per country. Spelling variants and null each form a separate group."""
    return kpi.groupBy("country").agg(money.total("revenue").alias("revenue"))


def guest_split(kpi: DataFrame) -> DataFrame:
    """Sum revenue and orders separately for guests and registered customers."""
    return kpi.groupBy("is_guest").agg(
        money.total("revenue").alias("revenue"), F.sum("n_orders").alias("n_orders")
    )


def latest_kpis(kpi: DataFrame, n: int = 20) -> DataFrame:
    """Return the latest ``n`` KPI rows, breaking ties by country (nulls first), then guest status."""
    return kpi.orderBy(desc("window_start"), *KPI_GROUP_KEYS).limit(n)


def kpi_summary(kpi: DataFrame) -> DataFrame:
    """Return control totals for the KPI table."""
    return kpi.agg(
        count("*").alias("n_rows"),
        count_distinct("window_start").alias("n_windows"),
        money.total("revenue").alias("revenue_total"),
        F.sum("n_orders").alias("orders_total"),
        F.sum("n_lines").alias("lines_total"),
        F.sum("units_sold").alias("units_total"),
    )
