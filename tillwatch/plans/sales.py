"""Saved sales reports. They cover closed windows only, as the KPI table stores no open ones."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sales
from tillwatch.plans import inputs


def _load_kpi_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.kpi_minute(inputs.kpi(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue."""
    return sales.total_revenue(_load_kpi_minute(spark, data_dir))


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, counting an invoice once per KPI row it contributes to."""
    return sales.total_orders(_load_kpi_minute(spark, data_dir))


def total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold."""
    return sales.total_units(_load_kpi_minute(spark, data_dir))


def revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each minute with sales, earliest first."""
    return sales.revenue_per_minute(_load_kpi_minute(spark, data_dir))


def orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count for each minute with sales, earliest first."""
    return sales.orders_per_minute(_load_kpi_minute(spark, data_dir))


def units_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold for each minute with sales, earliest first."""
    return sales.units_per_minute(_load_kpi_minute(spark, data_dir))


def guest_orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest order count for each minute with sales, earliest first."""
    return sales.guest_orders_per_minute(_load_kpi_minute(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country."""
    return sales.revenue_by_country(inputs.kpi(spark, data_dir))


def guest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and orders between guests and registered customers."""
    return sales.guest_split(inputs.kpi(spark, data_dir))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest KPI rows."""
    return sales.latest_kpis(inputs.kpi(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI table's control totals."""
    return sales.kpi_summary(inputs.kpi(spark, data_dir))
