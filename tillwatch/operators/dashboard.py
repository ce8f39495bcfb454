"""Build the eight sales dashboard datasets: four cards, three charts and one table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import money
from tillwatch.operators import alerts, sales
from tillwatch.operators.windows import KPI_GROUP_KEYS
from tillwatch.sources.scratch import materialize

CARDS = ("card_revenue", "card_orders", "card_avg_ticket", "card_alerts")


def card_revenue(kpi: DataFrame) -> DataFrame:
    """Return total revenue."""
    return kpi.agg(money.total("revenue").alias("revenue_total"))


def card_orders(kpi: DataFrame) -> DataFrame:
    """Return the total order count."""
    return kpi.agg(F.sum("n_orders").alias("orders_total"))


def card_avg_ticket(kpi: DataFrame) -> DataFrame:
    """Return total revenue divided by total orders, rather than the mean of per-row averages."""
    return kpi.agg(
        money.average(money.total("revenue"), F.sum("n_orders")).alias("avg_ticket")
    )


def card_alerts(reorder: DataFrame) -> DataFrame:
    """Return the number of reorder alerts."""
    return alerts.alert_summary(reorder).select("active_alerts")


def revenue_series(kpi: DataFrame) -> DataFrame:
    """Return revenue per minute."""
    return sales.revenue_per_minute(sales.kpi_minute(kpi))


def build_datasets(kpi: DataFrame, reorder: DataFrame) -> dict[str, DataFrame]:
    """Return all eight datasets keyed by name. Five share one aggregation of the KPI table."""
    agg_exprs = money.total("revenue").alias("revenue"), F.sum("n_orders").alias(
        "n_orders"
    )
    kpi_totals = materialize(kpi.groupBy(*KPI_GROUP_KEYS).agg(*agg_exprs))
    return {
        "card_revenue": card_revenue(kpi_totals),
        "card_orders": card_orders(kpi_totals),
        "card_avg_ticket": card_avg_ticket(kpi_totals),
        "card_alerts": card_alerts(reorder),
        "revenue_per_minute": revenue_series(kpi),
        "revenue_by_country": sales.revenue_by_country(kpi_totals),
        "guest_split": sales.guest_split(kpi_totals),
        "top_alerts": alerts.top_alerts(reorder),
    }
