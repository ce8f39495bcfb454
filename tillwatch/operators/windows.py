"""Gold KPI and reorder aggregations over event-time windows, for batch or streaming silver input."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    count_distinct,
    count_if,
    lit,
    stack,
    unix_micros,
)

from tillwatch.functions import clock, money
from tillwatch.functions.columns import ColumnOrName, column, value_if_or_zero
from tillwatch.rules import Rules

WINDOW_COLUMNS = ("window_start", "window_end")
KPI_GROUP_KEYS = ("country", "is_guest")
DEMAND_GROUP_KEYS = ("stock_code", "country")
DEMAND_INPUTS = (*DEMAND_GROUP_KEYS, "quantity", "total_amount")
KPI_MEASURES = (
    "n_orders",
    "n_lines",
    "revenue",
    "units_sold",
    "avg_ticket",
    "n_distinct_customers",
)


def with_watermark(df: DataFrame, delay: timedelta) -> DataFrame:
    """Set a watermark on ``event_time`` that allows data to arrive up to ``delay`` late."""
    return df.withWatermark("event_time", clock.format_duration(delay))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = [
        F.col("window")[field].alias(f"window_{field}") for field in ("start", "end")
    ]
    return df.select(*bounds, *df.drop("window").columns)


def aggregate_tumbling_windows(
    df: DataFrame, duration: timedelta, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate per key over tumbling windows (start inclusive, end exclusive)."""
    if df.isStreaming:
        window = F.window("event_time", clock.format_duration(duration))
        return flatten_window(df.groupBy(window, *keys).agg(*measures))
    # A plain timestamp is a cheaper grouping key than the struct that a watermark needs.
    window_start = clock.window_start("event_time", duration).alias("window_start")
    aggregated_df = df.groupBy(window_start, *keys).agg(*measures)
    window_end = clock.shift("window_start", duration).alias("window_end")
    return aggregated_df.select("window_start", window_end, *aggregated_df.columns[1:])


def distinct_count(col: ColumnOrName, exact: bool = False) -> Column:
    """Count distinct values, either exactly or using a fixed-size sketch with about 5% error."""
    return count_distinct(col) if exact else approx_count_distinct(col)


def line_totals() -> list[Column]:
    """Return aggregate expressions for the additive measures of silver lines."""
    return [
        count("*").alias("n_lines"),
        money.total("total_amount").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregate expressions that roll up existing ``line_totals`` to a coarser grain."""
    return [
        F.sum("n_lines").alias("n_lines"),
        money.total("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
    ]


def with_avg_ticket(df: DataFrame) -> DataFrame:
    """Add the average order value as ``avg_ticket``, which is null when there are no orders."""
    return df.withColumn("avg_ticket", money.average("revenue", "n_orders"))


def kpi_window(
    silver: DataFrame,
    duration: timedelta = Rules.kpi_window,
    exact: bool = Rules.exact_counts,
) -> DataFrame:
    """Compute the ``KPI_MEASURES`` per window, country and guest status.

    All guests count as one customer. An invoice is counted in every group it appears in, so summed
    order counts can exceed the number of distinct invoices.
    """
    if exact and silver.isStreaming:
        kpi = _exact_kpi_stream(silver, duration)
    else:
        n_orders = distinct_count("invoice_no", exact).alias("n_orders")
        n_customers = distinct_count("customer_id", exact).alias("n_distinct_customers")
        kpi = aggregate_tumbling_windows(
            silver, duration, KPI_GROUP_KEYS, [n_orders, n_customers, *line_totals()]
        )
    return with_avg_ticket(kpi).select(*WINDOW_COLUMNS, *KPI_GROUP_KEYS, *KPI_MEASURES)


def _exact_kpi_stream(silver: DataFrame, duration: timedelta) -> DataFrame:
    """Compute streaming KPIs with exact distinct counts by chaining two windowed aggregations.

    The first keeps one small state row per invoice and per customer in each open window, distributed
    across tasks. The second counts those rows when the window closes, so no full set is ever collected.
    """
    stacked_ids = stack(lit(2), lit(True), "invoice_no", lit(False), "customer_id")
    totals_by_id = (
        silver.select("*", stacked_ids.alias("is_order", "member"))
        .groupBy(
            F.window("event_time", clock.format_duration(duration)),
            *KPI_GROUP_KEYS,
            "is_order",
            "member",
        )
        .agg(*line_totals())
    )
    return flatten_window(
        totals_by_id.groupBy("window", *KPI_GROUP_KEYS).agg(
            count_if("is_order").alias("n_orders"),
            count_if(~F.col("is_order")).alias("n_distinct_customers"),
            F.sum(value_if_or_zero("is_order", "n_lines")).alias("n_lines"),
            money.total(value_if_or_zero("is_order", "revenue")).alias("revenue"),
            F.sum(value_if_or_zero("is_order", "units_sold")).alias("units_sold"),
        )
    )


def is_burst(min_units: int, min_orders: int) -> Column:
    """Check whether a demand window meets both the unit and order thresholds."""
    return (F.col("units_sold") >= min_units) & (F.col("n_orders") >= min_orders)


def flag_reorder(
    demand: DataFrame,
    min_units: int = Rules.min_units,
    min_orders: int = Rules.min_orders,
) -> DataFrame:
    """Flag demand bursts as ``is_alert``. Inventory levels are ignored and no rows are filtered out."""
    return demand.withColumn("is_alert", is_burst(min_units, min_orders))


def _demand_measures() -> list[Column]:
    # Silver has one line per invoice and product, so a product's line count is its exact order count.
    return [
        count("*").alias("n_orders"),
        F.sum("quantity").alias("units_sold"),
        money.total("total_amount").alias("revenue"),
    ]


def reorder_window(
    silver: DataFrame,
    duration: timedelta = Rules.reorder_window,
    min_units: int = Rules.min_units,
    min_orders: int = Rules.min_orders,
) -> DataFrame:
    """Compute orders, units, revenue and the reorder flag per window, product and country."""
    demand = aggregate_tumbling_windows(
        silver, duration, DEMAND_GROUP_KEYS, _demand_measures()
    )
    return flag_reorder(demand, min_units, min_orders)


def sliding_alerts(
    silver: DataFrame,
    duration: timedelta = Rules.reorder_window,
    slide: timedelta = clock.MINUTE,
    min_units: int = Rules.min_units,
    min_orders: int = Rules.min_orders,
) -> DataFrame:
    """Return reorder alerts over sliding windows, catching bursts that span a tumbling window boundary."""
    window = F.window(
        "event_time", clock.format_duration(duration), clock.format_duration(slide)
    )
    demand = flatten_window(
        silver.groupBy(window, *DEMAND_GROUP_KEYS).agg(*_demand_measures())
    )
    return demand.filter(is_burst(min_units, min_orders)).drop("revenue")


def latest_event_time(df: DataFrame) -> datetime | None:
    """Return the latest ``event_time``, or ``None`` for empty input."""
    return clock.from_epoch_micros(df.agg(unix_micros(F.max("event_time"))).first()[0])


def is_closed(
    window_end: ColumnOrName, max_event_time: ColumnOrName, delay: timedelta
) -> Column:
    """Check whether the watermark (``max_event_time - delay``) has reached ``window_end``."""
    return column(window_end) <= clock.shift(max_event_time, -delay)


def closed_windows(
    windowed_df: DataFrame,
    max_event_time: datetime | None,
    delay: timedelta = Rules.gold_delay,
) -> DataFrame:
    """Filter batch results to the windows a stream would have emitted as of ``max_event_time``."""
    return windowed_df.filter(
        is_closed("window_end", clock.timestamp_literal(max_event_time), delay)
    )
