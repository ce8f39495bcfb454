"""Demand reports over the reorder table."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    session_window,
    struct,
)

from tillwatch.functions import clock, money
from tillwatch.functions.columns import value_if_or_zero, zero_if_null
from tillwatch.operators.windows import DEMAND_GROUP_KEYS, is_burst
from tillwatch.rules import DEFAULT_RULES, Rules


def alert_summary(reorder_df: DataFrame) -> DataFrame:
    """Return the reorder table's control totals and alert count."""
    return reorder_df.agg(
        count("*").alias("n_rows"),
        count_distinct("window_start").alias("n_windows"),
        money.total("revenue").alias("revenue_total"),
        count_if("is_alert").alias("active_alerts"),
    )


def alert_breakdown(reorder_df: DataFrame) -> DataFrame:
    """Return row count, percentage, units and revenue by alert status, with alerts first."""
    status_aggs = []
    for is_alert in (True, False):
        matches_status = col("is_alert") == is_alert
        status_aggs.append(
            struct(
                lit(is_alert).alias("is_alert"),
                count_if(matches_status).alias("n_groups"),
                money.percent(count_if(matches_status), count("*"), places=1).alias(
                    "groups_pct"
                ),
                F.sum(value_if_or_zero(matches_status, "units_sold")).alias(
                    "units_total"
                ),
                money.total(value_if_or_zero(matches_status, "revenue")).alias(
                    "revenue_total"
                ),
            )
        )
    breakdown_df = reorder_df.agg(array(*status_aggs).alias("sides")).select(
        inline("sides")
    )
    return breakdown_df.filter(col("n_groups") > 0).orderBy(desc("is_alert"))


def alert_share(reorder_df: DataFrame) -> DataFrame:
    """Return the percentage of rows by alert status."""
    return alert_breakdown(reorder_df).select("is_alert", "groups_pct")


def latest_demand(reorder_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` latest rows of any alert status, highest demand first within a window."""
    return reorder_df.orderBy(
        desc("window_start"), desc("units_sold"), *DEMAND_GROUP_KEYS
    ).limit(n)


def top_alerts(reorder_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` alerts by units sold, breaking ties by earliest window."""
    alerts_df = reorder_df.filter("is_alert").drop("is_alert")
    return alerts_df.orderBy(
        desc("units_sold"), "window_start", *DEMAND_GROUP_KEYS
    ).limit(n)


def alert_episodes(reorder_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize alerts in consecutive windows per product and country, giving one row per burst."""
    episode_window = session_window(
        "window_start", clock.format_duration(rules.reorder_window)
    )
    episodes_df = (
        reorder_df.filter("is_alert")
        .groupBy(*DEMAND_GROUP_KEYS, episode_window)
        .agg(
            count("*").alias("n_windows"),
            F.sum("units_sold").alias("units_sold"),
            F.max("units_sold").alias("peak_units"),
        )
    )
    bounds = [
        col("session_window")[field].alias(f"episode_{field}")
        for field in ("start", "end")
    ]
    return episodes_df.select(
        *DEMAND_GROUP_KEYS, *bounds, "n_windows", "units_sold", "peak_units"
    )


def threshold_sweep(
    reorder_df: DataFrame,
    unit_thresholds: Sequence[int] = (6, 12, 24, 48),
    order_thresholds: Sequence[int] = (1, 2, 3, 5),
) -> DataFrame:
    """Count the alerts, products and units that each pair of thresholds would flag.

    Conditional aggregation evaluates all pairs in one pass, avoiding a cross join with the grid.
    """
    grid = list(product(unit_thresholds, order_thresholds))
    product_aggs, overall_aggs = [], []
    for min_units, min_orders in grid:
        is_flagged = is_burst(min_units, min_orders)
        alerts_col = f"alerts_{min_units}_{min_orders}"
        units_col = f"units_{min_units}_{min_orders}"
        product_aggs.append(count_if(is_flagged).alias(alerts_col))
        product_aggs.append(
            F.sum(value_if_or_zero(is_flagged, "units_sold")).alias(units_col)
        )
        overall_aggs.append(
            struct(
                lit(min_units).alias("min_units"),
                lit(min_orders).alias("min_orders"),
                zero_if_null(F.sum(alerts_col)).alias("n_alerts"),
                count_if(col(alerts_col) > 0).alias("n_products"),
                zero_if_null(F.sum(units_col)).alias("units_flagged"),
            )
        )
    return (
        reorder_df.filter(is_burst(min(unit_thresholds), min(order_thresholds)))
        .groupBy("stock_code")
        .agg(*product_aggs)
        .agg(array(*overall_aggs).alias("grid"))
        .select(inline("grid"))
    )
