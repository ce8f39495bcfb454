"""Reconciliation checks that explain differences in totals between layers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, length

from tillwatch.functions import clock, money
from tillwatch.functions.columns import value_if_or_zero, zero_if_null
from tillwatch.operators.windows import (
    KPI_GROUP_KEYS,
    distinct_count,
    is_closed,
    latest_event_time,
)
from tillwatch.rules import DEFAULT_RULES, Rules


def reconcile(
    silver: DataFrame, kpi: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down silver revenue into closed windows, open windows and dropped late data.

    Closed revenue is read from the KPI table. Any additional silver revenue in closed windows
    is attributed to late arrivals.
    """
    max_event_time = clock.timestamp_literal(latest_event_time(silver))
    is_open = ~is_closed(
        clock.window_end("event_time", rules.kpi_window),
        max_event_time,
        rules.gold_delay,
    )
    amounts = silver.select(
        col("total_amount").alias("silver"),
        value_if_or_zero(is_open, "total_amount").alias("open"),
    ).unionByName(kpi.select(col("revenue").alias("closed")), allowMissingColumns=True)
    sums = [
        zero_if_null(F.sum(money.to_cents(name))).alias(name)
        for name in amounts.columns
    ]
    totals_in_cents = amounts.agg(*sums).withColumn(
        "late", expr("silver - closed - open")
    )
    categories = ("closed", "open", "late")
    return totals_in_cents.select(
        *[
            (col(name) / 100).alias(f"{name}_revenue")
            for name in ("silver", *categories)
        ],
        *[money.percent(name, "silver").alias(f"{name}_pct") for name in categories],
    )


def gold_cross_check(
    kpi: DataFrame, reorder: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare revenue between the two gold tables per reorder window and country.

    The shorter KPI windows close first, so a difference is expected only in the latest window.
    """
    group_cols = [
        clock.window_start("window_start", rules.reorder_window).alias("start"),
        "country",
    ]
    combined_df = kpi.select(*group_cols, col("revenue").alias("kpi")).unionByName(
        reorder.select(*group_cols, col("revenue").alias("reorder")),
        allowMissingColumns=True,
    )
    return (
        combined_df.groupBy(col("start").alias("window_start"), "country")
        .agg(
            *[
                money.total(source).alias(f"{source}_revenue")
                for source in ("kpi", "reorder")
            ]
        )
        .withColumn(
            "gap",
            money.difference(
                zero_if_null("kpi_revenue"), zero_if_null("reorder_revenue")
            ),
        )
    )


def order_overcount(
    silver: DataFrame, max_event_time: datetime | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare order counts summed over closed KPI rows with the distinct invoice count, per country."""
    invoices = (
        silver.withColumn(
            "window_end", clock.window_end("event_time", rules.kpi_window)
        )
        .filter(
            is_closed(
                "window_end", clock.timestamp_literal(max_event_time), rules.gold_delay
            )
        )
        .groupBy("country", "invoice_no")
        .agg(
            count_distinct("window_end", "is_guest").alias("kpi_rows"),
            money.total("total_amount").alias("revenue"),
        )
    )
    summed_orders = F.sum("kpi_rows")
    true_orders = count("*")
    revenue = money.total("revenue")
    return invoices.groupBy("country").agg(
        summed_orders.alias("summed_orders"),
        true_orders.alias("true_orders"),
        (summed_orders - true_orders).alias("overcount"),
        money.average(revenue, summed_orders).alias("reported_ticket"),
        money.average(revenue, true_orders).alias("true_ticket"),
    )


def estimate_error(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measure the error of the KPI stream's approximate order counts against exact counts.

    KPI rows are bucketed by exact order count: 1-9, 10-99, 100-999 and so on.
    """
    window_start = clock.window_start("event_time", rules.kpi_window).alias(
        "window_start"
    )
    order_counts = (
        silver.select(window_start, *KPI_GROUP_KEYS, "invoice_no")
        .distinct()
        .groupBy("window_start", *KPI_GROUP_KEYS)
        .agg(count("*").alias("orders"), distinct_count("invoice_no").alias("estimate"))
    )
    bucket = F.pow(10, length(col("orders").cast("string")) - 1).cast("long")
    abs_error = F.abs(col("estimate") - col("orders"))
    return order_counts.groupBy(bucket.alias("orders_from")).agg(
        count("*").alias("n_rows"),
        count_if(abs_error > 0).alias("n_rows_off"),
        F.sum("orders").alias("true_orders"),
        F.sum("estimate").alias("estimated_orders"),
        F.max(money.percent(abs_error, "orders")).alias("worst_error_pct"),
    )
