"""Assemble orders from invoice lines and match cancellations to sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lead,
    least,
    lit,
    session_window,
    struct,
    when,
)

from tillwatch.functions import clock, money
from tillwatch.functions.columns import value_if_or_zero, zero_if_null
from tillwatch.operators import cleaning
from tillwatch.operators.ordering import (
    preceding_blocks_window,
    range_partition_and_sort,
)
from tillwatch.operators.windows import line_totals
from tillwatch.rules import Rules
from tillwatch.schemas import LINE_KEY
from tillwatch.sources.scratch import materialize

_PURCHASE_KEY = ("customer_id", "stock_code")


def assemble_orders(silver: DataFrame, gap: timedelta = Rules.order_gap) -> DataFrame:
    """Aggregate lines into one row per invoice and session window, with inactivity gap ``gap``.

    Customer and country come from the earliest line, with ties broken by lowest stock code.
    Supports batch and streaming input.
    """
    first_line = F.min(
        struct("event_time", "stock_code", "customer_id", "country")
    ).alias("opening")
    sessions = silver.groupBy(
        "invoice_no", session_window("event_time", clock.format_duration(gap))
    )
    return sessions.agg(
        first_line, F.max("event_time").alias("last_event_time"), *line_totals()
    ).select(
        "invoice_no",
        col("opening.event_time").alias("first_event_time"),
        "last_event_time",
        "opening.customer_id",
        "opening.country",
        "n_lines",
        "units_sold",
        "revenue",
    )


def match_cancellations(bronze: DataFrame) -> DataFrame:
    """Match each cancelled line to its most likely sale and compute the units and revenue reversed.

    This is an as-of join to the same customer's latest sale of the product. Cancellations consume
    that sale's units in order, and any excess stays unmatched. Guests cannot be matched.

    Sales and cancellations are range-partitioned and sorted together. Each partition is scanned
    independently, then its last sale and running total are carried forward, so a customer's rows
    need not fit in a single task.
    """
    is_cancelled = cleaning.is_cancellation()
    lines = (
        cleaning.sales_and_cancellations(bronze)
        .filter(is_cancelled | col("customer_id").isNotNull())
        .select(
            *LINE_KEY,
            "customer_id",
            "event_time",
            "arrival_id",
            "quantity",
            "unit_price",
        )
    )
    sorted_df = range_partition_and_sort(
        lines, [*_PURCHASE_KEY, "event_time", is_cancelled, "arrival_id"]
    )
    running_window = Window.partitionBy("_range").orderBy("_serial")
    sale = struct(
        *_PURCHASE_KEY,
        "invoice_no",
        "event_time",
        "quantity",
        "unit_price",
        "cancelled",
    )
    running_df = materialize(
        sorted_df.withColumn(
            "cancelled",
            F.sum(value_if_or_zero(is_cancelled, "quantity")).over(running_window),
        )
        .withColumn(
            "sale",
            last(when(~is_cancelled, sale), ignorenulls=True).over(running_window),
        )
        .withColumn("ends_range", lead("_serial").over(running_window).isNull())
        .filter(is_cancelled | col("ends_range"))
    )

    partition_sale = col("sale").withField(
        "cancelled", col("sale.cancelled") + col("offset")
    )
    preceding_window = preceding_blocks_window("_range")
    # One row per shuffle partition.
    carryover_df = (
        running_df.filter("ends_range")
        .withColumn("offset", zero_if_null(F.sum("cancelled").over(preceding_window)))
        .withColumn(
            "carried", last(partition_sale, ignorenulls=True).over(preceding_window)
        )
        .select("_range", "offset", "carried")
    )
    latest_sale = coalesce(partition_sale, "carried")
    keys_match = struct(*_PURCHASE_KEY) == struct(
        *(latest_sale[key].alias(key) for key in _PURCHASE_KEY)
    )
    cancellations = running_df.filter(is_cancelled).join(
        broadcast(carryover_df), "_range"
    )
    consumed_units = (
        col("offset") + col("cancelled") - col("quantity") - col("sale.cancelled")
    )
    units = least("quantity", greatest(col("sale.quantity") - consumed_units, lit(0)))
    return cancellations.withColumn("sale", when(keys_match, latest_sale)).select(
        *LINE_KEY,
        "customer_id",
        col("event_time").alias("cancelled_at"),
        col("quantity").alias("units_cancelled"),
        col("sale.invoice_no").alias("sale_invoice_no"),
        col("sale.event_time").alias("sold_at"),
        units.alias("units_matched"),
        value_if_or_zero(units > 0, money.line_amount(units, "sale.unit_price")).alias(
            "revenue_reversed"
        ),
    )
