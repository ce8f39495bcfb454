"""Rollups of silver at coarser grains that cannot be derived by summing the gold tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    xxhash64,
)

from tillwatch.functions import clock, money
from tillwatch.functions.columns import value_if_or_zero, zero_if_null
from tillwatch.operators.ordering import preceding_blocks_window
from tillwatch.operators.percentiles import percentiles
from tillwatch.operators.windows import (
    KPI_GROUP_KEYS,
    KPI_MEASURES,
    is_closed,
    latest_event_time,
    line_totals,
    summed_totals,
    with_avg_ticket,
)
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.sources.scratch import materialize

# Maps each hourly sketch to the silver column whose distinct values it counts.
SKETCH_COLUMNS = {
    "orders": "invoice_no",
    "customers": "customer_id",
    "products": "stock_code",
}


def _hour() -> Column:
    return clock.window_start("event_time", clock.HOUR).alias("hour")


def _explode_grains(hourly_df: DataFrame) -> DataFrame:
    """Explode each hourly row into one row per grain: hour, day and total."""
    period_starts = {
        "hour": col("hour"),
        "day": clock.window_start("hour", clock.DAY),
        "total": clock.timestamp_literal(None),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return hourly_df.select(inline(array(*periods)), "*")


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Aggregate orders, lines, revenue and units per sale date, country and guest status."""
    return silver.groupBy(
        clock.utc_date("event_time").alias("sale_date"), *KPI_GROUP_KEYS
    ).agg(count_distinct("invoice_no").alias("n_orders"), *line_totals())


def kpi_rollup(silver: DataFrame) -> DataFrame:
    """Compute hourly, daily and overall KPIs per country, with exact counts at every grain.

    Lines are pre-aggregated into orders, so only order-level rows are exploded across grains.
    """
    orders = silver.groupBy(_hour(), "country", "invoice_no", "customer_id").agg(
        *line_totals()
    )
    group_cols = ("grain", "period_start", "country")
    period_totals = (
        _explode_grains(orders)
        .groupBy(*group_cols)
        .agg(
            count_distinct("invoice_no").alias("n_orders"),
            count_distinct("customer_id").alias("n_distinct_customers"),
            *summed_totals(),
        )
    )
    return with_avg_ticket(period_totals).select(*group_cols, *KPI_MEASURES)


def hourly_sketches(silver: DataFrame) -> DataFrame:
    """Compute hourly line counts and HyperLogLog sketches of a few kilobytes each."""
    # Hash values first because sketches ignore the empty string, which is a valid invoice number.
    sketches = [
        hll_sketch_agg(xxhash64(key)).alias(name)
        for name, key in SKETCH_COLUMNS.items()
    ]
    return silver.groupBy(_hour()).agg(count("*").alias("n_lines"), *sketches)


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders, customers and products per hour, day and overall."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(s)).alias(f"n_{s}") for s in SKETCH_COLUMNS
    ]
    grouped = _explode_grains(sketches).groupBy("grain", "period_start")
    return grouped.agg(F.sum("n_lines").alias("n_lines"), *estimates)


def ticket_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order value per country and guest status."""
    order_values = silver.groupBy(*KPI_GROUP_KEYS, "invoice_no").agg(
        money.total("total_amount").alias("ticket")
    )
    return percentiles(
        order_values, KPI_GROUP_KEYS, "ticket", (50, 90, 99), count_as="n_tickets"
    )


def top_products(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units per sale date and country, breaking ties by stock code."""
    demand = silver.groupBy(
        clock.utc_date("event_time").alias("sale_date"), "country", "stock_code"
    ).agg(*line_totals())
    rank_window = Window.partitionBy("sale_date", "country").orderBy(
        desc("units_sold"), "stock_code"
    )
    ranked_df = demand.select(
        "sale_date",
        "country",
        row_number().over(rank_window).alias("demand_rank"),
        "stock_code",
        "units_sold",
        "revenue",
        col("n_lines").alias("n_orders"),
    )
    return ranked_df.filter(col("demand_rank") <= n)


def revenue_trend(
    silver: DataFrame, rules: Rules = DEFAULT_RULES, trailing_minutes: int = 15
) -> DataFrame:
    """Compute revenue, its trailing sum and its running total for each closed minute of each sales day.

    Each minute's revenue is exploded into every trailing window that includes it, so sums span
    midnight. The running total is computed per day and offset by the total of all preceding days.
    """
    minute_totals = materialize(
        silver.groupBy(
            clock.window_start("event_time", clock.MINUTE).alias("minute")
        ).agg(
            F.sum(money.to_cents("total_amount")).alias("cents"),
            F.max("event_time").alias("event_time"),
        )
    )
    trailing_totals = (
        minute_totals.withColumn(
            "window_start", _explode_minutes("minute", trailing_minutes)
        )
        .groupBy("window_start")
        .agg(
            F.sum(
                value_if_or_zero(col("minute") == col("window_start"), "cents")
            ).alias("own"),
            F.sum("cents").alias("trailing"),
        )
    )
    time_spine = (
        minute_totals.groupBy(clock.window_start("minute", clock.DAY).alias("day"))
        .agg(F.sum("cents").alias("cents"))
        .select(
            "day", F.sum("cents").over(preceding_blocks_window("day")).alias("carried")
        )
        .repartition("day")
        .withColumn("window_start", _explode_minutes("day", clock.DAY // clock.MINUTE))
    )
    max_event_time = clock.timestamp_literal(latest_event_time(minute_totals))
    window_end = clock.shift("window_start", clock.MINUTE)
    closed_minutes = time_spine.filter(
        is_closed(window_end, max_event_time, rules.gold_delay)
    )
    daily_running_total = F.sum(zero_if_null("own")).over(
        Window.partitionBy("day").orderBy("window_start")
    )
    return closed_minutes.join(trailing_totals, "window_start", "left").select(
        "window_start",
        (zero_if_null("own") / 100).alias("revenue"),
        (zero_if_null("trailing") / 100).alias(f"revenue_{trailing_minutes}m"),
        ((zero_if_null("carried") + daily_running_total) / 100).alias(
            "running_revenue"
        ),
    )


def _explode_minutes(start_col: str, n_minutes: int) -> Column:
    """Generate one row for each of ``n_minutes`` consecutive minutes starting at ``start_col``."""
    start_micros = unix_micros(start_col)
    step_micros = clock.to_micros(clock.MINUTE)
    epoch_micros = sequence(
        start_micros, start_micros + (n_minutes - 1) * step_micros, lit(step_micros)
    )
    return explode(transform(epoch_micros, timestamp_micros))
