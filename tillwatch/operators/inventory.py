"""Estimate remaining stock per product from sales and the opening stock sheet."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    size,
    when,
)

from tillwatch.functions import clock, money
from tillwatch.functions.columns import ColumnOrName, column, zero_if_null
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.operators.windows import DEMAND_GROUP_KEYS
from tillwatch.rules import LEVEL_OK, Rules, StockBands
from tillwatch.schemas import LINE_KEY
from tillwatch.sources.scratch import materialize


def with_opening_stock(
    df: DataFrame, stock: DataFrame | None, default_stock: int = Rules.default_stock
) -> DataFrame:
    """Add ``opening_stock``: the product's maximum count in the stock sheet, or the default."""
    if stock is None:
        return df.withColumn("opening_stock", lit(default_stock).cast("long"))
    stock_lookup = stock.groupBy("stock_code").agg(
        F.max("initial_stock").alias("opening_stock")
    )
    return df.join(stock_lookup, "stock_code", "left").fillna(
        {"opening_stock": default_stock}
    )


def _stock_left(units: ColumnOrName) -> Column:
    return greatest("opening_stock", units) - column(units)


def _reaches_stock_percent(units: ColumnOrName, percent: Column | int) -> Column:
    """Return whether ``units`` is at least ``percent`` of opening stock, using exact arithmetic."""
    decimal_type = "decimal(20, 0)"
    return (
        column(units).cast(decimal_type) * 100
        >= col("opening_stock").cast(decimal_type) * percent
    )


def product_sales(silver: DataFrame) -> DataFrame:
    """Aggregate sales to date for each product.

    Streamed silver can contain duplicate invoice lines. Their units are summed, but the order is
    counted only once.
    """
    return _aggregate_by_product(silver, count_distinct("invoice_no"))


def update_product_sales(
    sales: DataFrame, silver: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Incrementally update ``product_sales``, returning only the products in the new silver lines.

    ``new_orders`` has one row for each invoice and product in those lines not previously counted.
    """
    column_mapping = {
        "units_sold_total": "quantity",
        "gross_revenue": "total_amount",
        "last_event_time": "event_time",
    }
    previous_totals = sales.join(
        silver.select("stock_code").distinct(), "stock_code", "semi"
    )
    union_inputs = previous_totals.withColumnsRenamed(
        column_mapping
    ), new_orders.withColumn("orders_count", lit(1))
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), union_inputs, silver
    )
    return _aggregate_by_product(combined, F.sum("orders_count"))


def _aggregate_by_product(lines: DataFrame, n_orders: Column) -> DataFrame:
    return lines.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("quantity").alias("units_sold_total"),
        n_orders.alias("orders_count"),
        money.total("total_amount").alias("gross_revenue"),
        F.max("event_time").alias("last_event_time"),
    )


def classify_stock(
    sales: DataFrame,
    stock: DataFrame | None = None,
    default_stock: int = Rules.default_stock,
    bands: StockBands = Rules.stock_bands,
) -> DataFrame:
    """Add remaining stock, percentage consumed, alert level and reason to ``product_sales``.

    The level is the highest band reached, so a product without positive opening stock gets the
    highest level.
    """
    level = lit(LEVEL_OK)
    reason = lit(None).cast("string")
    for name, percent in sorted(bands, key=lambda band: band[1]):
        meets_threshold = _reaches_stock_percent("units_sold_total", percent)
        level = when(meets_threshold, name).otherwise(level)
        reason = when(
            meets_threshold, f"at least {percent}% of stock consumed"
        ).otherwise(reason)
    return with_opening_stock(sales, stock, default_stock).select(
        *sales.drop("last_event_time").columns,
        _stock_left("units_sold_total").alias("estimated_stock_left"),
        money.percent("units_sold_total", "opening_stock").alias("stock_consumed_pct"),
        level.alias("alert_level"),
        reason.alias("alert_reason"),
        "last_event_time",
    )


def stock_status(
    silver: DataFrame,
    stock: DataFrame | None = None,
    default_stock: int = Rules.default_stock,
    bands: StockBands = Rules.stock_bands,
) -> DataFrame:
    """Return one row per sold product with its sales, remaining stock and alert level."""
    return classify_stock(product_sales(silver), stock, default_stock, bands)


def alert_detail(status: DataFrame) -> DataFrame:
    """Return low-stock products sorted by remaining stock, then by units sold descending."""
    low_stock = status.filter(col("alert_level") != LEVEL_OK)
    return low_stock.orderBy(
        "estimated_stock_left", desc("units_sold_total"), "stock_code"
    )


def lowest_stock(status: DataFrame, n: int = 10) -> DataFrame:
    """Return summary columns for the first ``n`` products of ``alert_detail``."""
    summary_cols = (
        "estimated_stock_left",
        "stock_consumed_pct",
        "units_sold_total",
        "alert_level",
    )
    return (
        alert_detail(status).select("stock_code", "description", *summary_cols).limit(n)
    )


def alerts_by_level(status: DataFrame) -> DataFrame:
    """Count products per low-stock alert level, sorted by count descending."""
    low_stock = status.filter(col("alert_level") != LEVEL_OK)
    counts = low_stock.groupBy("alert_level").agg(count("*").alias("n_alerts"))
    return counts.orderBy(desc("n_alerts"), "alert_level")


def stock_sheet_faults(silver: DataFrame, stock: DataFrame) -> DataFrame:
    """Find products with a missing, non-positive or conflicting stock count, or with no sales."""
    stock_entries = stock.select(
        "stock_code", "initial_stock", lit(True).alias("listed")
    )
    products = (
        silver.select("stock_code", "quantity")
        .unionByName(
            stock_entries.filter(col("stock_code").isNotNull()),
            allowMissingColumns=True,
        )
        .groupBy("stock_code")
        .agg(
            count("listed").alias("n_entries"),
            F.min("initial_stock").alias("lowest_count"),
            F.max("initial_stock").alias("highest_count"),
            zero_if_null(F.sum("quantity")).alias("units_sold"),
        )
    )
    fault = (
        when(col("n_entries") == 0, "not_listed")
        .when(col("highest_count").isNull(), "no_count")
        .when(col("highest_count") <= 0, "no_stock")
        .when(col("lowest_count") != col("highest_count"), "conflicting_counts")
        .when(col("units_sold") == 0, "never_sold")
    )
    return products.withColumn("fault", fault).filter(col("fault").isNotNull())


def reorder_plan(
    status: DataFrame, forecast: DataFrame, cover_days: int = 7
) -> DataFrame:
    """Compute reorder quantities for products forecast to run out within ``cover_days``."""
    shortfall = ceil(col("forecast_units") * cover_days) - col("estimated_stock_left")
    days_of_cover = floor(col("estimated_stock_left") / col("forecast_units"))
    return (
        status.join(forecast, "stock_code")
        .filter(shortfall > 0)
        .select("stock_code", "alert_level", "estimated_stock_left", "forecast_units")
        .withColumns({"days_of_cover": days_of_cover, "units_to_order": shortfall})
    )


def alerts_with_stock_left(
    reorder: DataFrame,
    stock: DataFrame | None = None,
    default_stock: int = Rules.default_stock,
) -> DataFrame:
    """Return each reorder alert with the stock remaining at window end and its windows of cover.

    The running total is partitioned by product and day, so even a hot product has only one row per
    window and country in a partition. Earlier days are added as an offset from daily totals.
    """
    demand = materialize(reorder.drop("window_end", "n_orders", "revenue"))
    demand = demand.withColumn("day", clock.window_start("window_start", clock.DAY))
    daily_totals = demand.groupBy("stock_code", "day").agg(
        F.sum("units_sold").alias("units")
    )
    cumulative_units = F.sum("units").over(
        Window.partitionBy("stock_code").orderBy("day")
    )
    daily_offsets = daily_totals.select(
        "stock_code", "day", (cumulative_units - col("units")).alias("carried")
    )
    intraday_window = Window.partitionBy("stock_code", "day").orderBy("window_start")
    return (
        demand.withColumn("in_day", F.sum("units_sold").over(intraday_window))
        .filter("is_alert")
        .join(
            with_opening_stock(daily_offsets, stock, default_stock),
            ["stock_code", "day"],
        )
        .withColumn("sold_so_far", col("carried") + col("in_day"))
        .withColumn("stock_left", _stock_left("sold_so_far"))
        .select(
            "window_start",
            *DEMAND_GROUP_KEYS,
            "units_sold",
            "sold_so_far",
            "stock_left",
        )
        .withColumn("windows_of_cover", expr("stock_left div units_sold"))
    )


def band_crossings(
    silver: DataFrame,
    stock: DataFrame | None = None,
    default_stock: int = Rules.default_stock,
    bands: StockBands = Rules.stock_bands,
) -> DataFrame:
    """Find when each product's cumulative sales first reached each band's threshold.

    Lines with the same timestamp are counted together. Hourly totals locate the hour of each
    crossing, and only that hour is scanned at full timestamp precision. If the hour is still a hot
    key, it is first narrowed with finer time buckets. This avoids sorting all lines of a hot
    product in a single task.
    """

    def find_crossing_buckets(df: DataFrame, bucket_size: timedelta) -> DataFrame:
        buckets = with_opening_stock(
            _with_cumulative_units(df, bucket_size), stock, default_stock
        )
        return buckets.withColumn("levels", _levels_crossed(bands)).filter(
            size("levels") > 0
        )

    join_keys = ["stock_code", "block"]
    lines = materialize(silver.select(*LINE_KEY, "event_time", "quantity"))
    candidate_lines = lines.withColumns(
        {"block": clock.timestamp_literal(None), "carried": lit(0)}
    )
    for bucket_size in (clock.HOUR, clock.SECOND, timedelta(milliseconds=1)):
        buckets = find_crossing_buckets(candidate_lines, bucket_size).select(
            "stock_code", "step", "before", "lines"
        )
        blocks = materialize(buckets.toDF(*join_keys, "carried", "lines"))
        hot_keys = find_hot_keys(blocks, join_keys, "lines")
        bucketed_lines = lines.withColumn(
            "block", clock.window_start("event_time", bucket_size)
        )
        candidate_lines = salted_join(
            bucketed_lines, blocks, join_keys, hot_keys, spread_by="invoice_no"
        )
        if hot_keys is None:
            break
    return find_crossing_buckets(candidate_lines, timedelta(microseconds=1)).select(
        "stock_code",
        explode("levels").alias("alert_level"),
        col("step").alias("crossed_at"),
        col("after").alias("units_at_crossing"),
    )


def _with_cumulative_units(lines: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Compute cumulative units ``before`` and ``after`` each time bucket, per product and block."""
    bucket_start = clock.window_start("event_time", bucket_size).alias("step")
    buckets = lines.groupBy("stock_code", "block", "carried", bucket_start).agg(
        F.sum("quantity").alias("units"), count("*").alias("lines")
    )
    running_window = Window.partitionBy("stock_code", "block").orderBy("step")
    buckets = buckets.withColumn(
        "after", col("carried") + F.sum("units").over(running_window)
    )
    return buckets.withColumn("before", col("after") - col("units"))


def _levels_crossed(bands: StockBands) -> Column:
    """Return the levels first reached in a time bucket. None is reached before the first sale."""
    is_first_sale = col("before") == 0
    crossed_levels = [
        when(
            _reaches_stock_percent("after", percent)
            & (is_first_sale | ~_reaches_stock_percent("before", percent)),
            level,
        )
        for level, percent in bands
    ]
    return array_compact(array(*crossed_levels))
