"""Predict whether a product and country will raise a reorder alert in the next window.

A logistic regression combines current-window activity with historical baselines for the product,
country and time of day. Baselines use only dates before the scored date. For training rows they
also exclude the row's own date, to prevent target leakage.
"""

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    lead,
    least,
    lit,
    posexplode,
    stack,
    struct,
    unix_micros,
    var_pop,
    when,
)

from tillwatch.functions import clock
from tillwatch.functions.columns import ColumnOrName, value_if_or_zero, zero_if_null
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.operators.windows import DEMAND_GROUP_KEYS, WINDOW_COLUMNS, is_closed
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.sources.scratch import materialize

log = logging.getLogger(__name__)


def predict_next_window_alerts(
    reorder_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the latest window's rows by their probability of an alert in the next window."""
    latest_start = clock.from_epoch_micros(
        reorder_df.agg(unix_micros(F.max("window_start"))).first()[0]
    )
    scored_df = _train_and_score_date(reorder_df, latest_start, rules).filter(
        col("window_start") == clock.timestamp_literal(latest_start)
    )
    return scored_df.drop("alerts_next").orderBy(
        desc("probability"), *DEMAND_GROUP_KEYS
    )


def backtest_alert_predictions(
    reorder_df: DataFrame, max_event_time: datetime | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return predictions and actual outcomes for the reorder rows on the latest sale's date.

    Only rows whose next window is closed are returned. Logs the mean squared error of the model
    and of the best constant predictor.
    """
    next_end = clock.shift("window_end", rules.reorder_window)
    is_next_closed = is_closed(
        next_end, clock.timestamp_literal(max_event_time), rules.gold_delay
    )
    scored_df = (
        _train_and_score_date(reorder_df, max_event_time, rules)
        .filter(is_next_closed)
        .drop("window_end")
    )
    label = col("alerts_next").cast("double")
    errors = scored_df.agg(
        avg((col("probability") - label) ** 2), var_pop(label)
    ).first()
    log.info("mean squared error: model %s, best constant %s", *errors)
    return scored_df


def _train_and_score_date(
    reorder_df: DataFrame, as_of: datetime | None, rules: Rules
) -> DataFrame:
    """Train on earlier dates and add ``probability`` to the rows from the ``as_of`` date onwards."""
    midnight = clock.window_start(clock.timestamp_literal(as_of), clock.DAY)
    df = (
        materialize(reorder_df.drop("revenue"))
        .withColumn("day", clock.window_start("window_start", clock.DAY))
        .withColumn("is_past", col("window_start") < midnight)
    )
    context_df = _build_shop_context(df, rules.reorder_window)
    df = _with_shop_context(_with_product_context(df, rules), context_df)
    features = _build_features(rules.reorder_window)
    log_features = [F.log(value).alias(name) for name, value in features.items()]
    examples_df = materialize(
        df.select(*WINDOW_COLUMNS, *DEMAND_GROUP_KEYS, "alerts_next", *log_features)
    )
    probability = _fit(examples_df.filter(col("window_end") < midnight), list(features))
    scoring_df = examples_df.filter(col("window_start") >= midnight)
    return scoring_df.withColumn("probability", probability).drop(*features)


def _build_features(window_size: timedelta) -> dict[str, Column]:
    """Return the feature expressions, all positive so they can be log-transformed."""
    smoothed_total = col("usual_shop") + 1
    uniform_share = window_size / clock.DAY
    return {
        "own_orders": col("n_orders"),
        "product_orders": col("product_orders"),
        "shop_orders": col("shop_orders"),
        "product_share": (col("usual_product") + 1) / smoothed_total,
        "order_size": (col("usual_units") + 1) / (col("usual_product") + 1),
        "country_share": (col("usual_country") + 1) / smoothed_total,
        "time_share": col("usual_time") / smoothed_total + uniform_share,
        "next_time_share": col("usual_next_time") / smoothed_total + uniform_share,
    }


def _historical_sum(value: ColumnOrName, *keys: str) -> Column:
    """Sum ``value`` per key over past dates, excluding the row's own date."""
    past_sum = F.sum(value_if_or_zero("is_past", value))
    return past_sum.over(Window.partitionBy(*keys)) - past_sum.over(
        Window.partitionBy(*keys, "day")
    )


def _historical_sums_from_daily_totals(
    df: DataFrame, key: str, **values: ColumnOrName
) -> DataFrame:
    """Compute ``_historical_sum`` from daily totals, so no task needs all rows for one key."""
    daily_sums = [
        F.sum(value_if_or_zero("is_past", value)).alias(name)
        for name, value in values.items()
    ]
    other_day_sums = {
        name: F.sum(name).over(Window.partitionBy(key)) - col(name) for name in values
    }
    return df.groupBy(key, "day").agg(*daily_sums).withColumns(other_day_sums)


def _with_product_context(df: DataFrame, rules: Rules) -> DataFrame:
    """Add each row's label and its product's current and historical sales.

    All window functions share one shuffle by product and day. Rows in a day's first window are
    copied to the previous day to provide the labels for its last window.
    """
    partition_keys = ("stock_code", "day")
    # Units above the alert threshold do not affect alerts, so cap them to limit outlier orders.
    capped_units = least("units_sold", col("n_orders") * rules.min_units)
    baseline_df = _historical_sums_from_daily_totals(
        df, "stock_code", usual_product="n_orders", usual_units=capped_units
    )
    prev_window_day = clock.window_start(
        clock.shift("window_start", -rules.reorder_window), clock.DAY
    )
    exploded_days = posexplode(array_distinct(array("day", prev_window_day))).alias(
        "copy", "day"
    )
    series_window = Window.partitionBy(*partition_keys, "country").orderBy(
        "window_start"
    )
    product_window = Window.partitionBy(*partition_keys, "window_start")
    next_alert = lead(when(col("is_alert"), col("window_start"))).over(series_window)
    return (
        df.select(*df.drop("day").columns, exploded_days)
        .repartition(*partition_keys)
        .withColumn("alerts_next", next_alert.eqNullSafe(col("window_end")))
        .withColumn("product_orders", F.sum("n_orders").over(product_window))
        .filter(col("copy") == 0)
        .join(baseline_df, list(partition_keys))
    )


def _with_shop_context(df: DataFrame, context_df: DataFrame) -> DataFrame:
    # A struct key makes the join null-safe on country.
    join_key = struct("window_start", "country")
    lookup_df = materialize(
        context_df.withColumn("place", join_key).drop("window_start", "country")
    )
    hot_keys = find_hot_keys(lookup_df, ["place"], "orders")
    return salted_join(
        df.withColumn("place", join_key), lookup_df, ["place"], hot_keys, "stock_code"
    )


def _build_shop_context(df: DataFrame, window_size: timedelta) -> DataFrame:
    """Compute current and historical shop order volumes for each window and country with sales."""
    traffic_df = df.groupBy("window_start", "country", "is_past").agg(
        F.sum("n_orders").alias("count")
    )
    # Also emit each count under the previous window, as that window's next_orders.
    prev_start = clock.shift("window_start", -window_size)
    zero = lit(0).cast("long")
    stacked = stack(lit(2), "window_start", "count", zero, prev_start, zero, "count")
    past_orders = F.sum(value_if_or_zero("is_past", "orders"))
    total_past_orders = (
        df.filter("is_past").agg(zero_if_null(F.sum("n_orders"))).scalar()
    )
    time_slots_df = (
        traffic_df.select(
            "country", "is_past", stacked.alias("window_start", "orders", "next_orders")
        )
        .withColumn("day", clock.window_start("window_start", clock.DAY))
        .withColumn("time_of_day", unix_micros("window_start") - unix_micros("day"))
        .withColumn("market", struct("country"))
    )
    return (
        time_slots_df.select(
            "window_start",
            "day",
            "country",
            "market",
            "orders",
            F.sum("orders")
            .over(Window.partitionBy("time_of_day", "day"))
            .alias("shop_orders"),
            _historical_sum("orders", "time_of_day").alias("usual_time"),
            _historical_sum("next_orders", "time_of_day").alias("usual_next_time"),
            (total_past_orders - past_orders.over(Window.partitionBy("day"))).alias(
                "usual_shop"
            ),
        )
        .filter(col("orders") > 0)
        .join(
            _historical_sums_from_daily_totals(
                time_slots_df, "market", usual_country="orders"
            ),
            ["market", "day"],
        )
        .drop("market", "day")
    )


def _fit(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return a probability expression, constant unless both classes occur."""
    n_rows, n_alerts = train_df.agg(count("*"), count_if("alerts_next")).first()
    if n_alerts in (0, n_rows):
        return lit(n_alerts / max(n_rows, 1))
    labeled_df = train_df.select(
        col("alerts_next").cast("double").alias("label"),
        array_to_vector(array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-5, maxIter=25).fit(labeled_df)
    terms = [
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
