"""Forecast next-day unit demand per product, to size reorders.

Most products sell a few times a day in highly variable quantities, so orders per day and units per
order are estimated separately and multiplied, as in Croston's method. The full history is used.
Four parameters shared by all products are fitted by minimizing absolute error over all prior days:

``decay``     power-law decay exponent: each day is weighted by ``age ** -decay``
``discount``  subtracted from the order rate, since the median of a count lies below its mean
``cap``       maximum ratio of a product's estimated order size to its geometric mean order size
``scale``     final multiplier

Sums are over integers or in a fixed order, so forecasts are deterministic.
"""

import json
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    exp,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    rint,
    sort_array,
    struct,
    try_element_at,
    unix_date,
)

from tillwatch.functions import clock
from tillwatch.functions.columns import zero_if_null
from tillwatch.session import shuffle_partitions
from tillwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

# Grid search values. Earlier values win ties, and the first is the default without training data.
SEARCH_SPACE = {
    "decay": [0.0, 0.5, 1.0, 2.0],
    "discount": [0.0, 0.2, 0.4, 0.6],
    "cap": [2.0, 1.0, 1.25, 1.5, 3.0],
    "scale": [1.0, 0.8, 0.9, 1.1, 1.2],
}

# The minimum fraction of a product's order rate that remains after the discount.
_MIN_RATE_SHARE = 0.05

_FIXED_POINT_SCALE = 10_000
_CASES_SCHEMA = "array<struct<target: int, decay: double, days: double>>"


def backtest_forecast(silver_df: DataFrame) -> DataFrame:
    """Forecast the latest sales day from prior days and return forecasts alongside actuals.

    Logs the total absolute error of the forecast and of a naive previous-day baseline.
    """
    histories_df, daily_orders = _build_sales_histories(silver_df)
    test_day = max(daily_orders, default=0)
    parameters = _fit(histories_df, daily_orders, before=test_day)
    result_df = materialize(
        _build_features(histories_df, daily_orders, [test_day], [parameters["decay"]])
        .withColumns({name: lit(value) for name, value in parameters.items()})
        .withColumn("forecast_units", F.round(_predict_units(), 6))
        .select("stock_code", "previous_units", "actual_units", "forecast_units")
    )
    residuals = [
        col(name) - col("actual_units") for name in ("forecast_units", "previous_units")
    ]
    errors = result_df.agg(*[F.sum(F.abs(residual)) for residual in residuals]).first()
    log.info("summed absolute error: forecast %s, previous-day baseline %s", *errors)
    return result_df


def forecast_next_day(silver_df: DataFrame) -> DataFrame:
    """Forecast mean daily units for each product with sales, using the fitted decay.

    Planning sums over several days, so it needs the mean rather than the mode. The latest sales
    day may be incomplete, so it can raise a product's rate but never lower it.
    """
    histories_df, daily_orders = _build_sales_histories(silver_df)
    latest_day = max(daily_orders, default=0)
    decay = _fit(histories_df, daily_orders, before=latest_day)["decay"]
    rates = _build_features(
        histories_df, daily_orders, [latest_day, latest_day + 1], [decay]
    ).groupBy("stock_code")
    return rates.agg(F.round(F.max("units_per_day"), 6).alias("forecast_units"))


def _build_sales_histories(silver_df: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return each product's ``history`` (one entry per day with sales) and total orders by day."""
    day = unix_date(clock.utc_date("event_time")).alias("day")
    daily_df = silver_df.groupBy("stock_code", day).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum((F.log("quantity") * _FIXED_POINT_SCALE).cast("long")).alias("log_units"),
    )
    history = sort_array(collect_list(struct(*daily_df.columns[1:]))).alias("history")
    # Grid search explodes these rows, so keep the full partition count even for small inputs.
    repartitioned_df = daily_df.repartition(
        shuffle_partitions(silver_df.sparkSession), "stock_code"
    )
    histories_df = materialize(repartitioned_df.groupBy("stock_code").agg(history))
    daily_orders_df = (
        histories_df.select(inline("history")).groupBy("day").agg(F.sum("orders"))
    )
    return histories_df, dict(sorted(daily_orders_df.collect()))


def _build_features(
    histories_df: DataFrame,
    daily_orders: Mapping[int, int],
    target_days: Iterable[int],
    decays: list[float],
) -> DataFrame:
    """Compute sales rates and actual units per target day, decay and previously sold product."""
    cases = [
        {
            "target": target_day,
            "decay": decay,
            "days": _effective_trading_days(daily_orders, target_day, decay),
        }
        for target_day in target_days
        for decay in decays
    ]
    cases_array = from_json(lit(json.dumps(cases)), _CASES_SCHEMA)
    past_sales = F.filter("history", lambda entry: entry["day"] < col("target"))

    def sum_with_decay(field: str, decay: Column) -> Column:
        def add_weighted(acc: Column, entry: Column) -> Column:
            return acc + entry[field] * F.pow(col("target") - entry["day"], -decay)

        return aggregate("past", lit(0.0), add_weighted)

    def get_lagged_units(lag_days: int) -> Column:
        units_by_day = map_from_arrays("history.day", "history.units")
        return zero_if_null(try_element_at(units_by_day, col("target") - lag_days))

    cases_df = histories_df.select("*", inline(cases_array)).filter(
        "history[0].day < target"
    )
    return cases_df.withColumn("past", past_sales).select(
        "stock_code",
        "decay",
        (sum_with_decay("orders", col("decay")) / col("days")).alias("orders_per_day"),
        (sum_with_decay("units", col("decay")) / col("days")).alias("units_per_day"),
        *(
            sum_with_decay(field, lit(0)).alias(field)
            for field in ("orders", "units", "log_units")
        ),
        get_lagged_units(1).alias("previous_units"),
        get_lagged_units(0).alias("actual_units"),
    )


def _effective_trading_days(
    daily_orders: Mapping[int, int], target_day: int, decay: float
) -> float:
    """Return the weighted history's effective number of full days. Low-volume days add little."""
    weighted_days = [
        ((target_day - day) ** -decay, volume)
        for day, volume in daily_orders.items()
        if day < target_day
    ]
    total, sum_squares = (
        sum(weight * volume**power for weight, volume in weighted_days)
        for power in (1, 2)
    )
    return total**2 / sum_squares if weighted_days else 1.0


def _predict_units() -> Column:
    mean_rate = col("orders_per_day")
    rate = greatest(mean_rate - col("discount"), mean_rate * _MIN_RATE_SHARE)
    geometric_mean_size = exp(col("log_units") / (col("orders") * _FIXED_POINT_SCALE))
    order_size = least(col("units") / col("orders"), col("cap") * geometric_mean_size)
    return col("scale") * rate * order_size


def _fit(
    histories_df: DataFrame, daily_orders: Mapping[int, int], before: int
) -> dict[str, float]:
    """Find the parameters that minimize absolute error, using a single-pass grid search."""
    target_days = [day for day in daily_orders if day < before]
    train_df = _build_features(
        histories_df, daily_orders, target_days, SEARCH_SPACE["decay"]
    )
    for name in ("discount", "cap", "scale"):
        train_df = train_df.withColumn(name, explode(lit(SEARCH_SPACE[name])))
    error = rint(F.abs(_predict_units() - col("actual_units")) * 100)
    grid_errors_df = train_df.groupBy(*SEARCH_SPACE).agg(F.sum(error).alias("error"))
    tiebreakers = [
        array_position(lit(values), col(name)) for name, values in SEARCH_SPACE.items()
    ]
    best = grid_errors_df.orderBy("error", *tiebreakers).first()
    parameters = {
        name: best[name] if best else values[0] for name, values in SEARCH_SPACE.items()
    }
    log.info("forecast parameters: %s", parameters)
    return parameters
