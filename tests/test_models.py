"""Tests that the models beat their baselines on a held-out day without leaking future data."""

import logging
import math
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.results import rows, select
from tests.shop import utc_at, make_order_line
from tillwatch.functions import clock
from tillwatch.models.alert_warning import (
    backtest_alert_predictions,
    predict_next_window_alerts,
)
from tillwatch.models.demand_forecast import backtest_forecast, forecast_next_day
from tillwatch.operators.windows import reorder_window
from tillwatch.plans import demand, inputs, stock

FORECAST_ROWS_SQL = """
    SELECT stock_code,
           coalesce(sum(quantity) FILTER (age = 1), 0), coalesce(sum(quantity) FILTER (age = 0), 0)
    FROM (SELECT *, max(event_time::DATE) OVER () - event_time::DATE AS age FROM silver)
    GROUP BY stock_code
    HAVING max(age) > 0
"""
WARNING_ROWS_SQL = """
    SELECT own.window_start, own.stock_code, own.country, coalesce(next.is_alert, false)
    FROM reorder AS own
    LEFT JOIN reorder AS next ON next.window_start = own.window_end
        AND next.stock_code = own.stock_code AND next.country IS NOT DISTINCT FROM own.country
    WHERE own.window_start::DATE = (SELECT max(event_time)::DATE FROM silver)
        AND own.window_end + INTERVAL 2 MINUTE <= (SELECT * FROM watermark)
"""


@pytest.fixture(scope="module")
def forecasts(spark, medium_dir):
    return rows(demand.product_demand_forecast(spark, medium_dir))


@pytest.fixture(scope="module")
def warnings(spark, medium_dir):
    return rows(demand.next_window_alert_model(spark, medium_dir))


def test_forecast_covers_every_product_sold_before_test_day(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "tillwatch"):
        actual = rows(demand.product_demand_forecast(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        select(data_dir, FORECAST_ROWS_SQL)
    )
    assert all(0 <= row[3] < math.inf for row in actual)
    assert "previous-day baseline" in caplog.text


def test_forecast_beats_previous_day_baseline(forecasts):
    model_error = sum(abs(forecast - actual) for _, _, actual, forecast in forecasts)
    baseline_error = sum(abs(previous - actual) for _, previous, actual, _ in forecasts)
    assert model_error < 0.9 * baseline_error


def test_holdout_data_does_not_leak_into_forecast(spark, medium_dir, forecasts):
    test_day = inputs.latest_sale(spark, medium_dir).date()
    factor = when(clock.utc_date("event_time") == test_day, 7).otherwise(1)
    perturbed_df = inputs.silver(spark, medium_dir).withColumn(
        "quantity", col("quantity") * factor
    )
    perturbed_forecasts = rows(backtest_forecast(perturbed_df.repartition(5)))
    assert {row[0]: row[3] for row in perturbed_forecasts} == {
        row[0]: row[3] for row in forecasts
    }


def test_forecast_matches_constant_daily_demand(silver_of):
    lines = [
        make_order_line(f"{day}-{n}", "A", utc_at("12:00", day), 5)
        for day in range(1, 9)
        for n in range(4)
    ]
    assert rows(forecast_next_day(silver_of(lines))) == [
        ("A", pytest.approx(20, rel=0.01))
    ]


def test_forecast_uses_full_sales_history(silver_of):
    def make_sale(code, days_ago, quantity):
        return make_order_line(
            str(days_ago), code, utc_at("12:00") - timedelta(days=days_ago), quantity
        )

    lines = [
        make_sale(code, days_ago, 20) for code in "AB" for days_ago in range(35, 60)
    ]
    silver_df = silver_of(
        [
            *lines,
            make_sale("B", 60, 20),
            *(make_sale("C", days_ago, 5) for days_ago in range(65)),
        ]
    )
    for forecast_df in (backtest_forecast(silver_df), forecast_next_day(silver_df)):
        units = dict(rows(forecast_df.select("stock_code", "forecast_units")))
        assert 0 < units["A"] < units["B"]


def test_partial_day_does_not_lower_forecast(silver_of):
    lines = [
        make_order_line(str(day), "A", utc_at("12:00", day), 100) for day in range(1, 9)
    ]
    lines += [
        make_order_line("early", code, utc_at("00:01", 9)) for code in ("A", "new")
    ]
    units = dict(rows(forecast_next_day(silver_of(lines))))
    assert units["A"] == 100 and units["new"] > 0


def test_reorder_plan_replenishes_stock_to_one_week_of_demand(spark, data_dir):
    forecast = dict(rows(forecast_next_day(inputs.silver(spark, data_dir))))
    status = select(
        data_dir, "SELECT stock_code, alert_level, estimated_stock_left FROM status"
    )
    expected = [
        (
            code,
            level,
            stock_left,
            forecast[code],
            int(stock_left / forecast[code]),
            weekly_demand - stock_left,
        )
        for code, level, stock_left in status
        if (weekly_demand := math.ceil(7 * forecast[code])) > stock_left
    ]
    assert sorted(rows(stock.reorder_plan(spark, data_dir))) == sorted(expected)


def test_alert_model_scores_every_test_day_row(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "tillwatch"):
        actual = rows(demand.next_window_alert_model(spark, data_dir))
    expected = select(data_dir, WARNING_ROWS_SQL)
    assert sorted((row[:4] for row in actual), key=repr) == sorted(expected, key=repr)
    assert all(0 <= row[4] <= 1 for row in actual)
    assert "best constant" in caplog.text


def test_alert_model_beats_best_constant_baseline(warnings):
    brier_score = statistics.fmean(
        (probability - label) ** 2 for *_, label, probability in warnings
    )
    assert brier_score < 0.7 * statistics.pvariance([float(row[3]) for row in warnings])


def test_future_windows_do_not_leak_into_alert_predictions(spark, medium_dir, warnings):
    latest = inputs.latest_sale(spark, medium_dir)
    cutoff = latest.replace(hour=11, minute=32, second=0, microsecond=0)
    truncated_df = inputs.silver(spark, medium_dir).filter(
        col("event_time") < clock.timestamp_literal(cutoff)
    )
    actual = {
        row[:3]: row[4]
        for row in rows(
            backtest_alert_predictions(reorder_window(truncated_df), latest)
        )
    }
    expected = {row[:3]: row[4] for row in warnings}
    assert actual and actual == pytest.approx(
        {key: expected[key] for key in actual}, abs=1e-4
    )


def test_live_alert_predictions_match_backtest(spark, medium_dir, warnings):
    cutoff = inputs.latest_sale(spark, medium_dir).replace(
        hour=11, minute=32, second=0, microsecond=0
    )
    truncated_df = inputs.reorder(spark, medium_dir).filter(
        col("window_end") <= clock.timestamp_literal(cutoff)
    )
    actual = {
        row[:3]: row[3]
        for row in rows(predict_next_window_alerts(truncated_df).drop("window_end"))
    }
    latest_window_start = cutoff.replace(minute=30, tzinfo=None)
    expected = {row[:3]: row[4] for row in warnings if row[0] == latest_window_start}
    assert actual and actual == pytest.approx(expected, abs=1e-4)
