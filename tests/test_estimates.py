"""Tests that sketches and approximate percentiles stay within their error bounds."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from tests import brute_force
from tests.results import rows, select
from tests.shop import make_order_line
from tillwatch.operators import rollups, windows
from tillwatch.plans import audits, bronze, inputs, kpis


@pytest.fixture(scope="module", params=["medium", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_counts_are_close(pairs):
    assert all(abs(estimate - exact) <= 0.3 * exact + 3 for estimate, exact in pairs)
    n_within_tolerance = sum(
        abs(estimate - exact) <= 0.15 * exact for estimate, exact in pairs
    )
    assert n_within_tolerance >= 0.95 * len(pairs)


def assert_percentiles_are_close(result_df, groups, percentiles):
    actual = {row[:-5]: row[-5:] for row in rows(result_df)}
    assert actual.keys() == {group[:-1] for group in groups}
    for *key, values in groups:
        count, *estimates, max_value = actual[tuple(key)]
        assert (count, max_value) == (len(values), values[-1])
        for percentile, estimate in zip(percentiles, estimates):
            min_rank, max_rank = [
                math.ceil(Fraction(2 * percentile + offset, 200) * count)
                for offset in (-1, 1)
            ]
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_streamed_kpis_are_exact_except_for_distinct_counts(spark, data_dir):
    exact_kpis = {row[:4]: row[4:] for row in select(data_dir, "SELECT * FROM kpi")}
    streamed_kpis = rows(kpis.gold_kpi_stream(spark, data_dir))
    assert len(streamed_kpis) == len(exact_kpis)
    pairs = []
    for *key, orders, lines, revenue, units, avg_ticket, customers in streamed_kpis:
        expected = exact_kpis.pop(tuple(key))
        assert (lines, revenue, units) == expected[1:4]
        revenue_per_order = Decimal(repr(revenue)) / orders
        assert avg_ticket == float(
            revenue_per_order.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        pairs += [(orders, expected[0]), (customers, expected[5])]
    assert_counts_are_close(pairs)


def test_hourly_sketches_roll_up_to_daily_and_total_counts(spark, data_dir):
    expected = select(
        data_dir,
        """
        SELECT grain, CASE WHEN grain <> 'total' THEN date_trunc(grain, event_time) END, count(*),
               count(DISTINCT invoice_no), count(DISTINCT customer), count(DISTINCT stock_code)
        FROM (SELECT *, unnest(['hour', 'day', 'total']) AS grain FROM silver)
        GROUP BY ALL
        """,
    )
    actual = {
        row[:3]: row[3:] for row in rows(kpis.distinct_rollup_approx(spark, data_dir))
    }
    assert actual.keys() == {row[:3] for row in expected}
    assert_counts_are_close(
        [pair for row in expected for pair in zip(actual[row[:3]], row[3:])]
    )


def test_empty_invoice_number_counts_as_order(silver_of):
    sketches_df = rollups.hourly_sketches(silver_of([make_order_line("", "A")]))
    assert rows(rollups.distinct_rollup(sketches_df).select("n_orders")) == [(1,)] * 3


def test_lag_percentiles(spark, data_dir):
    hourly_lags = select(
        data_dir,
        """
        SELECT date_trunc('hour', ingested_at),
               list_sort(list((epoch_us(ingested_at) - epoch_us(invoice_date)) / 1000000))
        FROM bronze WHERE invoice_date IS NOT NULL GROUP BY ALL
        """,
    )
    result_df = bronze.ingest_lag_percentiles(spark, data_dir)
    assert_percentiles_are_close(result_df, hourly_lags, (50, 95, 99))


def test_ticket_percentiles(spark, data_dir):
    groups = select(
        data_dir,
        """
        SELECT country, is_guest, list_sort(list(ticket))
        FROM (
            SELECT country, is_guest, sum(cents) / 100 AS ticket
            FROM silver GROUP BY country, is_guest, invoice_no
        )
        GROUP BY ALL
        """,
    )
    assert_percentiles_are_close(
        kpis.ticket_percentiles(spark, data_dir), groups, (50, 90, 99)
    )


def test_error_audit_matches_kpi_order_estimates(spark, data_dir):
    exact_counts = {
        row[:4]: row[4] for row in select(data_dir, "SELECT * FROM kpi_all")
    }
    estimated_kpis = rows(windows.kpi_window(inputs.silver(spark, data_dir)))
    pairs = [(exact_counts[row[:4]], row[4]) for row in estimated_kpis]
    bands = brute_force.group_by(pairs, lambda pair: 10 ** (len(str(pair[0])) - 1))
    actual = {
        row[0]: row[1:] for row in rows(audits.order_estimate_error(spark, data_dir))
    }
    assert actual.keys() == bands.keys()
    for band, band_pairs in bands.items():
        errors = [100 * abs(estimate - exact) / exact for exact, estimate in band_pairs]
        assert actual[band][:4] == (
            len(band_pairs),
            sum(map(bool, errors)),
            *map(sum, zip(*band_pairs)),
        )
        assert actual[band][4] == pytest.approx(max(errors), abs=0.005)
