"""Window boundaries, thresholds, stock bands and the dashboard."""

from datetime import UTC, timedelta

import pytest

from tests.results import row_multiset, rows
from tests.shop import utc_at, make_order_line
from tillwatch import jobs
from tillwatch.operators import alerts, dashboard, inventory, rollups, windows
from tillwatch.plans import demand, inputs, sales, stock
from tillwatch.rules import Rules
from tillwatch.sources import raw
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.layers import kpi_stage, reorder_stage
from tillwatch.streaming.stage import run_available


@pytest.mark.parametrize("newest, n_closed", [("10:01:29.999", 0), ("10:01:30", 1)])
def test_a_window_closes_exactly_at_the_delay(silver_of, warehouse, newest, n_closed):
    silver = silver_of(
        [make_order_line("1", "A", "10:00:59.999"), make_order_line("2", "A", newest)]
    )
    batch = windows.closed_windows(
        windows.kpi_window(silver), utc_at(newest).replace(tzinfo=UTC)
    )
    warehouse.silver.append(silver)
    run_available(kpi_stage(warehouse.silver.read_stream(warehouse.kpi), warehouse.kpi))
    assert batch.count() == warehouse.kpi.read().count() == n_closed


def test_stream_and_rebuild_agree_under_other_rules(spark, awkward_dir, warehouse):
    rules = Rules(
        kpi_window=timedelta(minutes=5),
        reorder_window=timedelta(hours=1),
        gold_delay=timedelta(minutes=2),
        exact_counts=True,
        min_units=5,
        min_orders=3,
    )
    stream = inputs.silver_stream(awkward_dir, warehouse, warehouse.kpi)
    run_available(
        kpi_stage(stream, warehouse.kpi, rules),
        reorder_stage(
            warehouse.silver.read_stream(warehouse.reorder), warehouse.reorder, rules
        ),
    )
    rebuilt = Warehouse.scratch(spark, "rebuilt", rules)
    jobs.rebuild_gold(warehouse.silver.read(), rebuilt)
    assert warehouse.kpi.head().table_rows > 0
    assert row_multiset(warehouse.kpi.read()) == row_multiset(rebuilt.kpi.read())
    assert row_multiset(warehouse.reorder.read()) == row_multiset(
        rebuilt.reorder.read()
    )


def test_an_alert_needs_both_thresholds(silver_of):
    orders = {"both": [6, 6], "few units": [6, 5], "one order": [50]}
    lines = [
        make_order_line(str(n), code, quantity=q)
        for code in orders
        for n, q in enumerate(orders[code])
    ]
    flags = windows.reorder_window(silver_of(lines)).select("stock_code", "is_alert")
    assert dict(rows(flags)) == {"both": True, "few units": False, "one order": False}


def test_sliding_windows_catch_a_burst_across_a_boundary(silver_of):
    silver = silver_of(
        [
            make_order_line("1", "A", "10:01:59", 6),
            make_order_line("2", "A", "10:02:00", 6),
        ]
    )
    assert windows.reorder_window(silver).filter("is_alert").isEmpty()
    assert rows(windows.sliding_alerts(silver)) == [
        (utc_at("10:01"), utc_at("10:03"), "A", "UK", 2, 12)
    ]


def test_an_episode_crosses_midnight_and_ends_at_a_quiet_window(silver_of):
    units = {
        utc_at("23:58"): 6,
        utc_at("00:00", 9): 10,
        utc_at("00:02", 9): 1,
        utc_at("00:04", 9): 7,
    }
    lines = [
        make_order_line(f"{time}-{n}", "A", time, units[time])
        for time in units
        for n in (1, 2)
    ]
    episodes = alerts.alert_episodes(windows.reorder_window(silver_of(lines)))
    assert sorted(rows(episodes.drop("stock_code", "country"))) == [
        (utc_at("23:58"), utc_at("00:02", 9), 2, 32, 20),
        (utc_at("00:04", 9), utc_at("00:06", 9), 1, 14, 14),
    ]


def test_the_trailing_sum_crosses_midnight_and_days_without_sales_are_skipped(
    silver_of,
):
    times = [utc_at("23:50"), utc_at("12:00", 9), utc_at("00:02:30", 12)]
    trend = rollups.revenue_trend(
        silver_of([make_order_line(str(time), "A", time) for time in times])
    )
    by_minute = {row[0]: row[1:] for row in rows(trend)}
    assert len(by_minute) == 2 * 1440 + 2
    assert by_minute[utc_at("00:04", 9)] == (0.0, 2.5, 2.5)
    assert by_minute[utc_at("00:05", 9)] == (0.0, 0.0, 2.5)
    assert by_minute[utc_at("00:01", 12)] == (0.0, 0.0, 5.0)


def test_stock_bands_include_their_bounds(silver_of):
    levels = {
        49: "OK",
        50: "MEDIUM",
        74: "MEDIUM",
        75: "HIGH",
        90: "CRITICAL",
        500: "CRITICAL",
    }
    silver = silver_of(
        [make_order_line("1", str(units), quantity=units) for units in levels]
    )
    status = inventory.stock_status(silver).select("units_sold_total", "alert_level")
    assert dict(rows(status)) == levels
    own = inventory.stock_status(
        silver, default_stock=1000, bands=(("LOW", 9), ("OUT", 50))
    )
    assert rows(inventory.alerts_by_level(own)) == [("LOW", 1), ("OUT", 1)]


def test_lines_at_one_instant_cross_bands_together(silver_of):
    sold = [
        ("09:59:59", 49),
        ("10:00:00", 1),
        ("10:00:00", 30),
        ("10:00:01", 9),
        ("12:00:00", 1),
    ]
    silver = silver_of(
        [make_order_line(str(n), "A", *sale) for n, sale in enumerate(sold)]
    )
    assert set(rows(inventory.band_crossings(silver).drop("stock_code"))) == {
        ("MEDIUM", utc_at("10:00"), 80),
        ("HIGH", utc_at("10:00"), 80),
        ("CRITICAL", utc_at("12:00"), 90),
    }


def test_report_tables_can_be_queried_by_name(spark, sample_dir, warehouse):
    jobs.publish_kpi_minute(inputs.kpi(spark, sample_dir), warehouse)
    sheet = raw.stock_levels(spark, sample_dir)
    jobs.publish_stock_status(inputs.silver(spark, sample_dir), sheet, warehouse)

    units = spark.sql(f"SELECT sum(units_sold) FROM {warehouse.database}.kpi_minute")
    assert rows(units) == rows(sales.total_units(spark, sample_dir))
    low = spark.sql(
        f"SELECT * FROM {warehouse.database}.stock_status WHERE alert_level != 'OK'"
    )
    assert row_multiset(low) == row_multiset(stock.alert_detail(spark, sample_dir))


def test_a_refresh_replaces_all_eight_datasets(spark, sample_dir):
    warehouse = inputs.build_gold_warehouse(spark, sample_dir)
    assert rows(jobs.refresh_dashboard(warehouse)) == rows(
        jobs.refresh_dashboard(warehouse)
    )

    def dataset(name):
        return spark.table(f"{warehouse.database}.dashboard_{name}")

    assert [dataset(name).count() for name in dashboard.CARDS] == [1, 1, 1, 1]
    for query in (
        sales.revenue_per_minute,
        sales.revenue_by_country,
        sales.guest_split,
        demand.top_alerts,
    ):
        assert row_multiset(dataset(query.__name__)) == row_multiset(
            query(spark, sample_dir)
        )
