"""Live warehouse tests: streaming after a batch build, single-layer runs, and live reports."""

from collections import Counter

import pytest

from tests import brute_force, shop
from tests.brute_force import (
    ReferencePipeline,
    read_daily_deliveries,
    group_by,
    total_revenue,
)
from tests.results import row_multiset, rows, run_sql
from tests.shop import utc_at, make_order_line
from tillwatch import jobs
from tillwatch.operators import inventory
from tillwatch.plans import kpis, runs, sql
from tillwatch.reports import REPORTS
from tillwatch.saved_sql import SAVED_SQL, refresh_saved_reports, run_saved_report
from tillwatch.session import CLUSTER_STREAM_DEFAULTS, default_setting
from tillwatch.sources import raw
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.layers import build_orders_stage, run_layers
from tillwatch.streaming.stage import run_available
from tillwatch.streaming.upserts import get_live_stock_table, run_upserts


def lines_of(table):
    return [line for row in table for line in row]


def code_of(row):
    return row["stock_code"]


def total_quantity(lines):
    return sum(line["quantity"] for line in lines)


def test_streaming_after_batch_build_matches_streaming_reference(spark, data_dir):
    days = [lines for _, lines in read_daily_deliveries(data_dir)]
    reference = ReferencePipeline()
    for lines in [
        sorted(sum(days[:2], []), key=lambda row: row["arrival_id"]),
        *days[2:],
    ]:
        reference.deliver(lines)

    def get_hour_and_country(row):
        return (
            row[0]["invoice_date"].replace(minute=0, second=0, microsecond=0),
            row[0]["country"],
        )

    expected = Counter(
        (
            layer,
            *key,
            len(group),
            total_quantity(lines_of(group)),
            total_revenue(lines_of(group)),
        )
        for layer in ("silver", "kpi", "reorder")
        for key, group in group_by(
            reference.tables[layer], get_hour_and_country
        ).items()
    )
    assert row_multiset(runs.rebuild_go_live_run(spark, data_dir)) == expected


def test_go_live_succeeds_when_all_data_is_backfilled(spark, tmp_path):
    data_dir = shop.write_tables(
        tmp_path, [make_order_line("1", "A"), make_order_line("2", "A", "10:01:30")]
    )
    actual = rows(runs.rebuild_go_live_run(spark, data_dir).select("layer", "n_rows"))
    assert sorted(actual) == [("kpi", 1), ("silver", 2)]


def test_each_layer_processes_its_backlog_independently(spark, data_dir):
    reference, expected = ReferencePipeline(), []
    layer_stats = dict.fromkeys(reference.tables, (0, 0.0))

    def record_run(layer, tables):
        revenue = None if layer == "bronze" else total_revenue(lines_of(tables[layer]))
        layer_stats[layer] = len(tables[layer]), revenue
        layer_stats["bronze"] = layer_stats["bronze"][0], None
        run_no = len(expected) // 4 + 1
        expected.extend(
            (run_no, layer, name, *stats) for name, stats in layer_stats.items()
        )

    feed_by_day = group_by(
        shop.read_table(data_dir, "feed_lines"), lambda row: row["landed_at"].date()
    )
    for day in sorted(feed_by_day):
        reference.deliver(
            brute_force.to_sorted_lines(brute_force.parse_feed_events(feed_by_day[day]))
        )
        for layer in ("bronze", "silver", "kpi"):
            record_run(layer, reference.tables)
    single_batch_reference = ReferencePipeline()
    single_batch_reference.aggregate(lines_of(reference.tables["silver"]))
    record_run("reorder", single_batch_reference.tables)
    assert row_multiset(runs.single_layer_run(spark, data_dir)) == Counter(expected)


def test_sql_on_registered_tables_reflects_every_run(spark, data_dir):
    stock_rows = [
        row
        for row in shop.read_table(data_dir, "stock_levels")
        if None not in row.values()
    ]
    stock = dict(sorted((code_of(row), row["initial_stock"]) for row in stock_rows))
    reference = ReferencePipeline()
    expected = Counter()
    for day, delivered in read_daily_deliveries(data_dir):
        reference.deliver(delivered)
        bronze, silver, kpi, _ = map(lines_of, reference.tables.values())
        alert_counts = Counter(
            sum(
                100 * total_quantity(sales) >= threshold * stock.get(code, 100)
                for threshold in (50, 75, 90)
            )
            for code, sales in group_by(silver, code_of).items()
        )
        row_counts = (
            len(bronze),
            len(silver),
            len(bronze) - len(silver),
            reference.n_late,
        )
        totals = (total_revenue(kpi), total_quantity(kpi)) if kpi else (None, None)
        n_orders = len(set(map(brute_force.key_of, silver)))
        expected[
            day,
            *row_counts,
            *totals,
            n_orders,
            alert_counts[3],
            alert_counts[2],
            alert_counts[1],
        ] += 1
    assert row_multiset(runs.live_sql_reports(spark, data_dir)) == expected


def test_reports_handle_late_data_and_duplicates_after_state_expiry(
    spark, bronze_of, warehouse
):
    lines = [
        make_order_line("1", "A", utc_at("10:00", 1), 30),
        make_order_line("1", "A", utc_at("10:05", 1), 30),
        make_order_line("2", "A", utc_at("10:00", 4), 30),
        make_order_line("C3", "A", utc_at("10:00", 4)),
        make_order_line("1", "A", utc_at("10:00", 5), 30),
        make_order_line(
            "late", "A", utc_at("10:00", 2), ingested_at=utc_at("10:00", 5)
        ),
    ]
    deliveries = Deliveries.daily(bronze_of(lines), "ingested_at")
    for _ in deliveries:
        run_layers(deliveries.stream, warehouse, ["bronze", "silver", "kpi"])
        run_upserts(warehouse)

    status_df = inventory.stock_status(warehouse.silver.read())
    assert rows(status_df.select("units_sold_total", "orders_count")) == [(90, 2)]
    assert row_multiset(get_live_stock_table(warehouse).read()) == row_multiset(
        status_df
    )
    reason_counts = rows(jobs.audit_quarantine(warehouse))
    assert reason_counts == [("cancellation", 1), ("duplicate", 1), ("late", 1)]

    warehouse.register_layers()
    refresh_saved_reports(warehouse)
    for name in SAVED_SQL:
        sql_df = run_saved_report(warehouse, name)
        operator_df = REPORTS[name](warehouse)
        assert (
            sql_df.columns == operator_df.columns
            and rows(sql_df) == rows(operator_df) != []
        )

    warehouse.silver.append(warehouse.silver.read().limit(1))
    with pytest.raises(jobs.DataQualityError):
        jobs.audit_quarantine(warehouse)


def test_crash_after_quarantine_write_creates_no_duplicates(
    spark, awkward_dir, warehouse, monkeypatch
):
    def fail_append(*args):
        raise OSError("the store is down")

    events = raw.stream_order_events(spark, awkward_dir)
    layers = ["bronze", "silver"]
    with (
        monkeypatch.context() as patch,
        pytest.raises(Exception, match="the store is down"),
    ):
        patch.setattr(warehouse.silver, "append", fail_append)
        run_layers(events, warehouse, layers)
    assert (
        warehouse.quarantine.head().table_rows
        and not warehouse.silver.head().table_rows
    )
    run_layers(events, warehouse, layers)
    jobs.audit_quarantine(warehouse)


def test_orders_merge_and_close_at_exact_boundaries_with_rocksdb(spark, tmp_path):
    lines = [
        make_order_line("joined", "B", utc_at("23:58:00"), country=None),
        make_order_line("joined", "A", utc_at("00:03:00", 9)),
        make_order_line("split", "A", utc_at("23:58:00")),
        make_order_line("split", "B", utc_at("00:03:00.001", 9)),
        make_order_line("closed", "A", utc_at("00:10:00", 9)),
        make_order_line("open", "A", utc_at("00:10:00.001", 9)),
        make_order_line("newest", "A", utc_at("00:15:30", 9)),
    ]
    data_dir = shop.write_tables(tmp_path, lines)
    state_store_conf, changelog_conf = CLUSTER_STREAM_DEFAULTS.items()
    with (
        default_setting(spark, *state_store_conf),
        default_setting(spark, *changelog_conf),
    ):
        orders = rows(kpis.order_assembly_stream(spark, data_dir))
    assert sorted(order[0] for order in orders) == [
        "closed",
        "joined",
        "split",
        "split",
    ]
    assert Counter(orders) == Counter(
        run_sql(data_dir, sql.build_statement("order_assembly_stream"))[1]
    )


def test_closed_orders_are_evicted_from_rocksdb(
    spark, silver_of, warehouse, monkeypatch
):
    monkeypatch.setattr("tillwatch.session.is_local", lambda spark: False)
    lines = [
        *(make_order_line(str(number), "A") for number in range(50)),
        make_order_line("newest", "A", "11:00:00"),
    ]
    warehouse.silver.append(silver_of(lines))
    orders = warehouse.table("orders")
    (query,) = run_available(
        build_orders_stage(warehouse.silver.read_stream(orders), orders)
    )
    (state,) = query.lastProgress.stateOperators
    assert (orders.head().table_rows, state.numRowsTotal) == (50, 1)
    assert state.customMetrics["rocksdbTotalBytesReadByCompaction"] > 0
