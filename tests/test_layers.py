"""Tests for the bronze-to-gold streaming pipeline, including restarts."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from tests import brute_force, shop
from tests.brute_force import read_daily_deliveries
from tests.results import row_multiset, rows
from tests.shop import utc_at, make_order_line
from tillwatch.operators.reconciliation import reconcile
from tillwatch.plans import runs, silver
from tillwatch.rules import Rules
from tillwatch.schemas import LINE_KEY
from tillwatch.session import default_setting
from tillwatch.sources import key_runs, raw
from tillwatch.sources.json_feed import stream_json
from tillwatch.streaming.continuous import ContinuousRun
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.layers import run_feed
from tillwatch.streaming.silver import SilverStage
from tillwatch.streaming.stage import run_available

SHORT_INTERVAL = timedelta(milliseconds=200)
GUEST = {"customer_id": None, "country": "France"}
THREE_FILES = [
    [
        make_order_line("1001", "A", "10:00:05", 6),
        make_order_line("1001", "B", "10:00:05", 2, 1.25),
        make_order_line("1002", "A", "10:00:59.999", 6, customer_id=2),
        make_order_line("1003", "B", "10:00:30", 12, 1.25, **GUEST),
        make_order_line("1004", "D", "10:00:40", 1, 0.001, **GUEST),
        make_order_line("C1005", "A"),
        make_order_line("1006", "A", quantity=0),
        make_order_line("1007", "A", price=0.0),
        make_order_line("1008", "  "),
        make_order_line("1009", None),
        make_order_line("1010", "A", None),
        make_order_line(None, "A"),
    ],
    [
        make_order_line("1001", "A", "10:01:10", 99),
        make_order_line("c1011", "B", "10:01:00", 9, 1.25, customer_id=3),
        make_order_line("1001", "E", "10:01:20", 1, 1.005),
        make_order_line("1012", "A", "10:01:40", customer_id=4, country=None),
        make_order_line("1013", "A", "10:02:30", 4, customer_id=5),
    ],
    [
        make_order_line("1014", "A", "10:00:15", 2, customer_id=6),
        make_order_line("1015", "A", utc_at("10:00:00", 6), customer_id=7),
    ],
]


def publish_delivery(inbox, lines):
    with inbox.publishing(f"delivery-{inbox.count('delivery-*')}") as staging_folder:
        staging_folder.write_text("orders.json", "\n".join(map(shop.as_json, lines)))


def sizes(warehouse):
    return [
        warehouse.spark.table(table.name).count() for table in warehouse.layers.values()
    ]


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(keep_first_arrival=False, exact_counts=True)]
)
def test_three_incremental_runs_match_hand_computed_results(
    spark, inbox, warehouse, rules
):
    def run_pipeline():
        return run_feed(
            spark, inbox.path, warehouse.folder.path, warehouse.database, rules
        )

    row_counts = []
    for lines in THREE_FILES:
        publish_delivery(inbox, lines)
        row_counts.append(sizes(run_pipeline()))
    assert row_counts == [[12, 5, 0, 0], [17, 9, 4, 6], [19, 10, 4, 6]]

    assert set(rows(warehouse.kpi.read().drop("window_end"))) == {
        (utc_at("10:00"), "France", True, 2, 2, 15.00, 13, 7.50, 1),
        (utc_at("10:00"), "UK", False, 2, 3, 32.50, 14, 16.25, 2),
        (utc_at("10:01"), None, False, 1, 1, 2.50, 1, 2.50, 1),
        (utc_at("10:01"), "UK", False, 2, 2, 12.26, 10, 6.13, 2),
    }
    assert set(rows(warehouse.reorder.read().drop("window_start", "window_end"))) == {
        ("A", None, 1, 1, 2.50, False),
        ("A", "UK", 2, 12, 30.00, True),
        ("B", "France", 1, 12, 15.00, False),
        ("B", "UK", 2, 11, 13.75, False),
        ("D", "France", 1, 1, 0.00, False),
        ("E", "UK", 1, 1, 1.01, False),
    }
    assert rows(reconcile(warehouse.silver.read(), warehouse.kpi.read())) == [
        (77.26, 62.26, 10.00, 5.00, 80.59, 12.94, 6.47)
    ]

    latest_commits = [table.head() for table in warehouse.layers.values()]
    run_pipeline()
    assert [table.head() for table in warehouse.layers.values()] == latest_commits


def test_compaction_between_runs_preserves_row_counts(spark, inbox, warehouse):
    for lines in THREE_FILES:
        publish_delivery(inbox, lines)
        run_feed(spark, inbox.path, warehouse.folder.path, warehouse.database)
        for table in warehouse.layers.values():
            table.compact()
    assert sizes(warehouse) == [19, 10, 4, 6]


def test_single_run_matches_reference_layer_totals(spark, data_dir):
    events = brute_force.parse_feed_events(shop.read_table(data_dir, "feed_lines"))
    assert row_multiset(
        runs.feed_to_gold_run(spark, data_dir)
    ) == brute_force.compute_layer_totals(events)


def test_layer_totals_respect_watermarks_across_restarts(spark, data_dir):
    reference = brute_force.ReferencePipeline()
    expected = Counter()
    for day, lines in read_daily_deliveries(data_dir):
        reference.deliver(lines)
        for layer, table in reference.tables.items():
            source_lines = (line for row in table for line in row)
            revenue = (
                None if layer == "bronze" else brute_force.total_revenue(source_lines)
            )
            expected[day, layer, len(table), revenue] += 1
    assert row_multiset(runs.layers_restart_run(spark, data_dir)) == expected


def test_watermarked_deduplication_emits_each_key_not_in_state(spark, data_dir):
    result = rows(silver.dedup_watermark_stream(spark, data_dir))
    emitted_by_date = brute_force.group_by(result, lambda row: row[0])
    delay, watermark, expiry_by_key = (
        timedelta(hours=24),
        utc_at("00:00:00") - timedelta(days=999),
        {},
    )
    for run_date, lines in read_daily_deliveries(data_dir):
        valid_lines = [line for line in lines if brute_force.is_valid(line)]
        input_rows = {
            (*brute_force.key_of(line), line["invoice_date"]) for line in valid_lines
        }
        eligible_rows = {
            row
            for row in input_rows
            if row[2] > watermark and row[:2] not in expiry_by_key
        }
        output_rows = [row[1:] for row in emitted_by_date.pop(run_date, [])]
        assert set(output_rows) <= eligible_rows
        assert sorted(row[:2] for row in output_rows) == sorted(
            {row[:2] for row in eligible_rows}
        )

        watermark = max([watermark] + [row[2] - delay for row in input_rows])
        expiry_by_key |= {row[:2]: row[2] + delay for row in output_rows}
        expiry_by_key = {
            key: expiry for key, expiry in expiry_by_key.items() if expiry > watermark
        }
    assert not emitted_by_date


@pytest.mark.parametrize(
    "newest, returns", [("09:59:59.999", False), ("10:00:00", True)]
)
def test_silver_evicts_key_exactly_at_expiry(spark, inbox, warehouse, newest, returns):
    stage = SilverStage(stream_json(spark, inbox.path), warehouse.silver)
    for invoice, time in [
        ("1", utc_at("10:00")),
        ("2", utc_at(newest, 10)),
        ("1", utc_at("09:00", 10)),
    ]:
        publish_delivery(inbox, [make_order_line(invoice, "A", time)])
        run_available(stage)
    assert warehouse.silver.read().filter("invoice_no = '1'").count() == 1 + returns


def test_silver_late_data_and_eviction_cutoffs_are_inclusive(spark, inbox, warehouse):
    stage = SilverStage(stream_json(spark, inbox.path), warehouse.silver)
    deliveries = [
        [
            make_order_line("forgotten", "A", "10:00:00"),
            make_order_line("remembered", "A", "10:00:00.001"),
        ],
        [make_order_line("newest", "A", utc_at("10:00", 10))],
        [
            make_order_line("late", "A", utc_at("10:00", 9)),
            make_order_line("in time", "A", utc_at("10:00:00.001", 9)),
        ],
        [
            make_order_line(invoice, "A", utc_at("09:00", 10))
            for invoice in ("forgotten", "remembered")
        ],
    ]
    for lines in deliveries:
        publish_delivery(inbox, lines)
        run_available(stage)
    counts = dict(rows(warehouse.silver.read().groupBy("invoice_no").count()))
    assert counts == {"forgotten": 2, "remembered": 1, "newest": 1, "in time": 1}
    assert warehouse.silver.commit(3).notes["late_rows"] == "1"


def test_pre_epoch_date_is_reported_and_does_not_block_silver(
    spark, inbox, warehouse, caplog
):
    stage = SilverStage(stream_json(spark, inbox.path), warehouse.silver)
    for invoice, time in [("1", datetime.min), ("2", utc_at("10:00"))]:
        publish_delivery(inbox, [make_order_line(invoice, "A", time)])
        run_available(stage)
    assert warehouse.silver.read().count() == 2
    assert [warehouse.silver.commit(n).notes["rows_before_1970"] for n in (1, 2)] == [
        "1",
        "0",
    ]
    assert "1 sales are dated before 1970" in caplog.text


def test_small_batch_is_deduplicated_against_large_state(spark, inbox, warehouse):
    stage = SilverStage(stream_json(spark, inbox.path), warehouse.silver)
    for invoices in (range(200), [5, 5, 200]):
        publish_delivery(
            inbox, [make_order_line(str(invoice), "A") for invoice in invoices]
        )
        run_available(stage)
    invoices = warehouse.silver.read().select("invoice_no")
    assert row_multiset(invoices) == Counter((str(invoice),) for invoice in range(201))


def test_silver_reports_state_row_count_after_compaction(spark, inbox, warehouse):
    stage = SilverStage(stream_json(spark, inbox.path), warehouse.silver)
    state_rows = []
    for day in range(1, 7):
        publish_delivery(inbox, [make_order_line(str(day), "A", utc_at("12:00", day))])
        run_available(stage)
        state_rows.append(int(warehouse.silver.head().notes["state_rows"]))
        if day == 4:
            warehouse.silver.compact()
    assert state_rows == [1, 2, 2, 2, 2, 2]


def test_silver_matches_reference_when_using_sorted_key_runs(
    spark, awkward_dir, warehouse, monkeypatch
):
    for name, value in {"FAN_IN": 2, "RUN_ROWS": 1, "SMALL_BATCH_RATIO": 0}.items():
        monkeypatch.setattr(key_runs, name, value)
    deliveries = Deliveries(
        raw.order_events(spark, awkward_dir), expr("arrival_id div 560")
    )
    deliveries.feed(SilverStage(deliveries.stream, warehouse.silver))

    events = sorted(
        shop.read_table(awkward_dir, "order_events"), key=lambda row: row["arrival_id"]
    )
    reference = brute_force.ReferencePipeline()
    for lines in brute_force.group_by(
        events, lambda row: row["arrival_id"] // 560
    ).values():
        reference.deliver(lines)
    expected = [
        (*brute_force.key_of(row), row["invoice_date"])
        for (row,) in reference.tables["silver"]
    ]
    assert row_multiset(
        warehouse.silver.read().select(*LINE_KEY, "event_time")
    ) == Counter(expected)
    assert warehouse.silver.head().notes["state_rows"] == str(len(reference.remembered))
    assert {"run-2-3", "run-4-5", "run-6-7"} <= set(
        warehouse.silver.folder.names("*/_keys/run-*")
    )


def test_progress_is_not_lost_during_long_idle_period(spark, inbox, warehouse):
    publish_delivery(inbox, THREE_FILES[0])
    with (
        default_setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "2"),
        ContinuousRun(stream_json(spark, inbox.path), warehouse, SHORT_INTERVAL) as run,
    ):
        for _ in range(3):
            run.await_arrival()
        for query in spark.streams.active:
            assert not any(progress.numInputRows for progress in query.recentProgress)
    batches = run.progress.read().collect()
    assert len(batches) == 6 and all(row.duration_ms for row in batches)


def test_processing_time_triggers_build_expected_tables_and_report_every_batch(
    spark, inbox, warehouse
):
    events_df = stream_json(spark, inbox.path)
    with ContinuousRun(events_df, warehouse, SHORT_INTERVAL) as run:
        for lines in THREE_FILES[:2]:
            publish_delivery(inbox, lines)
            run.await_arrival()
            run.record_progress()
        assert sizes(warehouse) == [17, 9, 4, 6]

    assert not spark.streams.active
    assert sizes(warehouse) == [17, 9, 4, 6]
    batches = brute_force.group_by(run.progress.read().collect(), lambda row: row.layer)
    for layer, table in warehouse.layers.items():
        assert [row.batch_id for row in batches[layer]] == list(
            range(table.head().version)
        )
        assert (
            sum(row.rows_written for row in batches[layer]) == table.head().table_rows
        )
        assert all(row.duration_ms > 0 for row in batches[layer])
    assert [row.rows_in for row in batches["silver"]] == [12, 5]
    assert [row.state_rows for row in batches["silver"]] == [5, 9]
    kpi_progress_df = (
        run.progress.read().filter("layer = 'kpi'").select("state_rows", "watermark")
    )
    assert rows(kpi_progress_df)[-1] == (1, utc_at("10:02:00"))


def test_continuous_run_without_files_reports_no_batches(spark, inbox, warehouse):
    with ContinuousRun(
        stream_json(spark, inbox.path), warehouse, SHORT_INTERVAL
    ) as run:
        run.await_arrival()
    assert run.progress.read().isEmpty()


def test_continuous_run_stops_on_layer_failure_and_resumes_on_restart(
    spark, inbox, warehouse
):
    def fail_load(batch_df, batch_id):
        raise OSError("the store is down")

    events_df = stream_json(spark, inbox.path)
    with pytest.raises(StreamingQueryException, match="the store is down"):
        with ContinuousRun(events_df, warehouse, SHORT_INTERVAL) as run:
            run.stages["silver"].load = fail_load
            publish_delivery(inbox, THREE_FILES[0])
            run.await_arrival()
    assert not spark.streams.active

    with ContinuousRun(events_df, warehouse, SHORT_INTERVAL):
        publish_delivery(inbox, THREE_FILES[1])
    assert sizes(warehouse) == [17, 9, 4, 6]


def test_continuous_run_ingests_entire_feed(spark, sample_dir):
    progress = runs.continuous_run_progress(spark, sample_dir).collect()
    feed = shop.read_table(sample_dir, "feed_lines")
    lines_by_day = brute_force.group_by(feed, lambda row: row["landed_at"].date())
    totals = brute_force.compute_layer_totals(
        *[
            brute_force.parse_feed_events(lines_by_day[day])
            for day in sorted(lines_by_day)
        ]
    )
    for layer, layer_totals in brute_force.group_by(totals, lambda row: row[0]).items():
        rows_written = [row.rows_written for row in progress if row.layer == layer]
        assert len(rows_written) >= 2
        assert sum(rows_written) == sum(row[2] for row in layer_totals)


def test_large_files_mixed_with_small_files_are_read_by_separate_tasks(
    spark, inbox, warehouse
):
    table = warehouse.table("numbers")
    table.append(
        spark.range(0, 1_000_000, numPartitions=2).select(xxhash64("id").alias("id"))
    )
    table.append(spark.range(0, 12, numPartitions=12))
    with (
        default_setting(spark, "spark.sql.files.minPartitionNum", "2"),
        ContinuousRun(stream_json(spark, inbox.path), warehouse, SHORT_INTERVAL),
    ):
        rows_per_partition = dict(
            rows(table.read().groupBy(spark_partition_id()).count())
        )
    assert max(rows_per_partition.values()) <= 500_012
