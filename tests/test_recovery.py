"""Tests for crash recovery, checkpoint mismatches and incompatible schema or rule changes."""

import re
import shutil
from datetime import timedelta

import pytest

from tests.results import row_multiset, run_sql
from tillwatch.plans import inputs, sql
from tillwatch.rules import Rules
from tillwatch.schemas import SchemaMismatch
from tillwatch.sources import layout, raw
from tillwatch.sources.warehouse import RulesChanged
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.drill import run_until_crash
from tillwatch.streaming.layers import (
    build_bronze_stage,
    kpi_stage,
    reorder_stage,
    run_feed,
    build_silver_stage,
)
from tillwatch.streaming.silver import SilverStage
from tillwatch.streaming.stage import CheckpointMismatchError, run_available
from tillwatch.streaming.upserts import CorrectedKpiStage, StockStatusStage


@pytest.fixture
def received(spark, awkward_dir):
    return Deliveries.daily(raw.order_events(spark, awkward_dir), "ingested_at")


@pytest.fixture
def clean(spark, awkward_dir):
    return Deliveries.daily(inputs.silver(spark, awkward_dir), "bronze_ingested_at")


def crash_and_recover_each_batch(deliveries, stage):
    for _ in deliveries:
        assert run_until_crash(stage)
        batch_id = stage.table.head().batch_id
        assert not (stage.checkpoint / f"commits/{batch_id}").exists()
        run_available(stage)
        assert (stage.checkpoint / f"commits/{batch_id}").exists()


def assert_matches(result_df, data_dir, query_name):
    columns, expected = run_sql(data_dir, sql.build_statement(query_name))
    assert sorted(
        row_multiset(result_df.select(columns)).elements(), key=repr
    ) == sorted(expected, key=repr)


def test_bronze_commits_each_version_exactly_once(received, warehouse, awkward_dir):
    crash_and_recover_each_batch(
        received, build_bronze_stage(received.stream, warehouse.bronze)
    )
    history_df = warehouse.bronze.history().selectExpr(
        "*", "date(notes.load_date) as load_date"
    )
    assert_matches(history_df, awkward_dir, "load_history")
    assert row_multiset(warehouse.bronze.read()) == row_multiset(received.delivered())


def test_recovered_silver_matches_uninterrupted_run(received, warehouse):
    baseline_stage = SilverStage(received.stream, warehouse.table("steady"))
    crashing_stage = SilverStage(received.stream, warehouse.silver)
    for _ in received:
        run_available(baseline_stage)
        assert run_until_crash(crashing_stage)
    run_available(crashing_stage)
    assert row_multiset(crashing_stage.table.read()) == row_multiset(
        baseline_stage.table.read()
    )


def test_open_kpi_windows_survive_crashes(clean, warehouse, awkward_dir):
    crash_and_recover_each_batch(
        clean, kpi_stage(clean.stream, warehouse.kpi, Rules(exact_counts=True))
    )
    assert_matches(warehouse.kpi.read(), awkward_dir, "kpi_late_data_stream")


def test_replayed_batch_does_not_double_count_sales(
    spark, clean, warehouse, awkward_dir
):
    stock_df = raw.stock_levels(spark, awkward_dir)
    stage = StockStatusStage(clean.stream, stock_df, warehouse)
    crash_and_recover_each_batch(clean, stage)
    assert_matches(stage.status.read(), awkward_dir, "stock_status")


def test_merge_recovers_from_crash_between_writes(
    clean, warehouse, awkward_dir, monkeypatch
):
    def fail_upsert(df, batch_id):
        raise OSError("the store is down")

    stage = CorrectedKpiStage(clean.stream, warehouse)
    for _ in clean:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the store is down"
        ):
            patch.setattr(stage.kpis, "upsert", fail_upsert)
            run_available(stage)
        run_available(stage)
    assert_matches(stage.kpis.read(), awkward_dir, "kpi_late_merge")


def test_merge_writes_only_affected_rows_and_prunes_partitions(
    clean, warehouse, capsys
):
    stage = CorrectedKpiStage(clean.stream, warehouse)
    clean.feed(stage)
    (n_row_versions,) = stage.kpis.read().selectExpr("sum(n_revisions + 1)").first()
    assert stage.table.head().table_rows == n_row_versions

    stage.entries_beside(stage.ledger.head().version).explain("formatted")
    (partition_filters,) = re.findall(
        r"PartitionFilters: (.+2025.+)", capsys.readouterr().out
    )
    assert re.findall(r"2025-03-(\d\d)", partition_filters) == ["09", "10", "11"]


def test_start_fails_when_checkpoint_is_missing(clean, warehouse):
    stage = reorder_stage(clean.stream, warehouse.reorder)
    next(iter(clean))
    run_available(stage)
    shutil.rmtree(stage.checkpoint.path)
    with pytest.raises(CheckpointMismatchError, match="progress is missing"):
        stage.start()


def test_start_fails_when_table_lacks_checkpointed_batches(received, warehouse):
    next(iter(received))
    run_available(build_bronze_stage(received.stream, warehouse.bronze))
    shutil.rmtree((warehouse.bronze.folder / layout.generation_path(0)).path)
    with pytest.raises(CheckpointMismatchError, match="lacks batches"):
        build_bronze_stage(received.stream, warehouse.bronze).start()


def test_state_store_deduplication_rejects_batch_built_silver(
    spark, received, warehouse, awkward_dir
):
    warehouse.silver.replace(inputs.silver(spark, awkward_dir))
    with pytest.raises(CheckpointMismatchError, match="built in batch"):
        build_silver_stage(
            received.stream, warehouse.silver, Rules(keep_first_arrival=False)
        )


def test_silver_and_gold_reject_incompatible_stream_schemas(received, clean, warehouse):
    SilverStage(received.stream, warehouse.silver)
    widened_df = received.stream.withColumn(
        "quantity", received.stream.quantity.cast("long")
    )
    with pytest.raises(SchemaMismatch, match="'quantity' is bigint"):
        SilverStage(widened_df, warehouse.silver)
    kpi_stage(clean.stream, warehouse.kpi)
    with pytest.raises(SchemaMismatch, match="'stock_code'"):
        reorder_stage(clean.stream, warehouse.kpi)


def test_restart_allows_threshold_changes_but_rejects_window_changes(
    spark, inbox, warehouse
):
    def run_with_rules(rules):
        run_feed(spark, inbox.path, warehouse.folder.path, warehouse.database, rules)

    run_with_rules(Rules())
    run_with_rules(Rules(min_units=24))
    with pytest.raises(RulesChanged, match="kpi_window"):
        run_with_rules(Rules(kpi_window=timedelta(minutes=5)))
