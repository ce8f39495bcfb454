"""Tests for reading, backfilling and replaying historical CSV data."""

import json
import logging
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests import brute_force, shop
from tests.results import row_multiset, rows
from tillwatch import jobs
from tillwatch.plans import history, runs
from tillwatch.schemas import EVENT_FIELDS, SchemaMismatch
from tillwatch.sources import csv_history, raw
from tillwatch.sources.files import Folder
from tillwatch.sources.json_feed import FeedExport


def test_csv_read_preserves_raw_records(spark, data_dir):
    expected = Counter(brute_force.read_csv_records(data_dir))
    assert row_multiset(history.history_csv_validate(spark, data_dir)) == expected


def test_typed_load_nulls_only_invalid_fields(spark, data_dir):
    expected = Counter(brute_force.read_typed_records(data_dir))
    assert row_multiset(history.history_typed_load(spark, data_dir)) == expected


def test_landed_files_have_headers_and_preserve_bytes(spark, awkward_dir, tmp_path):
    lines_df = raw.history_lines(spark, awkward_dir).repartition(5)
    landing_folder = csv_history.land_csv(lines_df, Folder(spark, str(tmp_path)))

    files = [
        path.read_bytes().split(b"\n")[:-1]
        for path in Path(landing_folder.path).glob("part-*")
    ]
    header = csv_history.HEADER.encode()
    assert [content[0] for content in files] == [header] * 5
    written_lines = Counter(
        line for content in files for line in content if line != header
    )
    source_lines = [
        row["csv_bytes"] for row in shop.read_table(awkward_dir, "history_lines")
    ]
    assert written_lines == Counter(line for line in source_lines if line != header)


def test_validation_logs_record_count_columns_and_preview(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "tillwatch"):
        history.history_csv_validate(spark, sample_dir)
    assert f"{len(brute_force.read_csv_records(sample_dir))} records" in caplog.text
    assert str(list(EVENT_FIELDS)) in caplog.text
    assert caplog.text.count("preview:") == 5


def test_validation_rejects_unexpected_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text("Invoice,Code\n1,A\n")
    with pytest.raises(SchemaMismatch, match="Code"):
        csv_history.validate_csv(spark, str(tmp_path))


def test_validation_checks_the_header_of_every_file(spark, tmp_path):
    # Synthetic test data: the second file swaps the Quantity and UnitPrice columns.
    swapped_header = "InvoiceNo,StockCode,Description,UnitPrice,InvoiceDate,Quantity,CustomerID,Country"
    (tmp_path / "1.csv").write_text(csv_history.HEADER + "\n1,A,MUG,2,,1.5,,UK" * 9)
    (tmp_path / "2.csv").write_text(f"{swapped_header}\n2,A,MUG,1.5,,2,,UK")
    with pytest.raises(SchemaMismatch, match="2.csv"):
        csv_history.validate_csv(spark, str(tmp_path))


def test_unbalanced_quote_does_not_affect_other_lines(spark, tmp_path):
    # Synthetic test data: the first two lines are intentionally malformed.
    data_dir = shop.write_tables(
        tmp_path, history=['1,A,"OPEN,2', '2,B,SO"SO,3', "3,C,FINE,4"]
    )
    records = rows(history.history_csv_validate(spark, data_dir))
    assert len(records) == 3
    assert ("3", "C", "FINE", "4", None, None, None, None) in records


def test_backfill_computes_daily_kpis_and_is_idempotent(spark, data_dir, warehouse):
    records = [
        brute_force.named(record) for record in brute_force.read_typed_records(data_dir)
    ]
    valid_lines = brute_force.deduplicate_valid_lines(records)
    daily_groups = brute_force.group_by(
        valid_lines,
        lambda row: (
            row["invoice_date"].date(),
            row["country"],
            row["customer_id"] is None,
        ),
    )
    expected = Counter()
    for group_key, lines in daily_groups.items():
        orders = len({line["invoice_no"] for line in lines})
        units = sum(line["quantity"] for line in lines)
        expected[
            (*group_key, orders, len(lines), brute_force.total_revenue(lines), units)
        ] += 1

    assert row_multiset(history.history_backfill(spark, data_dir)) == expected
    for _ in range(2):
        assert (
            row_multiset(
                jobs.backfill_history(raw.history_lines(spark, data_dir), warehouse)
            )
            == expected
        )
    assert spark.table(f"{warehouse.database}.history_silver").count() == len(
        valid_lines
    )


def test_export_batches_all_records_with_replay_timestamps(spark, data_dir):
    records = brute_force.read_typed_records(data_dir)
    exported = rows(history.history_replay_export(spark, data_dir))

    expected_without_dates = Counter(record[:4] + record[5:] for record in records)
    assert Counter(row[1:5] + row[6:] for row in exported) == expected_without_dates
    assert sorted(row[0] for row in exported) == [
        i // 50 + 1 for i in range(len(records))
    ]
    for row in exported:
        assert row[5] == datetime(2025, 1, 1) + timedelta(seconds=5 * (row[0] - 1))


def test_export_writes_one_json_lines_file_per_batch(spark, awkward_dir, tmp_path):
    export = FeedExport(Folder(spark, str(tmp_path)))
    jobs.export_replay(raw.history_lines(spark, awkward_dir), export)

    files = sorted(Path(export.current().path).glob("*.json"))
    n_records = len(brute_force.read_csv_records(awkward_dir))
    assert [path.read_bytes().count(b"\n") for path in files] == [50, n_records - 50]
    events = [json.loads(text) for text in files[0].read_bytes().splitlines()]
    assert all(list(event) == list(EVENT_FIELDS) for event in events)
    assert {type(event["CustomerID"]) for event in events} == {int, type(None)}
    assert {event["InvoiceDate"] for event in events} == {"2025-01-01T00:00:00.000Z"}


def test_export_overwrites_on_rerun_and_is_independent_of_partitioning(
    spark, sample_dir, tmp_path
):
    export = FeedExport(Folder(spark, str(tmp_path)))
    lines_df = raw.history_lines(spark, sample_dir)
    first_result = row_multiset(jobs.export_replay(lines_df, export))

    assert (
        row_multiset(jobs.export_replay(lines_df.repartition(7), export))
        == first_result
    )
    assert row_multiset(jobs.export_replay(lines_df, export, seed=7)) != first_result
    assert jobs.export_replay(lines_df, export, max_batches=2).count() == 100
    assert spark.read.json(export.current().path).count() == 100


def test_replayed_export_produces_expected_layer_totals(spark, sample_dir):
    events = [row[1:] for row in rows(history.history_replay_export(spark, sample_dir))]
    expected = brute_force.compute_layer_totals(events)
    assert row_multiset(runs.history_replay_run(spark, sample_dir)) == expected
