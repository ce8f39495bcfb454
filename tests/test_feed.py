"""Tests for ingesting JSON Lines files into bronze."""

import os
from collections import Counter
from pathlib import Path

import pytest

from tests import brute_force, shop
from tests.results import row_multiset, rows
from tillwatch.plans import bronze
from tillwatch.schemas import EVENT_FIELDS
from tillwatch.sources import json_feed
from tillwatch.sources.files import Folder
from tillwatch.streaming.layers import build_bronze_stage
from tillwatch.streaming.stage import run_available


def test_each_non_blank_line_produces_one_row(spark, data_dir):
    expected = Counter(
        brute_force.parse_feed_events(shop.read_table(data_dir, "feed_lines"))
    )
    assert row_multiset(bronze.bronze_ingest_stream(spark, data_dir)) == expected


def test_schema_evolution_leaves_new_field_null_in_earlier_rows(spark, data_dir):
    lines = shop.read_table(data_dir, "feed_lines")
    first_day = min((line["landed_at"].date() for line in lines), default=None)
    expected = Counter()
    for line in lines:
        if line["json_text"].strip():
            *event, channel = brute_force.parse_feed_event(
                line["json_text"], (*EVENT_FIELDS, "Channel")
            )
            is_first_day = line["landed_at"].date() == first_day
            expected[(1, *event, None) if is_first_day else (2, *event, channel)] += 1
    assert row_multiset(bronze.bronze_schema_evolve(spark, data_dir)) == expected


def test_audit_counts_each_error_type(spark, data_dir):
    def has_cast_failure(event):
        non_null_fields = [
            (key, value) for key, value in event.items() if value is not None
        ]
        return any(
            brute_force.cast_feed_value(key, value) is None
            for key, value in non_null_fields
        )

    expected = Counter()
    feed = shop.read_table(data_dir, "feed_lines")
    for name, lines in brute_force.group_by(feed, lambda row: row["file_name"]).items():
        parsed = [brute_force.parse_json_object(line["json_text"]) for line in lines]
        events = [event for event in parsed if event is not None]
        n_blank = sum(not line["json_text"].strip() for line in lines)
        n_malformed = len(lines) - n_blank - len(events)
        n_with_unknown_fields = sum(
            not event.keys() <= EVENT_FIELDS.keys() for event in events
        )
        n_cast_failures = sum(map(has_cast_failure, events))
        expected[
            name,
            len(lines),
            n_blank,
            len(events),
            n_malformed,
            n_cast_failures,
            n_with_unknown_fields,
        ] += 1
    assert row_multiset(bronze.feed_file_audit(spark, data_dir)) == expected


def test_lineage_records_source_file_with_old_modification_time(
    spark, inbox, warehouse
):
    stage = build_bronze_stage(
        json_feed.stream_json(spark, inbox.path), warehouse.bronze
    )
    inbox.write_text("new.json", '{"InvoiceNo": "1"}\n')
    run_available(stage)
    old_file = Path(inbox.path) / "held back+1%.json"
    old_file.write_text('{"InvoiceNo": "22"}\n')
    os.utime(old_file, (1741392000, 1741392000))
    run_available(stage)

    lineage_df = warehouse.bronze.read().filter("InvoiceNo = '22'")
    file_name_col = json_feed.extract_file_name("source_file")
    assert rows(
        lineage_df.select(file_name_col, "source_file_size", "source_file_modtime")
    ) == [(old_file.name, 20, shop.utc_at("00:00:00"))]


def test_max_files_per_batch_splits_backlog_into_micro_batches(spark, inbox, warehouse):
    for number in range(5):
        inbox.write_text(f"{number}.json", "{}\n")
    events_df = json_feed.stream_json(spark, inbox.path, max_files_per_batch=2)
    run_available(build_bronze_stage(events_df, warehouse.bronze))
    assert rows(warehouse.bronze.history().select("rows_written")) == [
        (None,),
        (2,),
        (2,),
        (1,),
    ]


def test_parser_handles_unusual_timestamps_overflow_and_trailing_content(spark):
    # Synthetic test data: these lines are intentionally unusual or malformed.
    times = {
        "20250308T100030Z": shop.utc_at("10:00:30"),
        "20250308T1530+0530": shop.utc_at("10:00:00"),
        "20250308": shop.utc_at("00:00:00"),
        "2025-03-08T10:00:30,25": shop.utc_at("10:00:30.250"),
        "2025-03-08T09-01": shop.utc_at("10:00:00"),
        "2025-03-08T10:": None,
    }
    cases = {
        f'{{"InvoiceNo":"1","InvoiceDate":"{t}"}}': ("1", times[t], None) for t in times
    }
    cases['{"InvoiceNo":"1","UnitPrice":1e999}'] = ("1", None, None)
    for suffix in (',"x":1', ',"complete":true}', ',{"x":1}', "] "):
        cases['{"InvoiceNo":"1"}' + suffix] = (None, None, None)
    events_df = json_feed.parse_lines(
        spark.createDataFrame(zip(cases), "line string"), "line"
    )
    assert rows(events_df.select("InvoiceNo", "InvoiceDate", "UnitPrice")) == list(
        cases.values()
    )


def test_named_files_land_in_single_directory(spark, inbox):
    lines_df = spark.range(200).selectExpr(
        "string(id % 100) AS file_name", "'{}' AS json_text"
    )
    json_feed.land_named_files(lines_df, inbox)
    (delivery_dir,) = Path(inbox.path).glob("delivery-*")
    assert [path.read_text() for path in delivery_dir.iterdir()] == ["{}\n{}\n"] * 100


@pytest.mark.parametrize("is_mounted", [True, False])
def test_lineage_preserves_special_file_names_on_local_and_remote_storage(
    spark, tmp_path, monkeypatch, is_mounted
):
    # Synthetic test data: these file names are intentional edge cases.
    names = [
        "",
        ".a",
        "_a",
        "a b",
        "a+b",
        "a%20b",
        "../a",
        "*",
        "é:[1]",
        "a._COPYING_",
        "a.landed",
    ]
    feed = [
        (name, shop.utc_at("10:00"), text) for name in names for text in ("é", "", "é")
    ]
    monkeypatch.setattr(bronze, "_FILES_PER_BATCH", 4)
    if not is_mounted:
        monkeypatch.setattr(Folder, "uri", lambda folder: f"hdfs://store{folder.path}")
    lineage_df = bronze.bronze_file_lineage(
        spark, shop.write_tables(tmp_path, feed=feed)
    )
    assert row_multiset(lineage_df) == Counter((name, 7, 2) for name in names)
