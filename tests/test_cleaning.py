"""Tests for data quality rules, deduplication and line pricing."""

import pytest
from pyspark.sql.functions import col, count, lit

from tests.results import row_multiset, rows
from tests.shop import utc_at, make_order_line
from tillwatch import jobs
from tillwatch.functions import money
from tillwatch.operators import cleaning, quality
from tillwatch.sources import raw
from tillwatch.streaming.stage import Stage, run_available

RULE_CASES = [
    (
        cleaning.drop_cancellations,
        "invoice_no",
        ["1", "", "c1", " C1"],
        ["C1", "C", None],
    ),
    (cleaning.keep_positive_quantity, "quantity", [1], [0, -1, None]),
    (
        cleaning.keep_positive_price,
        "unit_price",
        [0.001],
        [0.0, -1.0, float("nan"), None],
    ),
    (cleaning.require_stock_code, "stock_code", [" A ", "\t"], ["", "  ", None]),
    (cleaning.require_event_time, "invoice_date", [utc_at("10:00")], [None]),
]


@pytest.mark.parametrize("rule, name, kept, dropped", RULE_CASES)
def test_each_rule_drops_only_invalid_values(bronze_of, rule, name, kept, dropped):
    bronze = bronze_of(
        [make_order_line("1", "A") | {name: value} for value in kept + dropped]
    )
    valid_df = rule(cleaning.with_event_time(bronze)).select(name)
    assert sorted(rows(valid_df)) == sorted((value,) for value in kept)


def test_drops_only_rows_with_unparseable_timestamps(bronze_of):
    timestamps = {"1": "2025-03-09T02:30:00", "2": "2025-02-30T10:00:00", "3": "soon"}
    bronze = bronze_of(
        [
            make_order_line(invoice, "A", description=text)
            for invoice, text in timestamps.items()
        ]
    )
    silver = cleaning.clean_orders(
        bronze.withColumn("invoice_date", col("description"))
    )
    assert rows(silver.select("invoice_no", "event_time")) == [
        ("1", utc_at("02:30", 9))
    ]


def test_deduplication_keeps_first_valid_arrival(silver_of):
    silver = silver_of(
        [
            make_order_line("1", "A", quantity=0),
            make_order_line("1", "A", quantity=5, customer_id=None, country=None),
            make_order_line("1", "A", "09:00:00", quantity=1),
        ]
    )
    result_df = silver.select("quantity", "customer_id", "is_guest", "country")
    assert rows(result_df) == [(5, "GUEST", True, None)]


def test_deduplication_without_arrival_ids_orders_by_ingest_time_then_values(bronze_of):
    first_load = {"ingested_at": utc_at("11:00")}
    second_load = {"ingested_at": utc_at("12:00")}
    lines = [
        make_order_line("1", "A", "09:00:00", 1, **second_load),
        make_order_line("1", "A", "10:00:00", 3, **first_load),
        make_order_line("1", "A", "10:00:00", 2, **first_load),
    ]
    bronze = bronze_of(lines).drop("arrival_id")
    for input_df in (bronze, cleaning.with_arrival_id(bronze)):
        assert rows(cleaning.clean_orders(input_df).select("quantity")) == [(2,)]


def test_amounts_use_decimal_half_up_rounding(silver_of):
    prices = {
        1.005: 1.01,
        2.675: 2.68,
        0.125: 0.13,
        0.004: 0.0,
        0.005: 0.01,
        1.0049: 1.0,
    }
    silver = silver_of(
        [make_order_line(str(price), "A", price=price) for price in prices]
    )
    assert dict(rows(silver.select("unit_price", "total_amount"))) == prices


def test_sums_and_ratios_are_exact_to_the_cent(spark):
    total_df = spark.range(1000).agg(money.total(lit(0.1)))
    assert rows(total_df) == [(100.0,)]
    ratios_df = spark.range(1).select(
        money.average(lit(2.01), lit(2)),
        money.average(lit(1.0), lit(0)),
        money.percent(lit(201), lit(20000)),
        money.percent(lit(1), lit(-5)),
        money.difference(lit(0.3), lit(0.1)),
    )
    assert rows(ratios_df) == [(1.01, None, 1.01, None, 0.2)]


def test_extreme_prices_do_not_fail_aggregation(silver_of):
    silver = silver_of(
        [
            make_order_line("1", "A", price=1e300),
            make_order_line("2", "A", price=float("inf")),
        ]
    )
    assert rows(silver.agg(money.average(money.total("total_amount"), count("*")))) == [
        (float("inf"),)
    ]


@pytest.mark.parametrize("probe_rows", [1, 3, 64])
def test_latest_sale_time_ignores_newer_duplicates(bronze_of, probe_rows):
    originals = [make_order_line(str(n), "A", "09:00:00") for n in range(5)] + [
        make_order_line("x", "A", "10:00:00")
    ]
    duplicates = [make_order_line(str(n), "A", f"11:00:0{n}") for n in range(5)]
    latest = cleaning.latest_sale_time(bronze_of(originals + duplicates), probe_rows)
    assert latest.isoformat() == "2025-03-08T10:00:00+00:00"


def test_streaming_and_batch_cleaning_produce_same_keys(spark, awkward_dir, warehouse):
    stream_df = cleaning.clean_orders(raw.stream_order_events(spark, awkward_dir))
    run_available(Stage(stream_df, warehouse.silver))
    batch_df = cleaning.clean_orders(raw.order_events(spark, awkward_dir))
    key_columns = ["invoice_no", "stock_code"]
    assert row_multiset(warehouse.silver.read().select(key_columns)) == row_multiset(
        batch_df.select(key_columns)
    )


def test_uniqueness_check_raises_on_duplicates(silver_of):
    silver = silver_of([make_order_line("1", "A")])
    jobs.check_unique_lines(silver)
    with pytest.raises(jobs.DataQualityError):
        jobs.check_unique_lines(silver.union(silver))


def test_silver_and_quarantine_reconcile_with_bronze_after_rerun(
    spark, awkward_dir, warehouse
):
    bronze = raw.order_events(spark, awkward_dir)
    for _ in range(2):
        silver = jobs.rebuild_silver(bronze, warehouse)
        rejected_df = jobs.quarantine_rejects(bronze, warehouse)
    assert silver.count() + rejected_df.count() == bronze.count()
    assert row_multiset(rejected_df.select(bronze.columns)) <= row_multiset(bronze)


def test_quarantine_check_raises_on_missing_row(
    spark, awkward_dir, warehouse, monkeypatch
):
    rejected_lines = quality.rejected_lines
    monkeypatch.setattr(
        quality, "rejected_lines", lambda *args: rejected_lines(*args).offset(1)
    )
    with pytest.raises(jobs.DataQualityError):
        jobs.quarantine_rejects(raw.order_events(spark, awkward_dir), warehouse)
