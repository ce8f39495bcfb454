"""Tests that deduplication runs only on order lines that share a key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.results import rows
from tests.shop import make_order_line
from tillwatch import jobs
from tillwatch.operators import cleaning, quality
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.layers import run_layers

LINES = [
    *(make_order_line(str(number), "A") for number in range(50)),
    make_order_line("7", "A"),
    make_order_line(None, "A"),
]


@pytest.fixture
def compared(monkeypatch):
    """Record the input row count of each `dedup_lines` call."""
    counts, dedup_lines = [], cleaning.dedup_lines

    def count_and_deduplicate(lines):
        counts.append(lines.count())
        return dedup_lines(lines)

    monkeypatch.setattr(cleaning, "dedup_lines", count_and_deduplicate)
    return counts


def test_stream_deduplicates_only_rows_with_duplicate_keys(
    bronze_of, warehouse, compared
):
    deliveries = Deliveries.daily(bronze_of(LINES), "ingested_at")
    for _ in deliveries:
        run_layers(deliveries.stream, warehouse, ["bronze", "silver"])
    assert compared == [2]
    assert rows(jobs.audit_quarantine(warehouse)) == [
        ("duplicate", 1),
        ("missing_invoice", 1),
    ]


@pytest.mark.parametrize("trouble", [None, "equal hashes", "too many to broadcast"])
def test_every_row_is_either_valid_or_rejected(spark, bronze_of, monkeypatch, trouble):
    if trouble == "equal hashes":
        monkeypatch.setattr(F, "xxhash64", lambda *keys: length(keys[0]))
    elif trouble:
        monkeypatch.setattr(quality, "MAX_BROADCAST_HASHES", 0)
    bronze_df = bronze_of(LINES)
    bronze_df = bronze_df.union(bronze_df.filter("invoice_no = '8'"))
    seen_keys_df = spark.sql(
        "VALUES ('9', 'A'), ('9', 'A'), ('1', 'B') AS t(invoice_no, stock_code)"
    )
    with quality.kept_and_dropped(
        bronze_df, col("invoice_no") == "6", seen_keys_df
    ) as (valid_df, rejected_df):
        assert sorted(rows(valid_df.select("arrival_id"))) == [
            (7 * number,) for number in range(50) if number not in (6, 9)
        ]
        assert rows(
            rejected_df.orderBy("invoice_no").select("invoice_no", "reason")
        ) == [
            (None, "missing_invoice"),
            ("6", "late"),
            ("7", "duplicate"),
            ("8", "duplicate"),
            ("9", "duplicate"),
        ]


def test_rebuild_deduplicates_only_rows_with_duplicate_keys(
    bronze_of, warehouse, compared
):
    jobs.rebuild_warehouse(bronze_of(LINES), warehouse)
    assert compared == [2]
    assert rows(jobs.audit_quarantine(warehouse)) == [
        ("duplicate", 1),
        ("missing_invoice", 1),
    ]
