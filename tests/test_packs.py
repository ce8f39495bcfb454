"""Tests that lines in open demand windows are buffered in a few state rows of bounded size."""

from collections import Counter

import pytest

from tests.results import row_multiset
from tests.shop import utc_at, make_order_line
from tillwatch.operators.windows import reorder_window, with_watermark
from tillwatch.rules import Rules
from tillwatch.streaming import packs
from tillwatch.streaming.layers import build_layer_stage, reorder_stage
from tillwatch.streaming.stage import Stage, run_available

OPENING_LINES = [make_order_line("1", f"P{number}", quantity=6) for number in range(60)]
CLOSING_LINES = [
    make_order_line("2", "P0", "10:01:59", 6),
    make_order_line("3", "P0", "10:02:30"),
]
EXPECTED_DEMAND = Counter(
    {(utc_at("10:00"), 1, 6, 15.0, False): 59, (utc_at("10:00"), 2, 12, 30.0, True): 1}
)


def collect_demand(warehouse):
    return row_multiset(
        warehouse.reorder.read().drop("window_end", "stock_code", "country")
    )


@pytest.mark.parametrize("pack_lines, state_rows", [(packs.PACK_LINES, 1), (25, 3)])
def test_state_row_count_scales_with_packs_not_products(
    silver_of, warehouse, monkeypatch, pack_lines, state_rows
):
    monkeypatch.setattr(packs, "PACK_LINES", pack_lines)
    warehouse.silver.append(silver_of(OPENING_LINES).coalesce(1))
    (query,) = run_available(build_layer_stage("reorder", None, warehouse))
    assert query.lastProgress.stateOperators[0].numRowsTotal == state_rows

    warehouse.silver.append(silver_of(CLOSING_LINES))
    run_available(build_layer_stage("reorder", None, warehouse))
    assert collect_demand(warehouse) == EXPECTED_DEMAND


def test_stream_resumes_from_checkpoint_with_per_product_state(silver_of, warehouse):
    warehouse.silver.append(silver_of(OPENING_LINES))
    stream_df = with_watermark(
        warehouse.silver.read_stream(warehouse.reorder), Rules.gold_delay
    )
    run_available(Stage(reorder_window(stream_df), warehouse.reorder))

    warehouse.silver.append(silver_of(CLOSING_LINES))
    run_available(build_layer_stage("reorder", None, warehouse))
    assert collect_demand(warehouse) == EXPECTED_DEMAND


def test_reorder_stage_supports_non_parquet_source(
    spark, silver_of, warehouse, tmp_path
):
    silver_df = silver_of(OPENING_LINES + CLOSING_LINES)
    path = str(tmp_path / "lines")
    silver_df.write.json(path)
    run_available(
        reorder_stage(spark.readStream.json(path, silver_df.schema), warehouse.reorder)
    )
    assert collect_demand(warehouse) == EXPECTED_DEMAND
