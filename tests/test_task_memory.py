"""Tests that the number of rows each task sorts or aggregates does not grow with table size."""

from datetime import timedelta

import pytest

from tests import shop
from tests.results import row_multiset, rows
from tests.shop import utc_at, make_order_line
from tillwatch import session
from tillwatch.plans import bronze, silver

LINES = [
    make_order_line(str(n), "A", utc_at("00:00") + timedelta(minutes=n))
    for n in range(2 * 1440)
]


@pytest.fixture
def stages(spark):
    """Provide a function that returns metrics for the Spark stages run since its last call."""
    sc, seen_stage_ids = spark.sparkContext, set()

    def get_new_stages():
        scala_sc = sc._jsc.sc()
        scala_sc.listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stage_iter = (
            scala_sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        new_stages = []
        while (
            stage_iter.hasNext()
            and (stage := stage_iter.next()).stageId() not in seen_stage_ids
        ):
            new_stages.append(stage)
        seen_stage_ids.update(stage.stageId() for stage in new_stages)
        return new_stages

    get_new_stages()
    return get_new_stages


def get_write_stage_peak_memory(stages):
    return [stage.peakExecutionMemory() for stage in stages() if stage.outputRecords()]


def test_feed_and_bronze_writes_do_not_buffer_rows(spark, tmp_path, stages):
    history_df = bronze.load_history(spark, shop.write_tables(tmp_path, LINES))
    assert get_write_stage_peak_memory(stages) == [0, 0, 0]
    assert rows(history_df.select("table_rows")) == [(0,), (1440,), (2880,)]


@pytest.mark.parametrize("n_lines", [1440, 2880])
def test_duplicate_check_scales_tasks_with_key_count(
    spark, tmp_path, stages, monkeypatch, n_lines
):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    data_dir = shop.write_tables(tmp_path, [*LINES[:n_lines], LINES[5]])
    original_conf = spark.conf.getAll
    assert rows(silver.duplicate_keys(spark, data_dir)) == [("5", "A", 2)]
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages())
        <= 100
    )
    assert spark.conf.getAll == original_conf


def test_compaction_writes_do_not_buffer_rows(bronze_of, warehouse, stages):
    events_df = bronze_of(LINES)
    warehouse.bronze.append(events_df.repartition(6, "invoice_no"))
    warehouse.bronze.compact()
    assert get_write_stage_peak_memory(stages) == [0, 0]
    assert warehouse.bronze.file_count() == 2
    assert row_multiset(warehouse.bronze.read()) == row_multiset(events_df)
