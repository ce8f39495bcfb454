"""Tests for streaming table reads and date-partitioned tables."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.results import row_multiset, rows
from tillwatch.sources import layout
from tillwatch.sources.table import RowsExpired
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.drill import run_until_crash
from tillwatch.streaming.stage import Stage, run_available


@pytest.fixture
def sales(warehouse):
    return warehouse.table("sales", dated_by="time")


@pytest.fixture
def on_days(spark):
    """Return a factory that builds one row per given day of March 2025, with sequential IDs across calls."""
    generated_rows = []

    def make_df(*days):
        values = [
            f"({n}, timestamp'2025-03-{d} 00:30:00Z')"
            for n, d in enumerate(days, len(generated_rows))
        ]
        generated_rows.extend(values)
        return spark.sql(f"VALUES {', '.join(values)} AS t(id, time)")

    return make_df


def make_passthrough_stage(source, sink):
    return Stage(source.read_stream(sink), sink)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_by_date_prunes_partitions(spark, sales, on_days, capsys):
    sales.append(on_days(7, 8))
    sales.append(on_days(8, 9))
    march_8_df = sales.read(days=[date(2025, 3, 8)])
    march_8_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*2025-03-08", capsys.readouterr().out)
    assert march_8_df.columns == ["id", "time"] and ids(march_8_df) == [1, 2]
    parquet_file = pq.ParquetFile(next(Path(sales.folder.path).rglob("*.parquet")))
    assert parquet_file.metadata.row_group(0).column(1).statistics.has_min_max
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_compaction_skips_unchanged_partitions(spark, warehouse, sales, on_days):
    def get_partition_files(day):
        return {
            path for path in sales.read().inputFiles() if f"=2025-03-0{day}" in path
        }

    sales.append(on_days(6, 7, 7, 8))
    sales.compact()
    warehouse.register(sales)
    compacted_files = get_partition_files(6) | get_partition_files(7)
    for days in ([8, 9], [9], []):
        for day in days * 2:
            sales.append(on_days(day))
        commit = sales.compact()
        sales.discard_replaced()
        assert (
            commit.rows_written
            == sales.read([f"2025-03-0{day}" for day in days]).count()
        )
        assert (
            get_partition_files(6) | get_partition_files(7) == compacted_files
            and sales.file_count() == 4
        )
        assert (
            ids(spark.table(sales.name))
            == ids(sales.read())
            == list(range(commit.table_rows))
        )
    assert len(list(Path(sales.folder.path).rglob("*.parquet"))) == 4
    assert sales.history().count() == commit.version + 1


def test_discard_replaced_keeps_files_from_earlier_runs(
    spark, warehouse, sales, on_days
):
    sales.append(on_days(7))
    reopened = Warehouse(spark, warehouse.folder.path).table("sales")
    reopened.compact()
    reopened.discard_replaced()
    assert len(list(Path(sales.folder.path).rglob("*.parquet"))) == 2


def test_existing_and_new_readers_receive_each_row_exactly_once(
    warehouse, sales, on_days
):
    def run_readers(*names):
        run_available(
            *(make_passthrough_stage(sales, warehouse.table(name)) for name in names)
        )

    sales.replace(on_days(6, 7))
    assert run_until_crash(make_passthrough_stage(sales, warehouse.table("crashed")))
    sales.append(on_days(7, 8))
    run_readers("steady")
    sales.append(on_days(8))
    sales.compact()
    run_readers("steady", "crashed")
    sales.discard_replaced()
    sales.append(on_days(9))
    run_readers("new", "steady")
    sales.append(on_days(6))
    run_readers("new", "steady", "crashed")
    for name in ("new", "steady", "crashed"):
        assert ids(warehouse.table(name).read()) == list(range(7))


def test_reader_lists_only_files_added_since_last_run(warehouse, sales, on_days):
    reader = warehouse.table("reader")
    sales.append(on_days(7))
    run_available(make_passthrough_stage(sales, reader))
    sales.append(on_days(8))
    stage_without_checkpoint = Stage(
        sales.read_stream(reader), warehouse.table("listed")
    )
    run_available(stage_without_checkpoint)
    assert ids(stage_without_checkpoint.table.read()) == [1]


@pytest.mark.parametrize("version", [0, 8, 9, 99, 109, 120])
def test_loads_after_glob_matches_exactly_the_later_versions(inbox, version):
    for number in range(121):
        Path(inbox.path, layout.version_path(0, number)).mkdir(parents=True)
    matched = inbox.names(layout.loads_after_glob(0, version))
    assert [int(name.partition("=")[2]) for name in matched] == list(
        range(version + 1, 121)
    )
    assert (
        inbox.last_in_series(lambda number: layout.version_path(0, number), version)
        == 120
    )


@pytest.mark.parametrize("loss", ["replaced", "removed unread"])
def test_read_stream_fails_on_data_loss(warehouse, sales, on_days, loss):
    reader = warehouse.table("reader")
    sales.append(on_days(7))
    run_available(make_passthrough_stage(sales, reader))
    if loss == "replaced":
        sales.replace(on_days(8))
    else:
        sales.append(on_days(8))
        sales.compact()
        sales.discard_replaced()
    with pytest.raises(RowsExpired, match=loss):
        make_passthrough_stage(sales, reader)


def test_registered_table_reflects_every_write(spark, warehouse, sales, on_days):
    sales.append(on_days(7))
    warehouse.register(sales)
    for n_rows in (1, 2):
        assert rows(spark.sql(f"SELECT count(*) FROM {sales.name}")) == [(n_rows,)]
        sales.append(on_days(8))
    assert row_multiset(sales.read_by_version().select("id", "version")) == Counter(
        [(0, 1), (1, 2), (2, 3)]
    )
