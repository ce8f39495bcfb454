"""End-to-end CLI tests, from CSV input to printed reports."""

import pytest

from tests import shop
from tests.results import row_multiset
from tillwatch.cli import main
from tillwatch.plans import history
from tillwatch.reports import REPORTS
from tillwatch.session import settings
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def tillwatch(spark):
    """Return a CLI runner that uses the test session and restores its time zone afterwards."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")

    def run(*args):
        main(["--database", "cli_test", *map(str, args)])
        spark.conf.set("spark.sql.session.timeZone", original_time_zone)

    return run


@pytest.fixture(scope="module")
def csv_file(sample_dir, tmp_path_factory):
    lines = sorted(
        shop.read_table(sample_dir, "history_lines"), key=lambda row: row["line_id"]
    )
    path = tmp_path_factory.mktemp("csv") / "orders.csv"
    path.write_bytes(b"\r\n".join(row["csv_bytes"] for row in lines))
    return path


@pytest.fixture(scope="module")
def feed(tillwatch, csv_file, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    tillwatch(
        "export", csv_file, export_dir, "--batch-size", 5, "--start", "2025-06-01T08:00"
    )
    return export_dir / "export-1"


@pytest.fixture(scope="module")
def root(tillwatch, feed, sample_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    tillwatch("run", feed, root)
    for command in ("publish", "upsert"):
        tillwatch(command, root, "--stock", f"{sample_dir}/stock_levels.parquet")
    return root


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_streamed_tables(tillwatch, root, name, capsys):
    tillwatch("report", root, name)
    assert capsys.readouterr().out.startswith("+-")


def test_upserted_tables_can_be_read_by_name(spark, root):
    live_df, published_df = map(
        spark.table, ("cli_test.live_stock_current", "cli_test.stock_status")
    )
    assert row_multiset(live_df) == row_multiset(published_df)
    line_count = spark.sql(
        "SELECT sum(n_lines) FROM cli_test.corrected_kpis_current"
    ).first()[0]
    assert line_count == Warehouse(spark, str(root)).silver.head().table_rows


def test_compaction_appears_in_table_history(tillwatch, root, capsys):
    tillwatch("compact", root, "bronze")
    tillwatch("history", root, "bronze")
    assert "OPTIMIZE" in capsys.readouterr().out


def test_rebuild_and_watch_match_run_output(spark, tillwatch, feed, root, tmp_path):
    tillwatch("rebuild", root, tmp_path / "rebuilt")
    tillwatch("watch", feed, tmp_path / "watched", "--interval", 0.2, "--seconds", 0)
    expected = row_multiset(Warehouse(spark, str(root)).reorder.read())
    assert expected
    for name in ("rebuilt", "watched"):
        assert (
            row_multiset(Warehouse(spark, str(tmp_path / name)).reorder.read())
            == expected
        )


def test_upsert_includes_rows_written_by_rebuild(
    spark, tillwatch, root, sample_dir, tmp_path
):
    tillwatch("--database", "cli_rebuilt", "rebuild", root, tmp_path)
    stock_path = f"{sample_dir}/stock_levels.parquet"
    tillwatch("--database", "cli_rebuilt", "upsert", tmp_path, "--stock", stock_path)
    expected = row_multiset(Warehouse(spark, str(root)).table("stock_status").read())
    assert (
        expected
        and row_multiset(spark.table("cli_rebuilt.live_stock_current")) == expected
    )


def test_layer_option_runs_only_selected_layer(spark, tillwatch, feed, tmp_path):
    tillwatch("--database", "cli_layer", "run", feed, tmp_path, "--layer", "bronze")
    tables = Warehouse(spark, str(tmp_path)).layers
    assert [layer for layer, table in tables.items() if table.head()] == ["bronze"]


def test_export_is_independent_of_csv_path_and_partitioning(
    spark, tillwatch, csv_file, feed, tmp_path
):
    csv_copy = tmp_path / "elsewhere.csv"
    csv_copy.write_bytes(csv_file.read_bytes())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        tillwatch(
            "export",
            csv_copy,
            tmp_path,
            "--batch-size",
            5,
            "--start",
            "2025-06-01T08:00",
        )
    assert row_multiset(spark.read.json(str(tmp_path / "export-1"))) == row_multiset(
        spark.read.json(str(feed))
    )


def test_csv_backfill_matches_history_lines_backfill(
    spark, tillwatch, csv_file, sample_dir, tmp_path
):
    tillwatch("validate", csv_file)
    tillwatch("backfill", csv_file, tmp_path)
    expected = row_multiset(history.history_backfill(spark, sample_dir))
    assert row_multiset(spark.table("cli_test.history_daily_kpis")) == expected


def test_quarantine_count_equals_bronze_minus_silver(spark, tillwatch, root):
    tillwatch("quarantine", root)
    tables = map(Warehouse(spark, str(root)).table, ("bronze", "silver", "quarantine"))
    bronze_count, silver_count, quarantine_count = [
        table.read().count() for table in tables
    ]
    assert 0 < quarantine_count == bronze_count - silver_count


def test_query_command_prints_result(tillwatch, sample_dir, capsys):
    tillwatch("query", sample_dir, "row_count")
    assert (
        str(len(shop.read_table(sample_dir, "order_events"))) in capsys.readouterr().out
    )


def test_rules_file_overrides_fields_windows_and_thresholds(
    spark, tillwatch, inbox, tmp_path
):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        'reorder_window = 10\nmin_orders = 1\nextra_fields = {Channel = "string"}'
    )
    lines = [
        shop.make_order_line("1", "A", "10:00:00", 12),
        shop.make_order_line("2", "A", "10:00:40"),
    ]
    inbox.write_text(
        "a.json", "\n".join(shop.as_json(line, Channel="web") for line in lines)
    )
    tillwatch(
        "--rules",
        rules_path,
        "--database",
        "cli_rules",
        "run",
        inbox.path,
        tmp_path / "shop",
    )
    assert spark.table("cli_rules.bronze").filter("Channel = 'web'").count() == 2
    assert spark.table("cli_rules.reorder_window").filter("is_alert").count() == 1


def test_unknown_rule_is_rejected(tillwatch, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("min_unit = 3")
    with pytest.raises(SystemExit):
        tillwatch("--rules", tmp_path / "rules.toml", "history", tmp_path, "bronze")
    assert "min_unit" in capsys.readouterr().err
