"""Tests for table schema validation, history, replacement and compaction."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from tests.results import row_multiset, rows
from tillwatch.schemas import SchemaMismatch
from tillwatch.sources import keyed_table
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers")


def numbers(spark, start, end):
    return spark.range(start, end).withColumn("name", col("id").cast("string"))


def test_history_has_a_version_for_every_write(spark, table, warehouse):
    table.append(numbers(spark, 0, 3), notes={"largest": F.max("id")})
    table.append(numbers(spark, 3, 3))
    table.append(numbers(spark, 3, 5).select("name", "id"), batch_id=0)
    table.compact()

    reopened = Warehouse(spark, warehouse.folder.path).table("numbers")
    history_df = reopened.history()
    assert rows(
        history_df.select("version", "operation", "rows_written", "table_rows")
    ) == [
        (0, "CREATE TABLE", None, 0),
        (1, "WRITE", 3, 3),
        (2, "WRITE", 0, 3),
        (3, "STREAMING UPDATE", 2, 5),
        (4, "OPTIMIZE", 5, 5),
    ]
    commit_times = rows(history_df.select("committed_at"))
    assert commit_times == sorted(set(commit_times))
    assert reopened.commit(1).notes == {"largest": "2"}
    assert row_multiset(reopened.read()) == row_multiset(numbers(spark, 0, 5))


@pytest.mark.parametrize(
    "columns, offender",
    [
        (["id", "name", "1 as extra"], "extra"),
        (["id"], "name"),
        (["int(id) as id", "name"], "id"),
    ],
)
def test_schema_mismatch_reports_column_and_leaves_table_unchanged(
    spark, table, columns, offender
):
    initial_commit = table.append(numbers(spark, 0, 3))
    with pytest.raises(SchemaMismatch, match=f"column '{offender}'"):
        table.append(numbers(spark, 3, 6).selectExpr(*columns))
    assert (table.head(), table.read().count()) == (initial_commit, 3)


def test_schema_evolution_adds_column_without_rewriting_files(spark, table, warehouse):
    table.append(numbers(spark, 0, 1))
    original_files = set(warehouse.register(table).inputFiles())
    evolved_df = numbers(spark, 1, 2).select("id", lit("web").alias("channel"), "name")
    table.prepare(evolved_df.schema, evolve=True)
    table.append(evolved_df)

    assert sorted(rows(warehouse.register(table))) == [(0, "0", None), (1, "1", "web")]
    assert original_files < set(table.read().inputFiles())
    with pytest.raises(SchemaMismatch, match="'id' is string"):
        table.prepare(evolved_df.withColumn("id", col("name")).schema, evolve=True)


def test_failed_write_is_rolled_back(spark, table):
    initial_commit = table.append(numbers(spark, 0, 3))
    failing_df = (
        numbers(spark, 0, 80).coalesce(1).filter(assert_true(col("id") < 79).isNull())
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df)
    assert (table.head(), table.read().count()) == (initial_commit, 3)
    assert not list(Path(table.folder.path).glob("_drafts/*"))


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append(numbers(spark, 0, 2), batch_id)
    assert (table.head().version, table.read().count()) == (2, 4)


def test_snapshots_stay_isolated_when_combined_in_one_query(spark, table):
    snapshot_counts = []
    for write in (table.append, table.append, table.replace):
        write(numbers(spark, 0, 3 + len(snapshot_counts)))
        snapshot_counts.append(table.read().groupBy().count())
    assert rows(
        snapshot_counts[0].union(snapshot_counts[1]).union(snapshot_counts[2])
    ) == [(3,), (7,), (5,)]


def test_republishing_overwrites_registered_table(spark, warehouse):
    for n_rows in (5, 2):
        warehouse.publish("numbers", numbers(spark, 0, n_rows))
        assert rows(
            spark.sql(f"SELECT count(*) FROM {warehouse.database}.numbers")
        ) == [(n_rows,)]


def test_streaming_sink_table_cannot_be_replaced(spark, table):
    table.append(numbers(spark, 0, 2), batch_id=0)
    with pytest.raises(RuntimeError, match="fed by a stream"):
        table.replace(numbers(spark, 0, 1))


def test_compaction_reduces_file_count_and_preserves_rows(spark, table):
    table.append(numbers(spark, 0, 100).coalesce(1).repartition(20))
    assert table.file_count() >= 20
    for _ in range(2):
        table.compact()
        assert table.file_count() == 1
        assert row_multiset(table.read()) == row_multiset(numbers(spark, 0, 100))


def test_compaction_aborts_if_rows_are_missing(spark, table):
    initial_commit = table.append(numbers(spark, 0, 100).repartition(2))
    next(Path(table.folder.path).rglob("*.parquet")).unlink()
    with pytest.raises(RuntimeError, match="instead of 100"):
        table.compact()
    assert table.head() == initial_commit


def test_missing_table_error_includes_location(table):
    with pytest.raises(FileNotFoundError, match="numbers"):
        table.read()


def test_upsert_affects_only_incoming_keys(spark, table):
    keyed = KeyedTable(table, ["key"])
    keyed.upsert(spark.sql("VALUES ('a', 1), ('b', 1), (NULL, 1) AS t(key, value)"), 0)
    keyed.upsert(spark.sql("VALUES ('c', 2), ('b', 2), (NULL, 2) AS t(key, value)"), 1)
    keyed.upsert(spark.sql("VALUES ('a', 9) AS t(key, value)"), 1)
    assert set(rows(keyed.read())) == {("a", 1), ("b", 2), ("c", 2), (None, 2)}
    table.compact()
    assert keyed.read().count() == 4


def test_commit_is_rejected_after_concurrent_write(spark, table, monkeypatch):
    table.append(numbers(spark, 0, 3))
    original_file_count = table.file_count

    def simulate_concurrent_append():
        table.append(numbers(spark, 3, 3))
        return original_file_count()

    monkeypatch.setattr(table, "file_count", simulate_concurrent_append)
    with pytest.raises(RuntimeError, match="another writer"):
        table.compact()
    assert table.head().operation == "WRITE"


def test_auto_compaction_removes_superseded_row_versions(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MIN_UPSERTS_PER_COMPACTION", 3)
    keyed = KeyedTable(table, ["id"])
    for batch_id in range(4):
        keyed.upsert(
            spark.range(4 - batch_id).withColumn("value", lit(batch_id)), batch_id
        )
    assert sorted(rows(keyed.read())) == [(0, 3), (1, 2), (2, 1), (3, 0)]
    assert table.head().table_rows == 5
