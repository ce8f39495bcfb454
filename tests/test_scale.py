"""Tests for query plan properties and settings that affect scalability on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tillwatch.plans import audits, bronze, demand, kpis, sales, silver, stock
from tillwatch.session import default_setting, settings, streaming_settings
from tillwatch.sources.scratch import materialize, scratch_folder, temporary_scratch

BATCH_QUERIES = (
    audits.late_rows_report,
    bronze.feed_file_audit,
    demand.alert_threshold_sweep,
    demand.top_products_by_country,
    kpis.kpi_rollup,
    kpis.revenue_trend_filled,
    sales.total_revenue,
    silver.quality_funnel_daily,
    stock.alerts_with_stock_left,
    stock.stock_band_crossings,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(spark, plan_of, monkeypatch):
    """Return a function that explains each DataFrame a query writes or collects, then its final result."""
    captured_dfs = []

    def spy(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def record(self, *args):
            captured_dfs.append(get_df(self))
            return original(self, *args)

        monkeypatch.setattr(cls, method_name, record)

    spy(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy(type(spark.range(0)), "collect", lambda df: df)

    def explain(query, data_dir, mode="simple"):
        result_df = query(spark, data_dir)
        return [plan_of(df, mode) for df in [*captured_dfs, result_df]]

    return explain


def make_fake_cluster_session(conf, master="yarn"):
    """Return a stub SparkSession with a cluster master and no checkpoint directory on its context."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_no_cross_joins_and_no_python_workers(sample_dir, all_plans, query):
    plan = "".join(all_plans(query, sample_dir))
    assert not [
        name for name in ("Cartesian", "NestedLoop", "Python", "Pandas") if name in plan
    ]


def test_report_and_probe_queries_push_down_filters_and_prune_columns(
    sample_dir, all_plans
):
    plans = all_plans(sales.total_units, sample_dir, "formatted")
    assert len(plans) == 3
    for plan in plans:
        (filters,) = {
            line for line in plan.splitlines() if line.startswith("PushedFilters")
        }
        (columns,) = {
            line for line in plan.splitlines() if line.startswith("ReadSchema")
        }
        assert (
            "GreaterThan(quantity,0)" in filters
            and "IsNotNull(invoice_date)" in filters
        )
        assert "description" not in columns and "source_file" not in columns


@pytest.mark.parametrize(
    "query, n_rankings", [(sales.total_revenue, 1), (demand.top_products_by_country, 2)]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, query, n_rankings
):
    plan_lines = plan_of(query(spark, sample_dir)).splitlines()
    shuffle_inputs = [
        child
        for parent, child in zip(plan_lines, plan_lines[1:])
        if "Exchange" in parent
    ]
    assert (
        sum("WindowGroupLimit" in line and "Partial" in line for line in shuffle_inputs)
        == n_rankings
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_scratch_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(10))
    with temporary_scratch():
        inner_folder = scratch_folder(spark, "own")
        inner_folder.write_text("note.txt", "short-lived")
    assert not inner_folder.exists()
    assert outer_df.count() == 10


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_cluster_session({}, master), "rows")


def test_cluster_uses_rocksdb_state_store_unless_overridden():
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in streaming_settings(make_fake_cluster_session({}))[provider_key]
    assert (
        streaming_settings(make_fake_cluster_session({provider_key: "Own"}))[
            provider_key
        ]
        == "Own"
    )


def test_streaming_settings_are_reverted_on_exit(spark):
    original_conf = spark.conf.getAll
    with settings(spark, streaming_settings(spark)):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_default_setting_is_scoped_and_does_not_override_session_conf(spark):
    key = "spark.sql.parquet.outputTimestampType"
    configured_key = "spark.sql.shuffle.partitions"
    with default_setting(spark, key, "TIMESTAMP_MICROS"), default_setting(
        spark, configured_key, "1"
    ):
        with default_setting(spark, key, "TIMESTAMP_MICROS"):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(key) == "TIMESTAMP_MICROS"
    assert (spark.conf.get(key, None), spark.conf.get(configured_key)) == (None, "8")
