"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.results import row_multiset, rows, run_sql
from tests.test_baskets import assert_groups_match_reference, random_invoices
from tillwatch.operators import skew
from tillwatch.plans import audits, history, silver, sql, stock
from tillwatch.session import settings

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def nearly_every_key_is_hot(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 1)
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 10, col("id"))
    return spark.range(4000, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_plain_join_and_balances_partitions(lopsided, how):
    counts_df = lopsided.groupBy("key").count()
    lookup_df = counts_df.filter("key % 3 != 1")
    hot_keys = skew.find_hot_keys(counts_df, ["key"], "count")
    joined_df = skew.salted_join(
        lopsided, lookup_df, ["key"], hot_keys, spread_by="id", how=how
    )

    assert row_multiset(joined_df) == row_multiset(lopsided.join(lookup_df, "key", how))
    assert max(row_multiset(joined_df.select(spark_partition_id())).values()) < 1500


def test_hot_keys_beyond_the_limit_still_join(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    many_hot_keys_df = lopsided.withColumn("key", col("id") % 9)
    counts_df = many_hot_keys_df.groupBy("key").count()
    hot_keys = skew.find_hot_keys(counts_df, ["key"], "count")
    assert (
        skew.salted_join(
            many_hot_keys_df, counts_df, ["key"], hot_keys, spread_by="id"
        ).count()
        == 4000
    )


def test_deduplicate_within_batches_keeps_latest_row_per_key_in_each_task(lopsided):
    deduplicated_df = skew.deduplicate_within_batches(lopsided, ["key"], latest_by="id")
    assert sorted(rows(deduplicated_df.filter("key = 0"))) == [
        (998, 0),
        (1998, 0),
        (2998, 0),
        (3998, 0),
    ]
    assert row_multiset(deduplicated_df.filter("key > 0")) == row_multiset(
        lopsided.filter("key > 0")
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.watermark_delay_sweep,
        history.replay_batches_by_time,
        silver.rejected_lines_quarantine,
        stock.stock_band_crossings,
    ],
)
def test_skew_handling_preserves_query_results(spark, data_dir, query):
    _, expected = run_sql(data_dir, sql.build_statement(query.__name__))
    assert row_multiset(query(spark, data_dir)) == Counter(expected)


def test_salting_preserves_product_groups(spark):
    assert_groups_match_reference(spark, random_invoices(5) + [range(700, 720)] * 3)
