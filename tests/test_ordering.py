"""Tests for global row numbering and seeded shuffling."""

import math
import statistics

from pyspark.sql.functions import asc_nulls_last, col, when

from tests import shop
from tests.results import rows
from tillwatch.operators import ordering
from tillwatch.plans import history
from tillwatch.session import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_seeded_shuffle_is_a_permutation_uncorrelated_with_arrival_order(
    spark, data_dir
):
    ids = sorted(row["arrival_id"] for row in shop.read_table(data_dir, "order_events"))
    shuffled = sorted(rows(history.seeded_shuffle(spark, data_dir)))
    ranks = [rank for _, rank in shuffled]
    assert [arrival_id for arrival_id, _ in shuffled] == ids
    assert sorted(ranks) == list(range(1, len(ids) + 1))
    if ids:
        assert abs(statistics.correlation(ranks, range(len(ids)))) < 5 / math.sqrt(
            len(ids)
        )


def test_seeded_shuffle_depends_on_seed_not_input_order_or_partitioning(spark):
    def get_shuffle_ranks(ids_df, seed):
        return dict(rows(ordering.seeded_shuffle(ids_df, "id", seed)))

    ranks = get_shuffle_ranks(spark.range(2000), 42)
    with settings(spark, NO_COALESCE_CONF):
        assert get_shuffle_ranks(spark.range(1999, -1, -1).repartition(3), 42) == ranks
    reseeded_ranks = get_shuffle_ranks(spark.range(2000), 43)
    assert (
        abs(
            statistics.correlation(
                list(ranks.values()), [reseeded_ranks[n] for n in ranks]
            )
        )
        < 0.12
    )


def test_row_numbers_are_consecutive_across_partitions_with_skewed_sort_key(spark):
    skewed_df = spark.range(3000).withColumn(
        "value", when(col("id") % 3 == 0, -col("id"))
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.with_row_number(
            skewed_df, [asc_nulls_last("value"), "id"], "place"
        )
    expected = [*range(2997, -1, -3), *[n for n in range(3000) if n % 3]]
    assert sorted(rows(numbered_df.select("place", "id"))) == list(
        enumerate(expected, start=1)
    )
