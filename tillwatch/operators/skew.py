"""Data skew mitigation for joins and shuffles with hot keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.session import shuffle_partitions
from tillwatch.sources.scratch import materialize

# Row count above which a key is considered hot.
HOT_ROWS = 100_000

# Caps the number of hot keys to bound the broadcast size. Any remaining key holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame | None:
    """Return hot keys and their salt counts (``_salts``) from materialized counts, or ``None`` if none."""
    hot_keys = key_counts.filter(col(count_col) > HOT_ROWS)
    if hot_keys.count() == 0:
        return None
    # Several small salt buckets per task balance the load better than one large bucket.
    max_salts = lit(4 * shuffle_partitions(key_counts.sparkSession))
    n_salts = least(ceil(10 * col(count_col) / HOT_ROWS), max_salts).alias("_salts")
    return (
        hot_keys.orderBy(desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: DataFrame | None,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot keys to distribute them across tasks.

    Hot key rows are salted by hashing the ``spread_by`` column, and their lookup rows are replicated
    for every salt. The result is the same as an unsalted join.
    """
    join_keys = list(join_keys)
    if hot_keys is None:
        return rows.join(lookup_df, join_keys, how)
    hot_keys = broadcast(hot_keys.toDF(*join_keys, "_salts"))
    n_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    salt_values = explode(sequence(lit(0), n_salts - 1))
    # Materialize the lookup so Spark knows its size and can still broadcast it if small.
    replicated_df = materialize(
        lookup_df.join(hot_keys, join_keys, "left").withColumn("_salt", salt_values)
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    count_as: str,
    *agg_exprs: Column,
    spread_by: str,
) -> DataFrame:
    """Add the group's row count and other aggregates to each row, using a salted join, not a window."""
    group_stats = materialize(
        rows.groupBy(*keys).agg(count("*").alias(count_as), *agg_exprs)
    )
    return salted_join(
        rows, group_stats, keys, find_hot_keys(group_stats, keys, count_as), spread_by
    )


def deduplicate_within_batches(
    rows: DataFrame, keys: Sequence[str], latest_by: str
) -> DataFrame:
    """Keep only the latest row per key within each Arrow batch.

    Spark deduplicates streams only after the shuffle and has no stateless pre-shuffle aggregation.
    This map-side step prevents a heavily duplicated key from overloading a single task.
    """
    keys = list(keys)

    def deduplicate_batches(batches):
        for batch in batches:
            sorted_batch = batch.sort_by([(latest_by, "descending")])
            key_table = pa.table(sorted_batch.select(keys))
            key_table = key_table.append_column("place", pa.arange(0, batch.num_rows))
            latest_indices = key_table.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield sorted_batch.take(latest_indices["place_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema)
