"""Salt large groups of duplicate rows so that hash partitioning can distribute them evenly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
    xxhash64,
)

from tillwatch.llm.runtime import store
from tillwatch.session import shuffle_partitions

# Salt only the top hot keys by weight, to bound the broadcast size. Each remaining key accounts
# for less than 1 / MAX_FLOODS of the total weight and is left unsalted.
MAX_FLOODS = 1_000_000


def number_duplicates(
    rows: DataFrame, key_cols: Sequence[str], weight: Column, limit: int
) -> tuple[DataFrame, int]:
    """Return all rows with a ``copy`` number added, along with their total weight.

    Rows are duplicates if they match on ``key_cols``, which must determine all other columns.
    Duplicates whose combined weight exceeds ``limit`` are numbered from 0; all other rows get null.
    Rows for each hot key are counted with partial aggregation and then regenerated, so no task
    holds the whole group and the numbering does not depend on partitioning or retries.
    """
    keyed_df = rows.withColumn("_key", xxhash64(*key_cols))
    key_stats_df = keyed_df.groupBy("_key").agg(
        count("*").alias("n_rows"), F.sum(weight).alias("weight")
    )
    is_hot_key = (col("n_rows") > 1) & (col("weight") > limit)
    total_weight, n_hot_keys = key_stats_df.agg(
        F.sum("weight"), count_if(is_hot_key)
    ).first()
    null_copy = lit(None).cast("long").alias("copy")
    if not n_hot_keys:
        return rows.select("*", null_copy), total_weight or 0

    top_keys_df = (
        key_stats_df.filter(is_hot_key)
        .orderBy(desc("weight"), "_key")
        .limit(MAX_FLOODS)
    )
    hot_keys_df = broadcast(store(top_keys_df.select("_key")))
    counts_df = store(
        keyed_df.join(hot_keys_df, "_key", "semi").groupBy(*rows.columns).count()
    )
    unsalted_df = keyed_df.join(hot_keys_df, "_key", "anti").select(
        *rows.columns, null_copy
    )
    return (
        unsalted_df.union(
            _explode_by_count(counts_df, key_cols).select(*rows.columns, "copy")
        ),
        total_weight,
    )


def _explode_by_count(counts_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repeat each row ``count`` times, in about sqrt(count) chunks distributed across tasks."""
    step = ceil(sqrt("count"))
    chunks_df = counts_df.withColumn("_run", explode(sequence(lit(0), step - 1)))
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(counts_df.sparkSession), *key_cols, "_run"
    )
    return repartitioned_df.withColumn(
        "copy", explode(sequence("_run", col("count") - 1, step))
    )
