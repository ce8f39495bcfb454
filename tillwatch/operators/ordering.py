"""Distributed global row numbering and batch assignment for event replay."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tillwatch.functions import clock
from tillwatch.functions.columns import ColumnOrName, zero_if_null
from tillwatch.sources.scratch import materialize

# Replay defaults: random seed, events per batch, batch interval and start timestamp.
SEED = 42
BATCH_SIZE = 50
BATCH_STEP = timedelta(seconds=5)
REPLAY_START = datetime(2025, 1, 1, tzinfo=UTC)


def preceding_blocks_window(block_col: str) -> WindowSpec:
    """Return a window over all preceding rows of a summary with one row per block (e.g. a day).

    Use it to carry a running aggregate across blocks so each can be processed independently.
    The window is unpartitioned and runs in one task, so never apply it to unbounded input.
    """
    return Window.orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)


def range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID ``_range`` and a row ID ``_serial``.

    Ranges are similar in size, with at most one per shuffle partition, and tied rows share a range.
    The result is materialized because Spark samples the bounds, which could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame, sort_cols: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. Only identical rows may tie on ``sort_cols``."""
    sorted_df = range_partition_and_sort(df, sort_cols)
    preceding_count = zero_if_null(
        F.sum("size").over(preceding_blocks_window("_range"))
    )
    # One row per shuffle partition.
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .select("_range", (preceding_count - col("first") + 1).alias("_offset"))
    )
    row_number = (col("_serial") + col("_offset")).alias(output_col)
    return sorted_df.join(broadcast(offsets), "_range").select(*df.columns, row_number)


def seeded_shuffle(df: DataFrame, id_col: str, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_rank``, a pseudorandom rank that depends only on the seed and a unique ID."""
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed).cast("long"), id_col))
    return with_row_number(hashed_df, ["_draw", id_col], "shuffle_rank").drop("_draw")


def assign_batches(
    df: DataFrame,
    rank_col: str,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
) -> DataFrame:
    """Replace ``rank_col`` with 1-based ``batch_no`` and ``place_in_batch`` columns."""
    batched_df = df.withColumns(
        {
            "batch_no": expr(f"(`{rank_col}` - 1) div {batch_size:d} + 1"),
            "place_in_batch": ((col(rank_col) - 1) % batch_size + 1).cast("int"),
        }
    ).drop(rank_col)
    return (
        batched_df
        if max_batches is None
        else batched_df.filter(col("batch_no") <= max_batches)
    )


def rebase_event_time(
    batched_df: DataFrame,
    time_col: str,
    start: datetime = REPLAY_START,
    step: timedelta = BATCH_STEP,
) -> DataFrame:
    """Set ``time_col`` to the replay timestamp ``start + (batch_no - 1) * step``."""
    elapsed_micros = (col("batch_no") - 1) * clock.to_micros(step)
    replay_time = timestamp_micros(
        unix_micros(clock.timestamp_literal(start)) + elapsed_micros
    )
    return batched_df.withColumn(time_col, replay_time)


def batch_number_at(
    time_col: str, start: datetime = REPLAY_START, step: timedelta = BATCH_STEP
) -> Column:
    """Recover ``batch_no`` from a timestamp assigned by ``rebase_event_time``."""
    elapsed_micros = unix_micros(time_col) - unix_micros(clock.timestamp_literal(start))
    return call_function("div", elapsed_micros, lit(clock.to_micros(step))) + 1
