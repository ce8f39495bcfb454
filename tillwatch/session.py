"""Configuration and concurrency helpers for the caller's Spark session."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Spark's default Parquet timestamp type (INT96) has no statistics, so filters can't skip old files.
PARQUET_TIMESTAMP_CONF = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

# The default file open cost is 4 MB. When most files are small, that packs all large files into a
# few tasks and limits each remaining task to 32 small files.
FILE_OPEN_COST_CONF = ("spark.sql.files.openCostInBytes", "256k")

# Number of partitions a task writes concurrently. By default it would sort all its rows first.
CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "16")

# Target rows per task when sorting or grouping by nearly unique keys.
TASK_ROWS = 250_000

_REQUIRED_STREAM_SETTINGS = {
    # Finalized windows are emitted by a no-data micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Timed runs use progress events from idle triggers to detect that they have caught up.
    "spark.sql.streaming.noDataProgressEventInterval": "100ms",
    # Merge sessions within each partition before the shuffle to limit skew from very large orders.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Keep state off-heap in RocksDB and upload only the changelog for each batch.
CLUSTER_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_STREAM_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_settings_lock = RLock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    with _settings_lock:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a default for an unset config key until the last ``with`` block using it exits.

    Unlike ``settings``, this releases the lock while the block runs, so other threads can proceed.
    """
    with _settings_lock:
        uses_default = (spark, key) in _default_ref_counts or spark.conf.get(
            key, None
        ) is None
        if uses_default:
            _default_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            if uses_default:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def sized_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Partition scans and shuffles in a ``with`` block into tasks of about ``TASK_ROWS`` rows.

    Spark sizes tasks by compressed bytes, and a few megabytes can hold a million short keys.
    """
    n_tasks = math.ceil(n_rows / TASK_ROWS)
    overrides = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    default_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    with settings(spark, overrides if n_tasks > default_partitions else {}):
        yield


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Default file listing parallelism to a few tasks per core instead of one task per file.

    The setting is not restored, because a stream keeps listing files for as long as it runs.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(16, 2 * spark.sparkContext.defaultParallelism)
        )


def streaming_settings(
    spark: SparkSession, tuning: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return a streaming query's config: required settings plus local or cluster defaults."""
    defaults = _LOCAL_STREAM_DEFAULTS if is_local(spark) else CLUSTER_STREAM_DEFAULTS
    defaults = {**defaults, **(tuning or {})}
    conf = {
        key: spark.conf.get(key, value) for key, value in defaults.items()
    } | _REQUIRED_STREAM_SETTINGS
    if is_local(spark):
        # Each state partition writes a file per batch, and more than one per core has no benefit.
        n_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        conf["spark.sql.shuffle.partitions"] = str(n_partitions)
    return conf


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
