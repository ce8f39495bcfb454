"""Versioned Parquet tables, with one folder and one commit record per version.

A table consists of the Parquet files in its latest generation, plus any date partitions that
compaction did not need to rewrite. Each version is written to a staging folder and then renamed
into place, so its data and commit record become visible atomically. Files are never overwritten,
which gives readers snapshot isolation. Only one writer per table is supported at a time.
"""

import json
import logging
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tillwatch.schemas import enforce_schema, evolve_schema
from tillwatch.session import (
    CONCURRENT_WRITERS_CONF,
    PARQUET_TIMESTAMP_CONF,
    configure_listing_parallelism,
    default_setting,
)
from tillwatch.sources import layout
from tillwatch.sources.bookmark import Bookmark
from tillwatch.sources.commit import HISTORY_SCHEMA, STREAMING_UPDATE, Commit
from tillwatch.sources.files import Folder, NewFolder
from tillwatch.sources.layout import DAY, GENERATION, LOAD

log = logging.getLogger(__name__)

# Compaction targets one file per core, with the file size clamped to this range.
MIN_FILE_BYTES = 8 << 20
MAX_FILE_BYTES = 128 << 20

# Spark's file scans skip names that start with an underscore.
_COMMIT_FOLDER = "_record"
_COMMIT_FILE = f"{_COMMIT_FOLDER}/commit.json"
_DISCARDED_MARKER = "_DISCARDED"
_PARQUET_OPTIONS = {"pathGlobFilter": "*.parquet"}
_RECURSIVE_PARQUET_OPTIONS = {"recursiveFileLookup": "true", **_PARQUET_OPTIONS}

ObservedMetrics = Mapping[str, Column]


class RowsExpired(RuntimeError):
    """Raised when a reader cannot resume because its unread rows can no longer be identified."""


class Table:
    """A versioned Parquet table that ``register`` exposes as ``name`` in the Spark catalog.

    If ``dated_by`` is set, a new table is partitioned by the UTC date of that timestamp column.
    """

    def __init__(self, folder: Folder, name: str, dated_by: str | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self.checkpoint = folder / "_checkpoint"
        self.bookmark = Bookmark(folder / "_bookmarks", self.checkpoint)
        self._dated_by = dated_by
        self._registered: Commit | None = None
        self._own_folders: dict[int, NewFolder] = {}
        configure_listing_parallelism(self.spark)

    def head(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the table does not exist."""
        latest_dir = self.folder.last_name(f"{GENERATION}=*")
        if latest_dir is None:
            return None
        generation = int(latest_dir.partition("=")[2])
        version = self.folder.last_in_series(
            lambda n: layout.version_path(generation, n), generation
        )
        return self._record(generation, version)

    def commit(self, version: int) -> Commit:
        """Return the commit record for the given version."""
        generation = max(
            n for n in self.folder.numbers(f"{GENERATION}=") if n <= version
        )
        return self._record(generation, version)

    def history(self) -> DataFrame:
        """Return the commit history with one row per version, oldest first."""
        commit_glob = self.folder / f"{GENERATION}=*/{LOAD}=*/{_COMMIT_FILE}"
        return (
            self.spark.read.schema(HISTORY_SCHEMA)
            .json(commit_glob.path)
            .orderBy("version")
        )

    def file_count(self) -> int:
        """Return the number of data files in the current snapshot."""
        return len(self.read().inputFiles())

    def read(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        If ``days`` is given, only the partitions for those UTC dates are read.
        """
        head = self._existing()
        return self.read_versions(range(head.generation, head.version + 1), days, head)

    def read_versions(
        self,
        versions: Sequence[int],
        days: Collection[date | str] | None = None,
        head: Commit | None = None,
    ) -> DataFrame:
        """Read the given versions of the latest generation. Its base version is a full snapshot."""
        head = head or self._existing()
        df = self._scan(head, versions)
        if days is not None:
            if head.dated_by is None:
                raise ValueError(f"{self.name} is not partitioned by date")
            df = df.filter(col(DAY).isin(sorted(map(str, days))))
        return df.drop(GENERATION, LOAD, DAY)

    def read_by_version(self) -> DataFrame:
        """Read each row with the ``version`` that added it (0 if it was replaced or compacted)."""
        head = self._existing()
        df = self._scan(head, range(head.generation, head.version + 1))
        return df.drop(GENERATION, DAY).withColumnRenamed(LOAD, "version")

    def read_stream(self, consumer: "Table") -> DataFrame:
        """Stream the rows that ``consumer`` has not yet processed, plus all later appends.

        A new consumer starts from the current snapshot. Compaction does not re-emit rows.
        """
        start_commit, is_consumed = consumer.bookmark.open(self._existing)
        head = self._existing()
        self._check_followable(start_commit, head, is_consumed)
        globs = [layout.loads_after_glob(start_commit.generation, start_commit.version)]
        if not is_consumed:
            base_path = layout.version_path(
                start_commit.generation, start_commit.generation
            )
            appends_glob = layout.loads_after_glob(
                start_commit.generation, start_commit.generation
            )
            globs = [
                base_path,
                *layout.base_day_globs(start_commit.carried),
                appends_glob,
            ]
        reader = self.spark.readStream.schema(head.schema).options(
            **_RECURSIVE_PARQUET_OPTIONS
        )
        return reader.parquet((self.folder / layout.combine_globs(globs)).path)

    def register(self) -> DataFrame:
        """Create or update the table's catalog entry and return the table read from the catalog.

        Subsequent writes through this instance keep the entry up to date.
        """
        head = self._existing()
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            location = self._location(head)
            catalog.createTable(
                self.name,
                location,
                "parquet",
                head.schema,
                **_RECURSIVE_PARQUET_OPTIONS,
            )
        else:
            self._update_catalog(head)
        self._registered = head
        return self.spark.table(self.name)

    def prepare(self, schema: StructType, evolve: bool = False) -> Commit:
        """Ensure that data with this schema can be appended, creating the table if needed.

        If ``evolve`` is set, new columns are added and read as null for existing rows. Any other
        schema difference raises ``SchemaMismatch``.
        """
        head = self.head()
        if head is None:
            return self._publish(Commit.first(schema, self._dated_by))
        if not evolve:
            enforce_schema(schema, head.schema)
            return head
        evolved = evolve_schema(schema, head.schema)
        return (
            head
            if evolved == head.schema
            else self._publish(head.next("ADD COLUMNS", evolved))
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        notes: ObservedMetrics | None = None,
    ) -> Commit:
        """Append rows as a new version, enforcing the table's schema.

        Args:
            batch_id: Micro-batch ID for idempotent writes. Already committed batches are skipped.
            notes: Literals or aggregates to observe during the write and store in the commit.
        """
        head = self.prepare(rows.schema)
        if batch_id is None:
            return self._publish(head.next("WRITE"), rows, notes)
        if head.holds_batch(batch_id):
            return head
        return self._publish(
            replace(head.next(STREAMING_UPDATE), batch_id=batch_id), rows, notes
        )

    def replace(self, rows: DataFrame, notes: ObservedMetrics | None = None) -> Commit:
        """Replace the table's contents. Columns may be added, but not dropped or retyped."""
        head = self.head()
        if head is None:
            return self._publish(Commit.first(rows.schema, self._dated_by), rows, notes)
        if head.batch_id is not None:
            raise RuntimeError(
                f"{self.name} is fed by a stream; rebuild it in a new warehouse"
            )
        return self._publish(
            head.replacement(evolve_schema(rows.schema, head.schema)), rows, notes
        )

    def compact(self, keep: Callable[[DataFrame], DataFrame] | None = None) -> Commit:
        """Compact each date partition that has new or undersized files into a few large files.

        An unpartitioned table is rewritten in full. The rewrite is discarded if its row count does
        not match the expected count. Date-partitioned tables are range-partitioned by timestamp so
        that time filters can skip files. Rows are not sorted within files, as sorting would need
        many times the file size in memory.

        Args:
            keep: Filter that selects which of the rewritten rows to retain.
        """
        head = self._existing()
        files_before = self.file_count()
        days, carried_partitions, rewrite_bytes = self._fragmented(head)
        df, n_read = self.read(days), head.table_rows
        if carried_partitions:
            n_appended = head.table_rows - self.commit(head.generation).table_rows
            n_read = n_appended + self.read_versions([head.generation], days).count()
        df = keep(df) if keep else df
        pending_commit = head.compaction(
            n_read, df.count() if keep else n_read, carried_partitions
        )
        bytes_per_core = rewrite_bytes / self.spark.sparkContext.defaultParallelism
        n_files = max(
            1,
            math.ceil(
                rewrite_bytes / min(max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES)
            ),
        )
        if head.dated_by:
            compacted_df = df.repartitionByRange(
                n_files, head.dated_by, F.hash(*df.columns)
            )
        else:
            compacted_df = df.coalesce(n_files)
        commit = self._publish(pending_commit, compacted_df)
        log.info(
            "compacted %s from %d files to %d",
            self.name,
            files_before,
            self.file_count(),
        )
        return commit

    def discard_replaced(self) -> None:
        """Vacuum data files written by this instance that the table no longer references.

        Commit history is retained. Call only after every stream has consumed the compacted appends.
        """
        head = self._existing()
        for version, folder in self._own_folders.items():
            if version < head.generation:
                live_partitions = [
                    f"{DAY}={day}"
                    for day, generation in head.carried.items()
                    if generation == version
                ]
                (folder / _DISCARDED_MARKER).create()
                folder.discard_all_but(
                    [_COMMIT_FOLDER, _DISCARDED_MARKER, *live_partitions]
                )

    def _scan(self, head: Commit, versions: Sequence[int]) -> DataFrame:
        # List each folder explicitly, since Spark treats two scans of one path as the same data.
        relative_paths = [
            layout.version_path(head.generation, version) for version in versions
        ]
        if head.generation in versions:
            relative_paths += layout.base_day_globs(head.carried)
        reader = self.spark.read.options(basePath=self.folder.path, **_PARQUET_OPTIONS)
        paths = [(self.folder / relative_path).path for relative_path in relative_paths]
        return reader.schema(head.schema.add(LOAD, "long").add(DAY, "string")).parquet(
            *paths
        )

    def _fragmented(self, head: Commit) -> tuple[set[str] | None, dict[str, int], int]:
        """Return the dates to compact, each remaining date's generation, and the bytes to rewrite."""
        generation_folder = self.folder / layout.generation_path(head.generation)
        if head.dated_by is None:
            return None, {}, generation_folder.size()
        base_folder = self.folder / layout.version_path(
            head.generation, head.generation
        )
        base_partitions = {
            name.partition("=")[2]: head.generation
            for name in base_folder.names(f"{DAY}=*")
        }
        days = set()
        carried_partitions = {}
        rewrite_bytes = generation_folder.size() - base_folder.size()
        if append_versions := range(head.generation + 1, head.version + 1):
            appended_days_df = (
                self.read_versions(append_versions)
                .select(layout.day_partition(head.dated_by))
                .distinct()
            )
            days = {day for (day,) in appended_days_df.collect()}
        for day, generation in (head.carried | base_partitions).items():
            folder = self.folder / layout.base_day_globs({day: generation})[0]
            has_small_files = day in base_partitions and (
                folder.count("*.parquet") > 1 + 2 * folder.size() // MIN_FILE_BYTES
            )
            if day in days or has_small_files:
                days.add(day)
                rewrite_bytes += folder.size()
            else:
                carried_partitions[day] = generation
        return days, carried_partitions, rewrite_bytes

    def _check_followable(
        self, start_commit: Commit, head: Commit, is_consumed: bool
    ) -> None:
        """Raise if a stream would miss rows. Only consumers lagging behind a rewrite are at risk."""
        if head.replaced_at > start_commit.version:
            raise RowsExpired(
                f"{self.name} was replaced after version {start_commit.version}"
            )
        generation = start_commit.generation
        for version in range(
            start_commit.version + 1 if is_consumed else generation, head.generation
        ):
            if (
                version > generation
                and (self.folder / layout.generation_path(version)).exists()
            ):
                generation = version
                continue
            folder = self.folder / layout.version_path(generation, version)
            if not folder.exists() or (
                (folder / _DISCARDED_MARKER).exists()
                and self._record(generation, version).rows_written
            ):
                raise RowsExpired(
                    f"version {version} of {self.name} was removed unread"
                )

    def _publish(
        self,
        commit: Commit,
        rows: DataFrame | None = None,
        notes: ObservedMetrics | None = None,
    ) -> Commit:
        """Stage a pending version's data and commit record, then publish both atomically."""
        with self.folder.publishing(
            layout.version_path(commit.generation, commit.version)
        ) as staging:
            if rows is not None:
                aligned_df = rows.select(commit.schema.names)
                commit = commit.after_writing(
                    *_write_with_metrics(
                        aligned_df, staging, notes or {}, commit.dated_by
                    )
                )
            commit = replace(commit, committed_at=datetime.now(UTC).isoformat())
            staging.write_text(_COMMIT_FILE, json.dumps(asdict(commit)))
            head = self.head()
            if head is not None and head.version >= commit.version:
                raise RuntimeError(f"{self.name} was changed by another writer")
        self._own_folders[commit.version] = staging
        if self._registered:
            previous, self._registered = self._registered, commit
            if (previous.generation, previous.columns) == (
                commit.generation,
                commit.columns,
            ):
                self.spark.catalog.refreshTable(self.name)
            else:
                self._update_catalog(commit)
        return commit

    def _update_catalog(self, head: Commit) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {{path}}", path=self._location(head)
        )
        catalog_schema = self.spark.table(self.name).schema
        new_columns = evolve_schema(head.schema, catalog_schema)[len(catalog_schema) :]
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        self.spark.catalog.refreshTable(self.name)

    def _location(self, head: Commit) -> str:
        globs = [
            layout.generation_path(head.generation),
            *layout.base_day_globs(head.carried),
        ]
        return f"{self.folder.uri()}/{layout.combine_globs(globs)}"

    def _existing(self) -> Commit:
        head = self.head()
        if head is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return head

    def _record(self, generation: int, version: int) -> Commit:
        folder = self.folder / layout.version_path(generation, version)
        return Commit(**json.loads(folder.read_text(_COMMIT_FILE)))


def _write_with_metrics(
    rows: DataFrame, folder: Folder, notes: ObservedMetrics, dated_by: str | None
) -> tuple[int, dict]:
    """Write rows to Parquet and return the row count and the metrics observed during the write.

    Rows are written to their date partitions in input order, so no task has to buffer them all.
    """
    observation = Observation()
    metric_cols = [expr.cast("string").alias(name) for name, expr in notes.items()]
    rows = rows.observe(observation, count("*").alias("_rows"), *metric_cols)
    spark = rows.sparkSession
    with default_setting(spark, *PARQUET_TIMESTAMP_CONF), default_setting(
        spark, *CONCURRENT_WRITERS_CONF
    ):
        if dated_by is None:
            rows.write.parquet(folder.path)
        else:
            dated_df = rows.withColumn(DAY, layout.day_partition(dated_by))
            dated_df.write.partitionBy(DAY).parquet(folder.path)
    metrics = dict(observation.get)
    return metrics.pop("_rows"), metrics
