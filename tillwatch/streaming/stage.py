"""Restartable streaming stage that writes to one table with exactly-once semantics."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.functions.clock import format_duration
from tillwatch.session import (
    FILE_OPEN_COST_CONF,
    default_setting,
    settings,
    streaming_settings,
)
from tillwatch.sources.table import ObservedMetrics, Table

log = logging.getLogger(__name__)


class CheckpointMismatchError(RuntimeError):
    """Raised when a table is inconsistent with its stream's checkpoint."""


class Stage:
    """Appends each micro-batch of ``rows`` to ``table`` as one version.

    The constructor creates the table or validates its schema. With ``evolve``, new columns are
    added instead of rejected. The checkpoint is stored in the table's directory, and the table
    records each batch ID, so a batch that Spark replays after a crash is not written twice.
    Rows previously written by a batch job are preserved. ``tuning`` holds Spark settings for this
    stream only; the session's own settings take precedence.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: Table,
        evolve: bool = False,
        notes: ObservedMetrics | None = None,
        tuning: Mapping[str, str] | None = None,
    ):
        self.rows = rows
        self.table = table
        self.notes = notes
        self.tuning = tuning
        self.checkpoint = table.checkpoint
        table.prepare(self.stored_schema(), evolve)

    def stored_schema(self) -> StructType:
        """Return the schema that ``load`` writes."""
        return self.rows.schema

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch that has not yet been committed to the table."""
        self.table.append(batch_df, batch_id, self.notes)

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval``, or with ``availableNow`` if unset."""
        self._check_progress()
        trigger = (
            {"processingTime": format_duration(interval)}
            if interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.queryName(self.table.name)
            .foreachBatch(self._load_once)
            .trigger(**trigger)
        )
        spark = self.rows.sparkSession
        with settings(spark, streaming_settings(spark, self.tuning)):
            return writer.start(checkpointLocation=self.checkpoint.path)

    def _load_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.head().holds_batch(batch_id):
            # Use a no-op write, as stateful operators only save state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.load(batch_df, batch_id)

    def _check_progress(self) -> None:
        """Raise if the table and checkpoint batch IDs disagree, which would skip or duplicate rows."""
        last_batch_id = self.table.head().batch_id
        if (
            last_batch_id is not None
            and not (self.checkpoint / f"offsets/{last_batch_id}").exists()
        ):
            raise CheckpointMismatchError(
                f"{self.table.name} is loaded, but its progress is missing"
            )
        if (self.checkpoint / "commits").count(
            "[0-9]*" if last_batch_id is None else str(last_batch_id + 1)
        ):
            raise CheckpointMismatchError(
                f"{self.table.name} lacks batches that its stream has finished"
            )


def run_available(*stages: Stage) -> list[StreamingQuery]:
    """Run independent stages concurrently on all available data and log each table's row count."""
    source_versions = [stage.table.bookmark.source_head() for stage in stages]
    with ExitStack() as stack:
        queries = []
        for stage in stages:
            stack.enter_context(
                default_setting(stage.rows.sparkSession, *FILE_OPEN_COST_CONF)
            )
            queries.append(stage.start())
            stack.callback(queries[-1].stop)
        for stage, query, version in zip(stages, queries, source_versions):
            query.awaitTermination()
            # An externally stopped query also ends without an error, so check that no data remains.
            if version and query.lastProgress and not query.status["isDataAvailable"]:
                stage.table.bookmark.advance(version)
    for stage in stages:
        log.info("%s holds %d rows", stage.table.name, stage.table.head().table_rows)
    return queries


@contextmanager
def unchanged(*tables: Table) -> Iterator[None]:
    """Raise if the ``with`` block, such as a run with no new input, modifies any of ``tables``.

    Creating an empty table does not count as a modification.
    """

    def get_table_state(table: Table) -> tuple[int, int]:
        head = table.head()
        return (head.version, head.table_rows) if head else (0, 0)

    initial_states = list(map(get_table_state, tables))
    yield
    for table, initial_state in zip(tables, initial_states):
        if get_table_state(table) != initial_state:
            raise CheckpointMismatchError(f"{table.name} changed without new input")


def check_caught_up(*stages: Stage) -> None:
    """Restart stages that have no new input, and raise if any of their tables change."""
    with unchanged(*(stage.table for stage in stages)):
        run_available(*stages)
