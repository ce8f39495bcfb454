"""Persist micro-batch progress metrics for each layer."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import chain
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    timestamp_micros,
    timestamp_seconds,
    try_add,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwatch.sources.commit import STREAMING_UPDATE
from tillwatch.sources.warehouse import Warehouse

_PROGRESS_REPORT_SCHEMA = """
    name string, batchId long, timestamp timestamp, numInputRows long, batchDuration long,
    eventTime struct<watermark: timestamp>, stateOperators array<struct<numRowsTotal: long>>
"""


class ProgressLog(StreamingQueryListener):
    """Writes each micro-batch's progress report to the ``stream_progress`` table.

    Spark retains only a query's last 100 reports, including idle triggers, so this listener
    captures them as they are emitted.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("stream_progress")
        self.table.prepare(_parse_reports(warehouse.spark, []).schema)
        self._last_batch = {table.name: -1 for table in warehouse.layers.values()}
        self._heard: SimpleQueue[StreamingQueryProgress] = SimpleQueue()

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Register this listener for the duration of a ``with`` block."""
        self.warehouse.spark.streams.addListener(self)
        try:
            yield
        finally:
            self.warehouse.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        """Ignore query start events."""

    def onQueryProgress(self, event) -> None:
        """Queue a progress report until the next call to ``record``."""
        self._heard.put(event.progress)

    def onQueryTerminated(self, event) -> None:
        """Ignore query termination events."""

    def record(self, finished_queries: Iterable[StreamingQuery] = ()) -> None:
        """Write the queued reports, plus any from ``finished_queries`` not yet received."""
        queued_reports = [self._heard.get() for _ in range(self._heard.qsize())]
        json_reports = []
        for report in chain(
            queued_reports, *(query.recentProgress for query in finished_queries)
        ):
            is_new = report.batchId > self._last_batch.get(report.name, math.inf)
            if is_new and "addBatch" in report.durationMs:
                self._last_batch[report.name] = report.batchId
                json_reports.append(report.json)
        if json_reports:
            self.table.append(_parse_reports(self.warehouse.spark, json_reports))

    def read(self) -> DataFrame:
        """Return each batch's input and output row counts, duration, state size and watermark.

        Every batch in a layer's history has a row. Start time and duration are null for batches
        with no recorded progress report.
        """
        history_dfs = [
            table.history()
            .filter(col("operation") == STREAMING_UPDATE)
            .withColumns({"name": lit(table.name), "layer": lit(layer)})
            for layer, table in self.warehouse.layers.items()
        ]
        reports_df = self.table.read()
        batches_df = reduce(DataFrame.union, history_dfs).join(
            reports_df, ["name", "batch_id"], "left"
        )
        # Silver stores its state in its own table, so its metrics come from the commit metadata.
        commit_metadata = col("notes")
        commit_watermark = timestamp_micros(
            commit_metadata["watermark_micros"].cast("long")
        )
        return batches_df.select(
            "layer",
            "batch_id",
            "started_at",
            coalesce(commit_metadata["rows_in"].cast("long"), "rows_in").alias(
                "rows_in"
            ),
            "rows_written",
            "duration_ms",
            coalesce(commit_metadata["state_rows"].cast("long"), "state_rows").alias(
                "state_rows"
            ),
            coalesce(commit_watermark, "watermark").alias("watermark"),
        ).orderBy("started_at", "layer")


def _parse_reports(spark: SparkSession, json_reports: list[str]) -> DataFrame:
    json_df = spark.tvf.explode(lit(json_reports).cast("array<string>"))
    parsed_df = json_df.select(
        from_json("col", _PROGRESS_REPORT_SCHEMA).alias("report")
    ).select("report.*")
    state_rows = aggregate("stateOperators.numRowsTotal", lit(0).cast("long"), try_add)
    # A stream reports the Unix epoch as its watermark until it has processed an event.
    watermark = nullif("eventTime.watermark", timestamp_seconds(lit(0)))
    return parsed_df.select(
        "name",
        col("batchId").alias("batch_id"),
        col("timestamp").alias("started_at"),
        col("numInputRows").alias("rows_in"),
        col("batchDuration").alias("duration_ms"),
        state_rows.alias("state_rows"),
        watermark.alias("watermark"),
    )
