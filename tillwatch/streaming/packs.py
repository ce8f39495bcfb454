"""Windowed aggregation for high-cardinality keys, where nearly every line is its own group.

The watermark lags by one micro-batch, so every group in a batch is written to the state store and
later evicted. To reduce that overhead, lines are buffered in state as arrays ("packs") and
aggregated in batch once their window closes.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    lit,
    struct,
    window,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.functions import clock
from tillwatch.sources.table import Table
from tillwatch.streaming.stage import Stage

# Bounds pack size: a pack holds one window's lines from this many consecutive rows of a file.
PACK_LINES = 10_000

_PACKED_STATE_MARKER = "packed_state"


class PackedWindowStage(Stage):
    """Aggregates the watermarked ``lines_df`` and appends each window once, when it closes.

    ``aggregate_fn`` receives the selected ``columns``, with the window start as ``event_time``.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        table: Table,
        size: timedelta,
        columns: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self._totals = aggregate_fn
        grouped = _add_pack_id(lines_df).groupBy(
            "_pack", window("event_time", clock.format_duration(size))
        )
        packed_df = grouped.agg(collect_list(struct(*columns)).alias("lines"))
        exploded_df = packed_df.select(
            col("window.start").alias("event_time"), inline("lines")
        )
        super().__init__(exploded_df, table, notes={_PACKED_STATE_MARKER: lit(True)})

    def stored_schema(self) -> StructType:
        return self._totals(
            self.table.spark.createDataFrame([], self.rows.schema)
        ).schema

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        super().load(self._totals(batch_df), batch_id)


def can_pack(lines_df: DataFrame, table: Table) -> bool:
    """Return whether the source is Parquet and the table's stream has no unpacked state."""
    if (
        (head := table.head())
        and head.batch_id is not None
        and _PACKED_STATE_MARKER not in head.notes
    ):
        return False
    try:
        (metadata_field,) = lines_df.select(lines_df.metadataColumn("_metadata")).schema
    except AnalysisException:
        return False
    return "row_index" in metadata_field.dataType.names


def _add_pack_id(lines_df: DataFrame) -> DataFrame:
    metadata = lines_df.metadataColumn("_metadata")
    chunk_index = floor(metadata["row_index"] / PACK_LINES)
    return lines_df.withColumn("_pack", xxhash64(metadata["file_path"], chunk_index))
