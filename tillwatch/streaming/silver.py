"""Streaming stage that cleans and deduplicates bronze rows into silver."""

import logging
from bisect import bisect_left
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tillwatch.functions import clock
from tillwatch.operators import cleaning, quality
from tillwatch.rules import Rules
from tillwatch.schemas import LINE_KEY
from tillwatch.sources.commit import Commit
from tillwatch.sources.key_runs import KeyRuns
from tillwatch.sources.table import ObservedMetrics, Table
from tillwatch.streaming.stage import Stage

log = logging.getLogger(__name__)


class SilverStage(Stage):
    """Cleans new bronze rows, deduplicates them against recent silver keys and appends them.

    The watermark is the maximum valid event time of previous batches minus ``delay``. Lines at or
    before it are dropped as late. A key expires once the watermark is ``delay`` past the event time
    of its retained line, and can then be inserted again. If a ``quarantine`` table is given, every
    dropped row is appended to it with the rejection reason.

    These semantics match Spark's ``dropDuplicatesWithinWatermark``, but that operator keeps an
    arbitrary duplicate within a batch, which would make revenue nondeterministic. This stage keeps
    the first arrival per key in each batch and looks up those keys in recent silver versions. The
    watermark is committed with the rows as commit metadata, so a batch job can also set it.
    """

    def __init__(
        self,
        bronze: DataFrame,
        table: Table,
        delay: timedelta = Rules.silver_delay,
        quarantine: Table | None = None,
    ):
        self.quarantine = quarantine
        self._delay = clock.to_micros(delay)
        if quarantine is None:
            bronze = bronze.drop("source_file_size", "source_file_modtime")
        else:
            quarantine.prepare(quality.quarantine_schema(bronze), evolve=True)
        super().__init__(bronze, table)

    def stored_schema(self) -> StructType:
        return cleaning.as_silver(cleaning.valid_lines(self.rows)).schema

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        head = self.table.head()
        watermark = _get_commit_metadata_int(head, "watermark_micros")
        batch_stats = _compute_batch_stats(batch_df, watermark, self._delay)
        lines_df = cleaning.valid_lines(batch_df).filter(_is_after(watermark))
        existing_keys_df, n_retained_keys = None, 0
        if head.table_rows:
            existing_keys_df, n_retained_keys = self._remembered(
                head, lines_df, batch_stats
            )
        with quality.kept_and_dropped(
            batch_df, ~_is_after(watermark), existing_keys_df
        ) as (new_df, dropped_df):
            # Write the quarantine first so that a crash between the two writes replays the batch.
            if self.quarantine is not None:
                self.quarantine.append(dropped_df, batch_id)
            state_metadata = _build_state_metadata(
                batch_stats, n_retained_keys, self._delay
            )
            commit = self.table.append(
                cleaning.as_silver(new_df), batch_id, state_metadata
            )
        if n_pre_epoch := _get_commit_metadata_int(commit, "rows_before_1970"):
            log.warning(
                "%d sales are dated before 1970; the gold streams drop them",
                n_pre_epoch,
            )

    def _remembered(
        self, head: Commit, lines_df: DataFrame, batch_stats: Row
    ) -> tuple[DataFrame, int]:
        """Return unexpired keys the lines may duplicate, and the key count after this batch's evictions."""
        cutoff = _subtract_micros(
            _get_commit_metadata_int(head, "watermark_micros"), self._delay
        )
        next_cutoff = _subtract_micros(batch_stats.next_watermark, self._delay)
        n_keys = int(head.notes.get("state_rows", head.table_rows))
        key_runs = KeyRuns(self.table, head, [*LINE_KEY, "event_time"])
        versions = range(self._first_version_after(cutoff, head), head.version + 1)
        existing_keys_df = key_runs.matching(
            lines_df, batch_stats.rows, versions, n_keys
        ).filter(_is_after(cutoff))
        if next_cutoff != cutoff:
            is_expiring = _is_after(cutoff) & ~_is_after(next_cutoff)
            n_keys -= key_runs.read(versions).filter(is_expiring).count()
        return existing_keys_df.select(*LINE_KEY), n_keys

    def _first_version_after(self, cutoff: int | None, head: Commit) -> int:
        """Find the oldest version that may have lines after ``cutoff``, to avoid listing older ones."""

        def may_have_rows_after_cutoff(version: int) -> bool:
            commit = self.table.commit(version)
            watermark = _get_commit_metadata_int(commit, "watermark_micros")
            return (
                commit.table_rows > 0
                if watermark is None
                else watermark + self._delay > cutoff
            )

        if cutoff is None:
            return head.generation
        return bisect_left(
            range(head.version), True, head.generation, key=may_have_rows_after_cutoff
        )


def build_handover_metadata(bronze: DataFrame, delay: timedelta) -> ObservedMetrics:
    """Build the commit metadata that lets a ``SilverStage`` resume from a batch build of silver."""
    return _build_state_metadata(
        _compute_batch_stats(bronze, None, clock.to_micros(delay)),
        0,
        clock.to_micros(delay),
    )


def _compute_batch_stats(batch_df: DataFrame, watermark: int | None, delay: int) -> Row:
    """Return a batch's row count (``rows``), late line count (``late``) and ``next_watermark``."""
    valid_event_micros = when(cleaning.is_valid(), unix_micros("event_time"))
    stats_df = cleaning.with_event_time(batch_df).agg(
        count("*").alias("rows"),
        count_if(valid_event_micros <= lit(watermark)).alias("late"),
        greatest(lit(watermark), F.max(valid_event_micros) - delay).alias(
            "next_watermark"
        ),
    )
    return stats_df.first()


def _build_state_metadata(
    batch_stats: Row, n_retained_keys: int, delay: int
) -> ObservedMetrics:
    is_retained = _is_after(_subtract_micros(batch_stats.next_watermark, delay))
    return {
        "watermark_micros": lit(batch_stats.next_watermark),
        "rows_in": lit(batch_stats.rows),
        "late_rows": lit(batch_stats.late),
        "rows_before_1970": count_if(unix_micros("event_time") < 0),
        "state_rows": lit(n_retained_keys) + count_if(is_retained),
    }


def _get_commit_metadata_int(commit: Commit, key: str) -> int | None:
    value = commit.notes.get(key)
    return None if value is None else int(value)


def _subtract_micros(epoch_micros: int | None, duration_micros: int) -> int | None:
    return None if epoch_micros is None else epoch_micros - duration_micros


def _is_after(epoch_micros: int | None) -> Column:
    """Return a predicate for ``event_time`` after ``epoch_micros``. ``None`` matches all rows."""
    if epoch_micros is None:
        return lit(True)
    return col("event_time") > timestamp_micros(lit(epoch_micros))
