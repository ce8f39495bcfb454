"""Fault injection to verify that a crash causes no data loss or duplicates on a given store."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwatch.streaming.stage import Stage, run_available

log = logging.getLogger(__name__)


class _CrashingStage(Stage):
    """Wraps a stage and fails immediately after the first micro-batch that writes rows."""

    def __init__(self, stage: Stage):
        self.stage = stage
        self.crashed = False
        super().__init__(stage.rows, stage.table)

    def stored_schema(self) -> StructType:
        return self.stage.stored_schema()

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stage.load(batch_df, batch_id)
        if self.table.head().rows_written:
            self.crashed = True
            raise RuntimeError(
                f"recovery drill: deliberate crash after batch {batch_id}"
            )


def run_until_crash(stage: Stage) -> bool:
    """Run a stage and crash it after it writes rows but before Spark commits the checkpoint.

    Returns whether the crash was triggered. A run that writes no rows completes normally.
    """
    crashing_stage = _CrashingStage(stage)
    try:
        run_available(crashing_stage)
    except StreamingQueryException:
        if not crashing_stage.crashed:
            raise
        log.info(
            "interrupted %s between writing rows and saving progress", stage.table.name
        )
    return crashing_stage.crashed
