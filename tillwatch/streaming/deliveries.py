"""Replay stored rows as a stream, batched by their original deliveries."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tillwatch.functions import clock
from tillwatch.functions.columns import ColumnOrName, column
from tillwatch.session import (
    CONCURRENT_WRITERS_CONF,
    PARQUET_TIMESTAMP_CONF,
    default_setting,
)
from tillwatch.sources.scratch import scratch_folder
from tillwatch.streaming.stage import Stage, run_available

# When rows are stored in arrival order, each delivery ends up in only a few files. Small row groups
# let Spark split each file across many tasks.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": 100_000}


class Deliveries:
    """Partitions rows by a label in one pass and releases them to ``stream`` one label at a time.

    Labels are released in lexicographic order, so dates are replayed oldest first.
    """

    def __init__(self, rows: DataFrame, label_col: ColumnOrName):
        spark = rows.sparkSession
        folder = scratch_folder(spark, "deliveries")
        self._waiting = folder / "waiting"
        self._arrived = folder / "arrived"
        labelled_df = rows.withColumn("delivery", column(label_col))
        writer = labelled_df.write.options(**_SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            "delivery"
        )
        with default_setting(spark, *PARQUET_TIMESTAMP_CONF), default_setting(
            spark, *CONCURRENT_WRITERS_CONF
        ):
            writer.parquet(self._waiting.path)
        self._arrived.create()
        self._schema = rows.schema
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._arrived.path)

    @classmethod
    def daily(cls, rows: DataFrame, timestamp_col: str) -> "Deliveries":
        """Create one delivery per UTC date of ``timestamp_col``."""
        return cls(rows, clock.utc_date(timestamp_col))

    def __len__(self) -> int:
        """Return the number of deliveries not yet released."""
        return self._waiting.count("delivery=*")

    def __iter__(self) -> Iterator[str]:
        """Release one complete delivery per iteration and yield its label."""
        for partition_dir in self._waiting.names("delivery=*"):
            (self._waiting / partition_dir).move_to(self._arrived / partition_dir)
            yield partition_dir.partition("=")[2]

    def delivered(self, label: str | None = None) -> DataFrame:
        """Read one released delivery, or all released deliveries, as a batch DataFrame."""
        folder = self._arrived if label is None else self._arrived / f"delivery={label}"
        reader = folder.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(folder.path)

    def feed(self, stage: Stage) -> None:
        """Run a stage once per delivery, stopping and restarting it in between."""
        for _ in self:
            run_available(stage)
