"""Helpers for running NumPy and Arrow code in Spark tasks and materializing intermediate data."""

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.session import default_setting
from tillwatch.sources.files import NewFolder
from tillwatch.sources.scratch import application_folder, materialize

# Text is processed in slices of roughly this size to bound each task's memory usage.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Several off-heap copies of a batch are held while it is transferred to Python.
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to all current and future executors, and cap the Arrow batch size.

    Evaluation is lazy, so the cap remains set on the session. An existing value is not overridden.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 * SLICE_BYTES)
    package = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_contexts or not package.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    folder = NewFolder(application_folder(spark), package.name)
    folder.write_bytes(f"{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").uri())
    _prepared_contexts.add(spark.sparkContext)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(df)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    keep: Sequence[str] = (),
    sized_by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to slices of each Arrow batch, split on row boundaries.

    Args:
        func: Returns one array per column in ``output_ddl``, a Spark DDL string.
        keep: Input columns to prepend to the output. ``func`` must then return one value per row.
        sized_by: Non-null string or binary column. Each slice holds about ``size`` bytes of it.
    """
    prepare_workers(df.sparkSession)
    schema = StructType(
        [*df.select(*keep).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    pa_schema = to_arrow_schema(schema)

    def process_batches(batches):
        for batch in batches:
            for chunk in slice_batch(batch, sized_by, size):
                yield pa.record_batch(
                    [*chunk.select(keep).columns, *func(chunk)], schema=pa_schema
                )
        # Release memory for later stages, since the idle worker process stays alive.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def slice_batch(
    batch: pa.RecordBatch, sized_by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries, roughly every ``size`` bytes of the ``sized_by`` column."""
    lengths = pc.binary_length(batch[sized_by]).to_numpy()
    byte_offsets = np.cumsum(lengths) - lengths
    boundaries = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
    for start, end in pairwise([*boundaries, len(batch)]):
        yield batch.slice(start, end - start)
