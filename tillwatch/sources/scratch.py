"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_local
from tillwatch.sources.files import Folder, NewFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[NewFolder]] = ContextVar("to_discard")


def application_folder(spark: SparkSession) -> Folder:
    """This application's own folder under the session's ``spark.checkpoint.dir``."""
    return Folder(spark, _get_scratch_root(spark)) / spark.sparkContext.applicationId


def scratch_folder(spark: SparkSession, label: str) -> NewFolder:
    """Return a new scratch folder, registered for cleanup if ``temporary_scratch`` is active."""
    folder = NewFolder(application_folder(spark), label)
    _pending_cleanup.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit.

    DataFrames may still read from those folders, so collect or write them before the block exits.
    """
    created_folders: list[NewFolder] = []
    token = _pending_cleanup.set(created_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_folder(spark, "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to Spark's local storage in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    local_dirs = spark.conf.get("spark.local.dir", None) or tempfile.gettempdir()
    return f"{local_dirs.partition(',')[0]}/tillwatch-{sc.sparkUser()}"
