"""I/O for the live order feed: folders of JSON Lines files with one event per line."""

from collections.abc import Mapping
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    lit,
    regexp_extract,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.events import FEED_FIELDS, extract_event_fields, parse_event
from tillwatch.functions.parsing import is_blank
from tillwatch.rules import Rules
from tillwatch.session import configure_listing_parallelism, shuffle_partitions
from tillwatch.sources.files import Folder

# Commit task output directly to the staging folder, and skip checksum files on a local disk.
_SMALL_FILE_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_FILE_NAME_PATTERN = r"/file=_([^/]*)(?:/[^/]+|\.landed)\z"


def land_lines(lines: DataFrame, folder: Folder) -> None:
    """Write ``json_text`` unchanged to a landing folder, publishing the files atomically."""
    with folder.publishing(f"delivery-{uuid4().hex}") as staging:
        lines.select("json_text").write.text(staging.path)


def land_named_files(lines: DataFrame, folder: Folder) -> None:
    """Like ``land_lines``, but write one file per ``file_name``, with the name encoded in its path.

    On a mounted file system the files share one folder, which a stream can list in a single call.
    Other storage is only accessible through Spark's writer, which needs a partition per name.
    """
    # Escape the ._COPYING_ suffix, or Spark would skip the file as an incomplete upload.
    escaped = F.replace(url_encode("file_name"), lit("._COPYING_"), lit("%2E_COPYING_"))
    # The leading underscore distinguishes an empty name from Spark's null partition value.
    keyed_lines = lines.select("json_text", concat(lit("_"), escaped).alias("file"))
    with folder.publishing(f"delivery-{uuid4().hex}") as staging:
        by_file = keyed_lines.repartition(shuffle_partitions(folder.spark), "file")
        scheme, _, path = staging.uri().partition(":")
        if scheme == "file":
            staging.create()
            _write_files_in_parallel(by_file, path)
        else:
            by_file.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
                staging.path
            )


def _write_files_in_parallel(by_file: DataFrame, path: str) -> None:
    """Write each partition's files via hidden temporary files, so task retries are safe."""

    def write_partition(rows):
        for name, lines in groupby(rows, itemgetter(0)):
            temp_path = Path(path, f".{uuid4().hex}")
            with temp_path.open("xb") as file:
                file.writelines((text or b"") + b"\n" for _, text in lines)
            escaped = (name or "").replace("%", "%25").replace("*", "%2A")
            temp_path.replace(Path(path, f"file={escaped}.landed"))

    binary_lines = by_file.select("file", F.col("json_text").cast("binary"))
    binary_lines.sortWithinPartitions("file").foreachPartition(write_partition)


def extract_file_name(path: ColumnOrName) -> Column:
    """Extract a feed file's original name from its lineage path."""
    decoded = url_decode(F.replace(path, lit("+"), lit("%2B")))
    # Decode twice: the name was escaped by land_named_files, then again as a partition value.
    landed_name = url_decode(url_decode(regexp_extract(decoded, _FILE_NAME_PATTERN, 1)))
    return when(decoded.rlike(_FILE_NAME_PATTERN), landed_name).otherwise(
        substring_index(decoded, "/", -1)
    )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and the source file's path, size and modification time."""
    return df.withColumns(
        {
            "ingested_at": current_timestamp(),
            "source_file": F.col("_metadata.file_path"),
            "source_file_size": F.col("_metadata.file_size"),
            "source_file_modtime": F.col("_metadata.file_modification_time"),
        }
    )


def parse_lines(
    lines: DataFrame, json_col: str, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Parse ``json_col`` and replace it with typed event columns.

    Blank lines are skipped. Invalid values become null, and a malformed line produces a row of
    nulls so that it is still recorded in bronze.
    """
    other_cols = [name for name in lines.columns if name != json_col]
    events = lines.filter(~is_blank(json_col)).withColumn(
        "_event", parse_event(json_col, fields)
    )
    event_cols = [
        col.alias(name) for name, col in extract_event_fields("_event", fields).items()
    ]
    return events.select(*event_cols, *other_cols)


def stream_json(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str] = FEED_FIELDS,
    max_files_per_batch: int | None = None,
    max_file_age: timedelta = Rules.max_file_age,
) -> DataFrame:
    """Stream events with lineage columns from ``path`` recursively, reading each file once."""
    configure_listing_parallelism(spark)
    max_age = f"{max_file_age // timedelta(seconds=1)}s"
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=max_age)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return parse_lines(with_lineage(reader.text(path, lineSep="\n")), "value", fields)


def write_jsonl_batches(events: DataFrame, path: str, batch_size: int) -> None:
    """Write one UTF-8 JSON Lines file per ``batch_no``, with ISO timestamps and explicit nulls.

    All batches but the last must have ``batch_size`` rows. Each task writes a sorted range of whole
    batches and starts a new file every ``batch_size`` rows, so the files sort in batch order.
    """
    partitioned = events.repartitionByRange(
        shuffle_partitions(events.sparkSession), "batch_no"
    )
    sorted_events = partitioned.sortWithinPartitions("batch_no").drop("batch_no")
    writer = sorted_events.write.options(
        ignoreNullFields=False, timeZone="UTC", **_SMALL_FILE_WRITE_OPTIONS
    )
    writer.option("maxRecordsPerFile", batch_size).json(path)


class FeedExport:
    """A replayable feed that is fully replaced by each export.

    Exports are written to versioned folders, and the highest version is current. A running replay
    therefore keeps its files, and a failed export leaves the previous version active.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def current(self) -> Folder:
        """Return the folder of the latest complete export."""
        return self.folder / f"export-{self._newest()}"

    def replace(self, events: DataFrame, batch_size: int) -> DataFrame:
        """Publish batched events as the current export and read them back without ``batch_no``."""
        with self.folder.publishing(f"export-{self._newest() + 1}") as staging:
            write_jsonl_batches(events, staging.path, batch_size)
        spark = self.folder.spark
        configure_listing_parallelism(spark)
        return spark.read.schema(events.drop("batch_no").schema).json(
            self.current().path
        )

    def _newest(self) -> int:
        return max(self.folder.numbers("export-"), default=0)
