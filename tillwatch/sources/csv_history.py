"""I/O for the historical order export: Latin-1 CSV with a header and quotes escaped by doubling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    decode,
    endswith,
    from_csv,
    inline_outer,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from tillwatch.functions.parsing import parse_decimal, parse_utc_timestamp, parse_long
from tillwatch.schemas import EVENT_FIELDS, SchemaMismatch
from tillwatch.sources.files import Folder

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"
DATE_PATTERN = "M/d/yyyy H:m"
HEADER = ",".join(EVENT_FIELDS)

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
_ALL_STRING_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)

# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def land_csv(lines: DataFrame, folder: Folder) -> Folder:
    """Write ``csv_bytes`` unchanged to CSV files with headers, and return the output folder.

    Each task writes its own partition with its own header, so a large month of data needs no
    shuffle and is not funneled through a single task.
    """
    line = col("csv_bytes").cast("string")
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    with_header = when(
        is_first_row & (line != HEADER), concat(lit(HEADER + "\n"), line)
    )
    with folder.publishing("csv") as staging:
        lines.select(with_header.otherwise(line)).write.option(
            "maxRecordsPerFile", 0
        ).text(staging.path)
    return folder / "csv"


def scan_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV lines as raw bytes, with a ``line_id`` that sorts in export order."""
    row_id = monotonically_increasing_id().alias("row")
    line_id = struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    # Treat a carriage return as part of the line ending only in a CRLF sequence.
    line = col("value").cast("binary")
    trimmed = when(endswith(line, lit(b"\r")), substring(line, 1, length(line) - 1))
    return spark.read.text(path, lineSep="\n").select(
        line_id.alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        trimmed.otherwise(line).alias("csv_bytes"),
    )


def split_records(lines: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Parse ``csv_bytes`` into the eight event fields as strings, skipping headers and empty lines.

    Empty and missing fields become null and extra fields are dropped. Lines are parsed separately,
    so an unbalanced quote cannot corrupt the next record, and headers may appear anywhere.
    """
    other_cols = [name for name in lines.columns if name != "csv_bytes"]
    records = lines.filter(~col("csv_bytes").isin(b"", HEADER.encode(encoding)))
    fields = from_csv(decode("csv_bytes", encoding), _ALL_STRING_SCHEMA, _CSV_OPTIONS)
    # Wrap from_csv in a generator so it runs once per line, not again for each downstream filter.
    return records.select(*other_cols, inline_outer(array(fields)))


def type_records(records: DataFrame, date_pattern: str = DATE_PATTERN) -> DataFrame:
    """Cast the numeric and timestamp fields. An unparseable value nulls only that field."""
    return records.withColumns(
        {
            "Quantity": parse_long("Quantity"),
            "InvoiceDate": parse_utc_timestamp("InvoiceDate", date_pattern),
            "UnitPrice": parse_decimal("UnitPrice"),
            "CustomerID": parse_long("CustomerID"),
        }
    )


def scan_csv_raw(spark: SparkSession, path: str, encoding: str = ENCODING) -> DataFrame:
    """Read the CSV files at ``path`` with all columns as strings."""
    return split_records(scan_csv_lines(spark, path).select("csv_bytes"), encoding)


def scan_csv_typed(
    spark: SparkSession, path: str, date_pattern: str = DATE_PATTERN
) -> DataFrame:
    """Read the CSV files at ``path`` with nullable numeric and UTC timestamp columns."""
    return type_records(scan_csv_raw(spark, path), date_pattern)


def validate_csv(spark: SparkSession, path: str, preview_rows: int = 5) -> DataFrame:
    """Validate file headers, log the row count, columns and a preview, and return the records."""
    lines = scan_csv_lines(spark, path).filter(length("csv_bytes") > 0)
    file_stats = lines.groupBy("line_id.file_path").agg(
        min_by("csv_bytes", "line_id").alias("header"),
        count_if(col("csv_bytes") != HEADER.encode(ENCODING)).alias("n_records"),
    )
    file_header = struct("file_path", decode("header", ENCODING).alias("header"))
    header_mismatch = F.min(when(col("header") != HEADER.encode(ENCODING), file_header))
    n_records, first_mismatch = file_stats.agg(
        F.sum("n_records"), header_mismatch
    ).first()
    if first_mismatch:
        raise SchemaMismatch(
            "{} starts with {!r} instead of {!r}".format(*first_mismatch, HEADER)
        )
    log.info(
        "%s holds %d records with the columns %s",
        path,
        n_records or 0,
        list(EVENT_FIELDS),
    )
    records = scan_csv_raw(spark, path)
    for record in records.take(preview_rows):
        log.info("preview: %s", record.asDict())
    return records
