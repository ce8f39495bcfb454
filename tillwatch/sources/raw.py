"""Readers for the shop's four raw tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

ORDER_EVENTS_SCHEMA = """
    arrival_id long, invoice_no string, stock_code string, description string, quantity int,
    invoice_date timestamp, unit_price double, customer_id long, country string,
    ingested_at timestamp, source_file string, source_file_size long, source_file_modtime timestamp
"""
FEED_LINES_SCHEMA = "file_name string, landed_at timestamp, json_text string"
HISTORY_LINES_SCHEMA = "line_id long, file_name string, csv_bytes binary"
STOCK_LEVELS_SCHEMA = "stock_code string, initial_stock long"


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, unfiltered invoice lines, including lineage columns and arrival order."""
    return spark.read.schema(ORDER_EVENTS_SCHEMA).parquet(
        f"{data_dir}/order_events.parquet"
    )


def stream_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines as a streaming DataFrame."""
    # The file stream source rejects a single-file path but accepts a glob matching that file.
    return spark.readStream.schema(ORDER_EVENTS_SCHEMA).parquet(
        f"{data_dir}/{{order_events.parquet}}"
    )


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON Lines records awaiting ingestion."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(
        f"{data_dir}/feed_lines.parquet"
    )


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the historical CSV export as Latin-1 bytes."""
    return spark.read.schema(HISTORY_LINES_SCHEMA).parquet(
        f"{data_dir}/history_lines.parquet"
    )


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained opening stock levels."""
    return spark.read.schema(STOCK_LEVELS_SCHEMA).parquet(
        f"{data_dir}/stock_levels.parquet"
    )
