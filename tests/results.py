"""Helpers that normalize Spark and DuckDB results to Python values for comparison."""

import math
from collections import Counter
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from tests.shop import SCHEMAS
from tillwatch.plans import sql


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return [
        tuple(_normalize_value(_to_utc(value)) for value in row) for row in df.collect()
    ]


def row_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(rows(df))


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return columns, [tuple(map(_normalize_value, row)) for row in result.fetchall()]


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a ``SELECT`` with the shared layer definitions in scope and return its rows."""
    return run_sql(data_dir, sql.with_definitions(statement))[1]


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _to_utc(value):
    """Convert datetimes to naive UTC, since Spark collects them in the system time zone."""
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )
