"""Independent reference implementations of the exact queries, in plain SQL for DuckDB.

The tests compare the Spark queries with these statements. The statements expect the raw tables
as views with the same names, and return timezone-naive UTC timestamps.
"""

from importlib.resources import files

_DEFINITIONS = "definitions"


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    sql_files = [
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    ]
    return sorted({name.removesuffix(".sql") for name in sql_files} - {_DEFINITIONS})


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a query."""
    return with_definitions(read_query_body(name))


def with_definitions(select_sql: str) -> str:
    """Prepend the shared input and layer definitions to a ``SELECT``."""
    return f"{read_query_body(_DEFINITIONS)}SELECT * FROM (\n{select_sql}\n)"


def read_query_body(name: str) -> str:
    """Read one ``.sql`` file, without the shared definitions."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
