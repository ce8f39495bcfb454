"""Small building blocks for column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def value_if_or_zero(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return ``value`` when ``condition`` is true and 0 otherwise, for conditional sums."""
    return when(column(condition), column(value)).otherwise(0)
