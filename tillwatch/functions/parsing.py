"""Strict string parsers that return null for invalid input instead of failing the job.

Spark's casts are too permissive: they accept ``NaN`` and ``3f`` as prices, and ``2025`` as a
timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, try_to_timestamp, when

from tillwatch.functions.columns import ColumnOrName, column

_BLANK_PATTERN = r"(?U)\A\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_ISO_COMMON_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"

# Captures year, month, day, hour, minute, second, fraction and offset. Separators are optional.
_ISO_PARTS_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is empty or contains only whitespace."""
    return column(text).rlike(_BLANK_PATTERN)


def parse_long(text: ColumnOrName) -> Column:
    """Parse a string as a 64-bit integer."""
    return column(text).try_cast("long")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a numeric string as a finite double, with ``.`` as the decimal separator."""
    return when(
        column(text).rlike(_DECIMAL_PATTERN), finite(column(text).try_cast("double"))
    )


def finite(number: Column) -> Column:
    """Return the number if it is finite, otherwise null (e.g. after overflowing to infinity)."""
    return when(F.abs(number) < float("inf"), number)


def parse_utc_timestamp(text: ColumnOrName, pattern: str) -> Column:
    """Parse a UTC timestamp using a Spark datetime pattern that has no time zone field."""
    return try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a basic or extended ISO 8601 calendar date or timestamp, defaulting to UTC."""
    text = column(text)
    normalized = regexp_replace(text, _ISO_PARTS_PATTERN, "$1-$2-$3T$4:$5:$6.$7\\0$8")
    normalized = regexp_replace(normalized, r"(?<=[T:])(?=[:.])", "00")
    normalized = regexp_replace(normalized, r"\.\d+\z", "$0Z")
    fast_path = when(text.rlike(_ISO_COMMON_PATTERN), concat(text, lit("Z")))
    return fast_path.when(text.rlike(_ISO_PARTS_PATTERN), normalized).try_cast(
        "timestamp"
    )
