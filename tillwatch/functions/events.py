"""Parsing of JSON Lines order events, shared by ingestion and the feed audit."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    when,
)

from tillwatch.functions.columns import ColumnOrName, column
from tillwatch.functions.parsing import finite, iso_timestamp

# The top-level keys of a feed event, with their types.
FEED_FIELDS = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "int",
    "InvoiceDate": "timestamp",
    "UnitPrice": "double",
    "CustomerID": "int",
    "Country": "string",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_event(line: ColumnOrName, fields: Mapping[str, str] = FEED_FIELDS) -> Column:
    """Parse a JSON line into a struct for ``extract_event_fields``.

    Returns null unless the line is exactly one complete JSON object. Spark ignores trailing content
    after an object, so the line must parse both as the value of a key and as the only element of an
    array. Any trailing content fails at least one of these checks.
    """
    json_types = {
        name: "string" if dtype == "timestamp" else dtype
        for name, dtype in fields.items()
    }
    fields_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in json_types.items())
    wrapped = concat(lit('{"event":'), line, lit(',"complete":true}'))
    envelope = from_json(
        wrapped, f"event struct<{fields_ddl}>, complete boolean", _STRICT_JSON_OPTIONS
    )
    event = get(F.filter(array(envelope), lambda parsed: parsed["complete"]), 0)[
        "event"
    ]
    return when(json_array_length(concat(lit("["), line, lit("]"))) == 1, event)


def extract_event_fields(
    event: ColumnOrName, fields: Mapping[str, str] = FEED_FIELDS
) -> dict[str, Column]:
    """Extract typed columns from a parsed event. Missing or invalid values become null."""
    converters = {"timestamp": iso_timestamp, "double": finite, "float": finite}
    return {
        name: converters.get(dtype, column)(column(event)[name])
        for name, dtype in fields.items()
    }


def parse_string_map(line: ColumnOrName) -> Column:
    """Parse a JSON object into a map of its top-level keys to string values."""
    return from_json(line, "map<string, string>", _STRICT_JSON_OPTIONS)
