"""Order event fields, schema enforcement and schema evolution."""

from pyspark.sql.types import StructField, StructType

# Order event fields in file order, mapped to their column names in silver and downstream tables.
EVENT_FIELDS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Composite key of an invoice line: one product on one invoice.
LINE_KEY = ("invoice_no", "stock_code")


class SchemaMismatch(ValueError):
    """Raised when incoming data does not match the target table's schema."""


def enforce_schema(source: StructType, target: StructType) -> None:
    """Raise ``SchemaMismatch`` listing every missing, unexpected or wrongly typed column.

    Column order and nullability are ignored.
    """
    source_types = _get_column_types(source)
    target_types = _get_column_types(target)
    errors = [
        f"column {name!r} is missing"
        for name in target_types
        if name not in source_types
    ]
    for name, dtype in source_types.items():
        if name not in target_types:
            errors.append(f"column {name!r} is not in the table")
        elif dtype != target_types[name]:
            errors.append(
                f"column {name!r} is {dtype}, but the table holds {target_types[name]}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))


def evolve_schema(source: StructType, target: StructType) -> StructType:
    """Return the target schema with any new source columns appended.

    Only additive changes are allowed: a dropped column or changed type raises ``SchemaMismatch``.
    """
    existing = {name.lower() for name in target.names}
    added = [
        StructField(f.name, f.dataType)
        for f in source
        if f.name.lower() not in existing
    ]
    evolved = StructType([*target, *added])
    enforce_schema(source, evolved)
    return evolved


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
