"""Validate and deduplicate raw invoice lines (bronze) into clean lines (silver).

A line is valid if it passes every quality rule, and clean if it is also the first valid line for
its invoice and product. Validation runs before deduplication, so an invalid line never displaces
a valid one with the same key.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, unix_micros, when
from pyspark.sql.types import TimestampType

from tillwatch.functions.clock import from_epoch_micros, timestamp_literal
from tillwatch.functions.money import line_amount
from tillwatch.functions.parsing import iso_timestamp
from tillwatch.operators.ordering import with_row_number
from tillwatch.operators.skew import deduplicate_within_batches
from tillwatch.operators.windows import latest_event_time, with_watermark
from tillwatch.rules import CANCELLATION_PREFIX, GUEST_ID, Rules
from tillwatch.schemas import EVENT_FIELDS, LINE_KEY
from tillwatch.sources.scratch import materialize

# Ordered SQL predicates that a valid line must satisfy, keyed by failure reason.
QUALITY_RULES = {
    "missing_invoice": "invoice_no is not null",
    "cancellation": f"not startswith(invoice_no, '{CANCELLATION_PREFIX}')",
    "bad_quantity": "quantity > 0",
    "bad_price": "unit_price > 0 and not isnan(unit_price)",
    "blank_stock_code": "trim(stock_code) != ''",
    "missing_time": "event_time is not null",
}

# Sort order for duplicates without an arrival_id: ingestion time, then content as a tie-breaker.
FEED_ORDER = (
    "ingested_at",
    "event_time",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
    "description",
    "source_file",
)


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Return whether a line belongs to a cancellation, or null if it has no invoice number."""
    return col("invoice_no").startswith(prefix)


def is_valid(waived: Sequence[str] = ()) -> Column:
    """Return whether a line passes all quality rules not in ``waived``. Null means invalid."""
    return expr(
        " and ".join(
            predicate for name, predicate in QUALITY_RULES.items() if name not in waived
        )
    )


def with_event_time(bronze: DataFrame) -> DataFrame:
    """Rename event fields to their silver names and add ``event_time`` (null if unparseable)."""
    lines = bronze.withColumnsRenamed(EVENT_FIELDS)
    event_time = col("invoice_date")
    if lines.schema["invoice_date"].dataType != TimestampType():
        event_time = iso_timestamp(event_time.cast("string"))
    return lines.withColumn("event_time", event_time)


def drop_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Drop cancellations and lines without an invoice number. The original sale is kept."""
    return lines.filter(~is_cancellation(prefix))


def keep_positive_quantity(lines: DataFrame) -> DataFrame:
    """Drop lines whose quantity is missing, zero or negative."""
    return lines.filter(QUALITY_RULES["bad_quantity"])


def keep_positive_price(lines: DataFrame) -> DataFrame:
    """Drop lines whose price is missing, zero or negative. The price is checked before rounding."""
    return lines.filter(QUALITY_RULES["bad_price"])


def require_stock_code(lines: DataFrame) -> DataFrame:
    """Drop lines whose stock code is null or blank. The remaining codes are not trimmed."""
    return lines.filter(QUALITY_RULES["blank_stock_code"])


def require_event_time(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``event_time``."""
    return lines.filter(QUALITY_RULES["missing_time"])


def valid_lines(bronze: DataFrame) -> DataFrame:
    """Return lines that pass every quality rule, including duplicates (batch or streaming)."""
    return (
        with_event_time(bronze)
        .transform(drop_cancellations)
        .transform(keep_positive_quantity)
        .transform(keep_positive_price)
        .transform(require_stock_code)
        .transform(require_event_time)
    )


def dedup_lines(
    lines: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    delay: timedelta = Rules.silver_delay,
) -> DataFrame:
    """Deduplicate lines by key, even if their other columns differ.

    Batch mode keeps the lowest ``arrival_id``, or the first line by ``FEED_ORDER`` if that column
    is absent. Spark also applies the rank filter before the shuffle, so each task emits one line
    per key regardless of how many duplicates it read.

    Streaming mode keeps an arbitrary line from the first micro-batch containing the key. The key
    stays in state until the watermark is ``delay`` past its event time, and lines older than the
    watermark are dropped.
    """
    if lines.isStreaming:
        batch_deduped = deduplicate_within_batches(lines, keys, latest_by="event_time")
        return with_watermark(batch_deduped, delay).dropDuplicatesWithinWatermark(
            list(keys)
        )
    order_cols = ["arrival_id"] if "arrival_id" in lines.columns else FEED_ORDER
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        lines.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def sales_and_cancellations(bronze: DataFrame) -> DataFrame:
    """Validate and deduplicate lines, keeping cancellations with their absolute quantity."""
    quantity = col("quantity").cast("long")
    return (
        with_event_time(bronze)
        .withColumn(
            "quantity", when(is_cancellation(), F.abs(quantity)).otherwise(quantity)
        )
        .filter(is_valid(waived=["cancellation"]))
        .transform(dedup_lines)
    )


def with_arrival_id(bronze: DataFrame) -> DataFrame:
    """Add ``arrival_id`` in ``FEED_ORDER`` if absent, so audits can reference individual lines."""
    if "arrival_id" in bronze.columns:
        return bronze
    lines = with_event_time(bronze)
    order_cols = [*FEED_ORDER, *lines.drop(*FEED_ORDER).columns]
    return with_row_number(lines, order_cols, "arrival_id").drop("event_time")


def with_line_amount(lines: DataFrame) -> DataFrame:
    """Add ``total_amount``, rounded per line before any aggregation."""
    return lines.withColumn("total_amount", line_amount("quantity", "unit_price"))


def with_guest_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_guest``. Guest orders are kept so that revenue is not understated."""
    return lines.withColumn("is_guest", col("customer_id").isNull())


def impute_customer(lines: DataFrame, fill_value: str = GUEST_ID) -> DataFrame:
    """Cast ``customer_id`` to string and fill nulls with a shared guest ID."""
    with_string_id = lines.withColumn("customer_id", col("customer_id").cast("string"))
    return with_string_id.fillna({"customer_id": fill_value})


def project_silver(lines: DataFrame) -> DataFrame:
    """Select the twelve columns of the silver schema."""
    customer_cols = ("country", "customer_id", "is_guest")
    sale_cols = ("quantity", "unit_price", "total_amount", "event_time")
    lineage_cols = [
        col(name).alias(f"bronze_{name}") for name in ("ingested_at", "source_file")
    ]
    return lines.select(
        *LINE_KEY, "description", *customer_cols, *sale_cols, *lineage_cols
    )


def as_silver(lines: DataFrame) -> DataFrame:
    """Add amounts and guest fields to deduplicated lines and project them to the silver schema."""
    return project_silver(impute_customer(with_guest_flag(with_line_amount(lines))))


def clean_orders(bronze: DataFrame, delay: timedelta = Rules.silver_delay) -> DataFrame:
    """Transform bronze lines into one silver row per invoice and product (batch or streaming)."""
    return as_silver(dedup_lines(valid_lines(bronze), delay=delay))


def latest_sale_time(bronze: DataFrame, probe_rows: int = 32) -> datetime | None:
    """Return the latest event time in ``clean_orders(bronze)`` without a full deduplication.

    The latest valid line may be a duplicate that silver drops, so only the keys of the latest
    ``probe_rows`` valid lines are deduplicated first. If the resulting maximum is at least as
    recent as the oldest probed line, it is the global maximum. Otherwise, all keys with a line at
    or after that maximum are deduplicated.
    """
    valid = valid_lines(bronze)
    latest_lines = valid.orderBy(desc("event_time")).limit(probe_rows)
    probe = latest_lines.agg(
        *map(collect_set, LINE_KEY), unix_micros(F.min("event_time"))
    )
    invoice_nos, stock_codes, min_event_micros = probe.first()
    if min_event_micros is None:
        return None
    probed_lines = valid.filter(
        col("invoice_no").isin(invoice_nos) & col("stock_code").isin(stock_codes)
    )
    max_event_time = latest_event_time(dedup_lines(probed_lines))
    if max_event_time >= from_epoch_micros(min_event_micros):
        return max_event_time
    candidate_keys = (
        valid.filter(col("event_time") >= timestamp_literal(max_event_time))
        .select(*LINE_KEY)
        .distinct()
    )
    return latest_event_time(
        dedup_lines(valid.join(materialize(candidate_keys), list(LINE_KEY), "semi"))
    )
