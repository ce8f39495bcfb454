"""Data quality audits of records dropped by ingestion and cleaning, and their impact on metrics."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    lit,
    map_keys,
    min_by,
    size,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.functions import clock, money
from tillwatch.functions.columns import value_if_or_zero
from tillwatch.functions.events import (
    FEED_FIELDS,
    extract_event_fields,
    parse_event,
    parse_string_map,
)
from tillwatch.functions.parsing import is_blank
from tillwatch.operators import cleaning
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.operators.windows import DEMAND_GROUP_KEYS
from tillwatch.schemas import EVENT_FIELDS, LINE_KEY

# Maps each funnel column to the last quality rule its rows have passed.
FUNNEL_STEPS = {
    "after_invoice": "cancellation",
    "after_quantity": "bad_quantity",
    "after_price": "bad_price",
    "after_stock_code": "blank_stock_code",
    "after_time": "missing_time",
}

# Broadcast threshold for duplicate key hashes. Larger sets use a shuffle hash join.
MAX_BROADCAST_HASHES = 2_000_000


def feed_file_audit(raw_lines: DataFrame) -> DataFrame:
    """Count the malformed lines, invalid values and unknown keys that ingestion hides, per feed file.

    A value is invalid (``n_unfit``) if it is present but ingestion would convert it to null.
    """
    parsed_df = raw_lines.select(
        "file_name",
        is_blank("json_text").alias("blank"),
        parse_event("json_text").alias("event"),
        parse_string_map("json_text").alias("given"),
    )
    is_object = col("event").isNotNull()
    raw_fields = col("given")
    cast_failures = [
        raw_fields[key].isNotNull() & value.isNull()
        for key, value in extract_event_fields("event").items()
    ]
    unknown_keys = array_except(map_keys(raw_fields), lit(list(FEED_FIELDS)))
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if("blank").alias("n_blank"),
        count_if(is_object).alias("n_objects"),
        count_if(~col("blank") & ~is_object).alias("n_broken"),
        count_if(is_object & reduce(or_, cast_failures)).alias("n_unfit"),
        count_if(is_object & (size(unknown_keys) > 0)).alias("n_unknown_keys"),
    )


def repeated_keys(bronze: DataFrame) -> DataFrame:
    """Return keys with multiple valid lines, with ``n_rows`` and the retained line's arrival ID."""
    grouped = cleaning.valid_lines(bronze).groupBy(*LINE_KEY)
    key_counts = grouped.agg(
        F.min("arrival_id").alias("kept_arrival_id"), count("*").alias("n_rows")
    )
    return key_counts.filter(col("n_rows") > 1)


def rejected_lines(bronze: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return the full bronze rows that silver rejects, with the first failed rule as ``reason``.

    Duplicates get the reason ``duplicate`` and reference the retained line. ``duplicate_keys`` is
    the materialized result of ``repeated_keys``.
    """
    checked_df = cleaning.with_event_time(bronze).withColumn(
        "reason", _first_failed_rule()
    )
    invalid_df = checked_df.filter(col("reason").isNotNull())
    valid_df = cleaning.valid_lines(bronze)
    hot_keys = find_hot_keys(duplicate_keys, LINE_KEY, "n_rows")
    duplicates = (
        salted_join(
            valid_df,
            duplicate_keys.drop("n_rows"),
            LINE_KEY,
            hot_keys,
            spread_by="arrival_id",
        )
        .filter(col("arrival_id") > col("kept_arrival_id"))
        .withColumn("reason", lit("duplicate"))
    )
    return invalid_df.unionByName(duplicates, allowMissingColumns=True).drop(
        "event_time"
    )


def dropped_rows(
    bronze: DataFrame, accepted_df: DataFrame, is_late: Column
) -> DataFrame:
    """Return the full bronze rows not among the valid lines in ``accepted_df``, with a ``reason``.

    The reason is, in order of precedence, the first failed quality rule, ``late`` or ``duplicate``.
    """
    events = cleaning.with_event_time(bronze)
    reason = coalesce(_first_failed_rule(), when(is_late, "late"), lit("duplicate"))
    return (
        events.exceptAll(accepted_df.select(events.columns))
        .withColumn("reason", reason)
        .drop("event_time")
    )


@contextmanager
def kept_and_dropped(
    bronze: DataFrame, is_late: Column, existing_keys: DataFrame | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the lines accepted into silver and the ``dropped_rows``. Write both inside the ``with`` block.

    A valid, on-time line is accepted if it is the first for its key and that key is not in
    ``existing_keys``. Lines with a unique key hash skip the deduplication shuffle. The rest are
    shuffled and compared on the full key, so hash collisions cannot affect the result.
    """
    events = cleaning.with_event_time(bronze)
    key_hash = xxhash64(*LINE_KEY)
    hash_matches = key_hash == col("_hash")
    with ExitStack() as cleanup:

        def persist_until_exit(df: DataFrame) -> DataFrame:
            cleanup.callback(df.persist().unpersist)
            return df

        lines = cleaning.valid_lines(bronze).filter(~is_late)
        duplicate_hashes = persist_until_exit(
            _find_duplicate_hashes(lines, existing_keys, key_hash)
        )
        can_broadcast = duplicate_hashes.count() <= MAX_BROADCAST_HASHES
        duplicate_hashes = duplicate_hashes.hint(
            "broadcast" if can_broadcast else "shuffle_hash"
        )
        flagged_df = events.join(duplicate_hashes, hash_matches, "left")
        is_clean = (cleaning.is_valid() & ~is_late & col("_hash").isNull()).eqNullSafe(
            True
        )
        reject_candidates = persist_until_exit(
            flagged_df.filter(~is_clean).drop("_hash")
        )
        deduped_df = cleaning.dedup_lines(
            cleaning.valid_lines(reject_candidates).filter(~is_late)
        )
        if existing_keys is not None:
            deduped_df = deduped_df.join(
                existing_keys.join(duplicate_hashes, hash_matches, "semi"),
                list(LINE_KEY),
                "anti",
            )
        accepted_df = (
            flagged_df.filter(is_clean)
            .drop("_hash")
            .unionByName(persist_until_exit(deduped_df))
        )
        yield accepted_df, dropped_rows(reject_candidates, deduped_df, is_late)


def _find_duplicate_hashes(
    lines: DataFrame, existing_keys: DataFrame | None, key_hash: Column
) -> DataFrame:
    """Return each ``_hash`` that a line shares with another line or an existing key."""
    hashes = lines.select(key_hash.alias("_hash"), lit(True).alias("is_new"))
    if existing_keys is not None:
        hashes = hashes.union(existing_keys.select(key_hash, lit(False)))
    is_duplicate = (count("*") > 1) & bool_or("is_new")
    return (
        hashes.groupBy("_hash")
        .agg(is_duplicate.alias("shared"))
        .filter("shared")
        .select("_hash")
    )


def quarantine_schema(bronze: DataFrame) -> StructType:
    """Return the output schema of ``dropped_rows``."""
    return bronze.withColumnsRenamed(EVENT_FIELDS).withColumn("reason", lit("")).schema


def _first_failed_rule() -> Column:
    rules = cleaning.QUALITY_RULES.items()
    return coalesce(
        *(
            when(~expr(predicate).eqNullSafe(True), reason)
            for reason, predicate in rules
        )
    )


def quality_funnel(bronze: DataFrame) -> DataFrame:
    """Count the rows remaining after each successive rule, per ingest date and country."""
    group_cols = [clock.utc_date("ingested_at").alias("ingest_date"), "country"]
    rules = cleaning.QUALITY_RULES
    cumulative_predicates = dict(
        zip(rules, accumulate(map(expr, rules.values()), and_))
    )
    received_df = cleaning.with_event_time(bronze).select(
        *group_cols,
        lit(True).alias("n_received"),
        *[
            cumulative_predicates[rule].alias(step)
            for step, rule in FUNNEL_STEPS.items()
        ],
    )
    deduped_df = cleaning.dedup_lines(cleaning.valid_lines(bronze)).select(
        *group_cols,
        lit(True).alias("after_dedup"),
        col("customer_id").isNull().alias("n_guest_kept"),
    )
    step_flags = received_df.unionByName(deduped_df, allowMissingColumns=True)
    counts = [
        count_if(step).alias(step) for step in step_flags.columns[len(group_cols) :]
    ]
    return step_flags.groupBy("ingest_date", "country").agg(*counts)


def dedup_loss(bronze: DataFrame) -> DataFrame:
    """Summarize, per product, the duplicates silver drops and those with a conflicting quantity or price.

    Exact duplicates are pre-aggregated into one variant before the first shuffle. Conflicts are
    computed as each key's total minus its retained variant, which avoids joining back to the lines.
    """
    variants = cleaning.with_line_amount(
        cleaning.valid_lines(bronze)
        .groupBy(*LINE_KEY, "quantity", "unit_price")
        .agg(count("*").alias("copies"), F.min("arrival_id").alias("arrival_id"))
    ).withColumn("cents", money.to_cents("total_amount"))
    copies = col("copies")
    quantity = col("quantity")
    cents = col("cents")
    key_totals = variants.groupBy(*LINE_KEY).agg(
        F.sum(copies).alias("all_lines"),
        F.sum(copies * quantity).alias("all_units"),
        F.sum(copies * cents).alias("all_cents"),
        *[
            min_by(name, "arrival_id").alias(name)
            for name in ("copies", "quantity", "cents")
        ],
    )
    return (
        key_totals.filter(col("all_lines") > 1)
        .groupBy("stock_code")
        .agg(
            F.sum(col("all_lines") - 1).alias("n_dropped"),
            (F.sum(col("all_cents") - cents) / 100).alias("revenue_dropped"),
            F.sum(col("all_lines") - copies).alias("n_conflicting"),
            F.sum(col("all_units") - copies * quantity).alias("units_conflicting"),
            (F.sum(col("all_cents") - copies * cents) / 100).alias(
                "revenue_conflicting"
            ),
        )
    )


def net_revenue(bronze: DataFrame) -> DataFrame:
    """Compute each product's sales net of cancellations, which silver discards.

    Cancellations use their absolute quantity and are otherwise cleaned like sales.
    """
    is_cancelled = cleaning.is_cancellation()
    lines = cleaning.with_line_amount(cleaning.sales_and_cancellations(bronze))
    product_totals = lines.groupBy("stock_code").agg(
        F.sum(value_if_or_zero(~is_cancelled, "quantity")).alias("units_sold"),
        money.total(value_if_or_zero(~is_cancelled, "total_amount")).alias(
            "gross_revenue"
        ),
        F.sum(value_if_or_zero(is_cancelled, "quantity")).alias("units_cancelled"),
        money.total(value_if_or_zero(is_cancelled, "total_amount")).alias(
            "cancelled_revenue"
        ),
    )
    net_amount = money.difference("gross_revenue", "cancelled_revenue")
    return product_totals.withColumn("net_revenue", net_amount)


def spelling_variants(
    silver: DataFrame, fields: Sequence[str] = DEMAND_GROUP_KEYS
) -> DataFrame:
    """Find values that differ from a more frequent one only in case, padding or Unicode form.

    Strings are compared exactly everywhere else, so each variant splits revenue into separate rows.
    """
    spellings = (
        silver.unpivot("total_amount", list(fields), "field", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("field", "spelling")
        .agg(count("*").alias("n_lines"), money.total("total_amount").alias("revenue"))
    )
    variant_window = Window.partitionBy(
        "field", collate(trim("spelling"), "UNICODE_CI")
    )
    most_frequent = first("spelling").over(
        variant_window.orderBy(desc("n_lines"), "spelling")
    )
    return spellings.withColumn("usual_spelling", most_frequent).filter(
        "spelling != usual_spelling"
    )
