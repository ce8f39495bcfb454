"""Measure late-arriving data and the impact of streaming watermarks.

A batch's high-water mark (``front``) is the maximum event time across all earlier batches. A
stream's watermark is the high-water mark minus its delay, and older data is silently dropped.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
)

from tillwatch.functions import clock, money
from tillwatch.functions.columns import value_if_or_zero, zero_if_null
from tillwatch.operators.cleaning import require_event_time, with_event_time
from tillwatch.operators.ordering import (
    preceding_blocks_window,
    range_partition_and_sort,
)
from tillwatch.operators.percentiles import percentiles
from tillwatch.operators.windows import is_closed, latest_event_time
from tillwatch.rules import DEFAULT_RULES, Rules


def late_rows(valid_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return valid lines that some layer would drop as late, assuming one batch per ingest date."""
    lines = valid_lines.withColumn("pass_date", clock.utc_date("ingested_at"))
    # Small enough to broadcast: one row per calendar day, regardless of data volume.
    high_water_marks = (
        lines.groupBy("pass_date")
        .agg(F.max("event_time").alias("latest"))
        .select(
            "pass_date",
            F.max("latest").over(preceding_blocks_window("pass_date")).alias("front"),
        )
    )
    kpi_window_end = clock.window_end("event_time", rules.kpi_window)
    reorder_window_end = clock.window_end("event_time", rules.reorder_window)
    flagged = lines.join(broadcast(high_water_marks), "pass_date").select(
        "arrival_id",
        "pass_date",
        "event_time",
        floor(clock.seconds_between("event_time", "front")).alias("seconds_behind"),
        is_closed("event_time", "front", rules.silver_delay).alias("late_for_silver"),
        is_closed(kpi_window_end, "front", rules.gold_delay).alias("late_for_kpi"),
        is_closed(reorder_window_end, "front", rules.gold_delay).alias(
            "late_for_reorder"
        ),
    )
    return flagged.filter("late_for_silver or late_for_kpi or late_for_reorder")


def delay_sweep(
    silver: DataFrame,
    rules: Rules = DEFAULT_RULES,
    delay_seconds: Sequence[int] = (0, 30, 300, 3600, 86400),
) -> DataFrame:
    """Compute the sales dropped as late or still in open windows for each KPI watermark delay.

    Each distinct ingest time is one batch. Lines are pre-aggregated by batch and window.
    """
    batch_totals = silver.groupBy(
        unix_micros("bronze_ingested_at").alias("delivery"),
        clock.window_end("event_time", rules.kpi_window).alias("window_end"),
    ).agg(
        count("*").alias("n_lines"),
        money.total("total_amount").alias("revenue"),
        F.max("event_time").alias("event_time"),
    )
    batch_totals = range_partition_and_sort(batch_totals, ["delivery"])
    max_event_time = clock.timestamp_literal(latest_event_time(batch_totals))
    result_structs = []
    for seconds in delay_seconds:
        delay = timedelta(seconds=seconds)
        is_late = is_closed("window_end", "front", delay).eqNullSafe(True)
        is_open = ~is_late & ~is_closed("window_end", max_event_time, delay)
        fields = [lit(seconds).alias("delay_seconds")]
        for status, condition in (("late", is_late), ("open", is_open)):
            fields.append(
                zero_if_null(F.sum(value_if_or_zero(condition, "n_lines"))).alias(
                    f"{status}_lines"
                )
            )
            fields.append(
                zero_if_null(money.total(value_if_or_zero(condition, "revenue"))).alias(
                    f"{status}_revenue"
                )
            )
        result_structs.append(struct(*fields))
    return (
        _with_high_water_mark(batch_totals)
        .agg(array(*result_structs).alias("sweep"))
        .select(inline("sweep"))
    )


def _with_high_water_mark(batch_totals: DataFrame) -> DataFrame:
    """Add ``front`` as a running maximum per range partition, seeded from earlier partitions."""
    # Small enough to broadcast: one row per shuffle partition.
    partition_seeds = (
        batch_totals.groupBy("_range")
        .agg(F.max("event_time").alias("latest"))
        .select(
            "_range",
            F.max("latest").over(preceding_blocks_window("_range")).alias("carried"),
        )
    )
    partition_window = Window.partitionBy("_range").orderBy("delivery")
    preceding_max = F.max("event_time").over(
        partition_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    seeded = batch_totals.join(broadcast(partition_seeds), "_range")
    return seeded.withColumn("front", greatest("carried", preceding_max))


def ingest_lag(bronze: DataFrame) -> DataFrame:
    """Compute percentiles of event-to-ingestion lag, in seconds, for each ingest hour."""
    lags = require_event_time(with_event_time(bronze)).select(
        clock.window_start("ingested_at", clock.HOUR).alias("hour_start"),
        clock.seconds_between("event_time", "ingested_at").alias("lag"),
    )
    return percentiles(lags, ["hour_start"], "lag", (50, 95, 99), count_as="n_rows")


def ingest_gaps(bronze: DataFrame, min_gap: timedelta = 15 * clock.MINUTE) -> DataFrame:
    """Find gaps of at least ``min_gap`` between consecutive loads, when dashboards went stale.

    Such a gap cannot fit inside a time bucket of length ``min_gap``, so only the first and last
    load of each bucket are needed.
    """
    buckets = bronze.groupBy(
        clock.window_start("ingested_at", min_gap).alias("block")
    ).agg(
        F.min("ingested_at").alias("resumed_at"),
        F.max("ingested_at").alias("last_load"),
    )
    stopped_at = (
        F.max("last_load").over(preceding_blocks_window("block")).alias("stopped_at")
    )
    return (
        buckets.select(stopped_at, "resumed_at")
        .withColumn("gap_seconds", clock.seconds_between("stopped_at", "resumed_at"))
        .filter(col("gap_seconds") >= min_gap.total_seconds())
    )
