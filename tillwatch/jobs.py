"""Batch jobs that write warehouse tables. Each overwrites its output, so reruns are safe."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    unix_micros,
)

from tillwatch.functions import clock
from tillwatch.operators import (
    dashboard,
    inventory,
    ordering,
    quality,
    rollups,
    sales,
    windows,
)
from tillwatch.operators.cleaning import (
    as_silver,
    clean_orders,
    is_valid,
    with_arrival_id,
    with_event_time,
)
from tillwatch.operators.profiles import duplicate_keys
from tillwatch.schemas import EVENT_FIELDS
from tillwatch.session import run_in_parallel
from tillwatch.sources.csv_history import split_records, type_records
from tillwatch.sources.json_feed import FeedExport
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.layers import OPEN_FROM_KEY
from tillwatch.streaming.silver import build_handover_metadata

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when a job's output fails a data quality check."""


def check_unique_lines(silver_df: DataFrame) -> None:
    """Log the number of duplicate (invoice, product) keys and raise if there are any."""
    n_duplicates = duplicate_keys(silver_df).count()
    log.info("silver has %d repeated invoice and product pairs", n_duplicates)
    if n_duplicates:
        raise DataQualityError(
            f"{n_duplicates} invoice and product pairs occur more than once in silver"
        )


def reconcile_row_counts(n_received: int, n_accepted: int, n_rejected: int) -> None:
    """Log the row counts and raise unless accepted plus rejected equals received."""
    log.info(
        "of %d rows, silver keeps %d and rejects %d", n_received, n_accepted, n_rejected
    )
    if n_accepted + n_rejected != n_received:
        raise DataQualityError(
            f"{n_accepted} kept and {n_rejected} rejected rows are not {n_received}"
        )


def rebuild_warehouse(backlog_df: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild all layers in batch from ingested rows so that streaming can resume from the result.

    The watermark, deduplication state and open windows match streaming the rows in one micro-batch.
    """
    bronze_version = warehouse.bronze.replace(backlog_df)
    bronze_df = warehouse.bronze.read()
    metadata = build_handover_metadata(bronze_df, warehouse.rules.silver_delay)
    with quality.kept_and_dropped(bronze_df, is_late=lit(False)) as (
        accepted_df,
        rejected_df,
    ):
        warehouse.silver.replace(as_silver(accepted_df), metadata)
        warehouse.quarantine.replace(rejected_df)
    warehouse.silver.bookmark.advance(to=bronze_version)
    rebuild_gold(warehouse.silver.read(), warehouse)
    warehouse.register_layers()


def rebuild_silver(bronze_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild silver from all of bronze and return the table as read from the catalog.

    Unlike the stream, a rebuild keeps late rows and deduplicates across the full history.
    """
    return warehouse.publish("silver", clean_orders(bronze_df))


def rebuild_gold(silver_df: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild both gold tables from stored silver rows, with closed windows only and exact counts.

    Each table's metadata records where its open windows start, so streaming can resume from there.
    """
    rules = warehouse.rules
    max_event_time = windows.latest_event_time(silver_df)
    watermark = clock.shift(clock.timestamp_literal(max_event_time), -rules.gold_delay)

    def make_write_task(
        table: Table, df: DataFrame, window_size: timedelta
    ) -> Callable:
        closed_df = windows.closed_windows(df, max_event_time, rules.gold_delay)
        metadata = {
            OPEN_FROM_KEY: unix_micros(clock.window_start(watermark, window_size))
        }
        return partial(table.replace, closed_df, metadata)

    kpi_df = windows.kpi_window(silver_df, rules.kpi_window, exact=True)
    demand_df = windows.reorder_window(
        silver_df, rules.reorder_window, rules.min_units, rules.min_orders
    )
    run_in_parallel(
        warehouse.spark,
        [
            make_write_task(warehouse.kpi, kpi_df, rules.kpi_window),
            make_write_task(warehouse.reorder, demand_df, rules.reorder_window),
        ],
    )


def publish_kpi_minute(kpi_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``kpi_minute``, the table behind the sales reports."""
    return warehouse.publish("kpi_minute", sales.kpi_minute(kpi_df))


def publish_stock_status(
    silver_df: DataFrame, stock_df: DataFrame | None, warehouse: Warehouse
) -> DataFrame:
    """Write ``stock_status``, the table behind the stock reports."""
    rules = warehouse.rules
    status_df = inventory.stock_status(
        silver_df, stock_df, rules.default_stock, rules.stock_bands
    )
    return warehouse.publish("stock_status", status_df)


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Write the eight ``dashboard_*`` tables and return the four KPI cards as a single row.

    Each gold table is opened once, so all eight use the same snapshot while the streams are running.
    """
    datasets = dashboard.build_datasets(warehouse.kpi.read(), warehouse.reorder.read())
    write_tasks = [
        partial(warehouse.publish, f"dashboard_{name}", datasets[name])
        for name in datasets
    ]
    published = dict(zip(datasets, run_in_parallel(warehouse.spark, write_tasks)))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    cards_df = reduce(union_by_name, [published[name] for name in dashboard.CARDS])
    return cards_df.agg(*[F.max(name).alias(name) for name in cards_df.columns])


def quarantine_rejects(bronze_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the rows rejected by a silver rebuild to ``rebuild_rejects`` and reconcile row counts.

    Each duplicate references the row retained in its place. The streams reject a different set of
    rows than a rebuild does and maintain their own ``quarantine`` table.
    """
    bronze_df = with_arrival_id(bronze_df)
    duplicate_keys_df = materialize(quality.repeated_keys(bronze_df))
    rejected_df = warehouse.publish(
        "rebuild_rejects", quality.rejected_lines(bronze_df, duplicate_keys_df)
    )
    n_received, n_valid = (
        with_event_time(bronze_df).agg(count("*"), count_if(is_valid())).first()
    )
    n_accepted = n_valid - (
        duplicate_keys_df.agg(F.sum(col("n_rows") - 1)).first()[0] or 0
    )
    reconcile_row_counts(n_received, n_accepted, rejected_df.count())
    return rejected_df


def audit_quarantine(warehouse: Warehouse) -> DataFrame:
    """Reconcile silver and quarantine row counts with bronze, and count rejected rows by reason."""
    tables = warehouse.bronze, warehouse.silver, warehouse.quarantine
    reconcile_row_counts(*(table.read().count() for table in tables))
    return (
        warehouse.quarantine.read()
        .groupBy("reason")
        .count()
        .orderBy(desc("count"), "reason")
    )


def clean_history(lines_df: DataFrame) -> DataFrame:
    """Clean CSV lines into silver rows. Deduplication keeps the first occurrence in the export."""
    return clean_orders(
        type_records(split_records(lines_df))
        .withColumnsRenamed({"line_id": "arrival_id", "file_name": "source_file"})
        .withColumn("ingested_at", current_timestamp())
    )


def backfill_history(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean CSV lines into ``history_silver``, and write and return ``history_daily_kpis``.

    Sales keep their own dates, which the streams would drop as late.
    """
    sorted_df = clean_history(lines_df).sortWithinPartitions("event_time")
    silver_df = warehouse.publish("history_silver", sorted_df)
    return warehouse.publish("history_daily_kpis", rollups.daily_kpis(silver_df))


def export_replay(
    lines_df: DataFrame,
    export: FeedExport,
    seed: int = ordering.SEED,
    batch_size: int = ordering.BATCH_SIZE,
    max_batches: int | None = None,
    start: datetime = ordering.REPLAY_START,
    step: timedelta = ordering.BATCH_STEP,
) -> DataFrame:
    """Export CSV lines as a replay feed: parse, shuffle, assign batches and rebase event times."""
    records_df = type_records(split_records(lines_df.select("line_id", "csv_bytes")))
    shuffled_df = ordering.seeded_shuffle(records_df, "line_id", seed)
    batched_df = ordering.assign_batches(
        shuffled_df, "shuffle_rank", batch_size, max_batches
    )
    events_df = ordering.rebase_event_time(batched_df, "InvoiceDate", start, step)
    exported_df = export.replace(
        events_df.select("batch_no", *EVENT_FIELDS), batch_size
    )
    return exported_df.select(
        ordering.batch_number_at("InvoiceDate", start, step).alias("batch_no"), "*"
    )
