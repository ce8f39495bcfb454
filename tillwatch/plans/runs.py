"""End-to-end pipeline runs through all layers."""

from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date

from tillwatch import jobs
from tillwatch.functions import clock
from tillwatch.operators.profiles import hourly_layer_totals, layer_totals
from tillwatch.operators.windows import line_totals
from tillwatch.plans import inputs
from tillwatch.saved_sql import OVERVIEW_COLUMNS, refresh_saved_reports
from tillwatch.sources import json_feed, raw
from tillwatch.sources.files import Folder
from tillwatch.sources.json_feed import FeedExport
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.continuous import ContinuousRun
from tillwatch.streaming.deliveries import Deliveries
from tillwatch.streaming.growth import TableGrowthLog
from tillwatch.streaming.layers import LAYERS, read_feed_stream, run_feed, run_layers
from tillwatch.streaming.stage import Stage, run_available, unchanged

# Replayed deliveries arrive back to back, so use a short trigger interval.
_REPLAY_TRIGGER = timedelta(milliseconds=500)


def feed_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed, run all layers once, and return each table's totals by country."""
    landing_dir = scratch_folder(spark, "inbox")
    json_feed.land_lines(raw.feed_lines(spark, data_dir), landing_dir)
    return _totals_after_one_pass(landing_dir)


def history_replay_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CSV history as a feed and replay it through the whole pipeline to gold."""
    export = FeedExport(scratch_folder(spark, "replay"))
    jobs.export_replay(raw.history_lines(spark, data_dir), export)
    return _totals_after_one_pass(export.current())


def _totals_after_one_pass(landing_dir: Folder) -> DataFrame:
    warehouse = Warehouse.scratch(landing_dir.spark, "feed")
    run_feed(
        landing_dir.spark, landing_dir.path, warehouse.folder.path, warehouse.database
    )
    return layer_totals(
        {layer: table.read() for layer, table in warehouse.layers.items()}
    )


def layers_restart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart all layers for each ingest date and report table sizes after each run."""
    deliveries = Deliveries.daily(raw.order_events(spark, data_dir), "ingested_at")
    warehouse = Warehouse.scratch(spark, "restarts")
    growth_log = TableGrowthLog(warehouse, "pass_date string")
    for pass_date in deliveries:
        run_layers(deliveries.stream, warehouse)
        growth_log.note(pass_date)
    with unchanged(*warehouse.layers.values()):
        run_layers(deliveries.stream, warehouse)
    return growth_log.read().withColumn("pass_date", col("pass_date").cast("date"))


def single_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each layer in isolation (reorder only once) and report all table sizes after each run."""
    lines = raw.feed_lines(spark, data_dir)
    landing_dir = scratch_folder(spark, "inbox")
    landing_date_col = clock.utc_date("landed_at").cast("string")
    warehouse = Warehouse.scratch(spark, "single")
    growth_log = TableGrowthLog(warehouse, "run_no long, ran string")
    run_numbers = count(1)

    def run_layer(layer: str) -> None:
        with unchanged(
            *(table for name, table in warehouse.layers.items() if name != layer)
        ):
            run_layers(events, warehouse, [layer])
        growth_log.note(next(run_numbers), layer)

    landing_dir.create()
    events = read_feed_stream(landing_dir.path, warehouse)
    for (landing_date,) in sorted(lines.select(landing_date_col).distinct().collect()):
        json_feed.land_lines(
            lines.filter(landing_date_col == landing_date), landing_dir
        )
        for layer in ("bronze", "silver", "kpi"):
            run_layer(layer)
    run_layer("reorder")
    existing_layers = {
        layer: table for layer, table in warehouse.layers.items() if table.head()
    }
    with unchanged(*existing_layers.values()):
        run_layers(events, warehouse, existing_layers)
    return growth_log.read()


def rebuild_go_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first two ingest dates, stream the rest, and return hourly layer totals."""
    events = raw.order_events(spark, data_dir)
    ingest_date = clock.utc_date("ingested_at")
    first_days = (
        events.select(unix_date(ingest_date).alias("day"))
        .distinct()
        .orderBy("day")
        .take(2)
    )
    is_backlog = unix_date(ingest_date).isin([row.day for row in first_days])
    warehouse = Warehouse.scratch(spark, "go_live")
    jobs.rebuild_warehouse(events.filter(is_backlog), warehouse)
    deliveries = Deliveries(events.filter(~is_backlog), ingest_date)
    # Cut over to streaming even if no more data arrives.
    for _ in deliveries or [None]:
        run_layers(deliveries.stream, warehouse)
    with unchanged(*warehouse.layers.values()):
        run_layers(deliveries.stream, warehouse)
    return hourly_layer_totals(
        {layer: warehouse.layers[layer].read() for layer in LAYERS[1:]}
    )


def live_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers continuously and refresh the saved SQL reports after each ingest date."""
    deliveries = Deliveries.daily(raw.order_events(spark, data_dir), "ingested_at")
    warehouse = Warehouse.scratch(spark, "live")
    stock = raw.stock_levels(spark, data_dir)
    overviews = []
    with ContinuousRun(deliveries.stream, warehouse, _REPLAY_TRIGGER) as run:
        for pass_date in deliveries:
            run.await_arrival()
            stats = refresh_saved_reports(warehouse, stock).first()
            jobs.reconcile_row_counts(
                stats.bronze_rows, stats.silver_rows, stats.quarantined_rows
            )
            overviews.append((date.fromisoformat(pass_date), *stats))
    return spark.createDataFrame(overviews, f"pass_date date, {OVERVIEW_COLUMNS}")


def new_reader_catchup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver by day, compact it, add a second reader, and total what each reader consumed."""
    deliveries = Deliveries.daily(inputs.silver(spark, data_dir), "bronze_ingested_at")
    warehouse = Warehouse.scratch(spark, "readers")
    silver = warehouse.silver
    sinks = {name: warehouse.table(f"{name}_reader") for name in ("existing", "new")}

    def label_lines(lines: DataFrame, reader: str, pass_date: str | None) -> DataFrame:
        labels = lit(reader).alias("reader"), lit(pass_date).cast("date").alias(
            "pass_date"
        )
        return lines.select(*labels, "stock_code", "quantity", "total_amount")

    def consume_available(reader: str, pass_date: str) -> None:
        lines = silver.read_stream(sinks[reader])
        run_available(Stage(label_lines(lines, reader, pass_date), sinks[reader]))

    for reader, table in sinks.items():
        table.prepare(label_lines(deliveries.stream, reader, None).schema)
    compact_after = min(3, len(deliveries))
    for load_no, pass_date in enumerate(deliveries, start=1):
        write = silver.replace if load_no == 1 else silver.append
        write(deliveries.delivered(pass_date))
        consume_available("existing", pass_date)
        if load_no == compact_after:
            silver.compact()
            silver.discard_replaced()
        if load_no >= compact_after:
            consume_available("new", pass_date)
    keys = ["reader", "pass_date", "stock_code"]
    consumed = sinks["existing"].read().union(sinks["new"].read())
    return (
        consumed.groupBy(*keys)
        .agg(*line_totals())
        .select(*keys, "n_lines", "units_sold", "revenue")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, write the eight dashboard datasets from it, and return the four summary cards."""
    return jobs.refresh_dashboard(inputs.build_gold_warehouse(spark, data_dir))


def continuous_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers on a ten-second trigger while the feed lands, and return per-batch progress.

    The feed's first day lands before startup, and the rest arrives while the streams run.
    """
    backlog, later_days = inputs.split_feed_by_first_day(spark, data_dir)
    landing_dir = scratch_folder(spark, "inbox")
    json_feed.land_lines(backlog, landing_dir)
    events = json_feed.stream_json(spark, landing_dir.path)
    with ContinuousRun(events, Warehouse.scratch(spark, "continuous")) as run:
        json_feed.land_lines(later_days, landing_dir)
        run.await_arrival("silver")
    return run.progress.read()
