"""Streaming medallion layers: bronze feeds silver, and silver feeds two independent gold tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import clock
from tillwatch.functions.events import FEED_FIELDS
from tillwatch.operators.cleaning import clean_orders
from tillwatch.operators.orders import assemble_orders
from tillwatch.operators.windows import (
    DEMAND_INPUTS,
    kpi_window,
    reorder_window,
    with_watermark,
)
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.sources.json_feed import stream_json
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import DEFAULT_DATABASE, Warehouse
from tillwatch.streaming.packs import PackedWindowStage, can_pack
from tillwatch.streaming.silver import SilverStage
from tillwatch.streaming.stage import CheckpointMismatchError, Stage, run_available

GOLD_LAYERS = ("kpi", "reorder")
LAYERS = ("bronze", "silver", *GOLD_LAYERS)

# Layers grouped in execution order. Layers in the same tier are independent of each other.
TIERS = (("bronze",), ("silver",), GOLD_LAYERS)

# Commit metadata key that records where the open windows of a batch-built gold table begin.
OPEN_FROM_KEY = "open_from_micros"

# Looking up an invoice's open order scans past every tombstone that follows it, and nearly all keys
# in a batch get deleted. Compaction removes tombstones, but RocksDB only runs it for full snapshots.
_STATE_COMPACTION_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def build_bronze_stage(events_df: DataFrame, table: Table) -> Stage:
    """Build a stage that appends unfiltered events. Only bronze allows schema evolution."""
    load_date = clock.utc_date(F.max("ingested_at"))
    return Stage(events_df, table, evolve=True, notes={"load_date": load_date})


def build_silver_stage(
    bronze_df: DataFrame,
    table: Table,
    rules: Rules = DEFAULT_RULES,
    quarantine: Table | None = None,
) -> Stage:
    """Build a stage that appends valid lines, dropping late data and duplicates of keys in state.

    Without ``keep_first_arrival``, Spark's built-in deduplication is used. It does not quarantine
    rows and cannot bootstrap its state from the keys of a batch-built table.
    """
    if rules.keep_first_arrival:
        return SilverStage(bronze_df, table, rules.silver_delay, quarantine)
    if (head := table.head()) and head.table_rows and head.batch_id is None:
        raise CheckpointMismatchError(
            f"{table.name} was built in batch; go on with keep_first_arrival"
        )
    return Stage(clean_orders(bronze_df, rules.silver_delay), table)


def kpi_stage(silver: DataFrame, table: Table, rules: Rules = DEFAULT_RULES) -> Stage:
    """Build a stage that appends each KPI window once, when it closes, and drops late lines."""
    watermarked_df = _filter_open_windows(silver, table, rules)
    return Stage(
        kpi_window(watermarked_df, rules.kpi_window, rules.exact_counts), table
    )


def reorder_stage(
    silver: DataFrame, table: Table, rules: Rules = DEFAULT_RULES
) -> Stage:
    """Build a stage that appends each demand window once, when it closes, and drops late lines."""

    def aggregate_demand(lines_df: DataFrame) -> DataFrame:
        return reorder_window(
            lines_df, rules.reorder_window, rules.min_units, rules.min_orders
        )

    watermarked_df = _filter_open_windows(silver, table, rules)
    if can_pack(watermarked_df, table):
        return PackedWindowStage(
            watermarked_df, table, rules.reorder_window, DEMAND_INPUTS, aggregate_demand
        )
    return Stage(aggregate_demand(watermarked_df), table)


def build_orders_stage(
    silver: DataFrame, table: Table, rules: Rules = DEFAULT_RULES
) -> Stage:
    """Build a stage that appends each order once, after an inactivity gap, and evicts its state."""
    orders_df = assemble_orders(
        with_watermark(silver, rules.gold_delay), rules.order_gap
    )
    return Stage(orders_df, table, tuning=_STATE_COMPACTION_CONF)


def read_feed_stream(
    input_dir: str, warehouse: Warehouse, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the JSON feed in ``input_dir``, using the fields configured for the warehouse."""
    rules = warehouse.rules
    fields = FEED_FIELDS | dict(rules.extra_fields)
    return stream_json(
        warehouse.spark, input_dir, fields, max_files_per_batch, rules.max_file_age
    )


def build_layer_stage(
    layer: str, events_df: DataFrame | None, warehouse: Warehouse
) -> Stage:
    """Build a layer's stage over its unprocessed input. Only bronze requires ``events_df``."""
    rules = warehouse.rules
    table = warehouse.layers[layer]
    if layer == "bronze":
        return build_bronze_stage(events_df, table)
    if layer == "silver":
        return build_silver_stage(
            warehouse.bronze.read_stream(table), table, rules, warehouse.quarantine
        )
    build_gold_stage = kpi_stage if layer == "kpi" else reorder_stage
    return build_gold_stage(warehouse.silver.read_stream(table), table, rules)


def run_layers(
    events_df: DataFrame | None, warehouse: Warehouse, layers: Collection[str] = LAYERS
) -> list[StreamingQuery]:
    """Run only the given layers until they have processed all available input, then stop.

    A layer is skipped if its source table does not exist yet.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"there is no layer {unknown_layers.pop()!r}; choose from {LAYERS}"
        )
    warehouse.pin_state_rules()
    completed_queries = []
    for tier in TIERS:
        stages = [
            build_layer_stage(layer, events_df, warehouse)
            for layer in tier
            if layer in layers
        ]
        completed_queries += run_available(*stages)
        if warehouse.layers[tier[0]].head() is None:
            break
    return completed_queries


def run_feed(
    spark: SparkSession,
    input_dir: str,
    root: str,
    database: str = DEFAULT_DATABASE,
    rules: Rules = DEFAULT_RULES,
    max_files_per_batch: int | None = None,
    layers: Collection[str] = LAYERS,
) -> Warehouse:
    """Incrementally load the JSON Lines files in ``input_dir`` into the tables under ``root``.

    Rerun whenever new files arrive; without new files it is a no-op. Afterwards the tables are
    registered in ``database``. Use ``layers`` to run each layer on its own schedule.
    """
    warehouse = Warehouse(spark, root, database, rules)
    events_df = (
        read_feed_stream(input_dir, warehouse, max_files_per_batch)
        if "bronze" in layers
        else None
    )
    run_layers(events_df, warehouse, layers)
    warehouse.register_layers()
    return warehouse


def _filter_open_windows(silver: DataFrame, table: Table, rules: Rules) -> DataFrame:
    """Drop lines in windows already written by a batch build, then apply the gold watermark."""
    head = table.head()
    if head and (open_from := head.notes.get(OPEN_FROM_KEY)):
        silver = silver.filter(
            col("event_time") >= timestamp_micros(lit(int(open_from)))
        )
    return with_watermark(silver, rules.gold_delay)
