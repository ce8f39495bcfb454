"""Streaming upserts into keyed tables, so late data updates the results instead of being dropped."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from tillwatch.functions import clock
from tillwatch.operators.inventory import (
    update_product_sales,
    product_sales,
    classify_stock,
)
from tillwatch.operators.windows import KPI_GROUP_KEYS, line_totals, summed_totals
from tillwatch.schemas import LINE_KEY
from tillwatch.sources import layout
from tillwatch.sources.key_runs import MAX_RANGES, KeyRuns
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.stage import Stage, run_available

KPI_KEY = ("window_start", *KPI_GROUP_KEYS)

# Compact the KPI ledger's recent date partitions this often, so a merge lists few directories.
LEDGER_LOADS_PER_COMPACTION = 128


def get_live_stock_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``StockStatusStage``."""
    return KeyedTable(warehouse.table("live_stock"), ["stock_code"])


def get_corrected_kpis_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``CorrectedKpiStage``."""
    return KeyedTable(warehouse.table("corrected_kpis"), KPI_KEY)


def run_upserts(warehouse: Warehouse, stock: DataFrame | None = None) -> None:
    """Update both keyed tables from silver and register them so they can be queried by name."""
    warehouse.pin_state_rules()
    tables = get_live_stock_table(warehouse), get_corrected_kpis_table(warehouse)
    sales_df, lines_df = (
        warehouse.silver.read_stream(table.revisions) for table in tables
    )
    run_available(
        StockStatusStage(sales_df, stock, warehouse),
        CorrectedKpiStage(lines_df, warehouse),
    )
    for table in tables:
        table.register(warehouse)


class StockStatusStage(Stage):
    """Upserts running sales totals into ``status`` for the products in each batch of silver lines.

    A product is reclassified against the stock data whenever it sells. Silver can accept an invoice
    line again after its deduplication key expires, so ``counted`` tracks lines already counted as
    orders. Both tables record the batch ID, so replay after a crash between the writes is idempotent.
    """

    def __init__(
        self, silver: DataFrame, stock: DataFrame | None, warehouse: Warehouse
    ):
        self.status = get_live_stock_table(warehouse)
        self.counted = warehouse.table("stock_ledger")
        self.stock = stock
        self.rules = warehouse.rules
        self.counted.prepare(silver.select(*LINE_KEY).schema)
        super().__init__(silver, self.status.revisions)

    def stored_schema(self) -> StructType:
        return self.status.stored_schema(self._rated(product_sales(self.rows)).schema)

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        head = self.counted.head()
        orders_df = batch_df.select(*LINE_KEY).distinct()
        if head.table_rows:
            key_runs = KeyRuns(self.counted, head, LINE_KEY)
            versions = range(head.generation, head.version + 1)
            existing_keys_df = key_runs.matching(
                orders_df, batch_df.count(), versions, head.table_rows
            )
            orders_df = orders_df.join(existing_keys_df, list(LINE_KEY), "anti")
        new_orders_df = self.counted.read_versions(
            [self.counted.append(orders_df, batch_id).version]
        )
        sales_df = update_product_sales(self.status.read(), batch_df, new_orders_df)
        self.status.upsert(self._rated(sales_df), batch_id)

    def _rated(self, sales_df: DataFrame) -> DataFrame:
        return classify_stock(
            sales_df, self.stock, self.rules.default_stock, self.rules.stock_bands
        )


class CorrectedKpiStage(Stage):
    """Recomputes and upserts each ``kpis`` row affected by a batch of silver lines, regardless of age.

    Counting distinct invoices across batches requires unbounded state, which is too large for a
    state store. Instead, the ``ledger`` table stores a row per invoice, KPI key and ingest date.
    Both tables record the batch ID, so replay after a crash between the writes is idempotent.
    """

    def __init__(self, silver: DataFrame, warehouse: Warehouse):
        self.kpis = get_corrected_kpis_table(warehouse)
        self.ledger = warehouse.table("kpi_ledger", dated_by="window_start")
        lines_df = silver.select(
            clock.window_start("event_time", warehouse.rules.kpi_window).alias(
                "window_start"
            ),
            clock.utc_date("bronze_ingested_at").alias("pass_date"),
            *KPI_GROUP_KEYS,
            "invoice_no",
            "quantity",
            "total_amount",
        )
        super().__init__(lines_df, self.kpis.revisions)

    def stored_schema(self) -> StructType:
        return self.kpis.stored_schema(
            _recompute_affected_kpis(_build_ledger_entries(self.rows, 0), 0).schema
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        head = self.ledger.head()
        if head and not head.holds_batch(batch_id):
            if head.version - head.generation >= LEDGER_LOADS_PER_COMPACTION:
                self.ledger.compact()
        commit = self.ledger.append(_build_ledger_entries(batch_df, batch_id), batch_id)
        self.kpis.upsert(
            _recompute_affected_kpis(self.entries_beside(commit.version), batch_id),
            batch_id,
        )

    def entries_beside(self, version: int) -> DataFrame:
        """Return all ledger entries for the windows in ``version``, reading only their date partitions."""
        window_start = col("window_start")
        windows_df = (
            self.ledger.read_versions([version]).select(window_start).distinct()
        )
        bound_exprs = (unix_micros(agg_fn(window_start)) for agg_fn in (F.min, F.max))
        day_ranges = (
            windows_df.groupBy(layout.day_partition("window_start"))
            .agg(*bound_exprs)
            .collect()
        )
        entries_df = self.ledger.read(days=[day for day, *_ in day_ranges])
        if len(day_ranges) <= MAX_RANGES:
            time_ranges = [
                [timestamp_micros(lit(bound)) for bound in row[1:]]
                for row in day_ranges
            ]
            predicates = (
                window_start.between(lower, upper) for lower, upper in time_ranges
            )
            entries_df = entries_df.filter(reduce(or_, predicates, lit(False)))
        return entries_df.join(windows_df, "window_start", "semi")


def _build_ledger_entries(lines_df: DataFrame, batch_id: int) -> DataFrame:
    entries_df = lines_df.groupBy(*KPI_KEY, "invoice_no", "pass_date").agg(
        *line_totals()
    )
    return entries_df.withColumn("batch_id", lit(batch_id).cast("long"))


def _recompute_affected_kpis(entries_df: DataFrame, batch_id: int) -> DataFrame:
    """Recompute the KPI rows affected by the latest batch from all of their ledger entries."""
    kpis_df = entries_df.groupBy(*KPI_KEY).agg(
        count_distinct("invoice_no").alias("n_orders"),
        *summed_totals(),
        F.min("pass_date").alias("first_pass"),
        F.max("pass_date").alias("last_pass"),
        (count_distinct("pass_date") - 1).alias("n_revisions"),
        F.max("batch_id").alias("batch_id"),
    )
    return kpis_df.filter(col("batch_id") == batch_id).drop("batch_id")
