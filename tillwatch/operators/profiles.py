"""Control totals and spot checks for the layer tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillwatch.functions import clock, money
from tillwatch.functions.columns import column
from tillwatch.schemas import EVENT_FIELDS, LINE_KEY

# The units and amount columns of each layer. Bronze has no computed amounts, so it is omitted.
LAYER_MEASURES = {
    "silver": ("quantity", "total_amount"),
    "kpi": ("units_sold", "revenue"),
    "reorder": ("units_sold", "revenue"),
}


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias("n_rows"))


def bronze_profile(bronze: DataFrame) -> DataFrame:
    """Return unfiltered row, file and invoice counts and the ingestion time range."""
    return bronze.withColumnsRenamed(EVENT_FIELDS).agg(
        count("*").alias("n_rows"),
        count_distinct("source_file").alias("n_files"),
        count_distinct("invoice_no").alias("n_invoices"),
        F.min("ingested_at").alias("first_ingest"),
        F.max("ingested_at").alias("last_ingest"),
    )


def latest_ingested(bronze: DataFrame, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows ingested, breaking ties by ``arrival_id`` (all columns if absent)."""
    tiebreakers = ["arrival_id"] if "arrival_id" in bronze.columns else bronze.columns
    return bronze.orderBy("ingested_at", *tiebreakers, ascending=False).limit(n)


def silver_profile(silver: DataFrame) -> DataFrame:
    """Return row, guest row, country and product counts, amount statistics and the event time range."""
    return silver.agg(
        count("*").alias("n_rows"),
        count_if("is_guest").alias("n_guest_rows"),
        money.total("total_amount").alias("sum_amount"),
        money.average(money.total("total_amount"), count("*")).alias("avg_amount"),
        count_distinct("country").alias("n_countries"),
        count_distinct("stock_code").alias("n_products"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)


def layer_totals(
    layers: Mapping[str, DataFrame], keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Return each layer's row count, units and revenue, grouped by ``keys``."""
    layer_dfs = [
        _select_layer_measures(layer, df, *keys) for layer, df in layers.items()
    ]
    return (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("layer", *keys)
        .agg(
            count("*").alias("n_rows"),
            F.sum("units").alias("units_sold"),
            money.total("amount").alias("revenue"),
        )
    )


def hourly_layer_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``layer_totals`` for silver and gold per UTC hour and country."""
    hourly_layers = {}
    for layer, df in layers.items():
        time_col = "event_time" if layer == "silver" else "window_start"
        hourly_layers[layer] = df.withColumn(
            "hour_start", clock.window_start(time_col, clock.HOUR)
        )
    return layer_totals(hourly_layers, ["hour_start", "country"])


def _select_layer_measures(layer: str, df: DataFrame, *keys: str) -> DataFrame:
    units, amount = map(column, LAYER_MEASURES.get(layer, (lit(None), lit(None))))
    return df.withColumnsRenamed(EVENT_FIELDS).select(
        lit(layer).alias("layer"),
        *keys,
        units.cast("long").alias("units"),
        amount.cast("double").alias("amount"),
    )
