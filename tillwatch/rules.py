"""Business rules and thresholds for the pipeline."""

import tomllib
from dataclasses import dataclass
from datetime import timedelta

# An invoice number that starts with this prefix is a cancellation.
CANCELLATION_PREFIX = "C"

# Placeholder customer ID for buyers without an account.
GUEST_ID = "GUEST"

# Alert level for a product that has not reached any low-stock threshold.
LEVEL_OK = "OK"

# (alert level, threshold) pairs, where the threshold is the percentage of opening stock sold.
StockBands = tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class Rules:
    """Window durations, watermark delays and alert thresholds, used as defaults by operators.

    Attributes:
        extra_fields: Additional feed fields to ingest into bronze, as (name, Spark type) pairs.
        max_file_age: Feed files this much older than the latest file are skipped and no longer
            tracked. Effectively unlimited by default, so late uploads are still ingested.
        silver_delay: How far a line may lag behind the latest sale and still be loaded into silver.
        keep_first_arrival: Keep the first duplicate within a batch. If False, an arbitrary one is
            kept, keys are tracked in Spark's state store, and no rows are quarantined.
        gold_delay: Watermark delay: how long a gold window stays open after it ends, in event time.
        kpi_window: Duration of a sales KPI window.
        reorder_window: Duration of a demand window.
        order_gap: Maximum gap between two lines of the same order.
        exact_counts: Use exact rather than approximate order and customer counts in KPI windows.
        min_units: Minimum units in a demand window to raise a reorder alert.
        min_orders: Minimum orders in a demand window to raise a reorder alert.
        default_stock: Opening stock assumed for products missing from the stock sheet.
        stock_bands: Low-stock alert levels and their thresholds.
    """

    extra_fields: tuple[tuple[str, str], ...] = ()
    max_file_age: timedelta = timedelta(days=36500)
    silver_delay: timedelta = timedelta(hours=24)
    keep_first_arrival: bool = True
    gold_delay: timedelta = timedelta(seconds=30)
    kpi_window: timedelta = timedelta(minutes=1)
    reorder_window: timedelta = timedelta(minutes=2)
    order_gap: timedelta = timedelta(minutes=5)
    exact_counts: bool = False
    min_units: int = 12
    min_orders: int = 2
    default_stock: int = 100
    stock_bands: StockBands = (("CRITICAL", 90), ("HIGH", 75), ("MEDIUM", 50))

    @classmethod
    def from_toml(cls, text: str) -> "Rules":
        """Parse rules from TOML, with durations in seconds and pairs as tables.

        Other values are used as is, and omitted rules keep their defaults.
        """
        values = tomllib.loads(text)
        for name, value in values.items():
            default = getattr(cls, name, None)
            if isinstance(default, timedelta):
                values[name] = timedelta(seconds=value)
            elif isinstance(default, tuple):
                values[name] = tuple(value.items())
        return cls(**values)


DEFAULT_RULES = Rules()

# Rules that persisted streaming state depends on. Changing one requires a new warehouse.
STATE_RULES = (
    "keep_first_arrival",
    "silver_delay",
    "kpi_window",
    "reorder_window",
    "exact_counts",
)
