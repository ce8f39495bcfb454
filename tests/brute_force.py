"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.shop import read_table
from tillwatch.schemas import EVENT_FIELDS
from tillwatch.sources.csv_history import HEADER

GOLD_WINDOW_SIZES = {"kpi": timedelta(minutes=1), "reorder": timedelta(minutes=2)}


def read_csv_records(data_dir: str) -> list[tuple]:
    """Read the CSV history records as strings, in export order."""
    lines = sorted(
        read_table(data_dir, "history_lines"), key=lambda row: row["line_id"]
    )
    texts = [row["csv_bytes"].decode("latin-1") for row in lines]
    parsed = [next(csv.reader([text])) for text in texts if text not in ("", HEADER)]
    return [
        tuple(field or None for field in (fields + [""] * 8)[:8]) for fields in parsed
    ]


def read_typed_records(data_dir: str) -> list[tuple]:
    """Read the CSV history records, parsing numeric and timestamp fields."""

    def parse_integer(text):
        return (
            int(text)
            if re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2**63
            else None
        )

    def parse_price(text):
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None

    def parse_timestamp(text):
        try:
            return datetime.strptime(text, "%m/%d/%Y %H:%M")
        except ValueError:
            return None

    parsers = (
        str,
        str,
        str,
        parse_integer,
        parse_timestamp,
        parse_price,
        parse_integer,
        str,
    )
    return [
        tuple(text and parse(text) for parse, text in zip(parsers, record))
        for record in read_csv_records(data_dir)
    ]


def parse_json_object(text: str) -> dict | None:
    """Parse a line as a single JSON object, or return None if it is anything else."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_feed_value(key: str, value):
    """Cast a JSON value using the same rules as ingestion."""
    if key in ("Quantity", "CustomerID"):
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if key == "UnitPrice":
        return float(value) if type(value) in (int, float) else None
    if key != "InvoiceDate":
        return value
    try:
        timestamp = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_feed_event(text: str, keys=tuple(EVENT_FIELDS)) -> tuple:
    """Parse a non-blank feed line into its bronze fields."""
    return tuple(
        cast_feed_value(key, (parse_json_object(text) or {}).get(key)) for key in keys
    )


def parse_feed_events(rows: list[dict]) -> list[tuple]:
    """Parse feed table rows into bronze events, skipping blank lines."""
    return [
        parse_feed_event(row["json_text"]) for row in rows if row["json_text"].strip()
    ]


def named(event: tuple) -> dict:
    """Return an event's eight fields keyed by silver column name."""
    return dict(zip(EVENT_FIELDS.values(), event))


def is_valid(line: dict) -> bool:
    """Return whether an order line passes the data quality rules."""
    return (
        None not in (line["invoice_no"], line["invoice_date"])
        and not line["invoice_no"].startswith("C")
        and (line["quantity"] or 0) > 0
        and (line["unit_price"] or 0) > 0
        and (line["stock_code"] or "").strip(" ") != ""
    )


def key_of(line: dict) -> tuple:
    """Return an order line's deduplication key: invoice number and stock code."""
    return line["invoice_no"], line["stock_code"]


def deduplicate_valid_lines(lines: list[dict]) -> list[dict]:
    """Keep the valid line that appears first in the input for each key."""
    return list(
        {key_of(line): line for line in reversed(lines) if is_valid(line)}.values()
    )


def total_revenue(lines) -> float:
    """Sum the line amounts, rounding each half up to cents from its decimal representation."""
    amounts = [Decimal(repr(line["quantity"] * line["unit_price"])) for line in lines]
    return float(
        sum(amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts)
    )


def group_by(rows, key_func) -> dict:
    """Group rows by the result of ``key_func``."""
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


class ReferencePipeline:
    """Batch-by-batch model of the four layers. Each table row is a list of its source lines."""

    def __init__(self):
        self.tables = {"bronze": [], "silver": [], "kpi": [], "reorder": []}
        self.remembered = {}
        self.n_late = 0
        self.open = {layer: defaultdict(list) for layer in GOLD_WINDOW_SIZES}
        self.silver_mark = self.gold_mark = datetime.min

    def deliver(self, lines: list[dict]) -> None:
        """Process one batch through all layers. Deduplication keeps the first line per key."""
        self.tables["bronze"] += [[line] for line in lines]
        valid = [line for line in lines if is_valid(line)]
        on_time = [line for line in valid if line["invoice_date"] > self.silver_mark]
        self.n_late += len(valid) - len(on_time)
        new_lines = [
            line
            for line in deduplicate_valid_lines(on_time)
            if key_of(line) not in self.remembered
        ]
        self.tables["silver"] += [[line] for line in new_lines]
        delay = timedelta(hours=24)
        self.remembered |= {
            key_of(line): line["invoice_date"] + delay for line in new_lines
        }
        self.silver_mark = max(
            [self.silver_mark] + [line["invoice_date"] - delay for line in valid]
        )
        self.remembered = {
            key: expiry
            for key, expiry in self.remembered.items()
            if expiry > self.silver_mark
        }
        self.aggregate(new_lines)

    def aggregate(self, lines: list[dict]) -> None:
        """Process one batch through the gold window aggregations only."""
        watermarks = [line["invoice_date"] - timedelta(seconds=30) for line in lines]
        previous_watermark, self.gold_mark = self.gold_mark, max(
            [self.gold_mark, *watermarks]
        )
        for layer, size in GOLD_WINDOW_SIZES.items():
            windows = self.open[layer]
            for line in lines:
                end = (
                    line["invoice_date"]
                    - (line["invoice_date"] - datetime.min) % size
                    + size
                )
                group_key = (
                    line["customer_id"] is None
                    if layer == "kpi"
                    else line["stock_code"]
                )
                if end > previous_watermark:
                    windows[end, line["country"], group_key].append(line)
            closed_keys = [key for key in windows if key[0] <= self.gold_mark]
            self.tables[layer] += [windows.pop(key) for key in closed_keys]


def read_daily_deliveries(data_dir: str) -> list[tuple]:
    """Return order lines grouped by ingest date, in arrival order within each date."""
    events = sorted(
        read_table(data_dir, "order_events"), key=lambda row: row["arrival_id"]
    )
    return sorted(group_by(events, lambda row: row["ingested_at"].date()).items())


def to_sorted_lines(events: list[tuple]) -> list[dict]:
    """Convert feed events to order lines, sorted so the duplicate that silver keeps is first."""
    sort_cols = (
        "invoice_date",
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        "description",
    )
    lines = map(named, events)
    return sorted(
        lines,
        key=lambda line: [(line[col] is not None, line[col]) for col in sort_cols],
    )


def compute_layer_totals(*batches: list[tuple]) -> Counter:
    """Process each event batch, then return row count, units and revenue per layer and country."""
    pipeline = ReferencePipeline()
    for events in batches:
        pipeline.deliver(to_sorted_lines(events))
    totals = Counter()
    for layer, table in pipeline.tables.items():
        for country, rows in group_by(table, lambda row: row[0]["country"]).items():
            lines = [line for row in rows for line in row]
            if layer == "bronze":
                totals[layer, country, len(rows), None, None] += 1
            else:
                units = sum(line["quantity"] for line in lines)
                totals[layer, country, len(rows), units, total_revenue(lines)] += 1
    return totals
