"""Builders for small raw test tables. All invoices, customers and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.sources.csv_history import HEADER

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    "order_events": {
        "arrival_id": pa.int64(),
        "invoice_no": pa.string(),
        "stock_code": pa.string(),
        "description": pa.string(),
        "quantity": pa.int32(),
        "invoice_date": _TIMESTAMP_TYPE,
        "unit_price": pa.float64(),
        "customer_id": pa.int64(),
        "country": pa.string(),
        "ingested_at": _TIMESTAMP_TYPE,
        "source_file": pa.string(),
        "source_file_size": pa.int64(),
        "source_file_modtime": _TIMESTAMP_TYPE,
    },
    "feed_lines": {
        "file_name": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
        "json_text": pa.string(),
    },
    "history_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "csv_bytes": pa.binary(),
    },
    "stock_levels": {"stock_code": pa.string(), "initial_stock": pa.int64()},
}


def utc_at(time_of_day: str, day: int = 8) -> datetime:
    """Return a naive UTC datetime in March 2025. DST starts on March 9 in the session time zone."""
    return datetime.fromisoformat(f"2025-03-{day:02d} {time_of_day}")


def make_order_line(
    invoice, code, event_time="10:00:00", quantity=1, price=2.5, **overrides
) -> dict:
    """Build a raw order line. By default it is valid and ingested at its event time."""
    event_time = utc_at(event_time) if isinstance(event_time, str) else event_time
    return {
        "invoice_no": invoice,
        "stock_code": code,
        "description": "RED MUG",
        "quantity": quantity,
        "invoice_date": event_time,
        "unit_price": price,
        "customer_id": 1,
        "country": "UK",
        "ingested_at": event_time or utc_at("10:00:00"),
        "source_file": "/landing/first.json",
        "source_file_size": 100,
        "source_file_modtime": utc_at("00:00:00"),
        **overrides,
    }


def as_json(order_line: dict, **extra) -> str:
    """Serialize an order line to JSON using the feed's field names."""
    values = [order_line[name] for name in list(SCHEMAS["order_events"])[1:9]]
    return json.dumps(
        dict(zip(HEADER.split(","), values)) | extra, default=datetime.isoformat
    )


def write_tables(data_dir: Path, events=(), feed=(), history=(), stock=()) -> str:
    """Write the four raw tables. Arrival and line IDs follow input order, but rows are shuffled."""
    history_rows = [
        (3 * i, f"{i // 20}.csv", text.encode("latin-1"))
        for i, text in enumerate(history)
    ]
    tables = {
        "order_events": [
            {"arrival_id": 7 * i, **event} for i, event in enumerate(events)
        ],
        "feed_lines": [dict(zip(SCHEMAS["feed_lines"], row)) for row in feed],
        "history_lines": [
            dict(zip(SCHEMAS["history_lines"], row)) for row in history_rows
        ],
        "stock_levels": [dict(zip(SCHEMAS["stock_levels"], row)) for row in stock],
    }
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read a raw table as a list of dicts with naive UTC timestamps."""
    naive_timestamp = pa.timestamp("us")
    naive_schema = {
        column: naive_timestamp if dtype == _TIMESTAMP_TYPE else dtype
        for column, dtype in SCHEMAS[name].items()
    }
    return (
        pq.read_table(f"{data_dir}/{name}.parquet")
        .cast(pa.schema(naive_schema))
        .to_pylist()
    )


def make_edge_case_events(seed: int = 1, count: int = 700) -> list[dict]:
    """Generate four days of events from few keys and timestamps to force ties and boundary cases."""
    rng = random.Random(seed)
    times_of_day = [
        "00:00:00",
        "00:00:30",
        "02:30:00",
        "23:56:00",
        "23:57:59.999",
        "23:58:00",
    ]
    times_of_day += ["23:58:29.999", "23:58:30", "23:59:00", "23:59:30"]
    events = []
    for index in range(count):
        day = 8 + 4 * index // count
        event_time = utc_at(
            rng.choice(times_of_day), day - rng.choice([0, 0, 0, 0, 1, 1, 2])
        )
        events.append(
            make_order_line(
                rng.choice([*map(str, range(40)), "", " 7", "c7", "C7", "C8", None]),
                rng.choice(
                    [*"AAABBCDE", "a", "A ", "É", "Ａ", "😀", "\t", "", "  ", None]
                ),
                rng.choice([event_time] * 30 + [None]),
                rng.choice(
                    [1, 1, 2, 5, 6, 6, 11, 12, 40, 0, -3, None, 2**31 - 1, -(2**31)]
                ),
                rng.choice(
                    [2.5, 2.5, 1.005, 0.125, 0.001, 19.99, 3.0, 0.0, -1.0, None]
                ),
                description=rng.choice(
                    [None, "", "MUG", "mug", "TWO\nLINES", "杯", "😀"]
                ),
                customer_id=rng.choice([None, None, 1, 2, 3, -4, 2**40]),
                country=rng.choice(
                    ["UK"] * 6 + ["uk", "UK ", "", None, "Zürich", "Zürich"]
                ),
                ingested_at=utc_at("00:00:00", day)
                + timedelta(minutes=40 * (4 * index % count // 20)),
                source_file=f"/landing/{index // 50}.json",
            )
        )
    last_batch = {"ingested_at": utc_at("23:59:59", 11)}
    return [
        *events,
        make_order_line("nan", "A", price=float("nan"), **last_batch),
        make_order_line("C9", "A", utc_at("00:00:00", 30), quantity=-1, **last_batch),
        make_order_line("final", "A", utc_at("23:59:30", 11), **last_batch),
        make_order_line("final", "A", utc_at("00:10:00", 12), **last_batch),
    ]


def make_edge_case_feed() -> list[tuple]:
    """Build feed rows with unusual file names, invalid values and JSON truncated at every third character."""
    valid_line = make_order_line("1", "A", description='7" PLATE \\ É/😀')
    valid_json = as_json(valid_line, Channel="web")
    events = [
        event for event in make_edge_case_events(2, 200) if event["invoice_no"] != "nan"
    ]
    texts = [as_json(event, Channel="app") for event in events]
    texts += [valid_json[:end] for end in range(1, len(valid_json), 3)] + [
        valid_json[:-1]
    ]
    texts += [
        "",
        " ",
        "\t ",
        "{}",
        "null",
        "12",
        '"text"',
        "## retry",
        f" {valid_json} ",
        f"{valid_json}\r",
    ]
    texts += [
        f"{valid_json} tail",
        f"{valid_json}}}",
        valid_json.replace('"', "'"),
        '{"InvoiceNo":"1",}',
    ]
    texts += [
        '{"invoiceno":"1","Gift":{"Quantity":5},"Country":"Åland"}',
        '{"Other":null}',
    ]
    edge_case_values = {
        "Quantity": ["a dozen", "12", "", 17.0, 2**31, True, [1], {"n": 1}],
        "CustomerID": [70001.0, "walk-in"],
        "UnitPrice": ["on request", "NaN", "2.5", 3, False],
        "InvoiceDate": [
            "pending",
            "2025-02-30T10:00:00",
            "2025-03-08T25:00:00",
            "2025",
            "",
            12345,
        ],
    }
    edge_case_values["InvoiceDate"] += [
        "2025-03-09T02:30:00.250",
        "2025-03-09T02:30Z",
        "2025-03-09",
    ]
    edge_case_values["InvoiceDate"] += [
        "2025-03-09T02:30:00+05:30",
        "2025-03-09T02:30:00.250Z",
    ]
    texts += [
        as_json(valid_line, **{key: value})
        for key, values in edge_case_values.items()
        for value in values
    ]
    file_names = [
        "a.json",
        "A.json",
        "two words+%41.json",
        "día=1/[x]*.json",
        "_hidden",
        "",
    ]
    feed_rows = [
        (file_names[i % 6], utc_at("23:59:59", 8 + i % 3), text)
        for i, text in enumerate(texts)
    ]
    return [*feed_rows, *feed_rows[:20], ("blank.json", utc_at("00:00:00", 9), " ")]


def make_edge_case_history() -> list[str]:
    """Build CSV lines with edge-case values in every field and headers repeated mid-file."""
    valid_fields = ["10", "A", "MUG", "2", "3/7/2024 9:05", "1.005", "17", "UK"]
    edge_case_values = {
        0: ["", "C1", "c1", " 1", "#1"],
        1: ["", " ", "\t", " a ", '"a\rb"', "a\x00b"],
        2: [
            '"7"" PLATE, RED"',
            '"7"""',
            '""',
            "CAFÉ £2 ",
            "back\\",
            '"a\\"',
            "\x85\xa0\xff",
        ],
        3: ["", "0", "-2", "a dozen", "2.0", "3000000000", "9" * 20],
        4: [
            "",
            "2/30/2024 9:05",
            "13/1/2024 9:05",
            "3/10/2024 2:30",
            "12/31/2024 23:59",
            "soon",
        ],
        5: ["", "£3.40", '"3,40"', "-1.5", "0", "3", "NaN", "Infinity", "3f"],
        6: ["", "walk-in", "17.0", "-5", "9" * 20],
        7: ["", '"Korea, South"', "UK,extra", " Åland "],
    }
    lines = [
        HEADER,
        ",".join(valid_fields),
        ",".join(valid_fields),
        "10,A,LATER,9,3/6/2024 9:05,1,,FR",
        "",
    ]
    for field_index, values in edge_case_values.items():
        for value in values:
            fields = [str(len(lines)), *valid_fields[1:]]
            lines.append(
                ",".join([*fields[:field_index], value, *fields[field_index + 1 :]])
            )
    lines += [HEADER, f"{HEADER},extra", ",,,,,,,"]
    return lines + [
        ",".join([f"short{n_fields}", *valid_fields[1:n_fields]])
        for n_fields in range(1, 8)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all four raw tables with edge-case rows."""
    stock = [
        ("A", 2**62),
        ("A", 5),
        ("B", 0),
        ("C", -4),
        ("D", None),
        ("E", 2**32),
        ("E", 2**32),
    ]
    stock += [
        (None, 9),
        ("unsold", 3),
        ("a", None),
        ("a", 150),
        ("É", 2**33),
        ("\t", 120),
    ]
    return write_tables(
        data_dir,
        make_edge_case_events(),
        make_edge_case_feed(),
        make_edge_case_history(),
        stock,
    )
