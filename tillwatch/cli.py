"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch import jobs
from tillwatch.operators import ordering
from tillwatch.plans.catalog import QUERIES
from tillwatch.reports import REPORTS
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.sources.csv_history import scan_csv_lines, validate_csv
from tillwatch.sources.files import Folder
from tillwatch.sources.json_feed import FeedExport
from tillwatch.sources.scratch import temporary_scratch
from tillwatch.sources.warehouse import DEFAULT_DATABASE, Warehouse
from tillwatch.streaming.continuous import TRIGGER_INTERVAL, run_continuously
from tillwatch.streaming.layers import LAYERS, read_feed_stream, run_feed
from tillwatch.streaming.upserts import run_upserts

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tillwatch").config(
        "spark.sql.session.timeZone", "UTC"
    )
    has_existing_session = SparkSession.getActiveSession() is not None
    spark = builder.getOrCreate()
    with nullcontext() if has_existing_session else spark, temporary_scratch():
        result_df = args.command(spark, args)
        if result_df is not None:
            result_df.show(args.rows, truncate=False)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a CSV export and log its size, columns and first rows."""
    validate_csv(spark, args.csv)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a CSV export to a shuffled JSON Lines feed for replay."""
    export = FeedExport(Folder(spark, args.output))
    # Sequential line numbers make the shuffled order independent of file paths and input splits.
    numbered_df = ordering.with_row_number(
        scan_csv_lines(spark, args.csv), ["line_id"], "line_no"
    )
    lines_df = numbered_df.selectExpr("line_no as line_id", "csv_bytes")
    jobs.export_replay(
        lines_df, export, args.seed, args.batch_size, args.max_batches, args.start
    )
    log.info("the feed is in %s", export.current().path)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a CSV export with its original dates and compute daily KPIs."""
    return jobs.backfill_history(
        scan_csv_lines(spark, args.csv), _open_warehouse(spark, args)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process new feed files through bronze, silver and gold, then stop."""
    layers = args.layer or LAYERS
    run_feed(
        spark, args.input, args.root, args.database, args.rules, args.max_files, layers
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all layers continuously at a fixed trigger interval."""
    warehouse = _open_warehouse(spark, args)
    interval = timedelta(seconds=args.interval)
    return run_continuously(
        read_feed_stream(args.input, warehouse), warehouse, interval, args.seconds
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the corrected KPIs and live stock status from silver."""
    run_upserts(_open_warehouse(spark, args), _read_stock(spark, args))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile silver and quarantine row counts with bronze, and count dropped rows by reason."""
    return jobs.audit_quarantine(_open_warehouse(spark, args))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all layers in batch from another warehouse's bronze; streaming can then resume."""
    jobs.rebuild_warehouse(
        Warehouse(spark, args.source).bronze.read(), _open_warehouse(spark, args)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the tables behind the saved reports and the dashboard."""
    warehouse = _open_warehouse(spark, args)
    jobs.publish_kpi_minute(warehouse.kpi.read(), warehouse)
    jobs.publish_stock_status(
        warehouse.silver.read(), _read_stock(spark, args), warehouse
    )
    return jobs.refresh_dashboard(warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print a report on the stored tables."""
    return REPORTS[args.name](_open_warehouse(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of raw tables and print the result."""
    return QUERIES[args.name](spark, args.data)


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print a table's version history."""
    return _open_warehouse(spark, args).table(args.table).history()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files into fewer, larger files."""
    warehouse = _open_warehouse(spark, args)
    table = warehouse.table(args.table)
    table.compact()
    warehouse.register(table)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.database, args.rules)


def _read_stock(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.stock) if args.stock else None


def _rules(path: str) -> Rules:
    try:
        return Rules.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Retail order analytics."
    )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="catalog name for the tables"
    )
    parser.add_argument(
        "--rules", type=_rules, default=DEFAULT_RULES, help="TOML file of rules"
    )
    parser.add_argument("--rows", type=int, default=20, help="most rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    positional_help = {
        "csv": "CSV file, or folder of them",
        "data": "folder of the raw Parquet tables",
        "input": "folder in which JSON Lines files arrive",
        "output": "folder for the exports",
        "root": "folder of the warehouse",
        "source": "folder of the warehouse to read",
        "table": "name of a table, such as silver",
    }

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional, help=positional_help[positional])
        return subparser

    add_command("validate", _validate, "csv")
    export = add_command("export", _export, "csv", "output")
    export.add_argument("--seed", type=int, default=ordering.SEED)
    export.add_argument("--batch-size", type=int, default=ordering.BATCH_SIZE)
    export.add_argument(
        "--max-batches", type=int, help="stop after this many; default: all"
    )
    export.add_argument(
        "--start",
        type=_parse_utc_time,
        default=ordering.REPLAY_START,
        help="ISO or now",
    )
    add_command("backfill", _backfill, "csv", "root")
    run = add_command("run", _run, "input", "root")
    run.add_argument("--max-files", type=int, help="most files in one bronze load")
    run.add_argument(
        "--layer", action="append", choices=LAYERS, help="run only this; repeatable"
    )
    watch = add_command("watch", _watch, "input", "root")
    watch.add_argument(
        "--interval", type=float, default=TRIGGER_INTERVAL.total_seconds()
    )
    watch.add_argument(
        "--seconds", type=float, default=math.inf, help="stop after about this long"
    )
    add_command("rebuild", _rebuild, "source", "root")
    for name, command in (("publish", _publish), ("upsert", _upsert)):
        add_command(name, command, "root").add_argument(
            "--stock", help="Parquet sheet of opening stock"
        )
    add_command("quarantine", _quarantine, "root")
    add_command("report", _report, "root").add_argument("name", choices=sorted(REPORTS))
    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {_get_doc_summary(QUERIES[name])}" for name in sorted(QUERIES)
    )
    add_command("history", _history, "root", "table")
    add_command("compact", _compact, "root", "table")
    return parser
