"""A key index for looking up a small batch's keys in a large table without a full scan.

Keys from older loads are copied into sorted runs: narrow Parquet datasets sorted by invoice, with
small pages. The batch's invoice ranges are pushed down to the scan, so Parquet statistics skip all
other pages. A run covers one large load, or 16, 256, 4096 ... consecutive loads, so a lookup opens
few folders and write amplification stays low. Runs are built lazily.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
)
from pyspark.sql.types import StructType

from tillwatch.schemas import LINE_KEY
from tillwatch.session import PARQUET_TIMESTAMP_CONF, default_setting
from tillwatch.sources import layout
from tillwatch.sources.commit import Commit
from tillwatch.sources.table import Table

# A run merges FAN_IN smaller runs. A single load of at least RUN_ROWS rows gets its own run.
FAN_IN = 16
RUN_ROWS = 50_000

# A batch is small if the keys to search outnumber its rows by at least this factor.
SMALL_BATCH_RATIO = 10

# Broadcast a small batch's keys up to this size to avoid shuffling the table.
BROADCAST_BYTES = 16 << 20

MAX_RANGES = 32

_ROW_OVERHEAD_BYTES = 40
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.enable.dictionary": False,
}


class KeyRuns:
    """A key index over a table's latest generation. ``columns`` must include ``LINE_KEY``."""

    def __init__(self, table: Table, head: Commit, columns: Sequence[str]):
        self.table = table
        self.head = head
        self.columns = list(columns)
        self._folder = table.folder / layout.generation_path(head.generation) / "_keys"

    def matching(
        self, lines: DataFrame, n_lines: int, versions: range, n_keys: int
    ) -> DataFrame:
        """Return a superset of the rows in ``versions`` whose key appears in ``lines``.

        ``n_keys`` is the total row count of those versions.
        """
        if n_lines * SMALL_BATCH_RATIO > n_keys:
            return self.read(versions, sort_large_loads=False)
        range_filter, key_bytes = _invoice_ranges(lines)
        keys = self.read(versions, sort_large_loads=True).filter(range_filter)
        if key_bytes > BROADCAST_BYTES:
            return keys
        return keys.join(broadcast(lines.select(*LINE_KEY)), list(LINE_KEY), "semi")

    def read(self, versions: range, sort_large_loads: bool = False) -> DataFrame:
        """Read the indexed columns for a range of versions, building missing runs as needed."""
        run_paths, unindexed_versions = [], []
        for block in _split_into_aligned_blocks(versions):
            run_dir = self._folder / f"run-{block[0]}-{block[-1]}"
            if not run_dir.exists():
                if len(block) == 1 and not (
                    sort_large_loads and self._rows(block[0]) >= RUN_ROWS
                ):
                    unindexed_versions.append(block[0])
                    continue
                self._write_run(block)
            run_paths.append(run_dir.path)
        schema = StructType([self.head.schema[name] for name in self.columns])
        df = self.table.spark.read.schema(schema).parquet(*run_paths)
        if unindexed_versions:
            df = df.union(
                self.table.read_versions(unindexed_versions, head=self.head).select(
                    self.columns
                )
            )
        return df

    def _rows(self, version: int) -> int:
        commit = self.table.commit(version)
        return (
            commit.table_rows
            if version == commit.generation
            else commit.rows_written or 0
        )

    def _write_run(self, block: range) -> None:
        if len(block) == 1:
            df = self.table.read_versions(block, head=self.head).select(self.columns)
        else:
            split_index = len(block) // FAN_IN
            df = self.read(block[:split_index]).union(self.read(block[split_index:]))
        with (
            self._folder.publishing(f"run-{block[0]}-{block[-1]}") as staging,
            default_setting(df.sparkSession, *PARQUET_TIMESTAMP_CONF),
        ):
            df.orderBy(*LINE_KEY).write.options(**_SMALL_PAGE_OPTIONS).parquet(
                staging.path
            )


def _split_into_aligned_blocks(versions: range) -> Iterator[range]:
    """Split versions into the fewest size-aligned blocks whose sizes are powers of ``FAN_IN``."""
    start = versions.start
    while start < versions.stop:
        size = 1
        while start % (size * FAN_IN) == 0 and start + size * FAN_IN <= versions.stop:
            size *= FAN_IN
        yield range(start, start + size)
        start += size


def _invoice_ranges(lines: DataFrame) -> tuple[Column, int]:
    """Return a range predicate covering all invoices in ``lines`` and their keys' estimated bytes.

    Invoice numbers with a common prefix share a range. The prefix is shortened until there are at
    most ``MAX_RANGES`` ranges.
    """
    invoice = col("invoice_no")
    key_bytes = F.sum(octet_length(concat(*LINE_KEY)) + _ROW_OVERHEAD_BYTES)
    for suffix_length in (2, 4, 6, 2**31 - 1):
        groups = lines.groupBy(left(invoice, length(invoice) - suffix_length))
        ranges = groups.agg(F.min(invoice), F.max(invoice), key_bytes).take(
            MAX_RANGES + 1
        )
        if len(ranges) <= MAX_RANGES:
            break
    predicates = [invoice.between(low, high) for _, low, high, _ in ranges]
    return reduce(or_, predicates, lit(False)), sum(size for *_, size in ranges)
