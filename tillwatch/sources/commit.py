"""Commit metadata stored as an audit record with every table write."""

from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

# Operation name for micro-batch writes in a table's history.
STREAMING_UPDATE = "STREAMING UPDATE"

HISTORY_SCHEMA = """
    version long, committed_at timestamp, operation string, rows_written long, table_rows long,
    batch_id long, notes map<string, string>
"""


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Attributes:
        columns: The table schema in Spark's JSON format.
        generation: The version at which the table was last replaced or compacted.
        replaced_at: The version at which the table was last replaced.
        dated_by: The timestamp column whose UTC date partitions the table, if any.
        carried: Date partitions skipped by the last compaction, mapped to their older generation.
        batch_id: The last committed micro-batch ID; ``None`` if no stream has written to the table.
        notes: Writer-supplied metadata. Each entry persists until a later load overwrites it.
    """

    operation: str
    columns: dict
    version: int = 0
    generation: int = 0
    replaced_at: int = 0
    dated_by: str | None = None
    carried: dict[str, int] = field(default_factory=dict)
    rows_written: int | None = None
    table_rows: int = 0
    batch_id: int | None = None
    notes: dict[str, str | None] = field(default_factory=dict)
    committed_at: str | None = None

    @classmethod
    def first(cls, schema: StructType, dated_by: str | None) -> "Commit":
        """Return the initial commit that creates a table."""
        return cls("CREATE TABLE", schema.toNullable().jsonValue(), dated_by=dated_by)

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(self.columns)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch was committed at or before this version."""
        return self.batch_id is not None and batch_id <= self.batch_id

    def next(self, operation: str, schema: StructType | None = None) -> "Commit":
        """Return the next commit for an operation that preserves existing rows."""
        return replace(
            self,
            operation=operation,
            columns=schema.jsonValue() if schema else self.columns,
            version=self.version + 1,
            rows_written=None,
        )

    def replacement(self, schema: StructType) -> "Commit":
        """Return the next commit for a full overwrite of the table."""
        commit = self.next("REPLACE TABLE", schema)
        version_fields = {"generation": commit.version, "replaced_at": commit.version}
        return replace(commit, **version_fields, carried={}, table_rows=0, notes={})

    def compaction(
        self, n_read: int, n_written: int, carried: dict[str, int]
    ) -> "Commit":
        """Return the next commit for a compaction of all date partitions except ``carried``."""
        commit = self.next("OPTIMIZE")
        row_counts = {"rows_written": n_written, "table_rows": self.table_rows - n_read}
        return replace(commit, generation=commit.version, carried=carried, **row_counts)

    def after_writing(self, n_rows: int, notes: dict[str, str | None]) -> "Commit":
        """Return a copy with updated row counts and notes.

        Raises ``RuntimeError`` if ``rows_written`` is already set and differs from ``n_rows``.
        """
        if self.rows_written not in (None, n_rows):
            raise RuntimeError(f"wrote {n_rows} rows instead of {self.rows_written}")
        return replace(
            self,
            rows_written=n_rows,
            table_rows=self.table_rows + n_rows,
            notes=self.notes | notes,
        )
