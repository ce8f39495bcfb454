"""Tables with one current row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse

# Minimum number of upserts between compactions, which remove superseded revisions.
MIN_UPSERTS_PER_COMPACTION = 16

_REVISION = "revision"


class KeyedTable:
    """Merge-on-read upserts backed by a table of row revisions.

    An upsert appends only the changed rows, so its cost scales with the batch size rather than the
    table size. Reads return the latest revision of each key. Compaction removes superseded
    revisions once the stored row count has doubled.
    """

    def __init__(self, revisions: Table, key: Sequence[str]):
        self.revisions = revisions
        self.key = list(key)

    def stored_schema(self, schema: StructType) -> StructType:
        """Return the storage schema: ``schema`` plus the revision column."""
        return StructType([*schema, StructField(_REVISION, LongType())])

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update one row per key. Idempotent for a given ``batch_id``."""
        versioned_rows = rows.withColumn(_REVISION, lit(batch_id).cast("long"))
        head = self.revisions.append(versioned_rows, batch_id)
        if head.version - head.generation >= MIN_UPSERTS_PER_COMPACTION:
            base_commit = self.revisions.commit(head.generation)
            if head.table_rows >= 2 * base_commit.table_rows:
                self.revisions.compact(keep=self._newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.revisions.read()).drop(_REVISION)

    def register(self, warehouse: Warehouse) -> None:
        """Register the table and create a ``<table>_current`` view of the latest row per key."""
        warehouse.register(self.revisions)
        name = self.revisions.name
        query = f"SELECT * EXCEPT ({_REVISION}) FROM ({self._newest_of(name)})"
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name}_current AS {query}")

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return revisions.sparkSession.sql(
            self._newest_of("{revisions}"), revisions=revisions
        )

    def _newest_of(self, relation: str) -> str:
        rank = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {_REVISION} DESC)"
        return f"SELECT * EXCEPT (_age) FROM (SELECT *, {rank} _age FROM {relation}) WHERE _age = 1"
