"""A warehouse of tables under one root folder, exposed to SQL through a catalog database."""

import json

from pyspark.sql import DataFrame, SparkSession

from tillwatch.rules import DEFAULT_RULES, STATE_RULES, Rules
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.table import Table

DEFAULT_DATABASE = "tillwatch"


class RulesChanged(RuntimeError):
    """Raised when streams are resumed with rules that are incompatible with their saved state."""


class Warehouse:
    """Holds the four layer tables, any other named tables, and the rules used to build them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.database = database
        self.rules = rules
        self._tables: dict[str, Table] = {}
        self.bronze = self.table("bronze", dated_by="ingested_at")
        self.quarantine = self.table("quarantine", dated_by="ingested_at")
        self.silver = self.table("silver", dated_by="event_time")
        self.kpi = self.table("kpi_window", dated_by="window_start")
        self.reorder = self.table("reorder_window", dated_by="window_start")

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, rules: Rules = DEFAULT_RULES
    ) -> "Warehouse":
        """Create an empty warehouse in scratch space with its own database."""
        root = scratch_folder(spark, label)
        return cls(spark, root.path, database=root.name, rules=rules)

    @property
    def layers(self) -> dict[str, Table]:
        """The layer tables keyed by layer name, in dependency order."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "kpi": self.kpi,
            "reorder": self.reorder,
        }

    def table(self, name: str, dated_by: str | None = None) -> Table:
        """Return a handle to the named table. The table is created on its first write."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.folder / name, f"{self.database}.{name}", dated_by
            )
        return self._tables[name]

    def pin_state_rules(self) -> None:
        """Persist the rules that streaming state depends on, or verify that they are unchanged."""
        current = {name: str(getattr(self.rules, name)) for name in STATE_RULES}
        if not (self.folder / "_rules").exists():
            with self.folder.publishing("_rules") as staging:
                staging.write_text("state.json", json.dumps(current))
        pinned = json.loads((self.folder / "_rules").read_text("state.json"))
        for name, value in pinned.items():
            if current[name] != value:
                raise RulesChanged(
                    f"the streams began with {name} {value}, not {current[name]}"
                )

    def register(self, table: Table) -> DataFrame:
        """Register a table in the catalog and return its current contents, read by name."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{root}}",
            root=self.folder.uri(),
        )
        return table.register()

    def register_layers(self) -> None:
        """Register the layer and quarantine tables, skipping any that do not exist yet."""
        for table in (*self.layers.values(), self.quarantine):
            if table.head():
                self.register(table)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df``, register it, and read it back from the catalog."""
        table = self.table(name)
        table.replace(df)
        return self.register(table)
