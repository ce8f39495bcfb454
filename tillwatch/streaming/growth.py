"""Track the growth of the layer tables across pipeline runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillwatch.functions import money
from tillwatch.functions.columns import zero_if_null
from tillwatch.operators.profiles import LAYER_MEASURES, layer_totals
from tillwatch.sources.warehouse import Warehouse


class TableGrowthLog:
    """Records each table's version after every run and computes totals as of those versions.

    Tables are scanned once regardless of the number of runs. They must not be compacted meanwhile.

    Args:
        label_schema: DDL schema string for the columns that identify a run.
    """

    def __init__(self, warehouse: Warehouse, label_schema: str):
        self.warehouse = warehouse
        self._columns = f"{label_schema}, layer string, version long"
        self._marks: list[tuple] = []

    def note(self, *labels) -> None:
        """Record each layer's current version at the end of a run."""
        for layer, table in self.warehouse.layers.items():
            head = table.head()
            self._marks.append((*labels, layer, head.version if head else -1))

    def read(self) -> DataFrame:
        """Return cumulative ``n_rows`` and ``revenue`` (null for bronze) per run and ``layer``."""
        markers_df = self.warehouse.spark.createDataFrame(self._marks, self._columns)
        df = markers_df.selectExpr(
            "*", "0L AS n_rows", "0D AS revenue", "true AS is_mark"
        )
        tables = self.warehouse.layers.items()
        if layer_dfs := {
            layer: table.read_by_version() for layer, table in tables if table.head()
        }:
            df = df.unionByName(
                layer_totals(layer_dfs, ["version"]), allowMissingColumns=True
            )
        # Each window partition has only one row per version and one per run.
        cumulative_window = Window.partitionBy("layer").orderBy("version")
        revenue = (
            zero_if_null(F.sum(money.to_cents("revenue")).over(cumulative_window)) / 100
        )
        totals = {
            "n_rows": F.sum("n_rows").over(cumulative_window),
            "revenue": when(col("layer").isin(*LAYER_MEASURES), revenue),
        }
        return (
            df.withColumns(totals)
            .filter("is_mark")
            .select(*markers_df.columns[:-1], *totals)
        )
