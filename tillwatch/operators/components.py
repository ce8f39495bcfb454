"""Compute connected components by alternating large-star and small-star contractions.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, a path of length n takes about log n iterations,
and no step collects a node's adjacency list, since only its minimum neighbour is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots are omitted from the ``node`` column.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        edges = materialize(edges)
        nodes = materialize(_aggregate_neighbours(edges))
        # Converged once every node is either a root or adjacent only to its root.
        if nodes.filter("smallest is not null and degree > 1").isEmpty():
            return edges.toDF("node", "root")
        hot_keys = find_hot_keys(nodes, ["node"], "degree")
        edges = _small_star(_large_star(edges, nodes, hot_keys), hot_keys)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and ``smallest`` neighbour (null if none is smaller)."""
    endpoints = edges.select(
        stack(lit(2), "high", "low", "low", lit(None)).alias("node", "below")
    )
    return endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("below").alias("smallest")
    )


def _large_star(
    edges: DataFrame, nodes: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(col("node").alias("low"), "smallest")
    joined = salted_join(
        edges, min_neighbours, ["low"], hot_keys, spread_by="high", how="left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = salted_join(edges, min_neighbours, ["high"], hot_keys, spread_by="low")
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("smallest").alias("low")).distinct()
