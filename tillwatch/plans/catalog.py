"""Registry of the built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    audits,
    bronze,
    demand,
    history,
    kpis,
    runs,
    sales,
    silver,
    stock,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (audits, bronze, demand, history, kpis, runs, sales, silver, stock)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
