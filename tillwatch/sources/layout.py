"""Table storage layout, using Spark's Hive-style partition folders.

::

    <table>/_generation=0/_load=0/_day=2025-03-07/    initial table data
    <table>/_generation=0/_load=1/_day=2025-03-08/    rows appended as version 1
    <table>/_generation=2/_load=0/_day=2025-03-08/    date partition compacted by version 2
    <table>/_generation=2/_load=3/_day=2025-03-08/

Numbers are zero-padded, and a table without a timestamp column has no ``_day`` level.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tillwatch.functions import clock

GENERATION = "_generation"
LOAD = "_load"
DAY = "_day"

_DIGITS = 10


def generation_path(generation: int) -> str:
    """Return the relative path of a generation."""
    return f"{GENERATION}={generation:0{_DIGITS}d}"


def version_path(generation: int, version: int) -> str:
    """Return the relative path of a version. A generation's first (base) version is load 0."""
    load_number = 0 if version == generation else version
    return f"{generation_path(generation)}/{LOAD}={load_number:0{_DIGITS}d}"


def loads_after_glob(generation: int, version: int) -> str:
    """Return a glob matching all appends after a version, including future ones."""
    return f"{GENERATION}={_at_least_glob(generation)}/{LOAD}={_at_least_glob(version + 1)}"


def base_day_globs(generation_by_day: Mapping[str, int]) -> list[str]:
    """Return globs matching each date partition in the base load of its generation."""
    days_by_generation = defaultdict(list)
    for day, generation in sorted(generation_by_day.items()):
        days_by_generation[generation].append(day)
    return [
        f"{version_path(gen, gen)}/{DAY}={combine_globs(days)}"
        for gen, days in days_by_generation.items()
    ]


def combine_globs(patterns: Iterable[str]) -> str:
    """Combine glob patterns into one that matches any of them."""
    first, *rest = patterns
    return "{" + ",".join([first, *rest]) + "}" if rest else first


def day_partition(timestamp_col: str) -> Column:
    """Return a row's partition value: its UTC date, or ``unknown`` if the date is null."""
    return coalesce(clock.utc_date(timestamp_col).cast("string"), lit("unknown"))


def _at_least_glob(number: int) -> str:
    """Return a glob matching zero-padded numbers greater than or equal to ``number``."""
    digits = f"{number:0{_DIGITS}d}"
    greater_globs = [
        f"{digits[:i]}[{int(d) + 1}-9]*" for i, d in enumerate(digits) if d != "9"
    ]
    return combine_globs([digits, *greater_globs])
