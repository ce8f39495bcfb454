"""Approximate percentiles per group, using bounded-size sketches built independently by each task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

# The relative rank error is at most 1 / ACCURACY, or 0.05 percentage points.
ACCURACY = 2000


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return each group's row count, approximate percentiles (``p<N>_<value_col>``) and exact maximum."""
    fractions = [pct / 100 for pct in percents]
    group_stats = df.groupBy(*keys).agg(
        count("*").alias(count_as),
        percentile_approx(value_col, fractions, ACCURACY).alias("estimates"),
        F.max(value_col).alias(f"max_{value_col}"),
    )
    estimates = [
        col("estimates")[i].alias(f"p{pct}_{value_col}")
        for i, pct in enumerate(percents)
    ]
    return group_stats.select(*keys, count_as, *estimates, f"max_{value_col}")
