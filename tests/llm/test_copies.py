"""Test that rows in large duplicate groups are numbered without dropping or adding any."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, length, lit

from tillwatch.llm import copies

DOCUMENTS_SCHEMA = "doc_id long, text string"
GROUP_SIZES = {
    (1, "flood"): 50,
    (None, None): 17,
    (2, "few"): 2,
    (3, "heavy, but only one"): 1,
}


def collect_numbered_duplicates(df):
    weight = coalesce(length("text"), lit(1))
    numbered_df, total_weight = copies.number_duplicates(
        df, ["doc_id", "text"], weight, limit=10
    )
    return Counter(map(tuple, numbered_df.collect())), total_weight


@pytest.mark.parametrize(
    "most, floods", [(9, [(1, "flood"), (None, None)]), (1, [(1, "flood")])]
)
def test_numbers_highest_weight_duplicate_groups_from_zero(
    spark, monkeypatch, most, floods
):
    monkeypatch.setattr(copies, "MAX_FLOODS", most)
    df = spark.createDataFrame(list(Counter(GROUP_SIZES).elements()), DOCUMENTS_SCHEMA)
    expected = Counter(
        (*row, n if row in floods else None)
        for row, size in GROUP_SIZES.items()
        for n in range(size)
    )
    assert collect_numbered_duplicates(df) == (expected, 250 + 17 + 6 + 19)


def test_empty_input_has_zero_total_weight(spark):
    assert collect_numbered_duplicates(spark.createDataFrame([], DOCUMENTS_SCHEMA)) == (
        Counter(),
        0,
    )
