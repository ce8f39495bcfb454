"""Tests that every query with a reference SQL statement matches DuckDB's result exactly."""

from collections import Counter

import pytest

from tests.results import rows, run_sql
from tillwatch.plans import sql
from tillwatch.plans.catalog import QUERIES


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_dir, name):
    statement = sql.build_statement(name)
    columns, expected = run_sql(data_dir, statement)

    result_df = QUERIES[name](spark, data_dir)

    assert result_df.columns == columns
    collection_type = (
        list
        if "ORDER BY" in _strip_bracketed_text(sql.read_query_body(name))
        else Counter
    )
    assert collection_type(rows(result_df)) == collection_type(expected)


def _strip_bracketed_text(text: str) -> str:
    top_level_chars, depth = [], 0
    for character in text:
        depth += (character == "(") - (character == ")")
        if depth == 0:
            top_level_chars.append(character)
    return "".join(top_level_chars)
