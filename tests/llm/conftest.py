"""Fixtures for the corpus operator tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA
from tillwatch.llm.runtime import arrow_schema
from tillwatch.llm.subwords import DEFAULT_VOCABULARY


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Factory that writes a table to a new directory, adding columns to expose name collisions."""

    def write_table(rows, table="documents", columns=DOCUMENTS_SCHEMA):
        schema = arrow_schema(columns)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for name in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                name, pa.array(["clash"] * len(rows), pa.string())
            )
        output_dir = tmp_path_factory.mktemp("corpus")
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
        return str(output_dir)

    return write_table


@pytest.fixture
def docs_of(spark, folder_of):
    """Factory that builds a documents DataFrame from rows, including the conflicting columns."""
    return lambda rows: spark.read.parquet(f"{folder_of(rows)}/documents.parquet")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Supplied document rows, with IDs offset to avoid collisions with handwritten test rows."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return [(row.pop("doc_id") + 1000, *row.values()) for row in rows]


@pytest.fixture(scope="session")
def vocabulary():
    """Path to the default vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Reference encoder that converts text to token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
