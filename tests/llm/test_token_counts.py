"""Tests that token IDs and prefix token counts match the reference tokenizer."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_document_rows, make_edge_case_rows, random_texts
from tillwatch.llm import queries, token_counts
from tillwatch.llm.subwords import encoder_for, broadcast_vocabulary

# Fragments that exercise the boundaries of the pre-tokenization rules.
FRAGMENTS = [
    *"a e r s t l v A 1 2 é ß × 漢 😀 я . , ! ' ' 'll 're <| |> <|endoftext|> the ing".split(),
    *" ",
    " ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "́",
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join))
)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    token_ids, offsets = encoder_for(Path(vocabulary).read_bytes()).encode(
        pa.array(texts, pa.string())
    )
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_counts_match_reference_tokenizer(spark, folder_of, sample_rows, encode):
    rows = make_edge_case_rows() + sample_rows
    result = queries.document_token_counts(spark, folder_of(rows))
    counts = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text, *_ in rows
    ]
    assert result.dtypes[1:4] == [
        ("n_bytes", "bigint"),
        ("n_tokens", "bigint"),
        ("over_limit", "boolean"),
    ]
    assert Counter(row[:4] for row in result.collect()) == Counter(
        (*c, c[2] > 512) for c in counts
    )


def test_prefix_counts_match_independently_encoded_prefixes(docs_of, encode):
    texts = [
        *random_texts(FRAGMENTS, 600, 25),
        "",
        "a" * 300,
        " " * 40 + "x",
        "informational",
    ]
    lookup_cols = token_counts.tokens_in_prefix(9), token_counts.chars_within_budget(6)
    prefix_counts_df = token_counts.prefix_token_counts(
        docs_of(make_document_rows(texts))
    )
    results = prefix_counts_df.select("doc_id", "prefix_tokens", *lookup_cols).collect()
    assert len(results) == len(texts)
    for doc_id, counts, tokens_in_prefix, chars_within_budget in results:
        text = texts[doc_id]
        assert counts == [len(encode(text[:n])) for n in range(len(text) + 1)], text
        assert tokens_in_prefix == len(encode(text[:9]))
        assert chars_within_budget == max(
            n for n, count in enumerate(counts) if count <= 6
        )
    assert any(counts != sorted(counts) for _, counts, *_ in results)


def test_over_limit_threshold_is_exclusive(spark, folder_of):
    result = queries.document_token_counts(
        spark, folder_of(make_document_rows([" a" * 512, " a" * 513]))
    )
    assert sorted(row[2:] for row in result.collect()) == [
        (512, False, 1024),
        (513, True, 1024),
    ]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, encode):
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert token_counts.prefix_token_counts(docs).first().n_tokens == len(encode("a�b"))


def test_rejects_non_byte_level_tokenizers(spark, vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(
            spark, str(Path(vocabulary).with_name("word_bpe_49k.json"))
        )


def test_empty_table_returns_no_rows(spark, folder_of):
    assert queries.document_token_counts(spark, folder_of([])).collect() == []
