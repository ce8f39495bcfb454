"""Tests that the quality filter computes exact metrics, keeps prose and rejects low-quality text."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    random_texts,
)
from tillwatch.llm import quality, queries


def reference_base_metrics(text):
    find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find_words(text or "")
    lines = [line for line in (text or "").split("\n") if find_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines))
    return (
        *counts,
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_match_reference(spark, folder_of, sample_rows):
    fragments = ["a ", "a ", "a ", "A ", "é\xa0 ", "#|\t", "\n", " \n", "a\r\n"]
    rows = (
        make_edge_case_rows()
        + sample_rows
        + make_document_rows(random_texts(fragments, 300, 80))
    )
    result = queries.quality_verdicts(spark, folder_of(rows)).collect()
    expected = Counter(
        (doc_id, *reference_base_metrics(text)) for doc_id, text, *_ in rows
    )
    assert Counter(row[:7] for row in result) == expected
    assert not any(row.kept and row.base_failed for row in result)
    assert all(row.kept == (row.reason is None) for row in result)


def test_low_quality_documents_are_rejected_with_expected_reason(docs_of):
    # Synthetic texts with deliberate quality defects.
    words = generate_prose(0, 400).split()
    cases = [
        (" ".join(words).upper(), "en", "characters"),
        (" | ".join(words), "en", "characters"),
        (" ".join(word for word in words if len(word) > 5), "en", "common_words"),
        (" ".join(str(n**3) for n in range(40)), "en", "characters"),
        (" ".join(words[:10] * 9), "en", "repetitive"),
        (" ".join(words[:19]), "en", "too_short"),
        (" ".join(word for word in words[:70] if len(word) > 5), "en", None),
        (generate_prose(1, 400, "de"), "en", None),
        (generate_prose(2, 400), None, None),
        (generate_prose(3, 50) + " order 1234567890123456" * 3, "en", None),
        (" ".join(word for word in words if len(word) > 5), "rare", None),
    ]
    clean_rows = [
        (-n, generate_prose(n, 30 + 5 * n, lang), lang)
        for n in range(1, 60)
        for lang in ("en", "de")
    ]
    docs = docs_of(
        clean_rows + [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    )
    reasons = [
        row.reason for row in quality.assess_quality(docs).orderBy("doc_id").collect()
    ]
    assert reasons == [None] * len(clean_rows) + [reason for *_, reason in cases]

    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.schema == docs.schema
    assert Counter(filtered_df.collect()) == Counter(
        docs.filter("doc_id not between 0 and 5").collect()
    )


def test_verdicts_match_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    grouped_by_label = verdicts_df.filter("n_words >= 20").groupBy("quality")
    pass_rates = dict(grouped_by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_falls_back_to_base_metrics_without_reference_distributions(docs_of):
    row = quality.assess_quality(
        docs_of(make_document_rows([generate_prose(0).upper()]))
    ).first()
    assert (row.kept, row.char_distance, row.word_distance) == (True, None, None)


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = quality.jensen_shannon_distance(
        np.array([[4, 0], [2, 2], [0, 9]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 0.5579230, 1])


def test_empty_table_returns_no_rows(spark, folder_of):
    assert queries.quality_verdicts(spark, folder_of([])).collect() == []
