"""Tests that raking satisfies all marginal targets and sampling follows the calibrated rates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from tests.llm.corpus import make_edge_case_rows, random_texts
from tillwatch.llm import mixing, queries, topics
from tillwatch.llm.runtime import store

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "news": 0.2},
    "lang": {"en": 3, "de": 2},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with correlated source, language and topic columns."""
    return spark.range(60_000).selectExpr(
        "id",
        "case when id % 10 < 7 then 'web' when id % 10 < 9 then 'books' else 'news' end as source",
        "if(id % 7 < if(id % 10 < 7, 6, 3), 'en', 'de') as lang",
        "int(id % 11 < if(id % 7 < 3, 8, 4)) as topic",
        "10 + id % 97 as n_tokens",
    )


def compute_shares(df, column, weight_col):
    totals = dict(
        df.groupBy(column).agg(F.sum(col(weight_col) * col("n_tokens"))).collect()
    )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def normalize_weights(weights):
    return {value: weight / sum(weights.values()) for value, weight in weights.items()}


def compute_capped_shares(weights, caps, total=1):
    """Allocate shares in proportion to the weights, redistributing any excess over a cap."""
    targets = {
        value: total * share for value, share in normalize_weights(weights).items()
    }
    capped = {value: caps[value] for value in targets if targets[value] > caps[value]}
    uncapped = {
        value: weight for value, weight in weights.items() if value not in capped
    }
    return (
        capped | compute_capped_shares(uncapped, caps, total - sum(capped.values()))
        if capped
        else targets
    )


@pytest.mark.parametrize("budget, max_copies", [(1_000_000, 1), (4_000_000, 4)])
def test_rates_and_sample_meet_all_targets(skewed, budget, max_copies):
    sampled_df = mixing.sample_copy_counts(
        skewed, mixing.calibrate(skewed, TARGETS, budget, max_copies), "id"
    )
    for column, weights in TARGETS.items():
        assert compute_shares(sampled_df, column, "rate") == pytest.approx(
            normalize_weights(weights), abs=1e-5
        )
        assert compute_shares(sampled_df, column, "copies") == pytest.approx(
            normalize_weights(weights), abs=0.015
        )
    total_tokens, actual_max_copies = sampled_df.selectExpr(
        "sum(copies * n_tokens)", "max(copies)"
    ).first()
    assert (
        total_tokens == pytest.approx(budget, rel=0.02)
        and actual_max_copies <= max_copies
    )


def test_unlisted_values_keep_natural_share_unless_overridden(skewed):
    df = skewed.withColumn("source", nullif("source", lit("news")))
    targets = {"source": {"web": 1, "books": 1, "absent": 5}}
    calibration = mixing.calibrate(df, targets, 1_000_000)
    expected = {"web": 0.45, "books": 0.45, None: 0.1}
    assert compute_shares(
        mixing.sample_copy_counts(df, calibration, "id"), "source", "rate"
    ) == pytest.approx(expected, 0.01)
    # Books account for a fifth of the tokens, which covers only a third of the default budget.
    calibration = mixing.calibrate(df, targets)
    expected = {"web": 0.9 - 1 / 3, "books": 1 / 3, None: 0.1}
    assert compute_shares(
        mixing.sample_copy_counts(df, calibration, "id"), "source", "rate"
    ) == pytest.approx(expected, 0.01)
    web_only_calibration = mixing.calibrate(df, {"source": {"web": 1, None: 0}})
    sampled_df = mixing.sample_copy_counts(df, web_only_calibration, "id")
    assert compute_shares(sampled_df, "source", "copies") == {
        "web": 1,
        "books": 0,
        None: 0,
    }


@pytest.mark.parametrize(
    "source, lang", [("web", "xx"), ("stray", "en"), ("stray", "xx")]
)
def test_rare_value_is_fully_sampled_without_reducing_sample_size(
    spark, skewed, source, lang
):
    df = skewed.union(spark.sql(f"select -1, '{source}', '{lang}', 0, 50"))
    sampled_df = mixing.sample_copy_counts(
        df, mixing.calibrate(df, mixing.compute_smoothed_targets(df)), "id"
    )
    rates = sampled_df.selectExpr(
        "sum(rate * n_tokens) / sum(n_tokens)", "min_by(rate, id)"
    ).first()
    assert tuple(rates) == (pytest.approx(0.6), 1)


def test_zero_weight_value_is_excluded_from_fully_sampled_source(skewed):
    targets = {"source": {"web": 1, "books": 1, "news": 8}, "lang": {"en": 1, "de": 0}}
    sampled_df = mixing.sample_copy_counts(
        skewed, mixing.calibrate(skewed, targets), "id"
    ).filter("source = 'news'")
    assert set(sampled_df.select("lang", "rate").distinct().collect()) == {
        ("en", 1),
        ("de", 0),
    }


def test_underrepresented_values_do_not_exceed_budget(spark):
    strata = [("a", "x", 30), ("b", "y", 40), ("b", "x", 30)]
    df = spark.createDataFrame(strata, "source string, lang string, n_tokens long")
    calibration = mixing.calibrate(
        df, {"source": {"a": 9, "b": 1}, "lang": {"x": 1, "y": 9}}
    )
    token_total_df = mixing.sample_copy_counts(df, calibration, "source").selectExpr(
        "sum(rate * n_tokens)"
    )
    assert token_total_df.first()[0] == pytest.approx(60, rel=0.01)


def test_conflicting_targets_are_logged(skewed, caplog):
    df = skewed.withColumn("lang", col("source"))
    targets = {"source": {"web": 9, "books": 1}, "lang": {"web": 1, "books": 9}}
    calibration = mixing.calibrate(df, targets)
    assert calibration.share_error > 0.1 and "cannot all be met" in caplog.text
    token_total_df = mixing.sample_copy_counts(df, calibration, "id").selectExpr(
        "sum(rate * n_tokens)"
    )
    assert token_total_df.first()[0] == pytest.approx(
        calibration.token_budget, rel=0.01
    )


def test_default_mix_smooths_every_dimension(spark, medium_dir):
    mix_df = store(queries.source_mix(spark, medium_dir).withColumn("all", lit(1)))
    # Every value has enough tokens to meet its target at this budget, but not at the default.
    small_sample_df = mixing.sample_copy_counts(
        mix_df,
        mixing.calibrate(mix_df, mixing.compute_smoothed_targets(mix_df), 10_000),
        "doc_id",
    )
    for column in mixing.DIMENSIONS:
        natural_shares = compute_shares(mix_df, column, "all")
        smoothed_weights = {
            value: share**0.7 for value, share in natural_shares.items()
        }
        assert compute_shares(small_sample_df, column, "rate") == pytest.approx(
            normalize_weights(smoothed_weights), abs=1e-4
        )
        expected = compute_capped_shares(
            smoothed_weights,
            {value: share / 0.6 for value, share in natural_shares.items()},
        )
        assert compute_shares(mix_df, column, "probability") == pytest.approx(
            expected, abs=1e-4
        )


def test_high_cardinality_dimensions_meet_targets(spark):
    df = spark.range(60_000).selectExpr(
        "id",
        "id % 3001 as source",
        "id % 151 as lang",
        "id % 20 as topic",
        "10 + id % 3001 % 40 + id % 151 % 30 as n_tokens",
        "1 as all",
    )
    sampled_df = mixing.sample_copy_counts(
        df, mixing.calibrate(df, mixing.compute_smoothed_targets(df)), "id"
    )
    for column in mixing.DIMENSIONS:
        smoothed_weights = {
            value: share**0.7
            for value, share in compute_shares(df, column, "all").items()
        }
        assert compute_shares(sampled_df, column, "rate") == pytest.approx(
            normalize_weights(smoothed_weights), rel=1e-3
        )


def test_edge_case_sampling_is_independent_of_partitioning(
    docs_of, sample_rows, encode
):
    rows = make_edge_case_rows() + sample_rows
    docs = docs_of(rows)
    mixed_rows = mixing.mix_documents(docs).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in mixed_rows) == Counter(
        (doc_id, len(encode(text))) for doc_id, text, *_ in rows
    )
    sampled_df = mixing.sample_documents(docs.repartition(5))
    assert sampled_df.columns == docs.columns
    expected_ids = Counter(row.doc_id for row in mixed_rows if row.copies)
    assert (
        expected_ids
        and Counter(row.doc_id for row in sampled_df.collect()) == expected_ids
    )


def test_topics_cluster_by_subject_not_language(spark):
    subjects = {
        "sport": " goal match coach league",
        "space": " orbit planet rocket galaxy",
    }
    languages = {"en": " which because through", "de": " nicht durch zwischen"}
    rows = [
        (subject, lang, f" {text}")
        for subject, nouns in subjects.items()
        for lang, stopwords in languages.items()
        for text in random_texts((nouns + stopwords).split(), 40, 400, " ")
        if len(text) > 500
    ]
    docs = spark.createDataFrame(rows, "subject string, lang string, text string")
    topics_df = (
        topics.with_tokens_and_topic(docs, n_topics=2)
        .select("subject", "topic")
        .distinct()
    )
    assert sorted(row.topic for row in topics_df.collect()) == [0, 1]


def test_tables_without_tokens(spark, folder_of):
    assert queries.source_mix(spark, folder_of([])).collect() == []
    assert queries.source_mix(spark, folder_of([(1, None), (2, "")])).count() == 2
