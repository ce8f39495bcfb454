"""Test the attention model's normalization, causality and training, and its unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit

from tests.llm.corpus import make_edge_case_rows, generate_prose
from tillwatch.llm import language_model, queries, word_baseline
from tillwatch.llm.attention import Architecture, AttentionModel

TINY_ARCHITECTURE = Architecture(
    window=6, overlap=2, width=4, symbols=8, classes=5, followers=4, batch_windows=3
)


@pytest.fixture
def model():
    """Model with 12 token IDs, large random float64 weights and random bigram counts."""
    untrained = AttentionModel.untrained(
        TINY_ARCHITECTURE, np.arange(12), list("abcdefghijkl")
    )
    untrained.weights = np.random.default_rng(0).normal(0, 0.7, len(untrained.weights))
    bigrams = untrained.pairs(np.random.default_rng(3).integers(12, size=200))
    return untrained.with_pair_counts(
        np.bincount(bigrams, minlength=untrained.log_lift.size)
    )


def next_id_probabilities(model, context):
    """Compute the next-token distribution for a single context, without batching."""
    embeddings, w_query, w_value, position_bias, w_class = model.split(model.weights)
    x = embeddings[model.symbol_of[context]]
    attention = np.exp(x @ (x[-1] @ w_query) + position_bias[len(x) - 1, : len(x)])
    class_scores = (
        np.exp((x[-1] + attention @ x @ w_value / attention.sum()) @ w_class)
        * model.prior
    )
    within_class = np.exp(model.log_unigram) / model.prior[model.class_of]
    within_class *= np.exp(
        model.log_lift[model.symbol_of[context[-1]], model.follower_of]
    )
    return class_scores[model.class_of] / class_scores.sum() * within_class


def reference_unigram_scores(rows):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2

    texts = [
        (n, [*(text or "").encode().lower().split(), None]) for n, text, *_ in rows
    ]
    counts = Counter(
        token for n, tokens in texts if not is_held_out(n) for token in tokens
    )
    total = counts.total()
    for n, tokens in texts:
        score = math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        yield n, is_held_out(n), len(tokens), sum(
            t in counts for t in tokens
        ), total, score


def assert_scores_match(actual, expected):
    actual, expected = (sorted(rows, key=repr) for rows in (actual, expected))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


def test_batched_scoring_is_causal_and_scores_each_token_once(model):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(11, size=length), 11] for length in (0, 1, 3, 4, 7, 8, 30)
    ]
    expected = []
    for ids in sequences:
        padded, total = [11] * 3 + ids, 0
        for position, token in enumerate(ids):
            probabilities = next_id_probabilities(
                model, padded[position // 4 * 4 : position + 3]
            )
            assert probabilities.sum() == pytest.approx(1)
            total += math.log10(probabilities[token])
        expected.append(total)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert model.score(np.concatenate(sequences), offsets) == pytest.approx(
        expected, rel=1e-5
    )


def test_bigram_counts_distinguish_subwords_in_same_class():
    untrained = AttentionModel.untrained(
        TINY_ARCHITECTURE, np.ones(12), list("abcdefghijkl")
    )
    assert untrained.class_of[0] == untrained.class_of[1]
    seen, unseen = [5, 0, 6, 1, 11], [5, 1, 6, 0, 11]
    bigrams = untrained.pairs(np.tile(seen, 100))
    fitted = untrained.with_pair_counts(
        np.bincount(bigrams, minlength=untrained.log_lift.size)
    )
    batch = np.array(seen + unseen), np.array([0, 5, 10])
    seen_delta, unseen_delta = fitted.score(*batch) - untrained.score(*batch)
    assert seen_delta > 0.5 and unseen_delta < -2


def test_gradient_matches_finite_differences(model):
    inputs, targets = np.random.default_rng(2).integers(12, size=(2, 3, 6))
    layers = model.split(model.weights)
    gradient = model.gradient(layers, model.symbol_of[inputs], model.class_of[targets])

    def compute_loss(weight_index, delta):
        model.weights[weight_index] += delta
        examples = (
            (inputs[row, : n + 1], targets[row, n])
            for row, n in np.ndindex(inputs.shape)
        )
        loss = -sum(
            math.log(next_id_probabilities(model, context)[token])
            for context, token in examples
        )
        model.weights[weight_index] -= delta
        return loss

    expected = [
        (compute_loss(n, 1e-5) - compute_loss(n, -1e-5)) / 2e-5
        for n in range(len(gradient))
    ]
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_scores_edge_case_rows_and_baseline_matches_reference(
    spark, folder_of, sample_rows
):
    rows = make_edge_case_rows() + sample_rows
    result = queries.language_model_scores(spark, folder_of(rows)).collect()
    assert_scores_match([row[:6] for row in result], reference_unigram_scores(rows))
    assert all(-math.inf < row.score < 0 for row in result)


def test_baseline_matches_reference_when_most_words_use_join_lookup(
    docs_of, sample_rows
):
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    result = word_baseline.unigram_scores(
        docs_of(sample_rows), held_out, shared_words=30
    )
    assert_scores_match(
        map(tuple, result.drop("content").collect()),
        reference_unigram_scores(sample_rows),
    )


def test_model_learns_from_training_rows_only(docs_of, sample_rows):
    # Pair each held-out text with a synthetic copy that has the letters of each word shuffled.
    rng = random.Random(0)
    train_rows = sample_rows[20:]
    test_rows = sample_rows[:20]
    eval_rows = [
        (-2 * n - 2, text)
        for n, (_, text, *_) in enumerate(test_rows)
        if len(text) > 300
    ]
    for doc_id, text in list(eval_rows):
        scrambled = ("".join(rng.sample(word, len(word))) for word in text.split())
        eval_rows.append((doc_id + 1, " ".join(scrambled)))

    def collect_scores(docs, **options):
        held_out = col("doc_id") < 0
        scored = language_model.score_documents(
            docs, held_out, shard_tokens=80_000, **options
        )
        return dict(
            scored.filter("doc_id between -99 and -1")
            .select("doc_id", "score")
            .collect()
        )

    docs = docs_of(train_rows + eval_rows)
    trained = collect_scores(docs)
    untrained = collect_scores(docs, learning_rate=0)
    original_ids = [doc_id for doc_id in trained if doc_id % 2 == 0]
    assert sum(map(trained.get, original_ids)) > 0.92 * sum(
        map(untrained.get, original_ids)
    )
    assert all(trained[doc_id] > trained[doc_id + 1] for doc_id in original_ids)
    extended_docs = docs_of(
        train_rows + eval_rows + [(-100, generate_prose(0, 5000))]
    ).repartition(5)
    assert collect_scores(extended_docs) == pytest.approx(trained, rel=1e-6)


def test_large_duplicate_group_is_distributed_across_shards(docs_of, monkeypatch):
    shard_sizes = []

    def record_shard_sizes(model, shards, *_):
        shard_sizes.extend(
            n_rows for _, n_rows in shards.groupBy("shard").count().collect()
        )
        return model

    monkeypatch.setattr(language_model, "_train_stage", record_shard_sizes)
    docs = docs_of([(1, "one two three")] * 2000)
    scored = language_model.score_documents(docs, lit(False), shard_tokens=400)
    assert list(Counter(scored.collect()).values()) == [2000]
    assert sum(shard_sizes) == 2000 and max(shard_sizes) < 150


def test_handles_input_without_training_rows(spark, folder_of):
    assert queries.language_model_scores(spark, folder_of([])).collect() == []
    row = queries.language_model_scores(spark, folder_of([(None, "one")])).first()
    assert row[1:6] == (True, 2, 0, 0, 0.0)
    assert row.score == pytest.approx(-2 * math.log10(50258), abs=0.2)
