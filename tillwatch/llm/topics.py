"""Token counts and inferred topics for mixing a corpus that has no topic column.

Each document's sketch is a feature-hashed vector of its content token frequencies. Sketches are
mean-centered per language, since the topics would otherwise just mirror the languages, and then
clustered with spherical k-means over all documents.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillwatch.llm.runtime import SLICE_BYTES, map_slices, store
from tillwatch.llm.subwords import encoder_for, broadcast_vocabulary
from tillwatch.llm.text import pack, unpack, sanitize_text

SKETCH_BINS = 128

# The lowest BPE ids are single bytes, stop words and suffixes, which carry no topic signal.
FIRST_CONTENT_ID = 1000

# The most common languages, up to this limit, each get a mean sketch. The rest share one.
MAX_LANGUAGES = 500


def with_tokens_and_topic(
    df: DataFrame,
    n_topics: int = 8,
    n_iterations: int = 3,
    vocabulary: str | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and a zero-based ``topic``. Requires a ``lang`` column.

    Null or empty text has no tokens and is assigned topic 0.
    """
    vocab_broadcast = broadcast_vocabulary(df.sparkSession, vocabulary)
    other_cols = df.drop("text").columns

    def compute_sketches(batch):
        ids, offsets = encoder_for(vocab_broadcast.value).encode(batch["text"])
        bins = (
            np.repeat(np.arange(len(batch)) * SKETCH_BINS, np.diff(offsets))
            + ids % SKETCH_BINS
        )
        counts = np.bincount(bins, ids >= FIRST_CONTENT_ID, len(batch) * SKETCH_BINS)
        counts = counts.reshape(len(batch), SKETCH_BINS)
        sqrt_freqs = 255 * np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )
        packed = pack(
            np.rint(sqrt_freqs).astype(np.uint8),
            np.arange(len(batch) + 1) * SKETCH_BINS,
        )
        return np.diff(offsets), packed

    texts_df = df.select(*other_cols, sanitize_text())
    schema = "n_tokens long, sketch binary"
    sketches_df = store(
        map_slices(
            texts_df, compute_sketches, schema, keep=other_cols, size=2 * SLICE_BYTES
        )
    )
    sketches_df = sketches_df.withColumn("language", sanitize_text("lang"))
    lang_counts_df = (
        sketches_df.groupBy("language").count().orderBy(desc("count"), "language")
    )
    languages = pa.array(
        [row.language for row in lang_counts_df.take(MAX_LANGUAGES)], pa.string()
    )

    def assign_languages(batch):
        lang_ids = (
            pc.index_in(batch["language"], languages)
            .fill_null(len(languages))
            .to_numpy()
        )
        return lang_ids, unpack(batch["sketch"])[0].reshape(-1, SKETCH_BINS).astype(
            np.int64
        )

    lang_means = np.rint(
        _compute_centroids(sketches_df, assign_languages, len(languages) + 1)
    ).astype(np.int64)

    def make_topic_assigner(centroids: np.ndarray) -> Callable:
        norms = np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-9)
        directions = np.rint(4096 * centroids / norms).astype(np.int64)

        def assign_topics(batch):
            lang_ids, vectors = assign_languages(batch)
            centered = (vectors - lang_means[lang_ids]) * vectors.any(
                axis=1, keepdims=True
            )
            return (centered @ directions.T).argmax(axis=1), centered

        return assign_topics

    assign_fn = make_topic_assigner(
        np.random.default_rng(0).normal(size=(n_topics, SKETCH_BINS))
    )
    for _ in range(n_iterations):
        assign_fn = make_topic_assigner(
            _compute_centroids(sketches_df, assign_fn, n_topics)
        )
    keep_cols = [*other_cols, "n_tokens"]
    return map_slices(
        sketches_df,
        lambda batch: assign_fn(batch)[:1],
        "topic int",
        keep_cols,
        "sketch",
    )


def _compute_centroids(
    sketches_df: DataFrame, assign_fn: Callable, n_groups: int
) -> np.ndarray:
    """Return each group's mean vector. Integer sums make it independent of aggregation order."""

    def compute_partial_sums(batch):
        group_ids, vectors = assign_fn(batch)
        sums = np.zeros((n_groups, SKETCH_BINS + 1), np.int64)
        np.add.at(
            sums, group_ids, np.column_stack([vectors, np.ones(len(batch), np.int64)])
        )
        cells = np.flatnonzero(sums)
        return cells, sums.flat[cells]

    partial_df = map_slices(
        sketches_df, compute_partial_sums, "cell long, total long", sized_by="sketch"
    )
    sums = np.zeros((n_groups, SKETCH_BINS + 1))
    for cell, total in partial_df.groupBy("cell").agg(F.sum("total")).collect():
        sums.flat[cell] = total
    return sums[:, :-1] / sums[:, -1:].clip(min=1)
