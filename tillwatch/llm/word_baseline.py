"""An exact word unigram model with add-one smoothing, used as a language model baseline.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most
frequent words are broadcast. The rest are looked up with a join, so words that are frequent in
training never become hot join keys.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    when,
)

from tillwatch.llm.language_model import label_held_out
from tillwatch.llm.runtime import SLICE_BYTES, map_slices, store
from tillwatch.llm.text import split_words

# Limits on the number of broadcast words and on the byte length of each.
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 32

_ROW_KEY = ["doc_id", "content", "held_out"]


def unigram_scores(
    docs_df: DataFrame, held_out: Column, shared_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return three counts and ``base_score`` per distinct ``doc_id``, ``content``, ``held_out``.

    Tokens are the ASCII-lowercased words plus one end-of-text token. A token seen c times among N
    ``train_tokens``, of which V are distinct, adds log10((c + 1) / (N + V + 1)) to the score.
    ``n_tokens`` counts a text's tokens and ``n_known`` counts those with c > 0.

    Null text is treated as empty. Rows with the same id and text all count in training, but are
    deduplicated in the output.
    """
    texts_df = label_held_out(docs_df, held_out)
    counts_df = store(_count_words(texts_df.filter(~col("held_out"))))
    eos_count = F.sum(when(col("word") == "", col("n")))
    stats = counts_df.agg(F.sum("n"), count("*"), eos_count).first()
    n_train_tokens, vocab_size, n_eos = (stat or 0 for stat in stats)

    min_count = n_train_tokens + 1
    cumulative_words = 0
    for n, n_words in (
        counts_df.groupBy("n").count().orderBy(desc("n")).take(shared_words)
    ):
        cumulative_words += n_words
        min_count = n if cumulative_words <= shared_words else min_count
    is_broadcast = (col("n") >= min_count) & (
        octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    )
    partial_df = store(
        _score_frequent_words(
            texts_df, counts_df.filter(is_broadcast).toArrow()
        ).dropDuplicates(_ROW_KEY)
    )

    log_count = log10(col("n") + 1)
    rare_df = partial_df.select(*_ROW_KEY, explode("other_words").alias("word"))
    matched_df = rare_df.join(counts_df.filter(~is_broadcast), "word").select(
        *_ROW_KEY, lit(0), lit(1), log_count
    )
    grouped = partial_df.drop("other_words").union(matched_df).groupBy(*_ROW_KEY)
    n_tokens = F.sum("n_words") + 1
    log_denominator = float(np.log10(n_train_tokens + vocab_size + 1))
    log_counts = F.sum("log_counts") + float(np.log10(n_eos + 1))
    return grouped.agg(
        n_tokens.alias("n_tokens"),
        (F.sum("n_known") + min(n_eos, 1)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_denominator).alias("base_score"),
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Count occurrences of each ``word``. The empty string represents the end-of-text token."""

    def count_batch(batch):
        word_counts = split_words(pc.ascii_lower(batch["text"]))[0].value_counts()
        words, counts = word_counts.flatten()
        return pa.concat_arrays([words, pa.array([""], words.type)]), np.append(
            counts, len(batch)
        )

    partial_df = map_slices(
        texts_df.select("text"),
        count_batch,
        "word string, n long",
        size=8 * SLICE_BYTES,
    )
    return partial_df.groupBy("word").agg(F.sum("n").alias("n"))


def _score_frequent_words(texts_df: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Compute each text's partial sums over frequent words, listing the rest in ``other_words``."""
    lookup = frequent_words["word"].combine_chunks(), np.log10(
        frequent_words["n"].to_numpy() + 1
    )
    lookup_broadcast = texts_df.sparkSession.sparkContext.broadcast(lookup)

    def score_batch(batch):
        vocab, log_counts = lookup_broadcast.value
        words, row_ids = split_words(pc.ascii_lower(batch["text"]))
        word_ids = pc.index_in(words, vocab).fill_null(len(vocab)).to_numpy()
        unmatched = np.flatnonzero(word_ids == len(vocab))
        offsets = row_ids[unmatched].searchsorted(np.arange(len(batch) + 1))
        n_words = np.bincount(row_ids, minlength=len(batch))
        sums = np.bincount(row_ids, np.append(log_counts, 0)[word_ids], len(batch))
        other_words = pa.ListArray.from_arrays(offsets, words.take(unmatched))
        return n_words, n_words - np.diff(offsets), sums, other_words

    schema = "n_words long, n_known long, log_counts double, other_words array<string>"
    return map_slices(texts_df, score_batch, schema, _ROW_KEY, size=8 * SLICE_BYTES)
