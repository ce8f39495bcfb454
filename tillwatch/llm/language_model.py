"""Score documents with an attention model trained on the corpus itself.

Texts are encoded once and materialized. Training runs for one epoch, split into a few stages of
increasing size. In each stage, Spark partitions the documents into shards of bounded size, trains
a model replica on each shard, and averages the replicas (federated averaging; McMahan et al.,
"Communication-Efficient Learning of Deep Networks from Decentralized Data", 2017). Shards are
assigned by hash, so the model does not depend on the input partitioning. Large groups of duplicate
rows are salted so that they are distributed like any other rows.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftrightunsigned, xxhash64

from tillwatch.llm.attention import Architecture, AttentionModel
from tillwatch.llm.copies import number_duplicates
from tillwatch.llm.runtime import SLICE_BYTES, map_slices, slice_batch, store
from tillwatch.llm.subwords import Encoder, encoder_for, broadcast_vocabulary
from tillwatch.llm.text import (
    lengths_to_offsets,
    pack,
    split_words,
    unpack,
    sanitize_text,
)

# Cumulative fraction of training documents processed after each stage. The early stages are small
# and act as a warm-up, so the replicas averaged later start from a stable model.
STAGE_ENDS = (1 / 64, 1 / 16, 1 / 4, 1)

SHARD_TOKENS = 2_000_000

# Fixed-point scale for averaging weights. Integer sums make the result independent of shard order.
_WEIGHT_SCALE = 1 << 30


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    architecture: Architecture = Architecture(),
    learning_rate: float = 0.04,
    vocabulary: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``content``, ``held_out``, ``n_subwords`` and ``score`` for each row.

    The model is trained on all rows that are not ``held_out``, and ``score`` is the log10
    probability it assigns to the full text. Its input is the words, ASCII-lowercased and each
    prefixed with one space, followed by an end-of-sequence (EOS) token that counts towards
    ``n_subwords``. ``content`` is a hash of the text.

    Null or blank text is scored as a single EOS token. Texts are never truncated. A null
    ``held_out`` is treated as true. Null ids pass through; duplicate rows are all used for training
    and get the same score. With no training rows, the subword distribution is roughly uniform.
    Other columns are ignored, and empty input returns no rows.
    """
    vocabulary_bc = broadcast_vocabulary(docs_df.sparkSession, vocabulary)
    token_strings = [*Encoder(vocabulary_bc.value).spellings(), ""]
    eos_id = len(token_strings) - 1
    id_type = np.min_scalar_type(eos_id)

    def encode_batch(batch):
        ids, offsets = encoder_for(vocabulary_bc.value).encode(
            _normalize_word_spacing(batch["text"])
        )
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(id_type)
        return np.diff(offsets) + 1, pack(
            ids_with_eos, offsets + np.arange(len(offsets))
        )

    text_df = label_held_out(docs_df, held_out)
    key_cols = text_df.drop("text").columns
    encoded_schema = "n_subwords long, ids binary"
    encoded_df = store(
        map_slices(
            text_df, encode_batch, encoded_schema, key_cols, size=2 * SLICE_BYTES
        )
    )
    train_df = encoded_df.filter(~col("held_out"))
    token_counts = _counts(train_df, id_type, np.asarray, len(token_strings))
    model = AttentionModel.untrained(architecture, token_counts, token_strings)

    doc_key_cols = ["doc_id", "content"]
    salted_df, n_tokens = number_duplicates(
        train_df, doc_key_cols, col("n_subwords"), shard_tokens // 4
    )
    uniform_hash = shiftrightunsigned(xxhash64(*doc_key_cols, "copy"), 11) / 2.0**53
    for start, end in zip((0, *STAGE_ENDS), STAGE_ENDS):
        stage_df = salted_df.select(uniform_hash.alias("draw"), "ids").filter(
            (uniform_hash >= start) & (uniform_hash < end)
        )
        n_shards = int((end - start) * n_tokens) // shard_tokens + 1
        sharded_df = stage_df.withColumn("shard", pmod(xxhash64("draw"), lit(n_shards)))
        model = _train_stage(model, sharded_df, id_type, learning_rate, shard_tokens)

    pair_counts = _counts(train_df, id_type, model.pairs, model.log_lift.size)
    model_bc = docs_df.sparkSession.sparkContext.broadcast(
        model.with_pair_counts(pair_counts)
    )

    def score_batch(batch):
        return [model_bc.value.score(*unpack(batch["ids"], id_type))]

    return map_slices(
        encoded_df,
        score_batch,
        "score double",
        [*key_cols, "n_subwords"],
        sized_by="ids",
    )


def label_held_out(docs_df: DataFrame, held_out: Column) -> DataFrame:
    """Select ``doc_id``, ``content`` (a text hash), ``held_out`` (true if null) and ``text``."""
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    content_hash = xxhash64(col("text").cast("string")).alias("content")
    return docs_df.select("doc_id", content_hash, is_held_out, sanitize_text())


def _normalize_word_spacing(texts: pa.Array) -> pa.Array:
    words, row_indices = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), space)
    prefix = pc.if_else(np.diff(offsets) > 0, space, empty)
    return pc.binary_join_element_wise(prefix, joined, empty)


def _counts(
    train_df: DataFrame, id_type: np.dtype, bin_fn: Callable, n_bins: int
) -> np.ndarray:
    """Count the training tokens in each bin of a fixed-size histogram."""

    def count_partition(batches):
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            for batch_slice in slice_batch(batch, "ids", SLICE_BYTES):
                np.add.at(counts, bin_fn(unpack(batch_slice["ids"], id_type)[0]), 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    # Each task emits its own histogram, so coalesce to one task per core instead of one per file.
    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    partial_counts_df = (
        train_df.select("ids")
        .coalesce(n_cores)
        .mapInArrow(count_partition, "cell long, n long")
    )
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_bins, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _train_stage(
    model: AttentionModel,
    sharded_df: DataFrame,
    id_type: np.dtype,
    learning_rate: float,
    shard_tokens: int,
) -> AttentionModel:
    """Train a model replica on each shard and average the replicas, weighted by token count."""
    model_bc = sharded_df.sparkSession.sparkContext.broadcast(model)

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        ids, _ = unpack(shard.sort_by("draw")["ids"].combine_chunks(), id_type)
        weights = np.append(
            model_bc.value.train(ids, learning_rate, seed=key[0].as_py()), 1.0
        )
        scaled_weights = np.rint(
            weights * (len(ids) / shard_tokens * _WEIGHT_SCALE)
        ).astype(np.int64)
        return pa.table(
            {"place": np.arange(len(scaled_weights)), "units": scaled_weights}
        )

    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "place long, units long"
    )
    totals_df = store(
        shard_weights_df.groupBy("place").agg(F.sum("units").alias("units"))
    )
    sums = totals_df.toArrow().sort_by("place")["units"].to_numpy()
    return (
        replace(model, weights=(sums[:-1] / sums[-1]).astype(np.float32))
        if len(sums)
        else model
    )
