"""Predefined queries over a directory with the ``documents``, ``embeddings`` and ``pages`` tables.

Each query takes ``(spark, data_dir)`` and applies one operator to a whole table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
)

from tillwatch.llm import (
    html_text,
    language_model,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    token_counts,
    word_baseline,
)
from tillwatch.llm.license_templates import BASE_NAME_TEMPLATES
from tillwatch.sources.files import Folder

# The end-of-document token id for packing, and the token count above which a document is flagged.
END_ID = 1
TOKEN_LIMIT = 512

# Vectors whose id is a multiple of this are used as query vectors.
QUERY_SAMPLE_INTERVAL = 20

# Spark's minimum input split size per core.
_SPLIT_BYTES = 4 << 20


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and the positions of the three best-known licence names."""
    base_names = [template.name for template in BASE_NAME_TEMPLATES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(base_names))
    scans = licenses.scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scans.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _format_labels("base.label").alias("base_labels"),
        _format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance sources, languages and topics; return each document's sampling rate and outcome."""
    mixed = mixing.mix_documents(read_documents(spark, data_dir))
    sampling_cols = col("rate").alias("probability"), (col("copies") > 0).alias(
        "sampled"
    )
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", *sampling_cols)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, search all other vectors for the top 20 by inner product."""
    vectors = _read_table(spark, data_dir, "embeddings", "vec_id")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.nearest_neighbours(vectors, queries, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the attention model and unigram baseline, holding out a seventh."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    join_key = struct("doc_id", "content", "held_out").alias("row")
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    baseline = word_baseline.unigram_scores(docs, held_out).select(
        join_key, *metric_cols
    )
    scores = language_model.score_documents(docs, held_out).select(
        join_key, "score", "n_subwords"
    )
    joined = scores.join(baseline, "row")
    return joined.select(
        "row.doc_id", "row.held_out", *metric_cols, "score", "n_subwords"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines within edit distance 1 of an earlier line."""
    deduped = line_dedup.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduped.select("doc_id", "text", "n_lines", n_removed)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in sequences of 512, 1024 and 2048 tokens."""
    return with_checksums(
        packing.pack_documents(read_documents(spark, data_dir), END_ID)
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_main_text(_read_table(spark, data_dir, "pages", "page_id"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, over-limit flag and character count within the limit."""
    return token_counts.prefix_token_counts(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.chars_within_budget(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances to the nearest language, and verdict."""
    return quality.assess_quality(read_documents(spark, data_dir))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents", "doc_id")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids, and move ``ids`` to the end."""
    other_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step_id", "ids"]
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *other_cols
    )


def _read_table(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """Read a table, repartitioning by ``key`` if it is too small to give every core a split."""
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(folder.path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if folder.size() < n_cores * _SPLIT_BYTES else df
    )


def _format_labels(labels: str) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
