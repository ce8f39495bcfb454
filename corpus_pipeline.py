"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return only the ``documents`` columns. Every stage returns an empty DataFrame for
empty input and handles texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillwatch.llm import line_dedup, mixing, packing, quality, queries, simhash
from tillwatch.llm.runtime import store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or match no language in the corpus.

    Null and empty texts are dropped; nulls in other columns are allowed. Duplicate rows are kept
    or dropped together.
    """
    return quality.drop_low_quality(docs.select(COLUMNS))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line, and drop documents left blank as a result.

    Documents with no removed lines pass through unchanged, including null and empty ones. Rows
    with the same ID and text get the same result.
    """
    deduped_df = line_dedup.dedup_lines(docs.select(COLUMNS))
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each SimHash cluster, linking fingerprints that differ by <= 3 bits.

    Null and blank texts form one cluster, and duplicate rows are kept once. Null IDs sort last.
    """
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to upweight underrepresented sources, languages and topics.

    Null sources and languages keep their share. Null and empty texts have zero weight, and
    duplicate rows are kept or dropped together.
    """
    return mixing.sample_documents(docs.select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, and return each segment with its token IDs and position.

    A null or empty text yields only the end token. Duplicate rows are packed once per occurrence.
    """
    return queries.with_checksums(packing.pack_documents(docs, queries.END_ID))


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
