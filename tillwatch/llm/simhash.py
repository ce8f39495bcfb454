"""Detect near-duplicate documents using SimHash and single-wildcard segment variants.

If two fingerprints are within Hamming distance k and are split into k // 2 + 1 segments, some
segment differs in at most one bit (Zhang et al., "HmSearch", 2013). Each distinct fingerprint is
therefore indexed once per bit, keyed by that bit's segment with the bit as a wildcard. Joining on
these variants yields candidate pairs, which are verified on the full fingerprints. The join keys
are twice as long as with the usual k + 1 segments, so there are far fewer false positives.

Fingerprints are deduplicated before the search. Buckets that are still oversized are split on
additional bits, without losing any matching pair, until all are within the size limit.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwatch.llm.runtime import map_slices, store
from tillwatch.llm.text import sanitize_text
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from tillwatch.session import shuffle_partitions

SEED = 42

# Maximum bucket size for pairwise comparison. Larger buckets are split.
BUCKET_SIZE = 256

# Target number of edges each task contracts before the distributed connected components step.
LINKS_PER_TASK = 500_000

_BUCKET_KEY = ["mask", "variant"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``, a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles. Text shorter than a shingle is treated as
    one shingle, and null or blank text has fingerprint zero.
    """
    return _with_fingerprint(docs.select("doc_id", sanitize_text()), shingle_words)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its group's smallest id.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.

    Null and blank texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows get identical results. Rows with a null or duplicate id are matched
    on their own text; a group with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    distinct = _distinct_with_root(fingerprints, "doc_id", max_distance, bucket_size)
    min_id = F.min("smallest").alias("component_id")
    labels = with_group_aggregates(
        distinct, ["root"], "n_prints", min_id, spread_by="fingerprint"
    )
    hot_keys = find_hot_keys(distinct, ["fingerprint"], "n_docs")
    grouped = salted_join(
        fingerprints, labels, ["fingerprint"], hot_keys, spread_by="doc_id"
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each ``near_duplicate_groups`` group.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    doc_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    fingerprints = _with_fingerprint(
        docs.select(doc_key.alias("doc"), sanitize_text()), shingle_words
    )
    distinct = _distinct_with_root(fingerprints, "doc", max_distance, BUCKET_SIZE)
    canonical_keys = (
        distinct.groupBy("root").agg(F.min("smallest").alias("doc")).drop("root")
    )
    keyed = docs.select(doc_key.alias("doc"), struct("*").alias("row"))
    # Duplicate rows are dropped map-side before the shuffle, which the join then reuses.
    return (
        keyed.dropDuplicates(["doc"])
        .join(store(canonical_keys), "doc", "semi")
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the fingerprint pairs ``low`` < ``high`` within Hamming distance ``max_distance``.

    The input must be materialized and distinct. Each pair appears once, unless it was found in a
    bucket that had to be split.
    """
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "need 0 <= max_distance < 64, and bucket_size >= 2 ** max_distance"
        )
    segments = _segment_bit_ranges(max_distance // 2 + 1)
    entries = store(_find_matching_variants(fingerprints, segments))
    pair_dfs = []
    while True:
        entries = entries.withColumn(
            "variant", col("fingerprint").bitwiseAND(col("mask"))
        )
        varying = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        buckets = entries.groupBy(*_BUCKET_KEY, "wildcard").agg(
            count("*").alias("size"), varying
        )
        buckets = store(buckets.filter(col("size") > 1))
        hot_keys = find_hot_keys(buckets, [*_BUCKET_KEY, "wildcard"], "size")
        joined = store(
            salted_join(
                entries, buckets, [*_BUCKET_KEY, "wildcard"], hot_keys, "fingerprint"
            )
        )
        pair_dfs.append(
            _verify_candidate_pairs(
                joined.filter(col("size") <= bucket_size), segments, max_distance
            )
        )
        oversized = joined.filter(col("size") > bucket_size)
        if oversized.count() == 0:
            return reduce(DataFrame.union, pair_dfs)
        refined_mask = explode(_refine_masks(col("varying"), max_distance + 1)).alias(
            "mask"
        )
        entries = store(
            oversized.select("fingerprint", "wildcard", refined_mask).distinct()
        )


def _with_fingerprint(texts: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(batch):
        contents = batch["text"].cast(pa.large_binary()).to_pylist()
        return [[_compute_simhash(content, shingle_words) for content in contents]]

    return map_slices(
        texts, hash_batch, "fingerprint long", keep=texts.drop("text").columns
    )


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _distinct_with_root(
    fingerprints: DataFrame, name: str, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return one row per fingerprint, with ``n_docs`` and its component's ``root``.

    ``smallest`` is the minimum of the column ``name`` over the fingerprint's rows.
    """
    aggregates = F.min(name).alias("smallest"), count("*").alias("n_docs")
    distinct = store(fingerprints.groupBy("fingerprint").agg(*aggregates))
    components = _find_connected_components(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    joined = distinct.join(components, "fingerprint", "left")
    return store(joined.withColumn("root", coalesce("root", "fingerprint")))


def _find_connected_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest one in its component."""
    edges = store(find_near_duplicate_pairs(fingerprints, max_distance, bucket_size))
    # Similar fingerprints usually share their leading bits, so most components fall in one range.
    partitioned = edges.repartitionByRange(edges.count() // LINKS_PER_TASK + 1, "low")
    star_edges = partitioned.mapInArrow(_contract_edges, "node long, root long")
    return connected_components(star_edges).withColumnRenamed("node", "fingerprint")


def _contract_edges(batches):
    """Contract edges, in bounded chunks, into star graphs with the same connectivity."""
    buffer = []
    for batch in batches:
        buffer.append(np.array([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= 2 * LINKS_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes = np.unique(edges)
    endpoints = nodes.searchsorted(edges)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _segment_bit_ranges(n_segments: int) -> list[range]:
    return [
        range(64 * n // n_segments, 64 * (n + 1) // n_segments)
        for n in range(n_segments)
    ]


def _bitmask_literal(positions) -> str:
    """Return a 64-bit SQL literal with the given bits set."""
    value = sum(1 << position for position in positions)
    return f"{value - (value >> 63 << 64)}L"


def _extract_set_bits(value: Column) -> Column:
    """Return a single-bit mask for each set bit of ``value``, least significant first."""
    bit_masks = expr(
        f"array({', '.join(_bitmask_literal([bit]) for bit in range(64))})"
    )
    return F.filter(bit_masks, lambda bit: value.bitwiseAND(bit) != 0)


def _find_matching_variants(
    fingerprints: DataFrame, segments: list[range]
) -> DataFrame:
    """Return each fingerprint with every ``wildcard`` and ``mask`` under which it matches another.

    The mask is the segment without the wildcard bit. Variants are built from distinct segment
    values. At most two values can share a variant, so this shuffle, the largest one, has no skew.
    Fingerprints with equal segment values use the segment's lowest bit as the wildcard.
    """
    segment = col("segment")
    wildcard = col("wildcard")
    value = col("value")
    keys = ["segment", "value"]
    segment_mask = explode(expr(f"array({', '.join(map(_bitmask_literal, segments))})"))
    segmented = fingerprints.withColumn("segment", segment_mask)
    segmented = segmented.withColumn("value", col("fingerprint").bitwiseAND(segment))
    value_counts = store(segmented.groupBy(*keys).count())

    both_values = explode(array("variant", col("variant").bitwiseXOR(wildcard)))
    one_bit_matches = (
        value_counts.repartition(shuffle_partitions(fingerprints.sparkSession), "value")
        .withColumn("wildcard", explode(_extract_set_bits(segment)))
        .groupBy("segment", "wildcard", value.bitwiseOR(wildcard).alias("variant"))
        .count()
        .filter("count = 2")
        .select("segment", both_values.alias("value"), "wildcard")
    )
    exact_matches = value_counts.filter("count > 1").select(
        *keys, _extract_set_bits(segment)[0]
    )
    matches = one_bit_matches.union(exact_matches).distinct()
    entries = salted_join(
        segmented,
        matches,
        keys,
        find_hot_keys(value_counts, keys, "count"),
        "fingerprint",
    )
    return entries.select(
        "fingerprint", "wildcard", segment.bitwiseXOR(wildcard).alias("mask")
    )


def _refine_masks(varying: Column, n_parts: int) -> Column:
    """Build masks that each cover a bucket's constant bits and one part of its varying bits.

    Every near-duplicate pair matches on at least one part.
    """
    bits = _extract_set_bits(varying)

    def build_mask(part: Column) -> Column:
        part_bits = F.filter(bits, lambda _, i: i % n_parts == part)
        return aggregate(
            part_bits, bitwise_not(varying), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_parts - 1)), build_mask)


def _verify_candidate_pairs(
    entries: DataFrame, segments: list[range], max_distance: int
) -> DataFrame:
    """Self-join on variant, keeping each near-duplicate pair under its first matching wildcard."""
    keys = [*_BUCKET_KEY, "wildcard"]
    low, high = (
        entries.select(*keys, col("fingerprint").alias(side))
        for side in ("low", "high")
    )
    diff_bits = col("low").bitwiseXOR(col("high"))

    def get_matching_wildcard(segment: range) -> Column:
        bits = diff_bits.bitwiseAND(expr(_bitmask_literal(segment)))
        return when(bits == 0, expr(_bitmask_literal(segment[:1]))).when(
            bit_count(bits) == 1, bits
        )

    is_near_duplicate = (col("low") < col("high")) & (
        bit_count(diff_bits) <= max_distance
    )
    is_first_match = col("wildcard") == coalesce(*map(get_matching_wildcard, segments))
    return (
        low.join(high, keys)
        .filter(is_near_duplicate & is_first_match)
        .select("low", "high")
    )
