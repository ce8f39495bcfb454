"""Approximate maximum inner product search (MIPS) over balanced posting lists.

Based on Chen et al., "SPANN" (2021). Centroids are fitted on a bounded sample to balance the list
sizes. Each vector is assigned to its nearest list, and boundary vectors are replicated to several.
A query traverses a centroid graph and probes the lists whose distance is within a pruning ratio of
the nearest. That ratio is calibrated against the exact neighbours of a sample of the queries.

Vectors are augmented with one coordinate so they all have the same norm (Bachrach et al., 2014),
which reduces MIPS to nearest-neighbour search. Only centroids are broadcast. Queries are shuffled
to their lists, and both large posting lists and large groups of queries are split into blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    exists,
    explode,
    forall,
    get,
    hypot,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from tillwatch.llm.centroids import CentroidGraph, balanced_centroids
from tillwatch.llm.runtime import prepare_workers, store

# Limits for the centroid training sample: maximum total components and minimum rows per list.
SAMPLE_COMPONENTS = 1 << 22
SAMPLE_ROWS_PER_LIST = 8

# Maximum number of queries whose exact neighbours are used to calibrate the pruning ratio.
CALIBRATION_QUERIES = 400

# Approximate number of queries, and of vectors, that a task compares at a time.
BLOCK_ROWS = 4096

# Minimum number of posting lists probed per query.
MIN_LISTS = 4

_HITS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized posting lists and the centroid graph that routes queries to them.

    Attributes:
        postings: ``list_no``, ``is_replica``, ``vec_id`` and ``embedding``.
        graph: The broadcast ``CentroidGraph``.
        sizes: The number of postings per list.
        own_sizes: The number of postings per list, excluding replicas.
    """

    postings: DataFrame
    graph: Broadcast
    dimension: int
    sizes: np.ndarray
    own_sizes: np.ndarray


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. The score
    is the inner product of the original vectors in double precision. Ties are broken by the smaller
    id. If there are ``k`` or fewer candidates, all are returned.

    Rows are dropped if their id is null, or if their vector is null, empty, all zeros, contains a
    null or non-finite component, or does not have the most common dimension. Duplicate ids count
    once, with their highest score. Other columns are ignored, and empty input returns no rows.
    """
    index = build_index(vectors)
    if index is None:
        return _merge_top_k(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    return search(
        index, queries, k, calibrate_ratio(index, queries, k, target_recall), block_rows
    )


def build_index(
    vectors: DataFrame, max_replicas: int = 4, closure_factor: float = 1.05
) -> VectorIndex | None:
    """Assign each valid vector to up to ``max_replicas`` of about sqrt(n) posting lists.

    Returns ``None`` if there are no valid vectors.

    Args:
        closure_factor: A vector is on a boundary if its squared distance to another list is within
            this factor of the nearest.
    """
    prepare_workers(vectors.sparkSession)
    max_norm = F.max(aggregate("embedding", lit(0.0), hypot))
    by_dimension = _filter_valid_vectors(vectors).groupBy(
        size("embedding").alias("dimension")
    )
    stats = (
        by_dimension.agg(F.count("*").alias("n"), max_norm)
        .orderBy(desc("n"), "dimension")
        .first()
    )
    if stats is None:
        return None
    dimension, n_rows, radius = stats
    valid_vectors = _filter_valid_vectors(vectors, dimension)
    sample = _to_matrix(
        _sample_by_hash(valid_vectors, n_rows, max(SAMPLE_COMPONENTS // dimension, 1)),
        dimension,
    )
    n_lists = max(1, min(math.isqrt(n_rows), len(sample) // SAMPLE_ROWS_PER_LIST))
    centroids = balanced_centroids(_lift_to_unit_sphere(sample / radius), n_lists)
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph(centroids))

    def assign_to_lists(batches):
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max(1, 2**16 // dimension)):
                points = _lift_to_unit_sphere(_to_matrix(chunk, dimension) / radius)
                list_ids = graph.value.lists_for(points, max_replicas, closure_factor)
                row_idx, replica_idx = np.nonzero(list_ids >= 0)
                assigned = chunk.take(row_idx).append_column(
                    "list_no", pa.array(list_ids[row_idx, replica_idx])
                )
                yield assigned.append_column("is_replica", pa.array(replica_idx > 0))

    schema = (
        f"{valid_vectors.schema.toNullable().toDDL()}, list_no long, is_replica boolean"
    )
    postings = store(valid_vectors.mapInArrow(assign_to_lists, schema))
    sizes = np.zeros((n_lists, 2), np.int64)
    counts = postings.groupBy("list_no").agg(F.count("*"), count_if(~col("is_replica")))
    for list_no, *list_counts in counts.collect():
        sizes[list_no] = list_counts
    return VectorIndex(postings, graph, dimension, *sizes.T)


def calibrate_ratio(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> float:
    """Return the smallest pruning ratio that reaches ``target_recall`` on a sample of queries."""
    valid_queries = _filter_valid_vectors(queries, index.dimension)
    sample = _sample_by_hash(valid_queries, valid_queries.count(), CALIBRATION_QUERIES)
    if not len(sample):
        return 1.0
    dimension = index.dimension

    def compute_exact_top_k(batches):
        top_hits = _top_k_hits(sample, sample.slice(0, 0), dimension, k)
        for batch in batches:
            top_hits = _merged([top_hits, _top_k_hits(sample, batch, dimension, k)], k)
        yield top_hits

    primary_postings = index.postings.filter(~col("is_replica")).select(
        "vec_id", "embedding"
    )
    ground_truth = _merge_top_k(
        primary_postings.mapInArrow(compute_exact_top_k, _HITS_SCHEMA), k
    )
    # Safe to broadcast and collect: at most k rows per sampled query, each in a few lists.
    neighbour_postings = index.postings.join(broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    ratios_by_query = {}
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _normalize_queries(sample, dimension)
    ):
        list_ids, ratios = index.graph.value.search(query, MIN_LISTS, math.inf)
        ratios_by_query[query_id] = ratios[np.argsort(list_ids)]
    neighbour_lists = neighbour_postings.agg(collect_set("list_no")).collect()
    required_ratios = [
        ratios_by_query[query_id][list_ids].min()
        for query_id, _, list_ids in neighbour_lists
    ]
    return float(np.quantile(required_ratios or [1.0], target_recall, method="higher"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    pruning_ratio: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches from the index.

    Probes the lists whose squared distance to the query is within ``pruning_ratio`` of the nearest.
    """
    graph = index.graph
    dimension = index.dimension
    primary_sizes = index.own_sizes

    def select_lists_to_probe(query: np.ndarray) -> np.ndarray:
        n_lists = MIN_LISTS
        while True:
            list_ids, ratios = graph.value.search(query, 4 * n_lists, pruning_ratio)
            list_ids = list_ids[
                : max(n_lists, ratios.searchsorted(pruning_ratio, "right"))
            ]
            if primary_sizes[list_ids].sum() > k or len(list_ids) == len(primary_sizes):
                return list_ids
            n_lists *= 2

    def route_queries(batches):
        for batch in batches:
            list_ids = [
                select_lists_to_probe(query)
                for query in _normalize_queries(batch, dimension)
            ]
            yield batch.append_column("lists", pa.array(list_ids, pa.list_(pa.int64())))

    def score_block_pair(query_block: pa.Table, posting_block: pa.Table) -> pa.Table:
        return pa.table(_top_k_hits(query_block, posting_block, dimension, k))

    valid_queries = _filter_valid_vectors(queries, dimension)
    routed = store(
        valid_queries.mapInArrow(
            route_queries,
            f"{valid_queries.schema.toNullable().toDDL()}, lists array<long>",
        )
    )
    probes = routed.select("vec_id", "embedding", explode("lists").alias("list_no"))
    probe_counts = np.zeros(len(primary_sizes), np.int64)
    for list_no, count in probes.groupBy("list_no").count().collect():
        probe_counts[list_no] = count
    n_query_blocks, n_posting_blocks = (
        _block_count(sizes, block_rows) for sizes in (probe_counts, index.sizes)
    )
    cogroup_keys = ["list_no", "queue", "block"]
    query_blocks = _replicate_for_block_join(
        probes, "queue", n_query_blocks, "block", n_posting_blocks
    ).groupBy(*cogroup_keys)
    posting_blocks = _replicate_for_block_join(
        index.postings, "block", n_posting_blocks, "queue", n_query_blocks
    ).groupBy(*cogroup_keys)
    return _merge_top_k(
        query_blocks.cogroup(posting_blocks).applyInArrow(
            score_block_pair, _HITS_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = df.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return (
        valid_vectors
        if dimension is None
        else valid_vectors.filter(size("embedding") == dimension)
    )


def _sample_by_hash(df: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the smallest hashes.

    A hash threshold is applied first so that tasks only emit rows likely to be selected.
    """
    uniform_hash = shiftrightunsigned(xxhash64("vec_id", "embedding"), 11) / 2.0**53
    sample = (
        df.filter(uniform_hash * n_rows < 1.2 * max_rows + 100)
        .orderBy(uniform_hash)
        .limit(max_rows)
        .toArrow()
    )
    return sample if len(sample) else df.orderBy(uniform_hash).limit(1).toArrow()


def _to_matrix(batch: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    components = pa.table(batch)["embedding"].combine_chunks().flatten()
    return (
        components.to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dimension)
    )


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Append a coordinate that maps points in the unit ball onto the unit sphere."""
    return np.column_stack([points, np.sqrt((1 - (points**2).sum(axis=1)).clip(min=0))])


def _normalize_queries(
    queries: pa.Table | pa.RecordBatch, dimension: int
) -> np.ndarray:
    points = _to_matrix(queries, dimension)
    return np.column_stack([points / _l2_norms(points)[:, None], np.zeros(len(points))])


def _l2_norms(points: np.ndarray) -> np.ndarray:
    max_abs = np.abs(points).max(axis=1)
    return max_abs * np.linalg.norm(points / max_abs[:, None], axis=1)


def _block_count(sizes: np.ndarray, block_rows: int) -> Column:
    """Return the number of blocks that each row's list is split into."""
    return get(lit(-(-sizes // block_rows)), col("list_no").cast("int"))


def _replicate_for_block_join(
    df: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row to one block on its side of the join and replicate it per block of the other."""
    other_block_ids = explode(
        when(n_other_blocks > 0, sequence(lit(0), n_other_blocks - 1))
    ).alias(other_block_col)
    block_id = pmod(xxhash64("vec_id", "embedding"), n_blocks).alias(block_col)
    return df.select("list_no", "vec_id", "embedding", block_id, other_block_ids)


def _top_k_hits(queries, candidates, dimension: int, k: int) -> pa.RecordBatch:
    """Return the ``k`` highest-scoring candidates for each query.

    Floating-point rounding in a matrix product varies by position, so it is only used to shortlist
    candidates. These are rescored pair by pair, so equal vectors get equal scores in every task.
    """
    query_ids, vec_ids = (
        np.asarray(batch["vec_id"]) for batch in (queries, candidates)
    )
    query_matrix = _to_matrix(queries, dimension)
    candidate_matrix = _to_matrix(candidates, dimension)
    tolerances = (
        1e-12 * _l2_norms(query_matrix) * _l2_norms(candidate_matrix).max(initial=0)
    )
    cutoff_idx = max(0, len(np.unique(vec_ids)) - k - 1)
    hits = [_top(query_ids[:0], vec_ids[:0], np.empty(0), k)]
    batch_size = max(1, 2**19 // max(len(candidate_matrix), 1))
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, batch_size
    ):
        approx_scores = query_matrix[start : start + batch_size] @ candidate_matrix.T
        thresholds = (
            np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
            - tolerances[start : start + batch_size]
        )
        row_idx, col_idx = np.nonzero(~(approx_scores < thresholds[:, None]))
        pairs = np.array([row_idx + start, col_idx])
        chunks = np.array_split(pairs, len(row_idx) * dimension // 2**20 + 1, axis=1)
        scores = np.concatenate(
            [(query_matrix[i] * candidate_matrix[j]).sum(axis=1) for i, j in chunks]
        )
        hits.append(_top(query_ids[row_idx + start], vec_ids[col_idx], scores, k))
    return pa.concat_batches(hits)


def _top(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query: its top ``k`` distinct ids by descending score, excluding its own."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[_is_run_start(query_ids[order]) | _is_run_start(vec_ids[order])]
    order = order[query_ids[order] != vec_ids[order]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    starts = np.flatnonzero(_is_run_start(query_ids[order]))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[order]) for values in (vec_ids, scores)
    )
    return pa.record_batch(
        [query_ids[order][starts], *list_arrays], ["query_id", "vec_ids", "scores"]
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def _merged(hits: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    flattened = [
        (
            np.repeat(query_ids, vec_ids.value_lengths()),
            vec_ids.flatten(),
            scores.flatten(),
        )
        for query_ids, vec_ids, scores in (batch.columns for batch in hits)
    ]
    return _top(*map(np.concatenate, zip(*flattened)), k)


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge each query's hits in a streaming pass, keeping only its running top ``k`` in memory."""

    def merge_partition(batches):
        pending = []
        for batch in batches:
            top_hits = _merged([*pending, batch], k)
            yield top_hits[:-1]
            pending = [top_hits[-1:]]
        yield from pending

    top_hits = (
        hits.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _HITS_SCHEMA)
    )
    exploded = top_hits.select("query_id", posexplode(arrays_zip("vec_ids", "scores")))
    return exploded.selectExpr(
        "query_id", "pos + 1 rank", "col.vec_ids vec_id", "col.scores score"
    )
