"""Tests for approximate nearest neighbour search against a brute-force baseline."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tillwatch.llm import neighbours, queries
from tillwatch.llm.centroids import CentroidGraph, balanced_centroids

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(count, dimension=16):
    """Generate clustered vectors with widely varying norms."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dimension))
    points = centres[rng.integers(30, size=count)] + 0.3 * rng.normal(
        size=(count, dimension)
    )
    return (points * rng.lognormal(0, 0.5, (count, 1))).astype(np.float32)


def check_and_compute_recall(result, vectors, k=20):
    """Validate ranks and scores, and return the mean recall@k."""
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    hits_by_query = defaultdict(list)
    for row in sorted(result):
        assert (
            row.rank == len(hits_by_query[row.query_id]) + 1
            and row.vec_id != row.query_id
        )
        assert row.score == pytest.approx(
            dot_products[row.query_id, row.vec_id], rel=1e-12, abs=1e-14
        )
        hits_by_query[row.query_id].append((-row.score, row.vec_id))
    assert list(hits_by_query) == list(range(0, len(vectors), 20))
    np.fill_diagonal(dot_products, -np.inf)
    recalls = []
    for query_id, hits in hits_by_query.items():
        assert hits == sorted(set(hits)) and len(hits) == k
        exact_top_k = np.argsort(-dot_products[query_id].round(9), kind="stable")[:k]
        recalls.append(len(set(exact_top_k) & {vec_id for _, vec_id in hits}) / k)
    return np.mean(recalls)


@pytest.fixture
def vectors_in(folder_of):
    """Return a function that writes (id, vector) rows to a new data directory."""
    return lambda rows: folder_of(list(rows), "embeddings", EMBEDDINGS_SCHEMA)


def test_recall_on_sample_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        check_and_compute_recall(
            queries.nearest_neighbours(spark, medium_dir).collect(), vectors
        )
        >= 0.9
    )


def test_recall_with_varying_norms_many_duplicates_and_small_blocks(spark, vectors_in):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = spark.read.parquet(f"{vectors_in(enumerate(vectors))}/embeddings.parquet")
    result = neighbours.nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), block_rows=40
    )
    assert check_and_compute_recall(result.collect(), vectors) >= 0.9


def test_indexes_all_vectors_and_replicates_boundary_vectors(spark, vectors_in):
    vectors = np.random.default_rng(1).normal(size=(2500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.read.parquet(f"{vectors_in(enumerate(vectors))}/embeddings.parquet")
    index = neighbours.build_index(df)
    assert index.own_sizes.sum() == 2500 < index.sizes.sum() <= 4 * 2500
    assert len(index.sizes) == 50 and index.sizes.max() < 1.6 * index.sizes.mean()
    ratio = neighbours.calibrate_ratio(index, df.filter("vec_id % 20 = 0"), 20, 0.96)
    _, ratios = index.graph.value.search(np.append(vectors[1], 0), 4, ratio)
    assert (ratios <= ratio).sum() < 25


def test_graph_search_finds_nearest_centroid_without_full_scan():
    rng = np.random.default_rng(2)
    graph = CentroidGraph(balanced_centroids(rng.normal(size=(8000, 6)), 1000))
    for query in rng.normal(size=(50, 6)):
        centroid_ids, _ = graph.search(query, 16, 1.2)
        assert centroid_ids[0] == ((graph.centroids - query) ** 2).sum(axis=1).argmin()
        assert len(centroid_ids) < 600


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark, vectors_in):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [np.nan, 1],
        [np.inf, 1],
        [-np.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (2, [2, -1]),
        (1, [-1, 0]),
        (1, [0.5, 0]),
    ]
    rows += [
        (None, [9, 9]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    result = queries.nearest_neighbours(spark, vectors_in(rows))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert sorted(result.collect()) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, 0.5)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_no_rows_without_queries_or_candidates(spark, vectors_in, rows):
    assert queries.nearest_neighbours(spark, vectors_in(rows)).collect() == []
