"""Test embedding deduplication and top-k search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tallyhouse.llm import pivot_search, queries
from tallyhouse.llm.embedding_dedup import cluster_by_cosine
from tallyhouse.llm.pivot_search import PivotIndex, quantise
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm.builders import make_embeddings, reference_connected_components

INVALID_EMBEDDINGS = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]


def make_clustered_vectors(seed, n_rows, n_dims, noise_std):
    """Generate clustered vectors with varying norms. A third of them duplicate a single vector."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, n_dims))
    matrix = centroids[rng.integers(12, size=n_rows)] + rng.normal(
        0, noise_std, (n_rows, n_dims)
    )
    matrix *= rng.uniform(0.5, 1.5, (n_rows, 1))
    matrix[::3] = matrix[1]
    return matrix


@pytest.mark.parametrize(
    ("width", "spread", "tile_rows"), [(70, 0.27, 25), (3, 0.1, 12), (70, 0.2, None)]
)
def test_degrees_and_components_match_brute_force(spark, width, spread, tile_rows):
    matrix = make_clustered_vectors(1, 450, width, spread)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in components.items()
    ]
    result_df = cluster_by_cosine(
        make_embeddings(spark, enumerate(matrix.tolist())), tile_rows=tile_rows
    )
    assert values(result_df) == expected


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    singletons = [*INVALID_EMBEDDINGS, [], [0.0, -0.0]] * 2
    rows = [
        *enumerate(singletons),
        (20, [1e300]),
        (21, [3.0, 4.0]),
        (22, [0, 1e-300]),
        (23, [-1.0, 0.0]),
    ]
    result_df = cluster_by_cosine(
        make_embeddings(spark, [*rows, rows[-2], (None, [1.0])]), threshold=0.6
    )
    assert values(result_df) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        (20, 1, 20, True),
        (21, 2, 20, False),
        (22, 1, 20, False),
        (23, 0, 23, True),
    ]


def make_quantised_vectors(spark, rows):
    return make_embeddings(spark, rows).withColumn("vector", quantise("embedding", 64))


def brute_force_knn(rows, query_ids, k):
    quantised = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        scores = (
            (
                -sum(x * y for x, y in zip(quantised[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in quantised.items()
            if vec_id != query_id
        )
        results += [
            (query_id, n, x, -score)
            for n, (score, x) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_sharded_search_is_exact_and_upper_bounds_prune_candidates(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "_QUERIES_PER_TASK", 50)
    matrix = make_clustered_vectors(2, 1500, 6, 0.15)
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_quantised_vectors(spark, rows)
    index = PivotIndex.build(vectors_df, sample_rows=1000, shard_rows=60)
    expected = brute_force_knn(rows, range(0, 1500, 10), 7)
    assert (
        values(index.search(vectors_df.filter("vec_id % 10 = 0"), 7, skip_own_id=True))
        == expected
    )

    assert max(n for _, n in index.entries.groupBy("shard").count().collect()) < 100
    upper_bounds = index.directory.annuli.ceilings(np.floor(64 * matrix[::10]))
    kth_scores = np.array([score for _, rank, _, score in expected if rank == 7])
    assert (upper_bounds < kth_scores[:, None]).mean() > 0.6


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (-20, [0.5, -0.01]),
        (0, [0.0, 0.0]),
        (1, []),
        (2, [0.5]),
        (3, [0.5]),
        (4, [3e7, 0.1]),
        (5, [3e7, 0.2]),
    ]
    ignored_rows = [
        *enumerate([*INVALID_EMBEDDINGS, [1e30]], start=6),
        rows[0],
        (None, [1.0]),
    ]
    vectors_df = make_quantised_vectors(spark, rows + ignored_rows)
    index = PivotIndex.build(vectors_df)
    assert values(index.search(vectors_df, 20, skip_own_id=True)) == brute_force_knn(
        rows, dict(rows), 20
    )
    assert values(index.search(vectors_df.filter("vec_id = 5"), 1), "vec_id") == [(5,)]


@pytest.mark.parametrize("rows", [[], [(0, None)]])
def test_handles_empty_input_and_null_embeddings(spark, rows):
    assert values(cluster_by_cosine(make_embeddings(spark, rows))) == [
        (0, 0, 0, True)
    ] * len(rows)
    index = PivotIndex.build(make_quantised_vectors(spark, rows))
    assert index.search(make_quantised_vectors(spark, [(1, [1.0])]), 3).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.nearest_embeddings]
)
def test_query_matches_reference_sql_on_sample_data(spark, medium_data, query):
    assert_same_rows(
        query(spark, medium_data),
        run_sql(medium_data, queries.get_reference_sql(query.__name__)),
    )
