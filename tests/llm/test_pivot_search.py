"""Tests comparing pivot search with brute-force nearest neighbor search."""

import numpy as np
import pytest

from shelfcast.llm import jobs, pivot_search, statements
from shelfcast.llm.pivot_search import (
    VectorBlock,
    build_index,
    choose_pivots,
    pivot_distances,
    quantize,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, k):
    rows = []
    for query_id, query in sorted(vectors.items()):
        scores = {
            n: sum(a * b for a, b in zip(query, vectors[n]))
            for n in vectors
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


def test_search_prunes_most_candidates_in_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 32))
    centroids *= 500 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids.repeat(100, axis=0) + rng.normal(0, 5, (4000, 32))).astype(
        np.int64
    )
    distances = pivot_distances(vectors, choose_pivots(vectors[::7], 32))
    block = VectorBlock(vectors, distances)
    for query_id in range(0, 4000, 400):
        indices, _, n_scored = block.search(vectors[query_id], distances[query_id], 10)
        assert (
            indices.tolist()
            == np.argsort(-vectors @ vectors[query_id], kind="stable")[:10].tolist()
        )
        assert n_scored < 400


@pytest.mark.parametrize("scale", [1, 3 * 10**8])
def test_search_handles_ties_duplicates_and_edge_cases_across_blocks(spark, scale):
    rng = np.random.default_rng(scale)
    points = rng.integers(-2, 3, (150, 3)) * scale + rng.integers(0, 2, (150, 3))
    vectors = dict(enumerate(points.tolist(), -20)) | {
        200: [],
        201: [1],
        202: [0, 0, 0, 5],
    }
    edge_cases = [
        (300, None),
        (301, [1, None, 1]),
        (None, [1, 1, 1]),
        (201, [1]),
        (201, [0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, [*vectors.items(), *edge_cases])
    )
    neighbors_df = build_index(vectors_df, 4, 10).search(
        vectors_df, 5, vectors_per_block=60, queries_per_block=70
    )
    assert collect_tuples(neighbors_df) == brute_force_knn(vectors, 5)


def test_block_sizes_scale_with_input_within_memory_and_parallelism_limits():
    assert pivot_search.block_sizes(20_000, 1_000, 640, 8) == (8192, 1024)
    vectors_per_block, queries_per_block = pivot_search.block_sizes(
        10**7, 500_000, 640, 8_000
    )
    assert (
        vectors_per_block == queries_per_block > 8192
        and (10**7 / vectors_per_block) * (500_000 / queries_per_block) >= 8_000
    )
    for row_bytes in [40, 640, 33_000]:
        sizes = pivot_search.block_sizes(10**9, 10**7, row_bytes, 8_000)
        assert max(sizes) * row_bytes <= pivot_search.MAX_BLOCK_BYTES
    assert pivot_search.block_sizes(0, 0, 2**30, 8) == (1, 1)


def test_search_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    index = build_index(vectors_df)
    assert collect_tuples(index.search(vectors_df.limit(1), 9, skip_own=False)) == [
        (1, 1, 1, 4),
        (1, 2, 2, -6),
    ]
    assert (
        index.search(empty_df, 9).isEmpty()
        and build_index(empty_df).search(vectors_df, 9).isEmpty()
    )


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    embeddings = [
        [-0.01, 0.99],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<float>", enumerate(embeddings)
    )
    assert collect_tuples(quantize(embeddings_df, 64)) == [(0, [-1, 63])]


def test_job_matches_reference_sql(spark, data):
    expected = run_sql(data, statements.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(jobs.nearest_embeddings(spark, data), expected)
