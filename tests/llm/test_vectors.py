"""Check embedding deduplication and search against brute-force pairwise comparison."""

from math import inf, nan

import numpy as np
import pytest

from lanewright.llm.queries import nearest_embeddings
from lanewright.llm.vector_dedup import cluster_embeddings
from lanewright.llm.vector_search import quantize_embeddings, top_k
from tests.compare import collect_sorted_rows
from tests.llm.texts import find_connected_components, run_reference_query

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    None,
    [1.0, None],
    [1.0, None],
    [nan, 1.0],
    [nan, 1.0],
    [inf, 1.0],
    [-inf, 1.0],
]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_clusters_match_brute_force_with_skewed_bucket(table):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((300, 16))
    matrix[:100] = matrix[0] + 0.25 * matrix[200:]
    matrix[100:110] = matrix[5]
    matrix[110] = matrix[111] * 3
    edges = list(
        zip(
            *np.nonzero(
                np.triu(normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9, 1)
            )
        )
    )
    edge_cases = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [0.0] * 16,
        [0.0] * 16,
        [],
        [],
        *INVALID_VECTORS,
    ]
    vectors = [*matrix.tolist(), *edge_cases]
    rows = [*enumerate(vectors), *enumerate(vectors[:9]), (None, vectors[0])]

    clusters_df = cluster_embeddings(
        table(rows, VECTOR_SCHEMA), recall=1 - 1e-7, strip_vectors=32
    )
    components = find_connected_components(range(len(vectors)), [*edges, (300, 301)])
    assert collect_sorted_rows(clusters_df) == [
        (n, degree, component_id, n == component_id)
        for n, (component_id, degree) in components.items()
    ]


def test_high_recall_just_above_threshold_and_no_matches_below(table):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((1000, 64)))
    noise = rng.standard_normal((1000, 64))
    orthogonal = normalize_rows(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    cosine = np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 500)[:, None]
    pairs = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    duplicates_df = cluster_embeddings(
        table(enumerate(pairs.tolist()), VECTOR_SCHEMA)
    ).where("NOT kept")
    matches = set(collect_sorted_rows(duplicates_df, "component_id", "vec_id"))
    assert matches <= {(n, n + 1000) for n in range(500)} and len(matches) >= 495


@pytest.mark.parametrize("k", [1, 10])
def test_search_matches_brute_force_across_pages(table, k):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((600, 6))
    # Duplicates tie and near-duplicates share quantization cells, so many vectors need exact scoring.
    matrix[100:300] = 3 * matrix[0] + 0.002 * matrix[400:]
    matrix[300:330] = 4 * matrix[1]
    vectors = dict(
        enumerate([*matrix.tolist(), [1.0, 2.0], [0.0, 0.0], [-0.5, 1e5], [], []])
    )
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, vectors[0]),
        *enumerate([*INVALID_VECTORS, [1e30, 1.0]], 700),
    ]
    quantized = {
        n: np.floor(1024 * np.array(vector)).astype(int)
        for n, vector in vectors.items()
    }
    expected = []
    for query_id in (n for n in quantized if n % 50 == 0 or n > 600):
        candidates = (
            n
            for n in quantized
            if n != query_id and len(quantized[n]) == len(quantized[query_id])
        )
        nearest = sorted(
            (-int(quantized[query_id] @ quantized[n]), n) for n in candidates
        )[:k]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(nearest, 1)
        ]

    quantized_df = quantize_embeddings(table(rows, VECTOR_SCHEMA))
    queries = quantized_df.where("vec_id % 50 = 0 OR vec_id > 600")
    assert (
        collect_sorted_rows(
            top_k(quantized_df, queries, k, page_vectors=150, block_queries=5)
        )
        == expected
    )


def test_search_on_realistic_embeddings_matches_reference_sql(spark, small_tables):
    actual_df = nearest_embeddings(spark, small_tables)
    assert collect_sorted_rows(actual_df) == run_reference_query(
        small_tables, "nearest_embeddings"
    )


def test_empty_tables(table):
    empty_df = table([], VECTOR_SCHEMA)
    assert cluster_embeddings(empty_df).isEmpty()
    assert top_k(quantize_embeddings(empty_df), quantize_embeddings(empty_df)).isEmpty()
