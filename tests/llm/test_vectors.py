"""Test near-duplicate vector detection and top-k search against brute-force references."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.support import reference_connected_components, embeddings
from tests.support import assert_matches_sql, assert_same_rows
from tianguis.llm import embedding_dedup, queries, queries_sql
from tianguis.llm.embedding_dedup import find_near_duplicate_vectors
from tianguis.llm.top_k import SortedLists, top_k
from tianguis.llm.vectors import quantise_embeddings

INVALID_VECTORS = [None, [1.0, None], [nan, 1.0], [1.0, -inf]]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_clustered_vectors(n: int, dim: int, seed: int) -> np.ndarray:
    """Generate clusters with cosine similarities above and below 0.98.

    The cluster sizes are skewed: one cluster contains a third of the vectors.
    """
    rng = np.random.default_rng(seed)
    centres = l2_normalise(rng.standard_normal((n // 5, dim)))
    cluster_ids = rng.integers(len(centres), size=n) * (np.arange(n) % 3 > 0)
    noise = l2_normalise(rng.standard_normal((n, dim))) * rng.uniform(
        0.05, 0.22, (n, 1)
    )
    return (centres[cluster_ids] + noise) * rng.uniform(0.1, 9, (n, 1))


@pytest.mark.parametrize("cell_size", [1024, 16])
def test_near_duplicates_match_all_pairs_comparison(spark, cell_size):
    vectors = [
        *generate_clustered_vectors(400, 64, 1),
        *generate_clustered_vectors(40, 3, 2),
        *generate_clustered_vectors(40, 100, 3),
    ]
    vectors += [vectors[0]] * 6
    labels = [index % 2 for index in range(len(vectors))]
    unit_vectors = [l2_normalise(vector) for vector in vectors]

    def is_near_duplicate(a: int, b: int) -> bool:
        comparable = labels[a] == labels[b] and len(unit_vectors[a]) == len(
            unit_vectors[b]
        )
        return comparable and unit_vectors[a] @ unit_vectors[b] >= 0.98

    rows = [
        (index, vector.tolist(), labels[index]) for index, vector in enumerate(vectors)
    ]
    unmatchable_rows = [
        (vector, 0) for vector in [*INVALID_VECTORS, [0.0, 0.0], []]
    ] + [(rows[0][1], None)]
    rows += [(-1 - index, *row) for index, row in enumerate(unmatchable_rows * 2)]
    components = reference_connected_components(range(len(vectors)), is_near_duplicate)
    expected = [(row[0], *components.get(row[0], (0, row[0]))) for row in rows]

    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), cell_size=cell_size
    )
    assert_same_rows(result_df, [(*row, row[0] == row[2]) for row in expected])


def test_handles_duplicate_rows_null_ids_and_extreme_magnitudes(spark):
    rows = [(1, [1e300, 1e300], 0), (2, [1e-300, 1e-300], 0), (2, [1e-300, 1e-300], 0)]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, [*rows, (None, [1.0, 1.0], 0)])
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_cosine_estimates_are_unbiased_with_lower_variance_at_high_similarity(cosine):
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (cosine, (1 - cosine**2) ** 0.5)
    estimates = [
        embedding_dedup.estimate_cosines(*embedding_dedup.encode(pair, seed))[0, 1]
        for seed in range(400)
    ]
    expected_std = 0.75 * ((1 - cosine**2) / 63) ** 0.5
    assert np.mean(estimates) == pytest.approx(cosine, abs=3 * expected_std / 20)
    assert np.std(estimates) == pytest.approx(expected_std, rel=0.15)


def reference_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: max(
                min(sum(a * b for a, b in zip(vectors[query_id], vector)), 2**63 - 1),
                -(2**63),
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("n", "limit", "block_size"),
    [(300, 50, 4096), (300, 2, 16), (4, 9, 2), (60, 2**30, 16)],
)
def test_top_k_matches_brute_force(spark, n, limit, block_size):
    matrix = np.random.default_rng(n).integers(-limit, limit, (n, 6))
    vectors = dict(enumerate(matrix.tolist(), -2)) | {1000: [], 1005: [3, -1]}
    rows = [
        (vec_id, [x + 0.5 for x in vector], 0) for vec_id, vector in vectors.items()
    ]
    rows += [
        rows[2],
        (None, [9.0] * 6, 0),
        *((2000 + 5 * i, v, 0) for i, v in enumerate(INVALID_VECTORS)),
    ]
    quantised_df = quantise_embeddings(embeddings(spark, rows), scale=1)
    result_df = top_k(
        quantised_df.filter("vec_id % 5 = 0"), quantised_df, 7, block_size
    )
    assert_same_rows(
        result_df, reference_top_k(vectors, [i for i in vectors if i % 5 == 0], 7)
    )


def test_search_terminates_early_when_top_scores_are_well_separated():
    vectors = np.random.default_rng(0).integers(-3, 4, (1000, 8))
    vectors[[5, 50, 500]] = -100
    search_results = SortedLists(vectors).contenders(
        np.full((1, 8), -2), np.zeros((1, 1000), bool), 3
    )
    ((depth, _, candidates),) = search_results
    assert depth == 500 and candidates.tolist() == [5, 50, 500]


@pytest.mark.parametrize("name", ["embedding_dedup", "top_k_search"])
def test_query_matches_sql(spark, large_dir, name):
    result_df = getattr(queries, name)(spark, large_dir)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), large_dir)
