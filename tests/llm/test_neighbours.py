"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from cardsieve.llm.kdtree import build_tree
from cardsieve.llm.neighbours import SearchSettings, build_index
from cardsieve.llm.projected_search import Projection, Shard, chi_square_quantile
from cardsieve.session import create_small_df
from tests.compare import rows_of
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn(
    vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> set[tuple[int, int]]:
    similarities = (l2_normalize(vectors)[query_ids] @ l2_normalize(vectors).T).round(
        12
    )
    similarities[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id)
        for query_id, vec_ids in zip(
            query_ids, np.argsort(-similarities, kind="stable")[:, :k]
        )
        for vec_id in vec_ids
    }


@pytest.mark.parametrize(
    ("degrees", "expected"), [(1, 3.841), (6, 12.592), (12, 21.026)]
)
def test_chi_square_quantiles_match_reference_values(degrees, expected):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(expected, abs=1e-3)


def test_kdtree_visits_all_points_in_range_and_prunes_most_others():
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(3050, 3)).round(1), [3000]
    )
    visited = np.zeros((50, 3000), bool)
    for leaf, query_indices in build_tree(points, 16).within(
        queries, np.arange(50), np.full(50, 0.255)
    ):
        visited[np.ix_(query_indices, leaf.rows)] = True
    assert (
        visited[((queries[:, None] - points) ** 2).sum(axis=2) <= 0.255].all()
        and visited.mean() < 0.15
    )


def test_early_termination_skips_most_vectors_in_clustered_data():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(
        rng.normal(size=(200, 48)).repeat(30, axis=0)
        + 0.2 * rng.normal(size=(6000, 48))
    )
    shard = Shard(
        np.arange(6000),
        vectors,
        Projection(rng.normal(size=(48, 12)), chi_square_quantile(0.98, 12)),
        5,
    )
    query_ids = np.arange(0, 6000, 50)
    query_indices, neighbour_ids, _ = shard.search(
        query_ids, vectors[query_ids], np.full(len(query_ids), -np.inf)
    )
    assert len(
        brute_force_knn(vectors, query_ids, 5)
        & set(zip(query_ids[query_indices], neighbour_ids))
    ) >= 0.95 * 5 * len(query_ids)
    assert shard.verified < 0.02 * len(query_ids) * len(vectors)


def test_recall_across_many_shards_with_one_third_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df, SearchSettings(shard_values=24 * 200, sample_rows=500)
    )
    shard_sizes = [
        size for *_, size in index.vectors.groupBy("cell", "part").count().collect()
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 500

    actual = rows_of(index.search(embeddings_df.where("vec_id % 25 = 0"), 5))
    expected = brute_force_knn(vectors, np.arange(0, 3000, 25), 5)
    assert (
        len(actual) == len(expected)
        and len(expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual})
        >= 0.95 * 600
    )
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 75] == [
        0,
        3,
        6,
        9,
        12,
    ]
    unit_vectors = l2_normalize(vectors)
    assert [score for *_, score in actual] == pytest.approx(
        [
            unit_vectors[query_id] @ unit_vectors[vec_id]
            for query_id, _, vec_id, _ in actual
        ]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [1e-300]),
        (4, [0.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    actual = rows_of(
        build_index(embeddings_df).search(
            embeddings_df.where("vec_id = 2 OR vec_id >= 10"), 5
        )
    )
    assert actual == [(2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 4, 0.0), (2, 4, 5, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_without_other_rows(spark, rows):
    assert (
        build_index(embeddings(spark, rows))
        .search(embeddings(spark, [(1, [1.0])]), 5)
        .collect()
        == []
    )
