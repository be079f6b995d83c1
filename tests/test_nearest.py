"""Test exact vector search against brute force, using both the broadcast and tiled strategies."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from skyloom.operators.matrices import find_candidate_pairs
from skyloom.operators.nearest import knn_join, knn_search, radius_join
from tests.helpers import (
    assert_rows,
    pairwise_distances,
    make_df,
    get_physical_plan,
    rows,
    make_clustered_vectors,
    make_vector_df,
)

DIM = 8
BROADCAST = {"dim": DIM}
TILED = {"dim": DIM, "max_broadcast": 5, "tile_rows": 25}
parametrize_search_strategies = pytest.mark.parametrize(
    "options", [BROADCAST, TILED], ids=["broadcast", "tiled"]
)

POINTS = make_clustered_vectors(240, DIM)
POINTS[::3] = POINTS[1]
QUERIES = np.vstack(
    [make_clustered_vectors(37, DIM, seed=1), POINTS[:2], np.zeros((1, DIM))]
)
EXPECTED_DISTANCES = pairwise_distances(QUERIES, POINTS)


@pytest.fixture(scope="module")
def sides(spark):
    invalid_rows = [
        (-1, "", None),
        (-2, "", [0.0]),
        (-3, "", [float("nan")] * DIM),
        (-4, "", [None] * DIM),
    ]
    invalid_df = make_df(
        spark, "id bigint, text string, vec array<float>", invalid_rows
    )
    corpus_df = (
        make_vector_df(spark, POINTS).union(invalid_df).repartition(3).drop("text")
    )
    return make_vector_df(spark, QUERIES, "query_id").union(invalid_df), corpus_df


def brute_force_top_k(
    query_id: int, candidates, k: int = 3, score=lambda distance: distance
) -> list[tuple]:
    """Rank a query's ``(key, distance)`` candidates by brute force and return the top ``k``."""
    ranked = sorted(candidates, key=lambda pair: (score(pair[1]), pair[0]))[:k]
    return [
        (query_id, rank, key, float(distance))
        for rank, (key, distance) in enumerate(ranked, start=1)
    ]


_floats = st.floats(width=32, allow_nan=False, allow_infinity=False)
_matrices = arrays(
    np.float32, st.tuples(st.integers(1, 12), st.just(3)), elements=_floats
)


@settings(max_examples=300, deadline=None, database=None)
@given(queries=_matrices, points=_matrices, k=st.integers(1, 4))
def test_candidate_pairs_include_true_top_k_at_any_magnitude(queries, points, k):
    exact_distances = pairwise_distances(queries, points)
    kth_distances = np.sort(exact_distances, axis=1)[:, :k].max(axis=1)
    query_indices, point_indices, distances = find_candidate_pairs(
        queries, points, np.full(len(queries), np.inf), k
    )
    assert set(zip(*np.nonzero(exact_distances <= kth_distances[:, None]))) <= set(
        zip(query_indices, point_indices)
    )
    assert np.array_equal(distances, exact_distances[query_indices, point_indices])


@parametrize_search_strategies
def test_knn_join_matches_brute_force_with_duplicate_vectors(sides, options):
    expected = [
        match
        for query_id, distances in enumerate(EXPECTED_DISTANCES)
        for match in brute_force_top_k(query_id, enumerate(distances))
    ]
    result_df = knn_join(*sides, "query_id", "vector_id", **options)
    assert ("CoGroups" in get_physical_plan(result_df)) == (options is TILED)
    assert_rows(result_df, expected)


@parametrize_search_strategies
def test_radius_join_returns_all_matches_strictly_within_radius(sides, options):
    radius = float(np.sort(EXPECTED_DISTANCES[0])[10])
    expected = [
        (int(query_id), int(key), float(EXPECTED_DISTANCES[query_id, key]))
        for query_id, key in zip(*np.nonzero(EXPECTED_DISTANCES < radius))
    ]
    assert_rows(
        radius_join(*sides, "query_id", "vector_id", radius, **options), expected
    )


@parametrize_search_strategies
def test_as_of_knn_join_excludes_future_rows(sides, options):
    query_df = sides[0].withColumn("asked", F.expr("query_id - 1"))
    corpus_df = sides[1].withColumn("made", F.expr("vector_id * 7 % 41"))
    expected = [
        match
        for query_id, distances in enumerate(EXPECTED_DISTANCES)
        for match in brute_force_top_k(
            query_id,
            [
                (key, distance)
                for key, distance in enumerate(distances)
                if key * 7 % 41 < query_id
            ],
        )
    ]
    result_df = knn_join(
        query_df, corpus_df, "query_id", "vector_id", as_of=("asked", "made"), **options
    )
    assert_rows(result_df.drop("made"), expected)


@parametrize_search_strategies
def test_knn_join_deduplicates_keys_keeping_nearest_row(sides, options):
    corpus_df = sides[1].selectExpr("string(vector_id % 11) AS label", "vec")
    expected = [
        match
        for query_id, distances in enumerate(EXPECTED_DISTANCES)
        for match in brute_force_top_k(
            query_id, [(str(label), distances[label::11].min()) for label in range(11)]
        )
    ]
    assert_rows(
        knn_join(
            sides[0], corpus_df, "query_id", "label", repeated_keys=True, **options
        ),
        expected,
    )


def test_distances_equal_after_rounding_are_tied(sides):
    def round_to_tenths(distance):
        return np.floor(distance * 10 + 0.5)

    expected = [
        match
        for query_id, distances in enumerate(EXPECTED_DISTANCES)
        for match in brute_force_top_k(
            query_id, enumerate(distances), score=round_to_tenths
        )
    ]
    assert_rows(
        knn_join(*sides, "query_id", "vector_id", decimals=1, dim=DIM), expected
    )


@parametrize_search_strategies
def test_knn_join_is_empty_when_either_side_has_no_valid_vectors(sides, options):
    query_df, corpus_df = sides
    assert knn_join(
        query_df.filter("query_id < 0"), corpus_df, "query_id", "vector_id", **options
    ).isEmpty()
    assert knn_join(
        query_df, corpus_df.filter("vector_id < 0"), "query_id", "vector_id", **options
    ).isEmpty()


def test_knn_search_returns_sorted_matches_and_rejects_invalid_vectors(sides):
    result_df = knn_search(sides[1], QUERIES[3].tolist(), "vector_id", k=1000, dim=DIM)
    assert rows(result_df) == [
        match[1:]
        for match in brute_force_top_k(3, enumerate(EXPECTED_DISTANCES[3]), k=1000)
    ]
    for vector in ([1.0], [float("inf")] * DIM, [None] * DIM):
        with pytest.raises(ValueError, match="8 finite numbers"):
            knn_search(sides[1], vector, "vector_id", dim=DIM)
