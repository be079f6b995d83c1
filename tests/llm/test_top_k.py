import math

import numpy as np
import pytest

from skyloom.llm.__main__ import main
from skyloom.llm.datasets import read_corpus_table
from skyloom.llm.mtree import MTree
from skyloom.llm.top_k import quantize_vector, top_inner_products
from tests.helpers import assert_rows, make_df, rows
from tests.llm.corpora import with_conflicting_columns


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def search(spark, queries, corpus, k=5, **options):
    queries_df = with_conflicting_columns(
        make_df(spark, "query_id bigint, vector array<bigint>", queries), "score", "id"
    )
    corpus_df = with_conflicting_columns(
        make_df(spark, "vec_id bigint, vector array<bigint>", corpus), "rank", "tile"
    )
    return top_inner_products(queries_df, corpus_df, k, skip_own_id=True, **options)


def test_mtree_prunes_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    points = (centroids / np.linalg.norm(centroids, axis=1)[:, None])[
        rng.integers(40, size=4000)
    ]
    vectors = np.floor(256 * (points + 0.02 * rng.normal(size=points.shape))).astype(
        np.int64
    )
    tree = MTree(np.arange(4000), vectors, page_entries=16)
    ids = np.arange(4000)
    for query in vectors[:50]:
        expected_ids = np.lexsort((ids, -(vectors @ query)))[:5]
        assert tree.top(query, 5) == list(
            zip(expected_ids, vectors[expected_ids] @ query)
        )
    assert tree.scored < 0.2 * 50 * 4000
    assert all(len(page.ids) <= 16 for page in tree.pages if page.ids is not None)


@pytest.mark.parametrize("options", [{}, {"tile_components": 150, "page_entries": 2}])
def test_top_k_matches_brute_force_with_ties_and_skew(spark, options):
    vectors = np.random.default_rng(1).integers(-3, 4, size=(300, 4)).tolist()
    corpus = list(enumerate(vectors + [[3, 3, 0, 0]] * 150, start=-20))
    assert_rows(
        search(spark, corpus[::9], corpus, **options),
        brute_force_top_k(corpus[::9], corpus, 5),
    )


def test_handles_duplicate_invalid_and_variable_length_rows(spark):
    valid_rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (4, []),
        (5, [0, 0]),
        (6, [1, 1, 7]),
        (7, [-4]),
    ]
    invalid_rows = [(8, None), (9, [1, None]), (None, [9, 9]), (10, [2**40, 0])]
    matches_df = search(
        spark,
        valid_rows * 2 + invalid_rows,
        [*valid_rows, valid_rows[2], *invalid_rows],
        k=9,
        page_entries=1,
    )
    assert_rows(
        matches_df, brute_force_top_k(valid_rows, [*valid_rows, valid_rows[2]], 9)
    )


def test_empty_queries_or_corpus_return_no_matches(spark):
    assert (
        search(spark, [], [(1, [1])]).isEmpty()
        and search(spark, [(1, [1])], []).isEmpty()
    )


def test_quantize_vector_floors_values_and_nulls_non_finite_or_overflowing_ones(spark):
    vectors_df = make_df(
        spark, "vector array<float>", [([0.5, -0.001, math.nan, math.inf, None, 1e30],)]
    )
    assert rows(vectors_df.select(quantize_vector("vector", 256))) == [
        ([128, -1, None, None, None, None],)
    ]


def test_cli_writes_top_matches_for_corpus(spark, small_data, tmp_path):
    main(["top-matches", small_data, f"{tmp_path}/out"])
    embeddings = rows(read_corpus_table(spark, small_data, "embeddings"))
    corpus = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in embeddings
    ]
    queries = [row for row in corpus if row[0] % 50 == 0]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), brute_force_top_k(queries, corpus, 5)
    )
