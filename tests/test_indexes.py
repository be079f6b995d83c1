"""Test vector indexes, quantized codes and projections against brute-force results."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyloom.operators.compression import (
    CODE_BYTES,
    compress_vectors,
    search_compressed,
)
from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.index import VectorIndex, build_vector_index
from skyloom.operators.levels import compute_level_centroids, split_into_levels
from skyloom.operators.nearest import knn_join
from skyloom.operators.signatures import (
    NUM_TREES,
    SignatureIndex,
    build_signature_index,
)
from skyloom.operators.vectors import pack_vectors, filter_valid_vectors
from skyloom.plans.search import queries, words
from skyloom.session import setting
from skyloom.sources.datasets import read_dataset
from skyloom.sources.folders import Folder
from skyloom.sources.tables import Table
from tests.helpers import (
    assert_rows,
    batches_of_at_most,
    pairwise_distances,
    timestamp_at_hour,
    joins_of_at_most,
    get_physical_plan,
    rows,
    make_clustered_vectors,
    make_vector_df,
    write_datasets,
)

POINTS = make_clustered_vectors(600)
POINTS[::3] = POINTS[1]
QUERIES = make_clustered_vectors(30, seed=1)


def collect_vectors_by_id(df, id_col: str) -> dict:
    return {
        key: np.array(vec, np.float32)
        for key, vec in rows(filter_valid_vectors(df), id_col, "vec")
    }


def compute_recall(
    matches: list[tuple],
    query_vectors: dict,
    corpus_vectors: dict,
    skip_self: bool = False,
) -> float:
    """Validate ``(query, rank, key, distance)`` rows and return recall@3, counting ties for third place as hits."""
    keys = list(corpus_vectors)
    matches_by_query = defaultdict(list)
    hits = []
    points = np.array(list(corpus_vectors.values()))
    for query, *match in sorted(matches):
        matches_by_query[query].append(match)
    assert matches_by_query.keys() == query_vectors.keys()
    for query, vec in query_vectors.items():
        exact_distances = dict(zip(keys, pairwise_distances(vec[None], points)[0]))
        if skip_self:
            del exact_distances[query]
        ranks, ids, distances = zip(*matches_by_query[query])
        assert ranks == (1, 2, 3) and len(set(ids)) == 3
        assert distances == pytest.approx(
            [exact_distances[key] for key in ids], abs=1e-9
        )
        assert list(zip(distances, ids)) == sorted(zip(distances, ids))
        hits += [
            distance <= sorted(exact_distances.values())[2] + 1e-5
            for distance in distances
        ]
    return float(np.mean(hits))


@pytest.fixture(scope="module")
def stored(spark, medium_data) -> dict:
    return collect_vectors_by_id(
        read_dataset(spark, medium_data, "word_vectors"), "vector_id"
    )


@pytest.fixture(scope="module")
def asked(spark, medium_data) -> dict:
    return collect_vectors_by_id(
        read_dataset(spark, medium_data, "query_vectors"), "query_id"
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> VectorIndex:
    return build_vector_index(
        make_vector_df(spark, POINTS), tmp_path_factory.mktemp("index"), "vector_id"
    )


def test_rows_are_assigned_to_nearest_centroid(index):
    cell_ids, centroids, sizes = zip(*rows(index.centres().drop("shelf")))
    ids, assigned_cells, distances = zip(
        *sorted(rows(index.read(), "vector_id", "cell_id", "centre_distance"))
    )
    exact_distances = pairwise_distances(POINTS, np.array(centroids))
    assert ids == tuple(range(600)) and 13 <= len(centroids) <= 25
    assert list(assigned_cells) == [
        cell_ids[nearest] for nearest in exact_distances.argmin(axis=1)
    ]
    assert distances == pytest.approx(exact_distances.min(axis=1))
    assert Counter(assigned_cells) == dict(zip(cell_ids, sizes))
    means = np.array(
        [POINTS[np.equal(assigned_cells, cell)].mean(axis=0) for cell in cell_ids]
    )
    assert (
        np.mean(
            pairwise_distances(POINTS, means).argmin(axis=1)
            == exact_distances.argmin(axis=1)
        )
        >= 0.8
    )


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast": 0, "tile_rows": 20}], ids=["broadcast", "tiled"]
)
def test_probing_all_cells_matches_exact_search(spark, index, options):
    query_df = make_vector_df(spark, QUERIES, "query_id")
    expected_df = knn_join(
        query_df, make_vector_df(spark, POINTS), "query_id", "vector_id"
    )
    assert_rows(
        index.search(query_df, "query_id", n_probe=index.cell_count, **options),
        rows(expected_df),
    )


def test_index_build_and_append_use_small_arrow_batches(spark, tmp_path):
    vectors_df = spark.range(6000, numPartitions=1).selectExpr(
        "id", "array(float(id % 77), float(id % 91)) AS vec"
    )
    with batches_of_at_most(spark, 2048):
        index = build_vector_index(
            vectors_df.filter("id < 3000"), tmp_path, "id", dim=2, passes=1
        ).append(vectors_df)
    assert index.read().count() == 6000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_index_respects_n_cells_and_single_query_scans_few_partitions(spark, tmp_path):
    points = make_clustered_vectors(3000, topics=40)
    index = build_vector_index(
        make_vector_df(spark, points), tmp_path, "vector_id", n_cells=200
    )
    num_partitions = index.centres().select("shelf").distinct().count()
    assert index.cell_count > 190 and 10 <= num_partitions <= 15

    query_df = make_vector_df(
        spark, make_clustered_vectors(20, topics=40, seed=1), "query_id"
    )
    result_df = index.search(
        query_df.limit(1),
        "query_id",
        n_probe=index.effort_for_recall(query_df, "query_id", 0.97),
    )
    scanned_partitions = re.search(
        r"PartitionFilters: \[[^]]*shelf#\d+ (?:= |IN \(|INSET )([\d, ]+)",
        get_physical_plan(result_df),
    )[1]
    assert len(scanned_partitions.split(",")) < num_partitions / 2


def test_search_prunes_unprobed_partitions(spark, index):
    result_df = index.search(
        make_vector_df(spark, QUERIES[:1], "query_id"), "query_id", k=1, n_probe=1
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*shelf#\d+ = \d", get_physical_plan(result_df)
    )


def test_single_probe_still_returns_k_matches(spark, index):
    result_df = index.search(
        make_vector_df(spark, QUERIES, "query_id"), "query_id", k=300, n_probe=1
    )
    assert rows(result_df.groupBy("query_id").count().select("count").distinct()) == [
        (300,)
    ]


def test_indexed_word_search_reaches_80_percent_recall(spark, medium_data):
    ids, texts = zip(
        *rows(
            read_dataset(spark, medium_data, "corpus_texts").filter("text <> ''"),
            "text_id",
            "text",
        )
    )
    requests_df = read_dataset(spark, medium_data, "search_requests").filter(
        "length(word_of_interest) BETWEEN 1 AND 50"
    )
    query_words = [word for (word,) in rows(requests_df, "word_of_interest")]
    matches = rows(queries.word_search_indexed(spark, medium_data).drop("text"))
    assert (
        compute_recall(
            matches,
            dict(zip(query_words, trigram_encoder(query_words))),
            dict(zip(ids, trigram_encoder(texts))),
        )
        >= 0.8
    )


def test_search_after_incremental_load_covers_all_loaded_texts(spark, medium_data):
    corpus_df = read_dataset(spark, medium_data, "corpus_texts").filter("text <> ''")
    result_df = queries.word_index_inserts(spark, medium_data).drop("text")
    for load_no, loaded_df in (
        (1, corpus_df.filter("added_at < '2024-07-16'")),
        (2, corpus_df),
    ):
        ids, texts = zip(*rows(loaded_df, "text_id", "text"))
        matches = rows(result_df.filter(f"load_no = {load_no}").drop("load_no"))
        query_words = [match[0] for match in matches]
        corpus_vectors = dict(zip(ids, trigram_encoder(texts)))
        assert (
            compute_recall(
                matches,
                dict(zip(query_words, trigram_encoder(query_words))),
                corpus_vectors,
            )
            >= 0.8
        )
        assert all(
            distance == 0
            for word, rank, _, distance in matches
            if rank == 1 and word in texts
        )


@pytest.mark.parametrize("first_load", [0, 60])
def test_inserts_with_dense_encoder_encode_each_text_once(spark, tmp_path, first_load):
    call_log_path = tmp_path / "calls.txt"
    index_path = tmp_path / "index"

    def encoder(texts):
        with call_log_path.open("a") as log:
            log.writelines(text + "\n" for text in texts)
        return trigram_encoder(texts) @ np.random.default_rng(0).normal(size=(384, 384))

    texts_df = spark.range(100).selectExpr(
        "id AS text_id", "concat('text ', id) AS text"
    )
    words.create_text_index(spark, index_path, encoder)
    for batch_df in (texts_df.filter(f"text_id < {first_load}"), texts_df, texts_df):
        words.insert_texts(batch_df, index_path, encoder)
    assert sorted(call_log_path.read_text().splitlines()) == sorted(
        f"text {text_id}" for text_id in range(100)
    )
    query_df = words.embed_words(texts_df.toDF("id", "word"), "word", encoder)
    result_df = words.create_text_index(spark, index_path, encoder).search(
        query_df, "word", 1
    )
    assert rows(result_df, "count_if(word = text AND distance < 1e-4)") == [(100,)]


def test_persisted_signature_index_has_full_recall(spark, tmp_path):
    texts = [
        f"{first} {second}"
        for first in ("red", "blue", "dark")
        for second in ("star", "dwarf", "giant", "cloud")
    ]
    points = trigram_encoder([*texts, "", *["red star"] * 40])
    query_vectors = trigram_encoder(["red stars", "giant", "Ω", ""])
    vectors_df = make_vector_df(spark, points)
    initial_files = (
        build_signature_index(vectors_df.filter("vector_id < 5"), tmp_path, "vector_id")
        .table.read()
        .inputFiles()
    )
    index = SignatureIndex(spark, tmp_path).append(vectors_df).append(vectors_df)
    assert index.table.last_commit == index.postings.last_commit == 2
    assert set(initial_files) < set(index.table.read().inputFiles())
    result_df = index.search(
        make_vector_df(spark, query_vectors, "query_id"), "query_id"
    )
    assert get_physical_plan(result_df).count("Generate") == 1
    assert (
        compute_recall(
            rows(result_df.drop("text")),
            dict(enumerate(query_vectors)),
            dict(enumerate(points)),
        )
        == 1
    )


def test_too_few_signature_matches_fall_back_to_exact_search(spark, tmp_path):
    # The true nearest neighbours have the most non-zero components, and the one shared with the query is too small to be sampled.
    points = 2 * np.eye(43, 384, dtype=np.float32)
    query_vectors = np.eye(1, 384, 383, dtype=np.float32)
    points[40:] /= 2
    points[40:, 383] = 1e-6
    index = build_signature_index(make_vector_df(spark, points), tmp_path, "vector_id")
    query_df = make_vector_df(spark, query_vectors, "query_id")
    for k in (3, 40):
        expected_df = knn_join(
            query_df, make_vector_df(spark, points), "query_id", "vector_id", k
        )
        assert_rows(index.search(query_df, "query_id", k), rows(expected_df))


def test_search_after_insert_avoids_broadcast_joins(spark, tmp_path):
    texts_df = spark.range(60).selectExpr(
        "id AS text_id", "concat('text ', id % 40) AS text"
    )
    query_df = words.embed_words(texts_df.toDF("id", "word"), "word")
    words.create_text_index(spark, tmp_path)
    for batch_df in (texts_df.filter("text_id < 30"), texts_df):
        index = words.insert_texts(batch_df, tmp_path, examples=query_df)
    result_df = index.search(query_df, "word")
    matches = rows(result_df)
    assert len({(word, key) for word, _, key, *_ in matches}) == len(matches) == 120
    assert "BroadcastExchange" not in get_physical_plan(result_df)


def test_indexed_word_search_avoids_broadcast_joins(spark, tmp_path):
    corpus = [(key, f"text {key}", timestamp_at_hour(0)) for key in range(40)]
    requests = [
        (key, timestamp_at_hour(0), word, None)
        for key, word in enumerate(["text 7", "texts 12", "Ω"])
    ]
    data_dir = write_datasets(
        spark, tmp_path, corpus_texts=corpus, search_requests=requests
    )
    result_df = queries.word_search_indexed(spark, data_dir)
    assert len(rows(result_df)) == 9
    assert "BroadcastExchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("partitions", ["8", "64"], ids=["whole_lists", "split_lists"])
def test_long_posting_lists_are_fully_searched_without_join_explosion(
    spark, tmp_path, small_keys_are_hot, partitions
):
    # The dominant dimension is always sampled, so every query collides with every vector in every tree.
    vectors = np.zeros((1250, 384), np.float32)
    vectors[:, 0], vectors[:, 1:6] = 1e6, np.random.default_rng(0).random((1250, 5))
    corpus_df = make_vector_df(spark, np.vstack([vectors[:1100], vectors[1090:1100]]))
    query_df = make_vector_df(spark, vectors[1095:], "query_id").selectExpr(
        "nullif(query_id, 9) AS query_id", "vec"
    )
    index = build_signature_index(
        corpus_df.filter("vector_id < 1100"), tmp_path, "vector_id"
    ).append(corpus_df)
    with setting(spark, "spark.sql.shuffle.partitions", partitions), joins_of_at_most(
        spark, 1110 * (NUM_TREES + 1)
    ):
        result_df = index.search(query_df, "query_id")
    assert_rows(result_df, rows(knn_join(query_df, corpus_df, "query_id", "vector_id")))


def assert_valid_index_tree(paths: list[tuple], leaf_size: int) -> None:
    """Assert that cells larger than ``leaf_size`` have 2 to 16 children and all other cells are leaves."""
    sizes, children = Counter(), defaultdict(set)
    for path in paths:
        sizes.update(path[:depth] for depth in range(len(path) + 1))
        for depth, child in enumerate(path):
            children[path[:depth]].add(child)
    assert not children.keys() & set(paths)
    assert all((size > leaf_size) == (cell in children) for cell, size in sizes.items())
    assert all(
        len(child_ids) >= 2 and child_ids <= set(range(16))
        for child_ids in children.values()
    )


def test_cells_exceeding_task_row_limit_are_split_across_tasks(spark):
    points = make_clustered_vectors(1500, dim=16, topics=2)
    distinct_df = (
        pack_vectors(make_vector_df(spark, points), 16).select("vec").distinct()
    )
    assignments_df = split_into_levels(distinct_df, leaf_size=10, task_rows=64)
    paths, packed_vectors = zip(*rows(assignments_df))
    assert sorted(packed_vectors) == sorted({(vec + 0).tobytes() for vec in points})
    assert_valid_index_tree(list(map(tuple, paths)), 10)
    matrix = np.array([np.frombuffer(vec, np.float32) for vec in packed_vectors])
    for level, path, count, centroid in rows(compute_level_centroids(assignments_df)):
        cell_vectors = matrix[[leaf_path[:level] == path for leaf_path in paths]]
        assert count == len(cell_vectors) and np.allclose(
            centroid, cell_vectors.mean(axis=0), atol=1e-6
        )


def test_compression_gives_compact_codes_and_high_recall_on_unclustered_vectors(
    spark, tmp_path
):
    points, query_vectors = np.split(
        np.random.default_rng(5).normal(3, 1, size=(1520, 384)).astype(np.float32),
        [1500],
    )
    corpus_df = make_vector_df(spark, points)
    compress_vectors(corpus_df, tmp_path, "vector_id")
    codes_df = Table(
        spark, Folder(spark, tmp_path).current_version().path, "codes"
    ).read()
    assert rows(codes_df, "count(*)", "max(length(code))") == [(1500, CODE_BYTES)]
    result_df = search_compressed(
        make_vector_df(spark, query_vectors, "query_id"),
        corpus_df,
        tmp_path,
        "query_id",
    )
    assert (
        compute_recall(
            rows(result_df.drop("text")),
            dict(enumerate(query_vectors)),
            dict(enumerate(points)),
        )
        >= 0.9
    )
