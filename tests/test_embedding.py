import hashlib
import math
import sys
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyloom.functions.vectors import (
    l2_distance,
    pack_entries,
    to_fixed_vector,
    vector_validation_status,
)
from skyloom.operators.embedding import (
    VocabularyEncoder,
    embed_query,
    embed_texts,
    with_text_distance,
)
from skyloom.operators.encoders import (
    SENTENCE_MODEL,
    SentenceModelEncoder,
    trigram_encoder,
)
from skyloom.operators.keys import get_quarantine_table
from skyloom.plans.search import queries, requests, storage, word_model, words
from skyloom.session import get_shuffle_partitions
from skyloom.sources.datasets import read_dataset
from skyloom.sources.tables import Table
from tests.helpers import (
    assert_rows,
    batches_of_at_most,
    make_df,
    timestamp_at_hour,
    rows,
    stop_before_publishing,
)


def reference_trigram_vector(text: str) -> np.ndarray:
    counts, padded = np.zeros(384), f" {text} "
    for start in range(len(text)):
        counts[
            int(hashlib.md5(padded[start : start + 3].encode()).hexdigest()[:8], 16)
            % 384
        ] += 1
    return (counts / (math.sqrt((counts**2).sum()) or 1)).astype(np.float32)


def make_requests_df(spark, *pairs):
    return make_df(
        spark,
        "search_requests",
        [
            (request_id, timestamp_at_hour(0), *pair)
            for request_id, pair in enumerate(pairs)
        ],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=6))
def test_trigram_encoder_encodes_each_text_independently(texts):
    assert np.array_equal(
        trigram_encoder(texts), [reference_trigram_vector(text) for text in texts]
    )


def test_embeds_null_empty_duplicate_and_long_texts(spark):
    texts = ["", "e\u0301🌠", "e\u0301🌠", "word " * 300_000 + "end"]
    expected = [
        (None, None),
        *((text, reference_trigram_vector(text).tolist()) for text in texts),
    ]
    assert_rows(
        embed_texts(make_df(spark, "text string", [row[:1] for row in expected])),
        expected,
    )


@pytest.mark.parametrize(
    "output",
    [[[1.0] * 383], [[math.nan] * 384], [[1e300] * 384], [["a"] * 384], [], None],
)
def test_rejects_invalid_encoder_output(spark, output):
    with pytest.raises(Exception, match="384 finite numbers"):
        embed_texts(
            make_df(spark, "text string", [("a",)]), encoder=lambda texts: output
        ).collect()


@pytest.mark.parametrize("text", ["", "a" * 51, None, 5])
def test_rejects_query_with_invalid_length_or_type(spark, text):
    with pytest.raises(ValueError, match="1 to 50"):
        embed_query(spark, text)


# Stub for the optional sentence_transformers package: logs each model load and encodes only the text length.
FAKE_SENTENCE_TRANSFORMERS_SOURCE = """
import os

class SentenceTransformer:
    def __init__(self, name):
        with open({log!r}, "a") as log:
            log.write(f"{{os.getpid()}} {{name}}\\n")

    def encode(self, texts, show_progress_bar):
        return [[len(text)] + [0] * 383 for text in texts]
"""


def test_sentence_model_is_loaded_once_per_worker(spark, small_data, tmp_path):
    log_path = tmp_path / "loads.txt"
    module_path = tmp_path / "sentence_transformers.py"
    module_path.write_text(FAKE_SENTENCE_TRANSFORMERS_SOURCE.format(log=str(log_path)))
    spark.sparkContext.addPyFile(str(module_path))
    texts_df = spark.range(300, numPartitions=100).selectExpr("string(id) AS text")
    assert rows(
        embed_texts(texts_df, encoder=SentenceModelEncoder()), "max(vec[0])"
    ) == [(3.0,)]
    loads = log_path.read_text().splitlines()
    assert len(loads) == len(set(loads)) < 100 and all(
        load.endswith(SENTENCE_MODEL) for load in loads
    )
    matches = rows(
        queries.word_search_sentence_model(spark, small_data), "text", "distance"
    )
    assert len(matches) == 3 and all(
        distance == abs(len(text) - len("star")) for text, distance in matches
    )


def test_missing_sentence_transformers_raises_helpful_import_error():
    with mock.patch.dict(sys.modules, sentence_transformers=None), pytest.raises(
        ImportError, match="executors"
    ):
        SentenceModelEncoder()(["a"])


def test_vector_validation_reports_first_failed_check(spark):
    cases = [
        (None, "null_vector"),
        ([], "wrong_length"),
        ([None], "wrong_length"),
        ([math.nan, None], "null_element"),
        ([-math.inf, None], "null_element"),
        ([1.0, math.nan], "not_finite"),
        ([1.0, math.inf], "not_finite"),
        ([1.0, -math.inf], "not_finite"),
        ([0.0, 0.0], "ok"),
    ]
    vectors_df = make_df(spark, "vec array<float>", [case[:1] for case in cases])
    assert_rows(vectors_df.select("vec", vector_validation_status("vec", 2)), cases)


def test_vector_expressions(spark):
    pairs_df = make_df(
        spark,
        "text string, a array<int>, b array<double>",
        [("t", [0, 3], [4.0, 0.0]), (None, None, [1.0])],
    )
    result_df = pairs_df.select(
        l2_distance("a", "b"), to_fixed_vector("a", 2), pack_entries("text", "b")
    )
    assert_rows(result_df, [(5.0, [0.0, 3.0], {"t": [4.0, 0.0]}), (None, None, None)])
    with pytest.raises(Exception, match="2 finite numbers"):
        pairs_df.select(to_fixed_vector("b", 2)).collect()
    with pytest.raises(Exception, match="different lengths"):
        pairs_df.selectExpr("array(1, 2) AS a", "b").select(
            l2_distance("a", "b")
        ).collect()


def test_search_overwrites_table_and_uses_same_encoder_for_query_and_corpus(
    spark, tmp_path
):
    def make_corpus_df(*texts):
        return make_df(spark, "text_id bigint, text string", enumerate(texts))

    words.search_words(make_corpus_df("star"), tmp_path)
    matches_df = words.search_words(
        make_corpus_df("rocket", "sun", "moon", "", None, "moon", "happiness"),
        tmp_path,
        encoder=lambda texts: [[len(text)] + [0] * 383 for text in texts],
    )
    assert rows(matches_df) == [
        (1, 2, "moon", 0.0),
        (2, 5, "moon", 0.0),
        (3, 1, "sun", 1.0),
    ]
    assert Table(spark, tmp_path, words.DEFAULT_TABLE).read().count() == 5


def test_answer_requests_is_idempotent_and_uses_per_request_candidates(spark, table):
    candidates = [None, "", "start", "star", "star", "x"]
    requests_df = make_requests_df(
        spark, ("star", candidates), ("", ["a"]), ("a", None), ("a", [])
    )
    for _ in range(2):
        requests.answer_requests(requests_df, table)
    assert_rows(
        table.read().drop("distance"),
        [(0, 1, 3, "star"), (0, 2, 4, "star"), (0, 3, 2, "start")],
    )
    assert_rows(
        get_quarantine_table(table).read(),
        [(1, "empty_word"), (2, "null_list")],
        "request_id",
        "verdict",
    )


def test_only_new_words_are_encoded(spark, table):
    def fail_if_called(texts):
        raise AssertionError(f"encoded again: {texts}")

    requests_df = make_requests_df(spark, ("", ["a", "b", "b", ""]), (None, ["b", "B"]))
    corpus_df = make_df(spark, "text string", [("a",)])
    storage.add_listed_words(requests_df, corpus_df, table)
    storage.add_listed_words(requests_df, corpus_df, table, fail_if_called)
    assert_rows(table.read().drop("vec"), [("b", 2), ("B", 1)])


def test_batch_append_is_idempotent_and_interrupted_reencoding_preserves_texts(
    spark, table
):
    vec = [0.5] * 384
    first_batch_df = make_df(
        spark,
        "vector_id bigint, text string, vec array<float>",
        [(1, "a", vec), (2, "b", vec[1:])],
    )
    second_batch_df = make_df(
        spark,
        "vector_id bigint, text string, vec array<float>",
        [(3, "a", vec), (4, None, vec)],
    )
    for load_no, batch_df in [
        (1, first_batch_df),
        (2, second_batch_df),
        (2, second_batch_df),
    ]:
        storage.append_vector_batch(batch_df, table, load_no)
    with stop_before_publishing(table.name):
        storage.reencode_table(table)
    assert_rows(table.read(), [(1, "a", vec, 1), (3, "a", vec, 2), (4, None, vec, 2)])
    assert rows(get_quarantine_table(table).read(), "vector_id", "reason") == [
        (2, "wrong_length")
    ]
    for _ in range(2):
        assert_rows(
            storage.reencode_table(table).read(),
            [
                (vector_id, "a", reference_trigram_vector("a").tolist())
                for vector_id in (1, 3)
            ],
        )


def test_vocabulary_encoder_uses_exact_match_or_falls_back_to_known_words(spark):
    basis_vectors = np.eye(384).tolist()
    vocabulary = [
        ("red", basis_vectors[0]),
        ("dwarf", basis_vectors[1]),
        ("red giant", basis_vectors[2]),
    ]
    encoder = VocabularyEncoder(
        make_df(spark, "text string, vec array<float>", vocabulary)
    )
    texts = ["red", "red giant", "small red  dwarf", "unknown", None]
    pairs_df = make_df(
        spark, "word string, text string", [("red", text) for text in texts]
    )
    expected = dict(
        zip(texts, [0, math.sqrt(2), math.sqrt(2 - math.sqrt(2)), None, None])
    )
    assert dict(
        rows(with_text_distance(pairs_df, "word", "text", encoder), "text", "distance")
    ) == pytest.approx(expected)


def test_cooccurring_words_have_similar_embeddings(spark, medium_data):
    def mean_squared_pairwise_distance(texts) -> float:
        return 2 * np.var([model[text][1] for text in texts], axis=0, ddof=1).sum()

    model = {
        text: (count, np.array(vec))
        for text, count, vec in rows(queries.word_model_training(spark, medium_data))
    }
    request_rows = rows(
        read_dataset(spark, medium_data, "search_requests"), "list_of_words"
    )
    word_sets = [set(texts or []) - {None, ""} for (texts,) in request_rows]
    counts = {
        text: sum(text in texts for texts in word_sets)
        for text in set().union(*word_sets)
    }
    assert {text: count for text, (count, _) in model.items()} == {
        text: n for text, n in counts.items() if n >= 2
    }
    assert all(abs(np.linalg.norm(vec) - 1) < 1e-3 for _, vec in model.values())
    within_list_distance = np.mean(
        [
            mean_squared_pairwise_distance(texts & model.keys())
            for texts in word_sets
            if len(texts & model.keys()) >= 2
        ]
    )
    assert 0 < within_list_distance < 0.7 * mean_squared_pairwise_distance(model)


def test_word_model_is_trained_in_small_batches(spark, table):
    request_count = 2 * get_shuffle_partitions(spark) * 1024
    requests_df = spark.range(request_count).selectExpr(
        "id AS request_id", "array(string(id div 2), 'common') AS list_of_words"
    )
    with batches_of_at_most(spark, 2048):
        model = word_model.train_word_model(requests_df, table)
    assert rows(model.read(), "count(*)", "sum(list_count)") == [
        (request_count // 2 + 1, 2 * request_count)
    ]


def test_learned_model_matches_by_cooccurrence_rather_than_spelling(spark, table):
    sky_words = ["star", "sun", "moon", "comet"]
    farm_words = ["start", "cow", "barn", "hay"]
    word_lists = [
        [word for word in topic if word != excluded_word]
        for topic in (sky_words, farm_words)
        for excluded_word in topic
    ]
    model = word_model.train_word_model(
        make_requests_df(spark, *(("x", word_list) for word_list in word_lists)), table
    )
    held_out_df = make_requests_df(
        spark, ("star", ["start", "unheard", "sun"]), ("unheard", ["sun"])
    )
    assert_rows(requests.replies(held_out_df), [("start",), ("sun",)], "best_match")
    assert_rows(
        requests.replies(held_out_df, word_model.word_model_encoder(model)),
        [("sun",), (None,)],
        "best_match",
    )


def test_learned_model_falls_back_to_trigrams_to_answer_every_request(
    spark, medium_data
):
    answers_df = (
        queries.word_search_learned_model(spark, medium_data)
        .select("request_id", "encoder")
        .distinct()
    )
    answerable_df = queries.word_search_requests(spark, medium_data).filter(
        "match_rank = 1"
    )
    assert_rows(answers_df, rows(answerable_df, "request_id"), "request_id")
    assert set(rows(answers_df, "encoder")) == {("learned",), ("trigram",)}
