import math
import random

import pytest

from skyloom.llm import queries
from skyloom.llm.datasets import read_corpus_table
from skyloom.llm.toxicity import (
    MAX_SENTENCE_SCORE,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import assert_rows, make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults.
INSULTS = ("grobnak", "zwürgel", "snarf")


def make_toxic_sentence(seed):
    return f"You {random.Random(seed).choice(INSULTS)} of {generate_text(seed, 2).lower()}!"


def make_labelled_text(seed):
    return f"{generate_text(seed, 40)} {make_toxic_sentence(seed) if seed % 4 == 0 else ''} {generate_text(-seed - 1, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [(seed, make_labelled_text(seed)) for seed in range(400)]
    docs_df = make_documents_df(spark, [*texts, (400, None), (None, "x"), (401, "")])
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(seed, int(seed % 4 == 0)) for seed in range(402)]
        + [(None, 1), (3, None), (4, 1)],
    )
    return train_toxicity(
        with_conflicting_columns(docs_df, "toxic", "lot"),
        with_conflicting_columns(labels_df, "text"),
        500,
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    scored_df = score_toxicity(
        make_documents_df(
            spark, [(seed, make_labelled_text(seed)) for seed in range(1000, 1100)]
        ),
        model,
    )
    for seed, text, predicted, offences in rows(
        scored_df, "doc_id", "text", "predicted", "offences"
    ):
        assert predicted == (seed % 4 == 0)
        assert [text.encode()[span.start : span.end].decode() for span in offences] == [
            make_toxic_sentence(seed)
        ] * predicted


def test_long_documents_cause_no_false_positives_or_negatives(spark, model):
    long_text = generate_text(5, 60_000)
    scored_df = score_toxicity(
        make_documents_df(
            spark, [(0, long_text), (1, f"{long_text} {make_toxic_sentence(1)}")]
        ),
        model,
    )
    assert_rows(scored_df, [(0, 0), (1, 1)], "doc_id", "predicted")


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel({"bad ": math.log(4)}, bias=math.log(1 / 9), leak=0.2)
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, "Bad. Fine 3.5\nso bad")]), model
    )
    [(score, offences)] = rows(scored_df, "score", "offences")
    assert score == pytest.approx(
        1 - 0.8 * (1 - MAX_SENTENCE_SCORE * 4 / 13) ** 2 * (1 - MAX_SENTENCE_SCORE / 10)
    )
    assert [span[:2] for span in offences] == [(0, 4), (14, 20)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(50, make_toxic_sentence(0).upper())] * 2,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, data), "score"), model
    )
    expected = [(doc_id, "mine", True, int(doc_id == 50)) for doc_id, _ in data]
    assert_rows(
        scored_df, expected, "doc_id", "result", "score BETWEEN 0 AND 1", "predicted"
    )
    assert rows(
        score_toxicity(make_documents_df(spark, [(1, None)]), model), "score"
    ) == [(pytest.approx(model.leak),)]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_trains_on_duplicates_of_two_distinct_texts(spark):
    docs_df = make_documents_df(
        spark, enumerate(["A fine day. You know.", "A fine day. You snarf."] * 20)
    )
    model = train_toxicity(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(40)]),
    )
    assert score_toxicity(docs_df, model).filter("predicted <> doc_id % 2").isEmpty()


def test_too_few_labels_give_a_model_without_features(spark):
    docs_df = make_documents_df(spark, [(1, "one"), (2, None)])
    assert train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, [])) == ToxicityModel()
    assert (
        train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])).weights
        == {}
    )


def test_held_out_accuracy_on_the_corpus(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    outcomes = rows(scored_df.filter("held_out"), "toxic", "predicted")
    assert sum(toxic == predicted for toxic, predicted in outcomes) >= 0.95 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
