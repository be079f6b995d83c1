import pytest

import corpus_pipeline
from skyloom.llm.datasets import SCHEMAS, read_corpus_table
from skyloom.sources.scratch import materialize
from tests.helpers import assert_rows, make_df, get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

PASSAGE = generate_text(900, 60)
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def make_full_documents_df(spark, data):
    records = [
        (
            doc_id,
            text,
            None if doc_id is None else "en",
            None,
            len(text) if text else None,
        )
        for doc_id, text in data
    ]
    return make_df(spark, SCHEMAS["documents"], records)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus: IDs 0-149 are clean, 150-199 have a fake insult, the rest are low quality or share text."""
    data = [
        (doc_id, generate_text(doc_id) + (" You grobnak." if doc_id >= 150 else ""))
        for doc_id in range(200)
    ]
    data += [
        (200, generate_text(200).upper()),
        (201, "Too short."),
        (202, generate_text(1)),
        (203, generate_text(2) + " Indeed."),
    ]
    data += [
        (204, f"{generate_text(204)}\n{PASSAGE}"),
        (205, f"{PASSAGE}{generate_text(205)}"),
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    make_full_documents_df(spark, data).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id >= 150)) for doc_id in range(190)]
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_each_stage_removes_only_targeted_content(spark, corpus):
    docs = read_corpus_table(spark, corpus, "documents")
    schema, expected = docs.schema, {row[0]: row for row in rows(docs)}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(200, 201), range(150, 200), (202, 203), ()]
    ):
        docs = materialize(stage(spark, docs, corpus))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "repeated_passages":
            expected[205] = (
                205,
                generate_text(205),
                "en",
                None,
                len(generate_text(205)),
            )
        assert docs.schema == schema
        assert_rows(docs, expected.values())
    assert {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, corpus), "doc_id")
    } == expected.keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(300)),
        (301, generate_text(301, 30_000)),
        *[(302, generate_text(302))] * 2,
    ]
    docs = with_conflicting_columns(
        make_full_documents_df(spark, data),
        "kept",
        "score",
        "spans",
        "component_id",
        "turn",
    )
    lazy_result = stage(spark, docs, corpus)
    result = materialize(lazy_result)
    expected_by_stage = {
        "quality_rules": data[len(EDGE_CASE_TEXTS) :],
        "near_duplicates": data[:-1],
    }
    expected_ids = [doc_id for doc_id, _ in expected_by_stage.get(name, data)]
    assert_rows(
        result.filter("start = 0") if name == "packing" else result,
        [(doc_id,) for doc_id in expected_ids],
        "doc_id",
    )
    assert name == "packing" or result.columns == docs.columns
    assert stage(spark, docs.limit(0), corpus).isEmpty()
    assert get_physical_plan(lazy_result).count("ArrowEvalPython") <= 1
