import math
import re
from collections import Counter

import numpy as np
import pytest

from skyloom.llm import queries
from skyloom.llm.datasets import read_corpus_table
from skyloom.llm.quality import (
    SPACE,
    QualityRules,
    build_references,
    jensen_shannon,
    evaluate_quality,
)
from skyloom.session import setting
from tests.helpers import assert_rows, make_df, get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    STOP_WORDS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def replace_vowels_with_cyrillic(text):
    return text.translate(str.maketrans("aeiou", "оуеаи"))


@pytest.fixture(scope="module")
def references(spark):
    data = [(generate_text(seed), "en") for seed in range(60)] + [
        (replace_vowels_with_cyrillic(generate_text(seed)), None) for seed in range(60)
    ]
    data += [(generate_text(60), "en")] * 60 + [(None, "en"), ("x", "fr")]
    return build_references(
        with_conflicting_columns(
            make_df(spark, "text string, lang string", data), "kind", "item"
        )
    )


def test_jensen_shannon_distance():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [4, 0, 0]]), np.array([1, 1, 0])
    )
    assert distances == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))], abs=1e-7
    )


def test_references_deduplicate_texts_and_exclude_failed_documents(references):
    references = {row.lang: row for row in references.orderBy("lang").collect()}
    assert list(references) == ["", "en"] and references["en"].texts == 61
    assert set(references["en"].words[: len(STOP_WORDS) + 1]) == {"", *STOP_WORDS}
    assert sum(references["en"].word_counts) == 61 * 120
    space_ratio = np.mean(
        [
            generate_text(seed).count(" ") / len(generate_text(seed))
            for seed in range(61)
        ]
    )
    assert references["en"].class_shares[SPACE] == pytest.approx(space_ratio, rel=0.01)


def test_rejects_divergent_documents_and_keeps_clean_documents_across_lengths(
    spark, references
):
    clean = [
        generate_text(100 + size, size) for size in (50, 55, 60, 90, 300, 40_000)
    ] + [replace_vowels_with_cyrillic(generate_text(99))]
    text = generate_text(7, 400)
    # Synthetic low-quality texts that pass the base rules.
    low_quality = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(word for word in text.split() if len(word) > 5),
    ]
    result = evaluate_quality(
        make_documents_df(spark, enumerate(clean + low_quality)), references
    )
    expected = [
        (doc_id, False, doc_id < len(clean))
        for doc_id in range(len(clean + low_quality))
    ]
    assert_rows(result, expected, "doc_id", "base_failed", "kept")
    assert_rows(
        result.filter("doc_id IN (4, 6)"),
        [(4, "en"), (6, "")],
        "doc_id",
        "nearest_lang",
    )


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_rare_language_reference_applies_only_to_that_language(spark, broadcast_bytes):
    # One synthetic low-quality text has its own language label; a similar one is labeled as a common language.
    data = [(generate_text(seed), "en", True) for seed in range(250)] + [
        ("Too short.", "en", False)
    ] * 20_000
    data += [
        (replace_vowels_with_cyrillic(generate_text(1, 400)), "rare", True),
        (generate_text(300), "rare-wrong", True),
        (generate_text(301), None, True),
    ]
    data += [
        (generate_text(2, 400).upper(), "loud", True),
        (generate_text(3, 400).upper(), "en", False),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "text string, lang string, wanted boolean", data), "own", "texts"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        result = evaluate_quality(docs, build_references(docs))
        assert_rows(result, data, "text", "lang", "kept")
        assert ("hashpartitioning" in get_physical_plan(result)) == (
            broadcast_bytes == "-1"
        )


def test_short_text_is_exempt_from_histogram_checks(spark, references):
    result = evaluate_quality(
        make_documents_df(spark, [(1, "LOUD | SHORT | TEXT")]),
        references,
        QualityRules(min_words=1),
    )
    assert rows(result, "kept", "char_distance > 0.5") == [(True, True)]


@pytest.mark.parametrize("with_references", [True, False])
def test_handles_edge_cases_and_conflicting_columns(spark, references, with_references):
    half_repeated = "a b c d e " * 5 + " ".join(f"w{i}" for i in range(25))
    texts = [*EDGE_CASE_TEXTS, half_repeated, "x\n \n \nx\nx \n#*$%&|<>@"]
    data = [
        *enumerate(texts),
        (None, generate_text(1)),
        (3, generate_text(2)),
        (3, generate_text(2)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", data), "kept"
    )
    result = evaluate_quality(
        docs, references if with_references else references.limit(0)
    )
    assert_rows(result, [expected_base_counts(*row) for row in data], *BASE_COLUMNS)
    assert set(rows(result, "row", "kept AND base_failed")) == {("mine", False)}
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result.filter("kept")).count("ArrowEvalPython") == 1
    )


def test_handles_empty_input_and_all_null_texts(spark, references):
    assert build_references(
        make_documents_df(spark, []).selectExpr("text", "'en' AS lang")
    ).isEmpty()
    assert evaluate_quality(make_documents_df(spark, []), references).isEmpty()
    assert rows(
        evaluate_quality(make_documents_df(spark, [(1, None)]), references),
        "kept",
        "word_distance",
    ) == [(False, None)]


def test_quality_results_agree_with_corpus_labels(spark, medium_data):
    docs, labels = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    result = queries.quality_verdicts(spark, medium_data)
    assert_rows(
        result,
        [expected_base_counts(*row) for row in rows(docs, "doc_id", "text")],
        *BASE_COLUMNS,
    )
    confusion_matrix = Counter(
        rows(result.filter("NOT base_failed").join(labels, "doc_id"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )
