import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyloom.llm import blocks, queries
from skyloom.llm.datasets import read_corpus_table
from skyloom.llm.prefix_free import PrefixFreeParser
from skyloom.llm.repeats import remove_byte_spans, find_repeats, remove_text_spans
from skyloom.llm.texts import TextBuffer
from tests.helpers import assert_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_spans(data, size):
    encoded = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in data
    ]
    min_id_by_ngram = {}
    for doc_id, text in sorted(encoded):
        for start in range(len(text) - size + 1):
            min_id_by_ngram.setdefault(text[start : start + size], doc_id)
    for doc_id, text in encoded:
        mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if min_id_by_ngram[text[start : start + size]] < doc_id:
                mask[start : start + size] = b"x" * size
        yield [match.span() for match in re.finditer(b"x+", mask)]


def assert_spans(spark, data, size, **options):
    result = find_repeats(make_documents_df(spark, data), size, **options)
    expected = [
        (*row, [list(span) for span in spans])
        for row, spans in zip(data, brute_force_spans(data, size))
    ]
    assert_rows(
        result,
        expected,
        "doc_id",
        "text",
        "transform(spans, span -> array(span.start, span.end))",
    )


def make_overlapping_documents(count):
    rng = random.Random(1)
    source = generate_text(0, 150) + " é東🙂" * 30
    starts = [rng.randrange(len(source)) for _ in range(3 * count)]
    fragments = [
        source[start : start + rng.randint(30, 120)] + generate_text(start, 3)
        for start in starts
    ]
    return [
        (rng.randrange(-50, 1000), "".join(fragments[3 * i : 3 * i + 3]))
        for i in range(count)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=90), min_size=1, max_size=5),
    st.sampled_from([1, 6, 7, 8, 13, 20, 50]),
)
def test_prefix_free_parse_yields_sorted_suffix_order(strings, depth):
    texts = TextBuffer.of(pa.array([*strings, strings[0] + "b" * 50]))
    parser = PrefixFreeParser(depth)
    parse = parser.parse(texts)
    phrases, trigger_distances, is_new_prefix = parser.corpus_order(
        parser.surroundings(texts, parse), parse.nearest, parse.farthest
    )
    starts = parse.triggers[phrases] - trigger_distances
    bounds = zip(texts.offsets, texts.offsets[1:])
    assert sorted(starts) == [
        start
        for doc_start, doc_end in bounds
        for start in range(doc_start, doc_end - depth + 1)
    ]
    prefixes = [texts.data[start : start + depth].tobytes() for start in starts]
    assert prefixes == sorted(prefixes)
    assert is_new_prefix.tolist() == [
        previous != current for previous, current in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize("options", [{}, {"hot_trigger": 2, "block_bytes": 1000}])
def test_spans_match_brute_force_regardless_of_partitioning(spark, options):
    assert_spans(spark, make_overlapping_documents(120), 50, **options)


def test_spans_match_brute_force_with_limited_fan_out(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
    assert_spans(spark, make_overlapping_documents(40), 21, block_bytes=700)


def test_handles_edge_cases(spark):
    long_text = generate_text(5, 30_000)
    data = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (90, long_text),
        (91, long_text[5000:9000]),
        (91, long_text[5000:9000]),
    ]
    assert_spans(
        spark,
        [
            *data,
            (None, long_text[:60]),
            (None, generate_text(8)),
            (92, generate_text(7)),
            (92, generate_text(7) + "!"),
        ],
        50,
    )


def test_ignores_boundary_spanning_and_intra_document_matches(spark):
    text = generate_text(3, 40)[:98]
    result = find_repeats(
        make_documents_df(spark, [(1, text[:49]), (2, text[49:]), (3, text + text)])
    )
    assert rows(result, "size(spans)") == [(0,)] * 3


def test_handles_empty_input_and_conflicting_columns(spark):
    assert find_repeats(make_documents_df(spark, [])).isEmpty()
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "x" * 60), (2, "x" * 50)]), "spans"
    )
    result = find_repeats(docs)
    assert result.columns == [*docs.columns[:-1], "spans"]
    assert_rows(
        result,
        [(1, "mine", "mine", 0), (2, "mine", "mine", 1)],
        "doc_id",
        "row",
        "`a.b`",
        "size(spans)",
    )


def test_span_removal_returns_exact_bytes_or_valid_utf8(spark):
    passage = generate_text(2, 20)
    repeats = find_repeats(
        make_documents_df(
            spark, [(1, passage + "é"), (2, "<" + passage + "è>"), (3, None)]
        )
    )
    result = repeats.select(
        "doc_id", remove_byte_spans("text", "spans"), remove_text_spans("text", "spans")
    ).filter("doc_id > 1")
    assert_rows(result, [(2, b"<\xa8>", "<>"), (3, b"", None)])


def test_report_matches_brute_force(spark, small_data):
    data = rows(read_corpus_table(spark, small_data, "documents"), "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(data, brute_force_spans(data, 50)):
        original = np.frombuffer(text.encode(), np.uint8)
        deduplicated = np.delete(original, [i for span in spans for i in range(*span)])
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passage_report(spark, small_data), expected)
