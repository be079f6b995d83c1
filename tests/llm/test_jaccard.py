import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from skyloom.llm import queries
from skyloom.llm.datasets import read_corpus_table
from skyloom.llm.divide_skip import InvertedIndex, JaccardThreshold, merge_skip
from skyloom.llm.jaccard import _JoinState, jaccard_components, jaccard_links
from skyloom.session import setting
from tests.helpers import assert_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SETS = st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=12)


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(1, len(words) - size + 1))
        if words
    )


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force_components(data, shingle_size, threshold):
    sets = [shingle_set(text, shingle_size) for _, text in data]
    components = [{i} for i in range(len(data))]
    for left, right in combinations(
        [i for i, (doc_id, _) in enumerate(data) if doc_id is not None], 2
    ):
        if is_similar(sets[left], sets[right], threshold):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        (doc_id, len(shingles), min(data[i][0] for i in component))
        for (doc_id, _), shingles, component in zip(data, sets, components)
    ]


def make_near_duplicates():
    """Generate near-duplicates by chaining random edits, so some match only transitively and some not at all."""
    rng = random.Random(4)
    texts = [generate_text(seed, 70) for seed in range(3)]
    for _ in range(110):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(
                ["", "new", "WORD", "two more"]
            )
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(-20, 400), len(texts)), texts))


@settings(deadline=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_finds_ids_meeting_min_count(posting_lists, min_count):
    postings = [set_id for set_ids in posting_lists for set_id in sorted(set_ids)]
    spans = list(pairwise(accumulate(map(len, posting_lists), initial=0)))
    expected = sorted(
        (set_id, count)
        for set_id, count in Counter(postings).items()
        if count >= min_count
    )
    assert list(merge_skip(postings, spans, min_count)) == expected


@settings(deadline=None)
@given(SETS, st.sampled_from([0.1, 0.5, 0.8, 1.0]))
def test_divide_skip_matches_brute_force(sets, threshold):
    arrays = [np.array(sorted(elements), np.uint64) for elements in sets]
    index = InvertedIndex(arrays, JaccardThreshold.of(threshold))
    for query, elements in zip(arrays, sets):
        expected = [
            i for i, other in enumerate(sets) if is_similar(elements, other, threshold)
        ]
        assert index.similar_to(query).tolist() == expected


@pytest.mark.parametrize("options", [{}, {"part_shingles": 300, "block_bytes": 2000}])
def test_components_match_brute_force_regardless_of_partitioning(spark, options):
    data = make_near_duplicates()
    result = jaccard_components(make_documents_df(spark, data), 3, 0.85, **options)
    assert_rows(
        result,
        brute_force_components(data, 3, 0.85),
        "doc_id",
        "n_shingles",
        "component_id",
    )


def test_large_near_duplicate_cluster_needs_no_cross_partition_probes(
    spark, monkeypatch
):
    docs = make_documents_df(
        spark,
        [(doc_id, f"{generate_text(1, 60)} end{doc_id}") for doc_id in range(1500)],
    )
    original_links_across_parts = _JoinState.links_across_parts
    probe_counts = []

    def record_probe_count(state, probes):
        probe_counts.append(probes.count())
        return original_links_across_parts(state, probes)

    monkeypatch.setattr(_JoinState, "links_across_parts", record_probe_count)
    assert set(rows(jaccard_components(docs, part_shingles=8000), "component_id")) == {
        (0,)
    }
    assert probe_counts == [0]


def test_shingles_are_shuffled_only_once(spark, monkeypatch, capsys):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    data = [
        (1, generate_text(1, 70)),
        (2, generate_text(1, 70) + " more"),
        (3, generate_text(2, 70)),
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_rows(
            jaccard_components(make_documents_df(spark, data)),
            [(1, 1), (2, 1), (3, 3)],
            "doc_id",
            "component_id",
        )
    shuffles = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum(bool(re.search(r"\bshingles#", columns)) for columns in shuffles) == 1


def test_links_include_all_similar_pairs_of_distinct_sets(spark):
    data = make_near_duplicates()
    min_id_by_set = {
        shingle_set(text, 3): doc_id for doc_id, text in sorted(data, reverse=True)
    }
    similar_pairs = (
        pair for pair in combinations(min_id_by_set, 2) if is_similar(*pair, 0.8)
    )
    expected = [tuple(sorted(map(min_id_by_set.get, pair))) for pair in similar_pairs]
    assert_rows(
        jaccard_links(make_documents_df(spark, data), 3, 0.8, part_shingles=500),
        expected,
    )


def test_handles_edge_cases_conflicting_columns_and_threshold_boundary(spark):
    long_text = generate_text(1, 60_000)
    twelve_words = "a b c d e f g h i j k l"
    data = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, long_text),
        (51, long_text + " more"),
        (None, long_text),
        (52, "TWO WORDS"),
    ]
    data += [
        (60, twelve_words),
        (61, twelve_words[:-2]),
        (61, twelve_words[:-2]),
        (62, twelve_words[4:]),
        (63, "É"),
        (64, "é"),
        (64, "one"),
    ]
    result = jaccard_components(
        with_conflicting_columns(make_documents_df(spark, data), "n_shingles"), 3, 0.9
    )
    assert_rows(
        result,
        brute_force_components(data, 3, 0.9),
        "doc_id",
        "n_shingles",
        "component_id",
    )


def test_handles_empty_input(spark):
    assert jaccard_components(make_documents_df(spark, [])).isEmpty()


def test_near_duplicate_groups_match_brute_force(spark, small_data):
    data = rows(read_corpus_table(spark, small_data, "documents"), "doc_id", "text")
    result = queries.near_duplicate_groups(spark, small_data)
    assert_rows(
        result,
        brute_force_components(data, 3, 0.9),
        "doc_id",
        "n_shingles",
        "component_id",
    )
