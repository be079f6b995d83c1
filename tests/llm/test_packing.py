import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyloom.llm import queries, word_cache
from skyloom.llm.datasets import read_corpus_table, get_tokenizer_path
from skyloom.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.helpers import assert_rows, make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def expected_chunks(data, tokenizer_name, window):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in data:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), len(ids), np.array(chunk, "<u4").tobytes()


def check_sequence_lengths(packed, window):
    """Assert that each sequence is contiguous from offset 0 and fits the window, then return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_selects_fullest_bin_that_fits(lengths):
    remaining = []
    for length, (bin_id, offset) in zip(lengths, best_fit(lengths, 16), strict=True):
        if not any(capacity >= length for capacity in remaining):
            remaining.append(16)
        assert (
            remaining[bin_id]
            == 16 - offset
            == min(capacity for capacity in remaining if capacity >= length)
        )
        remaining[bin_id] -= length


@pytest.mark.parametrize(
    ("name", "cache_bytes"),
    [
        (BYTE_LEVEL_TOKENIZER, 1 << 20),
        (BYTE_LEVEL_TOKENIZER, 0),
        ("word_bpe_49k.json", 0),
    ],
)
def test_chunk_token_ids_match_reference_tokenizer(
    spark, monkeypatch, name, cache_bytes
):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", cache_bytes)
    rng = random.Random(0)
    fragments = [*" \n\t\x1c \u0085 　'sé東1.!🙂", "  ", "ab", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)
    ]
    data = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 30_000)]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, data), "start", "ids")
    assert_rows(
        tokenize_and_split(docs, get_tokenizer_path(name), window=64),
        expected_chunks(data, name, 64),
    )


def test_packing_uses_best_fit_decreasing_and_preserves_extra_columns(spark):
    lengths = [2, 5, 4, 7, 1, 3, 8, 10, 5, 5]
    chunks = make_df(
        spark,
        "doc_id bigint, start bigint, length bigint",
        [(None, 0, length) for length in lengths],
    )
    packed = pack_pieces(with_conflicting_columns(chunks, "offset"), window=10)
    assert check_sequence_lengths(packed, 10) == [10] * 5
    assert set(rows(packed, "row", "tie")) == {("mine", "mine")}


def test_rejects_chunk_longer_than_window(spark):
    with pytest.raises(Exception, match="1 to 4 tokens"):
        pack_pieces(
            make_df(spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 5)]),
            window=4,
        ).collect()


def test_sequences_contain_every_chunk_at_its_offset(spark):
    docs = make_documents_df(
        spark, [(seed, generate_text(seed, seed)) for seed in range(60)]
    )
    packed = pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 64),
        64,
        group_pieces=20,
    )
    expected = defaultdict(lambda: bytearray(np.full(64, 9, "<u4")))
    for sequence_id, offset, ids in rows(packed, "sequence_id", "offset", "ids"):
        expected[sequence_id][4 * offset : 4 * offset + len(ids)] = ids
    assert (
        dict(rows(assemble_sequences(packed, 64, pad_id=9), "sequence_id", "ids"))
        == expected
    )
    assert sum(check_sequence_lengths(packed, 64)) > 0.85 * 64 * len(expected)


def test_handles_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(
            tokenize_and_split(
                make_documents_df(spark, []), get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
            )
        )
    ).isEmpty()


def test_packs_corpus_with_low_padding_overhead(spark, small_data):
    data = rows(read_corpus_table(spark, small_data, "documents"), "doc_id", "text")
    packed = queries.packed_pieces(spark, small_data)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(data, BYTE_LEVEL_TOKENIZER, 1024)
    ]
    assert_rows(
        packed, expected, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert np.mean(check_sequence_lengths(packed, 1024)) > 0.97 * 1024
