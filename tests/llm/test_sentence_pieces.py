from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from skyloom.llm import queries
from skyloom.llm.datasets import read_corpus_table, get_tokenizer_path
from skyloom.llm.piece_lattice import UNKNOWN_CHARACTER_ID, Lattice
from skyloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from skyloom.llm.texts import TextBuffer
from tests.helpers import assert_rows, make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SMALL_ALPHABET_TEXTS = st.text("ab\x00é", min_size=1, max_size=25)
TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\x00.=-aeinrst01é東🙂▁",
        "  ",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "======",
        "aaa",
        "ла",
    ]
)
# Synthetic user-defined symbols that overlap with each other and with regular vocabulary pieces.
SYMBOLS = ["<turn>", "<turn", "turn>>>", "▁<sep>", "e=t", "\n", "東🙂"]


def model_file():
    return get_tokenizer_path(queries.PIECE_MODEL)


@cache
def model_pair(kind):
    """Return a ``PieceModel`` and its reference ``SentencePieceProcessor``; unigram models reuse the BPE vocabulary."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        Path(model_file()).read_bytes()
    )
    if kind.endswith("with symbols"):
        for symbol in SYMBOLS:
            proto.pieces.add(piece=symbol, type=type(proto).SentencePiece.USER_DEFINED)
    if kind.startswith("unigram"):
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -1 - piece_id % 5
    if kind == "unigram without bytes":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    return PieceModel(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@settings(deadline=None)
@given(
    st.lists(SMALL_ALPHABET_TEXTS, min_size=1, max_size=4),
    st.sets(SMALL_ALPHABET_TEXTS, min_size=1),
)
def test_lattice_contains_all_piece_occurrences(words, pieces):
    texts, pieces = TextBuffer.of(pa.array(words)), [piece.encode() for piece in pieces]
    lattice = Lattice.over(texts, TextBuffer.of(pa.array(pieces)))
    expected = [
        (offset + start + len(piece), offset + start, piece_id)
        for word, offset in zip(words, texts.offsets)
        for piece_id, piece in enumerate(pieces)
        for start in range(len(word.encode()))
        if word.encode().startswith(piece, start)
    ]
    edges = zip(lattice.ends, lattice.starts, lattice.pieces)
    assert [edge for edge in edges if edge[2] != UNKNOWN_CHARACTER_ID] == sorted(
        expected
    )


@pytest.mark.parametrize("kind", ["byte-pair", "unigram", "unigram without bytes"])
@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=40).map("".join) | st.text(max_size=20),
        min_size=1,
        max_size=20,
    )
)
def test_encode_and_decode_match_reference_tokenizer(kind, texts):
    model, processor = model_pair(kind)
    ids = model.encode(TextBuffer.of(pa.array(texts)))
    assert ids.to_pylist() == processor.encode(texts)
    assert model.decode(ids).strings().to_pylist() == [
        processor.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("kind", ["byte-pair with symbols", "unigram with symbols"])
@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(
            TEXT_FRAGMENTS | st.sampled_from([*SYMBOLS, " <sep>", ">>"]), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_user_defined_symbol_handling_matches_reference_tokenizer(kind, texts):
    model, processor = model_pair(kind)
    ids = model.encode(TextBuffer.of(pa.array(texts)))
    assert ids.to_pylist() == processor.encode(texts)
    assert model.decode(ids).strings().to_pylist() == [
        processor.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


def test_round_trip_handles_edge_cases_and_conflicting_columns(spark):
    data = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 40_000), "x" * 100_000, " " * 99]
        ),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded = encode_pieces(
        with_conflicting_columns(
            make_documents_df(spark, data), "piece_ids", "decoded"
        ),
        model_file(),
    )
    expected = [
        (
            doc_id,
            "mine",
            model_pair("byte-pair")[1].encode(text or ""),
            True,
            text or "",
        )
        for doc_id, text in data
    ]
    assert_rows(
        decode_pieces(encoded, model_file()),
        expected,
        "doc_id",
        "row",
        "piece_ids",
        "round_trip",
        "decoded",
    )
    assert decode_pieces(
        encode_pieces(make_documents_df(spark, []), model_file()), model_file()
    ).isEmpty()


def test_flags_literal_whitespace_marker_as_lossy_and_decodes_edge_case_ids(spark):
    assert rows(
        encode_pieces(make_documents_df(spark, [(1, "a▁b")]), model_file()),
        "round_trip",
    ) == [(False,)]
    encoded = make_df(
        spark,
        "piece_ids array<int>",
        [(None,), ([],), ([1, 272, 2],), ([None, 10**6],), ([258],)],
    )
    assert rows(decode_pieces(encoded, model_file()), "decoded") == [
        ("",),
        ("",),
        ("the",),
        (" ⁇  ⁇ ",),
        ("\ufffd",),
    ]


def test_corpus_piece_ids_match_reference_tokenizer(spark, small_data):
    texts = rows(read_corpus_table(spark, small_data, "documents"), "doc_id", "text")
    expected = [
        (doc_id, model_pair("byte-pair")[1].encode(text), True)
        for doc_id, text in texts
    ]
    assert_rows(
        queries.sentence_piece_ids(spark, small_data),
        expected,
        "doc_id",
        "piece_ids",
        "round_trip",
    )
