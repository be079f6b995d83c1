"""SentencePiece encoding and decoding that produces the same ids as the reference tokenizer.

Each task concatenates a batch's distinct words and builds a suffix array over them. One binary search
per piece finds all its occurrences, and relaxing these lattice edges in position order gives the
segmentation. The ``sentencepiece`` package is used only to load the model and normalize the text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from skyloom.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from skyloom.llm.frames import nest_row, unnest_row, with_text_results
from skyloom.llm.piece_lattice import UNKNOWN_CHARACTER_ID, Lattice, BpeMerges
from skyloom.llm.texts import TextBuffer, iter_text_chunks
from skyloom.llm.word_cache import CHUNK_BYTES, WordCache, cache_per_worker

SPACE_MARK = "▁"
LATTICE_BYTES = 256 << 10
UNKNOWN_PENALTY = 10.0
# Unigram score of a user-defined piece, per byte after the first.
SYMBOL_BONUS = 0.1


def _separable_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask of byte pairs that never occur inside a piece or character; these define *word* boundaries."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        separable[pair] = False
    return separable.ravel()


class PieceModel:
    """A unigram or BPE model, including any user-defined symbols, loaded from a serialized SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        piece_type = type(model).SentencePiece
        trainer_spec = model.trainer_spec
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and byte-pair models that put spaces before words are supported"
            )
        if any(piece.type == piece_type.UNUSED for piece in model.pieces):
            raise ValueError("models with unused pieces are not supported")

        self._processor = SentencePieceProcessor(model_proto=serialized)
        self._pieces = [
            (
                piece.piece
                if piece.type in (piece_type.NORMAL, piece_type.USER_DEFINED)
                else ""
            )
            for piece in model.pieces
        ]
        self._symbols = [
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece_type.USER_DEFINED
        ]
        self._scores = [piece.score for piece in model.pieces]
        for piece_id in self._symbols:
            self._scores[piece_id] = SYMBOL_BONUS * (
                len(self._pieces[piece_id].encode()) - 1
            )
        is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self._merges = (
            BpeMerges(self._pieces, self._scores, self._symbols) if is_bpe else None
        )
        self._vocabulary = TextBuffer.of(pa.array(self._pieces))
        self._separable = _separable_pairs(self._pieces)
        self._cache = WordCache()

        surface_forms = [
            piece.replace(SPACE_MARK, " ").encode() for piece in self._pieces
        ]
        surface_forms[self._processor.unk_id()] = trainer_spec.unk_surface.encode()
        # If the model has no byte pieces, every byte maps to the unknown id.
        self._byte_ids = np.array(
            [
                self._processor.piece_to_id(f"<0x{byte_value:02X}>")
                for byte_value in range(256)
            ],
            np.int32,
        )
        if trainer_spec.byte_fallback:
            for byte_value, piece_id in enumerate(self._byte_ids):
                surface_forms[piece_id] = bytes([byte_value])
        # The second half of the lookup table holds each piece's start-of-text form, without the dummy prefix space.
        dummy_prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        initial_forms = [
            text.removeprefix(dummy_prefix) if piece else text
            for text, piece in zip(surface_forms, self._pieces)
        ]
        self._spellings = pa.array(surface_forms + initial_forms, pa.large_binary())
        self._silent = np.array([not text for text in surface_forms])

    def _segment(self, words: TextBuffer) -> pa.Array:
        lattice = Lattice.over(words, self._vocabulary)
        if self._merges:
            lattice = lattice.reserving(self._symbols)
            path = lattice.merged_path(self._merges)
        else:
            min_score = min(
                score for piece, score in zip(self._pieces, self._scores) if piece
            )
            path = lattice.likeliest_path(self._scores, min_score - UNKNOWN_PENALTY)

        starts = lattice.starts[path]
        is_unknown = lattice.pieces[path] == UNKNOWN_CHARACTER_ID
        counts = np.where(is_unknown, lattice.ends[path] - starts, 1)
        fallback_ids = self._byte_ids[words.data[concat_ranges(starts, counts)]]
        ids = np.where(
            np.repeat(is_unknown, counts),
            fallback_ids,
            np.repeat(lattice.pieces[path], counts),
        )
        return to_list_array(
            ids,
            np.diff(sizes_to_offsets(counts)[np.searchsorted(starts, words.offsets)]),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._segment(batch) for batch in iter_text_chunks([words], LATTICE_BYTES)]
        )

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Encode each text as a list of piece ids."""
        normalized = TextBuffer.of(
            pa.array(
                map(self._processor.normalize, texts.strings().to_pylist()),
                pa.large_string(),
            )
        )
        byte_pairs = (
            np.roll(normalized.data, 1).astype(np.uint16) << 8 | normalized.data
        )
        id_lists = self._cache.encode(
            normalized, self._separable[byte_pairs], self._encode_words
        )

        # Collapse consecutive unknown characters into a single unknown piece.
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        unknown_indices = np.flatnonzero(ids == self._processor.unk_id())
        drop_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, drop_indices),
            np.diff(offsets - np.searchsorted(drop_indices, offsets)),
        )

    def decode(self, id_lists: pa.Array) -> TextBuffer:
        """Decode each list of ids to UTF-8 text; null and out-of-vocabulary ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._pieces)), ids, self._processor.unk_id()
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        nonempty_indices = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += len(self._pieces)
        decoded = TextBuffer.of(self._spellings.take(ids))
        return TextBuffer(decoded.data, decoded.offsets[offsets])


def _broadcast_model(df: DataFrame, model_file: str) -> Callable[[], PieceModel]:
    """Validate a model file and broadcast its contents, so executors do not need a local copy."""
    serialized = Path(model_file).read_bytes()
    PieceModel(serialized)
    return cache_per_worker(df.sparkSession, PieceModel, serialized)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids`` for the full ``text`` and a ``round_trip`` flag for whether they decode back to it exactly.

    The round trip succeeds unless normalization changes the text, the model lacks a character, or the
    text contains the whitespace marker U+2581. A null or empty text has no ids. Tie-breaking matches
    the reference tokenizer. Rows are encoded independently, empty input gives empty output, and existing
    columns with the output names are overwritten. Does not shuffle.
    """
    get_model = _broadcast_model(docs, model_file)

    def encode(texts: TextBuffer) -> dict:
        ids = get_model().encode(texts)
        return {
            "piece_ids": ids,
            "round_trip": pc.equal(get_model().decode(ids).binary(), texts.binary()),
        }

    return with_text_results(
        docs, encode, "piece_ids array<int>, round_trip boolean", CHUNK_BYTES
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Control pieces produce no output, null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become replacement
    characters. Rows and columns are handled as in :func:`encode_pieces`.
    """
    get_model = _broadcast_model(encoded_df, model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_model().decode(id_lists).strings().cast(pa.string())

    return unnest_row(
        nest_row(encoded_df, decoded=F.arrow_udf(decode, "string")("piece_ids")),
        ["decoded"],
    )
