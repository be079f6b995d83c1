"""Packing documents into training sequences by best-fit decreasing (Ding et al., 2024).

A document that fits a sequence is never cut. The steps are :func:`cut_pieces`, :func:`pack_pieces`
and, for the padded sequences themselves, :func:`assemble_sequences`.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from skyloom.llm.frames import ROW_COL, nest_row, unnest_row
from skyloom.llm.texts import TextBuffer, is_space, iter_row_chunks
from skyloom.llm.word_cache import (
    CHUNK_BYTES,
    TOKEN_LIST_TYPE,
    WordCache,
    cache_per_worker,
)
from skyloom.parameters import validate_count
from skyloom.sources.scratch import materialize

CONTEXT_LENGTH = 1024
PIECES_PER_GROUP = 16_384
WORDS_PER_TEXT = 256
TEXTS_PER_CALL = 64
TOKEN_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# The next-to-last UTF-8 bytes of the white-space characters beyond ASCII.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _splits_at_spaces(definition: dict) -> bool:
    """Say whether a tokenizer spells out each word's bytes, with the white space before it, on their own."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not definition["normalizer"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch("[!-~]+", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark the ASCII white space that follows a character which is surely not white space."""
    opens = is_space(data)
    opens[1:] &= data[:-1] > 0x20
    after_wide = np.flatnonzero(opens[2:] & (data[1:-1] >= 0x80))
    opens[after_wide[np.isin(data[after_wide], WIDE_SPACE_BYTES)] + 2] = False
    return opens


class _CachingTokenizer:
    """Gives a tokenizer's own ids, tokenizing each different word only once where that is safe."""

    def __init__(self, definition: bytes) -> None:
        # A task has one core, and each further thread would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._by_word = _splits_at_spaces(json.loads(definition))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = WordCache()

    def _encode_each(self, texts: TextBuffer) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        calls = batched(texts.strings().to_pylist(), TEXTS_PER_CALL)
        return pa.concat_arrays(
            [
                pa.array([text.ids for text in encode(call)], TOKEN_LIST_TYPE)
                for call in calls
            ]
        )

    def _encode_words(self, unseen: pa.Array) -> pa.Array:
        """Tokenize many words as one text, which halves the cost, and tell them apart by the tokens' lengths."""
        words = TextBuffer.of(TextBuffer.of(unseen).strings())
        starts = words.offsets[:-1]
        apart = ~_mark_word_boundaries(words.data)[starts]
        apart[::WORDS_PER_TEXT] = True
        ids = self._encode_each(
            TextBuffer(words.data, np.append(starts[apart], len(words.data)))
        ).values
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids.to_numpy()]), words.offsets
        )
        return to_list_array(ids, np.diff(bounds))

    def encode(self, texts: TextBuffer) -> pa.Array:
        if self._by_word:
            return self._cache.encode(
                texts, _mark_word_boundaries(texts.data), self._encode_words
            )
        return self._encode_each(texts)


def _split_tokens(
    doc_ids: pa.Array, tokens: pa.Array, window: int, end_id: int
) -> pa.RecordBatch:
    bounds = tokens.offsets.to_numpy()
    ids = np.insert(tokens.values.to_numpy().view(TOKEN_DTYPE), bounds[1:], end_id)
    doc_tokens = np.diff(bounds).astype(np.int64) + 1
    counts = -(-doc_tokens // window)
    owners = offsets_to_segment_ids(sizes_to_offsets(counts))
    starts = concat_ranges(np.zeros_like(counts), counts) * window
    lengths = np.minimum(doc_tokens[owners] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[owners],
            "ids": TextBuffer(
                ids.view(np.uint8), sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            )
            .binary()
            .cast(pa.binary()),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, window: int = CONTEXT_LENGTH, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and cut the ids into full windows and one shorter rest.

    Returns ``doc_id``, the ``start`` and ``length`` of each piece among its document's ``doc_tokens``
    ids, and the ``ids`` as little-endian 32-bit numbers. Other columns are ignored. A null or empty
    text is just ``end_id``. Every row is a document of its own, even with a null or repeated id.
    ``tokenizer_file`` is a definition for the ``tokenizers`` package; executors need no copy of it.
    """
    validate_count(window, "window", minimum=1)
    encoder = cache_per_worker(
        docs.sparkSession, _CachingTokenizer, Path(tokenizer_file).read_bytes()
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches, CHUNK_BYTES):
            yield _split_tokens(rows["doc_id"], encoder().encode(texts), window, end_id)

    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    ).mapInArrow(run, PIECE_SCHEMA)


class OpenWindows:
    """The windows that still have room, under a segment tree indexed by remaining capacity.

    A node holds the largest capacity that some window below it has.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_capacity: dict[int, list[int]] = {}

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        largest = self._largest
        largest[node] = capacity if self._by_capacity[capacity] else 0
        while node := node >> 1:
            largest[node] = max(largest[2 * node], largest[2 * node + 1])

    def add(self, number: int, capacity: int) -> None:
        if capacity:
            self._by_capacity.setdefault(capacity, []).append(number)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room for ``length``, and return its number and capacity."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        number = self._by_capacity[capacity].pop()
        self._update(capacity)
        return number, capacity


def best_fit(lengths: Sequence[int], window: int) -> Iterator[tuple[int, int]]:
    """Put each length in turn into the tightest open window, and yield that window's number and the offset in it."""
    windows, opened = OpenWindows(window), 0
    for length in lengths:
        number, capacity = windows.take_tightest(length) or (opened, window)
        opened = max(opened, number + 1)
        windows.add(number, capacity - length)
        yield number, window - capacity


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add the ``sequence_id`` and ``offset`` at which each piece of ``length`` tokens is placed.

    Pieces are dealt by a hash into groups of about ``group_pieces``. Each group has the whole
    corpus's mix of lengths and is packed by best-fit decreasing, ties in the order of that hash.
    Sequence ids are unique but not consecutive. Repeated rows are each placed, other columns are
    carried along, and an empty table stays empty. A length outside 1 to ``window`` is an error.
    """
    validate_count(window, "window", minimum=1)
    validate_count(group_pieces, "group_pieces", minimum=1)
    stored = materialize(
        nest_row(pieces, length="length", tie=F.xxhash64("doc_id", "start", "length"))
    )
    groups = max(1, math.ceil(stored.count() / group_pieces))

    def place(group: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("tie", "ascending")])
        lengths = rows["length"].fill_null(0).to_pylist()
        if not 1 <= lengths[-1] <= lengths[0] <= window:
            raise ValueError(f"every piece must have 1 to {window} tokens")
        numbers, offsets = np.array(list(best_fit(lengths, window)), np.int64).T.copy()
        return pa.table(
            {
                ROW_COL: rows[ROW_COL],
                "sequence_id": numbers * groups + group[0].as_py(),
                "offset": offsets,
            }
        )

    schema = (
        stored.select(ROW_COL).schema.add("sequence_id", "long").add("offset", "long")
    )
    placed = (
        stored.withColumn("group", F.pmod("tie", F.lit(groups)))
        .groupBy("group")
        .applyInArrow(place, schema)
    )
    return unnest_row(placed, ["sequence_id", "offset"])


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Join packed pieces into one row per ``sequence_id``.

    ``ids`` holds ``window`` little-endian 32-bit numbers, filled up with ``pad_id``. ``doc_ids`` and
    ``lengths`` describe the pieces in order, for masking attention between documents.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(
                joined,
                window * TOKEN_DTYPE.itemsize,
                F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
