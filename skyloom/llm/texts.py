"""Contiguous text buffers and dictionary-encoded words for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from skyloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    mark_run_starts,
    offsets_to_segment_ids,
    concat_ranges,
)

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated into one byte array, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a buffer from a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> pa.Array:
        """Decode the texts; invalid UTF-8 bytes become replacement characters."""
        try:
            return self.binary().cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in self.binary().to_pylist()],
                pa.large_string(),
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        # Avoid to_pylist: it creates an Arrow scalar per value, which costs more than the hashing itself.
        texts = self.binary().to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(self))

    def ascii_lowered(self) -> TextBuffer:
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBuffer(
            self.data | is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )


def _release_memory() -> None:
    """Release unused memory. Workers are reused, and Arrow and NumPy would otherwise each retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Split batches into row chunks with about ``chunk_bytes`` of ``text`` each, to bound a task's memory usage."""
    for batch in batches:
        _release_memory()
        starts = np.flatnonzero(
            mark_run_starts(TextBuffer.of(batch["text"]).offsets[:-1] // chunk_bytes)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop], TextBuffer.of(batch["text"][start:stop])
    _release_memory()


def iter_text_chunks(
    columns: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[TextBuffer]:
    """Split text columns into chunks of about ``chunk_bytes``, as in :func:`iter_row_chunks`."""
    return (
        texts
        for _, texts in iter_row_chunks(
            (pa.record_batch({"text": column}) for column in columns), chunk_bytes
        )
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class TokenizedWords:
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word's index in the vocabulary.
        starts: Each word's starting byte offset in the text buffer.
        offsets: Each text's starting index in ``codes``.
    """

    vocabulary: TextBuffer
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: TextBuffer, word_mask: np.ndarray | None = None
    ) -> TokenizedWords:
        """Tokenize texts into the runs of bytes selected by ``word_mask``, splitting on ASCII whitespace by default."""
        word_mask = ~is_space(texts.data) if word_mask is None else word_mask
        prev_in_word = np.concatenate([[False], word_mask])
        prev_in_word[texts.offsets] = False
        is_word_start = word_mask & ~prev_in_word[:-1]
        word_bytes = texts.data[word_mask]
        starts = np.flatnonzero(is_word_start)
        encoded = (
            TextBuffer(
                word_bytes,
                np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes)),
            )
            .binary()
            .dictionary_encode()
        )
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            TextBuffer.of(encoded.dictionary),
            encoded.indices.to_numpy(),
            starts,
            offsets,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the 64-bit hash, text index and first word index of every shingle of ``size`` words.

        A text with at least one word but fewer than ``size`` yields a single shingle of all its words.
        """
        hashes = self.vocabulary.hashes()[self.codes]
        lengths = np.diff(self.offsets)
        counts = np.where(lengths < size, lengths > 0, lengths - size + 1)
        shingle_starts = concat_ranges(self.offsets[:-1], counts)
        text_indices = offsets_to_segment_ids(sizes_to_offsets(counts))

        # Zero-pad each text so a short text's shingle does not extend into the next text.
        padded = np.insert(hashes, np.repeat(self.offsets[1:], size - 1), 0)
        window_hashes = np.zeros(len(padded) - size + 1, np.uint64)
        for position, multiplier in enumerate(
            mix64(np.arange(1, size + 1)) | np.uint64(1)
        ):
            window_hashes += (
                multiplier * padded[position : position + len(window_hashes)]
            )
        return (
            mix64(window_hashes[shingle_starts + text_indices * (size - 1)]),
            text_indices,
            shingle_starts,
        )
