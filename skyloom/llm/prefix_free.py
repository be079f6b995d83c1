"""Fixed-depth suffix sorting using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a byte window selected only by its content. A *phrase* runs from one byte after the
start of a trigger to the end of the next trigger. Any phrase suffix that contains the closing trigger
therefore contains no other, and no such suffix is a proper prefix of another. As a result, corpus
suffixes can be sorted by phrase suffix first, then by what follows the phrase in the parse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    mark_run_starts,
    offsets_to_segment_ids,
    concat_ranges,
)
from skyloom.llm.texts import TextBuffer

HASHED_BYTES = 5
HASH_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class PrefixFreeParse:
    """Prefix-free parse of a batch of texts, with one entry per phrase.

    Attributes:
        triggers: Start offset of the phrase's closing trigger in the text buffer.
        owners: Index of the text that contains the phrase.
        nearest: Distance from the start of the phrase's last suffix to the trigger.
        farthest: The same distance for its first suffix. Only suffixes with at least ``depth`` bytes left in their text count.
    """

    triggers: np.ndarray
    owners: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def select(self, phrases: np.ndarray) -> PrefixFreeParse:
        return PrefixFreeParse(
            self.triggers[phrases],
            self.owners[phrases],
            self.nearest[phrases],
            self.farthest[phrases],
        )

    def single_suffixes(self) -> PrefixFreeParse:
        """Explode the parse into one entry per suffix."""
        counts = self.farthest - self.nearest + 1
        distances = concat_ranges(self.nearest, counts)
        return PrefixFreeParse(
            np.repeat(self.triggers, counts),
            np.repeat(self.owners, counts),
            distances,
            distances,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _as_uint64_rows(rows: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into rows of uint64 values, preserving lexicographic order."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix to 64 bits."""
    hashes = np.ones(len(rows), np.uint64)
    for column in _as_uint64_rows(rows).T:
        hashes = mix64(hashes + column)
    return hashes


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties among the ``tied`` items by ``keys``, updating ``ranks`` in place, and return the indices still tied.

    An item's rank is the number of items known to sort before it.
    """
    order = np.argsort(keys)
    # Sorting packed (rank, index) integers is faster than a stable argsort.
    order = order[
        np.sort((ranks[tied[order]] << 32) | np.arange(len(order))) & 0xFFFFFFFF
    ]
    tied = tied[order]
    positions = np.arange(len(order))
    old_ranks = ranks[tied]
    old_starts = mark_run_starts(old_ranks)
    new_starts = mark_run_starts(old_ranks, keys[order])
    ranks[tied] = (
        old_ranks
        + np.maximum.accumulate(positions * new_starts)
        - np.maximum.accumulate(positions * old_starts)
    )
    return tied[~(new_starts & np.append(new_starts[1:], True))]


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank the substrings given by ``starts`` and ``lengths``, comparing eight bytes at a time with zero padding.

    Equal substrings share a rank, and sorting by rank gives the suffix array.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) + 1, ">u8", padded, strides=1)
    masks = np.array(
        [(1 << 64) - (1 << (64 - 8 * num_bytes)) for num_bytes in range(9)], np.uint64
    )
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for depth in range(0, int(lengths.max(initial=0)), 8):
        keys = (
            blocks[np.minimum(starts[tied] + depth, len(data))]
            & masks[np.clip(lengths[tied] - depth, 0, 8)]
        )
        tied = _refine_ranks(ranks, tied, keys)
        if not len(tied):
            break
    return ranks


def _row_ranks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix and the dense rank of each input row."""
    num_rows, width = rows.shape
    ranks = suffix_ranks(
        rows.ravel(), np.arange(num_rows) * width, np.full(num_rows, width)
    )
    _, first_idx, dense_ranks = np.unique(ranks, return_index=True, return_inverse=True)
    return rows[first_idx], dense_ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, default: int
) -> np.ndarray:
    """Answer range minimum queries using windows of doubling width. Empty ranges return ``default``."""
    minima = np.full(len(starts), default)
    pending, width = np.flatnonzero(stops > starts), 1
    while len(pending):
        is_covered = stops[pending] - starts[pending] < 2 * width
        resolved = pending[is_covered]
        pending = pending[~is_covered]
        minima[resolved] = np.minimum(
            values[starts[resolved]], values[stops[resolved] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts so that their suffixes can be sorted by the first ``depth`` bytes.

    Triggers are closed syncmers (Edgar, 2021): windows whose minimum rolling hash is in the first or last position.
    Unlike a hash modulo test, this guarantees a trigger in every ``depth`` bytes of any text. That bounds the
    phrase length and ensures that suffixes with the same first ``depth`` bytes share their first trigger.
    """

    depth: int

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a suffix to its first trigger."""
        return max(0, (self.depth - HASHED_BYTES - 1) // 2)

    @property
    def window(self) -> int:
        """Trigger length in bytes."""
        return self.depth - self.reach

    @property
    def width(self) -> int:
        """Length of a trigger plus its left and right context."""
        return self.depth + self.reach

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        hashes_per_window = self.reach + 2
        bytes_per_hash = self.window - hashes_per_window + 1
        if not self.reach or len(data) < self.window:
            return np.arange(len(data) - self.window + 1)
        hashes = np.zeros(len(data) - bytes_per_hash + 1, np.uint32)
        for offset in range(bytes_per_hash):
            hashes += data[offset : offset + len(hashes)]
            hashes *= HASH_BASE
        minima = _sliding_minimum(hashes, hashes_per_window)
        return np.flatnonzero(
            (minima == hashes[: len(minima)])
            | (minima == hashes[hashes_per_window - 1 :])
        )

    def parse(self, texts: TextBuffer) -> PrefixFreeParse:
        triggers = self._triggers(texts.data)
        text_idx = offsets_to_segment_ids(np.searchsorted(triggers, texts.offsets))
        farthest = np.minimum(
            np.diff(triggers, prepend=-1) - 1, triggers - texts.offsets[text_idx]
        )
        nearest = np.maximum(triggers + self.depth - texts.offsets[text_idx + 1], 0)
        has_suffix = nearest <= farthest
        return PrefixFreeParse(
            triggers[has_suffix],
            text_idx[has_suffix],
            nearest[has_suffix],
            farthest[has_suffix],
        )

    def trigger_hashes(self, texts: TextBuffer, triggers: np.ndarray) -> np.ndarray:
        padded = np.append(texts.data, np.zeros(self.window, np.uint8))
        return row_hashes(sliding_window_view(padded, self.window)[triggers])

    def surroundings(self, texts: TextBuffer, parse: PrefixFreeParse) -> np.ndarray:
        """Return one row per phrase with its bytes and right context, zeroing bytes that none of its suffixes cover."""
        padded = np.pad(texts.data, (self.reach, self.width))
        rows = sliding_window_view(padded, self.width)[parse.triggers]
        positions = np.arange(self.width, dtype=np.int32)
        rows *= positions >= (self.reach - parse.farthest).astype(np.int32)[:, None]
        rows *= positions < (self.width - parse.nearest).astype(np.int32)[:, None]
        return rows

    def corpus_order(
        self, rows: np.ndarray, nearest: np.ndarray, farthest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the suffixes that start in the given phrases, passed as rows from :meth:`surroundings`.

        Returns three arrays in suffix order: each suffix's row index, its distance to the trigger, and
        whether its first ``depth`` bytes differ from those of the previous suffix.
        """
        dictionary, entry_ids = _row_ranks(rows[:, : self.depth])
        max_distances = np.zeros(len(dictionary), np.int64)
        np.maximum.at(max_distances, entry_ids, farthest)
        entry_offsets = sizes_to_offsets(max_distances + 1)
        distances = concat_ranges(np.zeros_like(max_distances), max_distances + 1)
        starts = (
            offsets_to_segment_ids(entry_offsets) * self.depth + self.reach - distances
        )
        dictionary_ranks = suffix_ranks(
            dictionary.ravel(), starts, distances + self.window
        )

        right_contexts, parse_ranks = _row_ranks(rows[:, self.depth :])
        lcp_array = np.logical_and.accumulate(
            right_contexts[1:] == right_contexts[:-1], axis=1
        ).sum(axis=1)

        # Enumerate suffixes in parse rank order, then stable-sort them by dictionary suffix rank.
        parse_order = np.argsort(parse_ranks)
        counts = (farthest - nearest + 1)[parse_order]
        phrases = np.repeat(parse_order, counts)
        distances = concat_ranges(nearest[parse_order], counts)
        keys = np.sort(
            (dictionary_ranks[entry_offsets[entry_ids[phrases]] + distances] << 32)
            | np.arange(len(distances))
        )
        phrases = phrases[keys & 0xFFFFFFFF]
        distances = distances[keys & 0xFFFFFFFF]

        is_run_start = mark_run_starts(keys >> 32)
        tied = np.flatnonzero(~is_run_start)
        lcp_lengths = _range_minima(
            lcp_array,
            parse_ranks[phrases[tied - 1]],
            parse_ranks[phrases[tied]],
            self.reach,
        )
        is_run_start[tied] = distances[tied] + lcp_lengths < self.reach
        return phrases, distances, is_run_start
