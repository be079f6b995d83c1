"""Subword lattice construction over a batch of text using a suffix array, with unigram and BPE path search."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from skyloom.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    offsets_to_segment_ids,
    concat_ranges,
)
from skyloom.llm.prefix_free import suffix_ranks
from skyloom.llm.texts import TextBuffer

UNKNOWN_CHARACTER_ID = -1
MAX_CACHED_PAIRS = 1 << 19


@dataclass(frozen=True)
class Lattice:
    """All vocabulary piece matches within words, stored as edges between byte offsets and sorted by end, then start.

    Each out-of-vocabulary character gets its own edge with piece id ``UNKNOWN_CHARACTER_ID``.
    """

    words: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    @classmethod
    def over(cls, words: TextBuffer, vocabulary: TextBuffer) -> Lattice:
        """Build the lattice by binary-searching the words' suffix array for each piece. Words must be valid UTF-8."""
        char_starts = np.flatnonzero(words.data & 0xC0 != 0x80)
        suffix_lengths = (
            words.offsets[1:][
                offsets_to_segment_ids(np.searchsorted(char_starts, words.offsets))
            ]
            - char_starts
        )
        piece_lengths = np.diff(vocabulary.offsets)
        depth = int(piece_lengths.max())

        # UTF-8 bytes never exceed 0xF4, so adding 1 frees 0 as an end-of-word sentinel and leaves 0xFF unused.
        shifted = words.data + np.uint8(1)
        suffix_lengths = np.minimum(suffix_lengths, depth)
        order = np.argsort(suffix_ranks(shifted, char_starts, suffix_lengths))
        suffixes = char_starts[order]
        suffix_lengths = suffix_lengths[order]
        lower_keys = _padded_prefixes(
            vocabulary.data + np.uint8(1), vocabulary.offsets[:-1], piece_lengths, depth
        )
        upper_keys = np.where(lower_keys == 0, np.uint8(0xFF), lower_keys)
        index = (
            _padded_prefixes(shifted, suffixes, suffix_lengths, depth)
            .view(f"S{depth}")
            .ravel()
        )
        lo = index.searchsorted(lower_keys.view(index.dtype).ravel(), "left")
        hi = index.searchsorted(upper_keys.view(index.dtype).ravel(), "right")

        counts = (hi - lo) * (piece_lengths > 0)
        starts = suffixes[concat_ranges(lo, counts)]
        pieces = np.repeat(np.arange(len(vocabulary), dtype=np.int32), counts)
        ends = starts + piece_lengths[pieces]
        starts = np.append(starts, char_starts)
        ends = np.concatenate([ends, char_starts[1:], [len(words.data)]])
        pieces = np.append(
            pieces, np.full(len(char_starts), UNKNOWN_CHARACTER_ID, np.int32)
        )

        # Deduplicate edges by byte span. Unknown-character edges sort last, so vocabulary pieces take precedence.
        span_keys = ends * (depth + 4) - (ends - starts)
        order = np.argsort(2 * span_keys + (pieces == UNKNOWN_CHARACTER_ID))
        order = order[mark_run_starts(span_keys[order])]
        return cls(words, starts[order], ends[order], pieces[order])

    def reserving(self, reserved_ids: Sequence[int]) -> Lattice:
        """Keep the leftmost-longest matches of the reserved pieces and drop all other edges that overlap them."""
        matches = np.flatnonzero(np.isin(self.pieces, reserved_ids))
        if not len(matches):
            return self
        is_reserved = np.zeros(len(self.words.data), bool)
        reserved_edges = []
        position = 0
        for edge in matches[np.lexsort((-self.ends[matches], self.starts[matches]))]:
            if self.starts[edge] >= position:
                position = self.ends[edge]
                is_reserved[self.starts[edge] : position] = True
                reserved_edges.append(edge)
        reserved_cumsum = sizes_to_offsets(is_reserved)
        keep_mask = reserved_cumsum[self.starts] == reserved_cumsum[self.ends]
        keep_mask[reserved_edges] = True
        return Lattice(
            self.words,
            self.starts[keep_mask],
            self.ends[keep_mask],
            self.pieces[keep_mask],
        )

    def _edges(self) -> zip:
        """Iterate over edges as (index, start, end, piece), mapping the start of every word to position 0."""
        is_word_start = np.zeros(len(self.words.data) + 1, bool)
        is_word_start[self.words.offsets] = True
        starts = np.where(is_word_start[self.starts], 0, self.starts)
        return zip(
            range(len(starts)),
            memoryview(starts),
            memoryview(self.ends),
            memoryview(self.pieces),
        )

    def _path(self, backpointers: list[int]) -> np.ndarray:
        """Backtrack from the end of the text and return the selected edges in forward order."""
        starts = memoryview(self.starts)
        position = len(self.words.data)
        path = []
        while position:
            path.append(backpointers[position])
            position = starts[path[-1]]
        return np.array(path[::-1], np.int64)

    def likeliest_path(self, scores: list[float], unknown_score: float) -> np.ndarray:
        """Return the highest-scoring (Viterbi) path under a unigram model. Ties prefer the longer last piece."""
        size = len(self.words.data) + 1
        scores = [*scores, unknown_score]
        best_scores = [0.0] + [-math.inf] * size
        backpointers = [0] * size
        for edge, start, end, piece in self._edges():
            if (score := best_scores[start] + scores[piece]) > best_scores[end]:
                best_scores[end], backpointers[end] = score, edge
        return self._path(backpointers)

    def merged_path(self, merges: BpeMerges) -> np.ndarray:
        """Return the path that matches the byte-pair encoding (BPE) of the text.

        This is the only path on which BPE leaves every pair of adjacent pieces unchanged, so an edge
        is selected for its end position if it is compatible with the piece selected at its start.
        """
        size = len(self.words.data) + 1
        last_piece = [UNKNOWN_CHARACTER_ID] * size
        backpointers = [0] * size
        resolved_end = 0
        pair_cache = merges.known
        width = merges.width
        for edge, start, end, piece in self._edges():
            if end != resolved_end:
                is_compatible = pair_cache.get(last_piece[start] * width + piece)
                if (
                    is_compatible
                    or is_compatible is None
                    and merges.keeps_apart(last_piece[start], piece)
                ):
                    resolved_end, last_piece[end], backpointers[end] = end, piece, edge
        return self._path(backpointers)


def _padded_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the substrings given by ``starts`` and ``lengths`` as zero-padded rows of ``width`` bytes."""
    rows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        starts
    ]
    rows *= np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    return rows


class BpeMerges:
    """Checks which pieces of a BPE model can be adjacent, caching the results in ``known``.

    ``reserved_ids`` are atomic pieces that never take part in a merge.
    """

    def __init__(
        self, pieces: list[str], scores: list[float], reserved_ids: Sequence[int] = ()
    ) -> None:
        self._inert = {UNKNOWN_CHARACTER_ID, *reserved_ids}
        self._pieces = [*pieces, ""]
        self._scores: Mapping[str, float] = {
            piece: score for piece, score in zip(pieces, scores) if piece
        }
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self.known: dict[int, bool] = {}
        self.width = len(pieces) + 1

    def _history(self, piece: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of running BPE on a piece's characters."""
        if piece not in self._histories:
            symbols, states = list(self._pieces[piece]), []
            while not states or states[-1][0] > -math.inf:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                states.append((max(scores, default=-math.inf), symbols[0], symbols[-1]))
                merge_idx = scores.index(states[-1][0]) if scores else 0
                symbols[merge_idx : merge_idx + 2] = [
                    "".join(symbols[merge_idx : merge_idx + 2])
                ]
            self._histories[piece] = states
        return self._histories[piece]

    def _never_joined(self, left: int, right: int) -> bool:
        """Replay both pieces' merges (highest score first, then leftmost) and return True if none crosses their boundary."""
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_states
        ), next(right_states)
        while (
            not right_score
            <= self._scores.get(left_symbol + right_symbol, -math.inf)
            > left_score
        ):
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_states)
            else:
                right_score, right_symbol, _ = next(right_states)
        return False

    def keeps_apart(self, left: int, right: int) -> bool:
        """Return whether running BPE on the concatenation of two pieces yields exactly those two pieces."""
        if len(self.known) >= MAX_CACHED_PAIRS:
            self.known.clear()
        is_reachable = (
            right in self._inert or self._history(right)[-1][1] == self._pieces[right]
        )
        is_compatible = is_reachable and (
            left in self._inert
            or right in self._inert
            or self._never_joined(left, right)
        )
        self.known[left * self.width + right] = is_compatible
        return is_compatible
