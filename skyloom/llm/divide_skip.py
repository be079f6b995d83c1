"""DivideSkip T-occurrence search (Li, Lu and Lu, 2008) over an inverted index of one task's sets."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from skyloom.llm.arrays import sizes_to_offsets, mark_run_starts, offsets_to_segment_ids

# Cost of probing a long posting list relative to merging a short one, taken from the paper.
PROBE_COST = 0.0085
PROBES_PER_STEP = 1 << 12


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as an exact fraction so that no pair is lost to rounding."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_overlap(self, size):
        """Return a set's minimum overlap with any similar set, which is also the minimum size of a similar set."""
        return -(-self.numerator * size // self.denominator)

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return -(
            -self.numerator * (size + other_size) // (self.numerator + self.denominator)
        )


def merge_skip(
    postings: Sequence[int], ranges: Sequence[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id found in at least ``min_count`` of the sorted ranges of ``postings``."""
    heap = [(postings[start], start, stop) for start, stop in ranges]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield min_id, len(popped)
            target_id = min_id + 1
        else:
            # Skip all ids below the head of the next list, since they cannot occur in enough lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target_id = heap[0][0]
        for _, position, stop in popped:
            if (position := bisect_left(postings, target_id, position, stop)) < stop:
                heapq.heappush(heap, (postings[position], position, stop))


class InvertedIndex:
    """Maps each element to a sorted posting list of set ids. Each set must be a sorted, non-empty array."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: JaccardThreshold) -> None:
        self._threshold = threshold
        self._sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        is_run_start = mark_run_starts(elements[order])
        postings = offsets_to_segment_ids(sizes_to_offsets(self._sizes))[order]
        self._elements = elements[order[is_run_start]]
        self._bounds = np.append(np.flatnonzero(is_run_start), len(order))
        self._postings = memoryview(postings)
        # Encode (list id, set id) as a sorted composite key, so that one call can binary search many lists.
        self._entries = (is_run_start.cumsum() - 1) * len(sets) + postings

    def similar_to(self, query: np.ndarray) -> np.ndarray:
        """Return the ids of all sets whose Jaccard similarity to ``query`` meets the threshold."""
        threshold, size = self._threshold, len(query)
        min_overlap = threshold.needed_overlap(
            size, max(threshold.least_overlap(size), int(self._sizes.min()))
        )
        list_ids = self._elements.searchsorted(query)
        list_ids = list_ids[self._elements.take(list_ids, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return list_ids[:0]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        long_count = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - long_count]
        )

        ranges = list(
            zip(
                self._bounds[short_lists].tolist(),
                self._bounds[short_lists + 1].tolist(),
            )
        )
        merged = list(merge_skip(self._postings, ranges, min_overlap - long_count))
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        matches_needed = (
            threshold.needed_overlap(size, self._sizes[candidates]) - counts
        )
        while True:
            is_viable = matches_needed <= len(long_lists)
            candidates = candidates[is_viable]
            matches_needed = matches_needed[is_viable]
            if not len(candidates) or not len(long_lists):
                return candidates
            batch_size = max(1, PROBES_PER_STEP // len(candidates))
            probes = long_lists[:batch_size, None] * len(self._sizes) + candidates
            long_lists = long_lists[batch_size:]
            matches_needed -= (
                self._entries.take(self._entries.searchsorted(probes), mode="clip")
                == probes
            ).sum(axis=0)


class UnvisitedSets:
    """A pool of sets that removes matches on each search, so a cluster of near-duplicates is returned only once."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        members: np.ndarray,
        threshold: JaccardThreshold,
    ) -> None:
        self._sets, self._threshold = sets, threshold
        self.members = set(members.tolist())
        self._indexed: list[int] = []
        self._lists: InvertedIndex | None = None

    def take_similar(self, query: np.ndarray) -> list[int]:
        if not self.members:
            return []
        if self._lists is None or 4 * len(self.members) < 3 * len(self._indexed):
            self._indexed = sorted(self.members)
            self._lists = InvertedIndex(
                [self._sets[member] for member in self._indexed], self._threshold
            )
        matches = self.members.intersection(
            self._indexed[set_id] for set_id in self._lists.similar_to(query)
        )
        self.members -= matches
        return sorted(matches)
