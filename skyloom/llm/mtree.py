"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one task's integer vectors.

Vectors are augmented with one coordinate so they all have the same norm (Bachrach et al., 2014). A higher
inner product then corresponds to a shorter Euclidean distance, to which the triangle inequality applies.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import numpy as np

PAGE_CAPACITY = 256
FAN_OUT = 32
MAX_EXACT_DOUBLE_INT = 2.0**53
# Widen bounds by this fraction of the vector norm to allow for rounding error in the square roots.
BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A node holding entry vectors and their distances to the parent routing vector, sorted ascending in a leaf.

    A leaf has its entries' ``ids``. A routing page has their ``children`` and covering ``radii``.
    """

    vectors: np.ndarray
    parent_distances: np.ndarray | list[float]
    ids: np.ndarray | None = None
    children: np.ndarray | None = None
    radii: np.ndarray | None = None


class MTree:
    """A bulk-loaded tree over a non-empty matrix; ``scored`` counts the inner products that searches computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_CAPACITY
    ) -> None:
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._square = float(squared_norms.max())
        self._ids = ids
        self._vectors = vectors
        self._page_entries = page_entries
        self._lifted = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])
        self.pages: list[Page] = []
        self.scored = 0
        all_rows = np.arange(len(ids))
        self._root_router = self._medoid(all_rows)
        self._root = self._load(all_rows, self._root_router)

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._lifted[rows] - point, axis=1)

    def _medoid(self, rows: np.ndarray) -> int:
        return rows[self._distances(rows, self._lifted[rows].mean(axis=0)).argmin()]

    def _split(self, rows: np.ndarray, num_groups: int) -> list[np.ndarray]:
        """Split rows evenly along the axis between two distant pivots, so pages fill even with duplicate vectors."""
        if num_groups == 1:
            return [rows]
        left_pivot = self._lifted[
            rows[self._distances(rows, self._lifted[rows[0]]).argmax()]
        ]
        right_pivot = self._lifted[rows[self._distances(rows, left_pivot).argmax()]]
        sorted_rows = rows[np.argsort(self._lifted[rows] @ (right_pivot - left_pivot))]
        left_groups = num_groups // 2
        split_at = len(rows) * left_groups // num_groups
        return self._split(sorted_rows[:split_at], left_groups) + self._split(
            sorted_rows[split_at:], num_groups - left_groups
        )

    def _load(self, rows: np.ndarray, router: int) -> int:
        """Build the subtree for ``rows`` under a routing vector and return its page index."""
        if len(rows) <= self._page_entries:
            distances = self._distances(rows, self._lifted[router])
            rows = rows[np.argsort(distances)]
            page = Page(
                self._vectors[rows], np.sort(distances).tolist(), ids=self._ids[rows]
            )
        else:
            groups = self._split(
                rows, min(FAN_OUT, math.ceil(len(rows) / self._page_entries))
            )
            routers = np.array([self._medoid(group) for group in groups])
            children = [
                self._load(group, medoid) for group, medoid in zip(groups, routers)
            ]
            radii = [
                self._distances(group, self._lifted[medoid]).max()
                for group, medoid in zip(groups, routers)
            ]
            distances = self._distances(routers, self._lifted[router])
            page = Page(
                self._vectors[routers],
                distances,
                children=np.array(children),
                radii=np.array(radii),
            )
        self.pages.append(page)
        return len(self.pages) - 1

    def top(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs by descending inner product, breaking ties by smaller id."""
        squared_norm_sum = self._square + float(
            np.square(query, dtype=np.float64).sum()
        )
        tolerance = BOUND_TOLERANCE * math.sqrt(squared_norm_sum)

        def score_to_distance(scores):
            return np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0.0))

        top_k: list[tuple[int, int]] = []
        search_radius = math.inf
        queue = [
            (
                0.0,
                float(score_to_distance(self._vectors[self._root_router] @ query)),
                self._root,
            )
        ]
        while queue and queue[0][0] <= search_radius:
            _, router_distance, page_index = heapq.heappop(queue)
            page = self.pages[page_index]
            if page.ids is None:
                in_range = np.flatnonzero(
                    np.abs(page.parent_distances - router_distance) - page.radii
                    <= search_radius
                )
                distances = score_to_distance(page.vectors[in_range] @ query)
                lower_bounds = np.maximum(distances - page.radii[in_range], 0.0)
                for entry in zip(
                    lower_bounds.tolist(),
                    distances.tolist(),
                    page.children[in_range].tolist(),
                ):
                    heapq.heappush(queue, entry)
                self.scored += len(in_range)
                continue

            start = bisect_left(page.parent_distances, router_distance - search_radius)
            stop = bisect_right(page.parent_distances, router_distance + search_radius)
            scores = page.vectors[start:stop] @ query
            self.scored += stop - start
            candidates = (
                (scores >= top_k[-1][0]).nonzero()[0]
                if len(top_k) == k
                else np.arange(stop - start)
            )
            if len(candidates):
                hits = zip(
                    scores[candidates].tolist(), page.ids[start + candidates].tolist()
                )
                top_k = heapq.nlargest(
                    k,
                    top_k
                    + [(int(score), -key) for score, key in hits if key != excluded_id],
                )
                if len(top_k) == k:
                    search_radius = float(score_to_distance(top_k[-1][0])) + tolerance
        return [(-negated_id, score) for score, negated_id in top_k]
