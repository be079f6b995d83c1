"""Two-level k-means over a full table, with one matrix product per Arrow batch and cell group.

The k cells are clustered into about sqrt(k) *groups* of neighbouring cells. During training,
a vector is compared with the group centroids and then only with the cells of its nearest group.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.operators.distribution import collect_sample
from skyloom.operators.matrices import (
    as_matrix,
    to_binary_array,
    iter_blocks,
    find_nearest_centroid,
    squared_norms,
    sum_rows_by_group,
)
from skyloom.operators.vectors import map_vectors, merge_sums

# Centroids are broadcast. For n vectors totalling 100 TB, sqrt(n) centroids take 384 MiB.
MAX_CENTROID_BYTES = 1 << 30
DEFAULT_ITERATIONS = 3
CELL_GROUP_ITERATIONS = 8
TRAINING_BLOCK_ROWS = 4096
# Distance lower bounds are reduced by this fraction of the norms involved, to allow for rounding error.
BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellCentroids:
    """Centroids sorted by group: group ``g`` starts at ``bounds[g]`` and lies within ``radii[g]`` of its mean ``hubs[g]``."""

    centres: np.ndarray
    sizes: np.ndarray
    hubs: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray

    @classmethod
    def on_shelves(
        cls, centroids: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray
    ) -> CellCentroids:
        """Sort cells by their assigned group and compute each group's centroid and radius."""
        order = np.argsort(group_ids, kind="stable")
        _, group_ids, counts = np.unique(
            group_ids[order], return_inverse=True, return_counts=True
        )
        centroids = centroids[order]
        bounds = np.append(0, counts.cumsum())
        group_centroids = (
            np.add.reduceat(centroids, bounds[:-1], dtype=np.float64) / counts[:, None]
        ).astype(np.float32)
        groups = zip(
            np.split(centroids, bounds[1:-1]), group_centroids.astype(np.float64)
        )
        radii = np.array(
            [
                math.sqrt(squared_norms(members - group_centroid).max())
                for members, group_centroid in groups
            ]
        )
        return cls(centroids, sizes[order], group_centroids, radii, bounds)

    @classmethod
    def grouped(cls, centroids: np.ndarray, sizes: np.ndarray) -> CellCentroids:
        """Group neighbouring cells by running k-means over their centroids."""
        num_groups = math.ceil(math.sqrt(len(centroids)))
        group_centroids = centroids[
            np.linspace(0, len(centroids) - 1, num_groups).astype(int)
        ]
        for _ in range(CELL_GROUP_ITERATIONS):
            cells = cls.on_shelves(
                centroids, sizes, find_nearest_centroid(centroids, group_centroids)[0]
            )
            group_centroids = cells.hubs
        return cells

    @property
    def shelves(self) -> np.ndarray:
        """The group id of each cell."""
        return np.repeat(
            np.arange(len(self.hubs), dtype=np.int32), np.diff(self.bounds)
        )

    def _search(
        self,
        matrix: np.ndarray,
        group_mask: np.ndarray,
        cell_ids: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Update each vector's nearest cell and distance in place, searching the groups in its row of ``group_mask``."""
        for group_id in np.flatnonzero(group_mask.any(axis=0)):
            rows = np.flatnonzero(group_mask[:, group_id])
            offset = self.bounds[group_id]
            local_ids, new_distances = find_nearest_centroid(
                matrix[rows], self.centres[offset : self.bounds[group_id + 1]]
            )
            is_better = (new_distances < distances[rows]) | (
                new_distances == distances[rows]
            ) & (offset + local_ids < cell_ids[rows])
            cell_ids[rows[is_better]], distances[rows[is_better]] = (
                offset + local_ids[is_better],
                new_distances[is_better],
            )

    def nearest(
        self, matrix: np.ndarray, exact: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest cell within its nearest group, and the distance to it.

        With ``exact``, also search every other group that the triangle inequality cannot prune.
        """
        cell_ids = np.zeros(len(matrix), np.int64)
        distances = np.full(len(matrix), np.inf)
        is_nearest_group = find_nearest_centroid(matrix, self.hubs)[0][
            :, None
        ] == np.arange(len(self.hubs))
        self._search(matrix, is_nearest_group, cell_ids, distances)
        if exact:
            squared_norm_sums = squared_norms(matrix)[:, None] + squared_norms(
                self.hubs
            )
            group_distances = np.sqrt(
                np.maximum(
                    squared_norm_sums - 2 * matrix.astype(np.float64) @ self.hubs.T, 0
                )
            )
            lower_bounds = (
                group_distances
                - self.radii
                - BOUND_TOLERANCE * np.sqrt(squared_norm_sums)
            )
            self._search(
                matrix,
                ~is_nearest_group & (lower_bounds <= distances[:, None]),
                cell_ids,
                distances,
            )
        return cell_ids, distances


def _update_centroids(vectors: DataFrame, cells: CellCentroids) -> CellCentroids:
    """Recompute each centroid as the mean of its assigned vectors; each task emits one partial sum per centroid."""
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(vars(cells))

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        current_cells = CellCentroids(**broadcast_cells.value)
        for batch in iter_blocks(batches, TRAINING_BLOCK_ROWS):
            matrix = as_matrix(batch["vec"])
            assignments, _ = current_cells.nearest(matrix, exact=False)
            for cell_id, total in zip(
                *sum_rows_by_group(
                    assignments, np.column_stack([matrix, np.ones(len(matrix))])
                )
            ):
                totals[cell_id] += total
        if totals:
            yield pa.record_batch(
                {
                    "key": list(totals),
                    "vec": to_binary_array(np.array(list(totals.values()))),
                }
            )

    def to_means(totals: np.ndarray) -> list:
        return [
            totals[:, -1].astype(np.int64),
            to_binary_array((totals[:, :-1] / totals[:, -1:]).astype(np.float32)),
        ]

    sums = merge_sums(vectors.mapInArrow(sum_by_cell, "key bigint, vec binary"))
    updates = map_vectors(
        sums, to_means, "size bigint, centre binary", packed_type=np.float64
    ).toArrow()
    broadcast_cells.unpersist()
    centroids = cells.centres.copy()
    sizes = np.zeros_like(cells.sizes)
    updated_ids = updates["key"].to_numpy()
    if len(updates):
        centroids[updated_ids], sizes[updated_ids] = (
            as_matrix(updates["centre"]),
            updates["size"].to_numpy(),
        )
    return CellCentroids.grouped(centroids, sizes)


def fit_centroids(
    vectors: DataFrame,
    num_rows: int,
    k: int,
    dim: int,
    seed: int,
    iterations: int,
    training_fraction: float,
) -> CellCentroids:
    """Fit ``k`` centroids to a materialized table of ``num_rows`` packed vectors, or one per distinct vector if fewer."""
    if 4 * dim * min(k, num_rows) > MAX_CENTROID_BYTES:
        raise ValueError(
            f"{k} centres are too many to broadcast; ask for fewer, or use the layered index"
        )
    if not num_rows:
        return CellCentroids.grouped(
            np.zeros((1, dim), np.float32), np.zeros(1, np.int64)
        )
    training_vectors = (
        vectors
        if training_fraction == 1
        else vectors.sample(float(training_fraction), seed)
    )
    initial_centroids = as_matrix(
        collect_sample(vectors.select("vec"), "vec", k, num_rows, seed)["vec"]
    )
    cells = CellCentroids.grouped(
        initial_centroids, np.zeros(len(initial_centroids), np.int64)
    )
    for _ in range(iterations):
        cells = _update_centroids(training_vectors.select("vec"), cells)
    return cells
