"""Principal component analysis (PCA) for vector tables."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions.vectors import DIMENSION
from skyloom.operators.matrices import (
    to_list_array,
    as_matrix,
    to_binary_array,
    iter_valid_blocks,
)
from skyloom.operators.vectors import collect_sums, map_vectors, filter_valid_vectors
from skyloom.sources.folders import Folder

MODEL_SCHEMA = "component int, variance double, direction array<double>"


class PrincipalComponents(NamedTuple):
    """The mean and principal directions of a set of vectors, ordered by descending sample variance."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def first(self, count: int) -> PrincipalComponents:
        return PrincipalComponents(
            self.mean, self.directions[:count], self.variances[:count]
        )

    def coordinates(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.directions.T


def fit_pca(df: DataFrame, dim: int = DIMENSION) -> PrincipalComponents:
    """Compute all principal components of the valid vectors in one pass.

    Each task emits one scatter matrix, and only their ``dim`` by ``dim`` sum is decomposed.
    """
    vectors = df.select("vec")
    # Shift by a sample median to avoid catastrophic cancellation when the vectors share a large offset.
    sample = [row["vec"] for row in filter_valid_vectors(vectors, dim).take(9)]
    origin = (
        np.median(as_matrix(pa.array(sample)), axis=0).astype(np.float64)
        if sample
        else np.zeros(dim)
    )

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim + 1, dim + 1))
        for batch in iter_valid_blocks(batches, dim):
            shifted = np.column_stack(
                [as_matrix(batch["vec"]) - origin, np.ones(len(batch))]
            )
            scatter += shifted.T @ shifted
        if scatter[dim, dim]:
            yield pa.record_batch(
                {"key": np.arange(dim + 1), "vec": to_binary_array(scatter)}
            )

    scatter = collect_sums(
        vectors.mapInArrow(compute_partial_scatter, "key bigint, vec binary"),
        dim + 1,
        dim + 1,
    )
    count = scatter[dim, dim]
    offset = scatter[dim, :dim] / max(count, 1)
    variances, directions = np.linalg.eigh(
        (scatter[:dim, :dim] - count * np.outer(offset, offset)) / max(count - 1, 1)
    )
    return PrincipalComponents(
        origin + offset, directions.T[::-1].copy(), np.maximum(variances[::-1], 0)
    )


def project(df: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Project each valid ``vec`` onto the components, replacing it with ``coordinates``."""
    return map_vectors(
        df,
        lambda matrix: [
            to_list_array(components.coordinates(matrix).astype(np.float32))
        ],
        "coordinates array<float>",
        dim=len(components.mean),
    )


def save_components(components: PrincipalComponents, folder: Folder) -> None:
    """Write one row per component, numbered from 1; row 0 holds the mean."""
    model = pa.table(
        {
            "component": np.arange(len(components.variances) + 1, dtype=np.int32),
            "variance": [None, *components.variances],
            "direction": to_list_array(
                np.vstack([components.mean, components.directions])
            ),
        }
    )
    folder.spark.createDataFrame(model, MODEL_SCHEMA).coalesce(1).write.parquet(
        folder.path
    )


def load_components(folder: Folder) -> PrincipalComponents:
    model = (
        folder.spark.read.schema(MODEL_SCHEMA)
        .parquet(folder.path)
        .toArrow()
        .sort_by("component")
    )
    rows = as_matrix(model["direction"])
    return PrincipalComponents(rows[0], rows[1:], model["variance"][1:].to_numpy())
