"""NumPy matrix operations on Arrow batches of vectors, run within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 1024
FLOAT32_MAX_SQUARED_NORM = 1e30


def block_slices(length: int, size: int = BLOCK_ROWS) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks whose matrices fit in the CPU cache."""
    return (
        batch[block_slice]
        for batch in batches
        for block_slice in block_slices(len(batch), size)
    )


def iter_valid_blocks(
    batches: Iterable[pa.RecordBatch], dim: int, size: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty blocks of the rows whose ``vec`` is packed or has ``dim`` finite elements.

    When the rows are already being sent to Python, this is cheaper than filtering in Spark.
    """
    for block in iter_blocks(batches, size):
        if pa.types.is_nested(block["vec"].type):
            block = block.filter(pc.equal(pc.list_value_length(block["vec"]), dim))
            elements = block["vec"].flatten().to_numpy(zero_copy_only=False)
            block = block.filter(np.isfinite(elements).reshape(-1, dim).all(axis=1))
        elif block["vec"].null_count:
            block = block.filter(block["vec"].is_valid())
        if len(block):
            yield block


def as_matrix(
    column: pa.Array | pa.ChunkedArray, packed_type: type = np.float32
) -> np.ndarray:
    """Return a matrix view of a non-empty column of equal-length vectors (lists or packed bytes)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_nested(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    byte_width = len(column[0].as_py())
    fixed_binary = column.cast(pa.binary(byte_width))
    data = fixed_binary.buffers()[1].slice(
        fixed_binary.offset * byte_width, len(column) * byte_width
    )
    return np.frombuffer(data, packed_type).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark hashes, shuffles and stores far faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.FixedSizeBinaryArray.from_buffers(
        row_type, len(matrix), [None, data]
    ).cast(pa.binary())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def pair_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the Euclidean distance of each row pair in float64, so identical pairs get identical distances."""
    distances = np.empty(len(left_rows))
    for block in block_slices(len(distances), 256):
        differences = np.subtract(
            left[left_rows[block]], right[right_rows[block]], dtype=np.float64
        )
        distances[block] = np.square(differences, out=differences).sum(axis=1)
    return np.sqrt(distances)


def find_candidate_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    max_distances: np.ndarray,
    k: int | None,
    slack: float = 0.0,
    counted: np.ndarray | None = None,
    times: tuple[np.ndarray, np.ndarray] | None = None,
    groups: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, point index and exact distance of each candidate for a query's ``k`` nearest.

    A fast matrix product minus its worst-case rounding error gives a lower bound on each distance.
    Exact distances are computed only for pairs that this bound cannot prune.

    ``max_distances`` holds each query's pruning threshold and is tightened in place. Only points in
    the ``counted`` mask count towards ``k``. ``times`` excludes points later than the query, and
    ``groups`` restricts each query to points in its own group.
    """
    query_norms = squared_norms(queries)
    point_norms = squared_norms(points)
    precision = np.finfo(
        np.float32
        if max(query_norms.max(), point_norms.max()) < FLOAT32_MAX_SQUARED_NORM
        else np.float64
    )
    rel_error = (queries.shape[1] + 8) * float(precision.eps)
    underflow = queries.shape[1] * float(precision.tiny)
    query_terms = (1 - rel_error) * query_norms - underflow
    point_terms = ((1 - rel_error) * point_norms).astype(precision.dtype)

    candidates = []
    for point_block in block_slices(len(points), 4 * BLOCK_ROWS):
        scaled_points = np.multiply(points[point_block], -2, dtype=precision.dtype).T
        for query_block in block_slices(len(queries)):
            lower = (
                queries[query_block].astype(precision.dtype, copy=False) @ scaled_points
            )
            lower += point_terms[point_block]
            if times:
                lower[times[0][query_block, None] < times[1][point_block]] = np.inf
            if groups:
                lower[groups[0][query_block, None] != groups[1][point_block]] = np.inf
            rows = np.flatnonzero(
                lower.min(axis=1) + query_terms[query_block]
                <= max_distances[query_block] ** 2
            )
            lower = lower[rows]
            rows = rows + query_block.start
            eligible = lower if counted is None else lower[:, counted[point_block]]
            if k and k <= eligible.shape[1]:
                kth = (
                    eligible.min(axis=1)
                    if k == 1
                    else np.partition(eligible, k - 1)[:, k - 1]
                ) + query_terms[rows]
                upper = (kth + 6 * rel_error * query_norms[rows] + 2 * underflow) / (
                    1 - 4 * rel_error
                )
                max_distances[rows] = np.minimum(
                    max_distances[rows], np.sqrt(upper) + slack
                )
            thresholds = np.minimum(
                max_distances[rows] ** 2 - query_terms[rows], precision.max
            ).astype(precision.dtype)
            row, column = np.divmod(
                np.flatnonzero(lower <= thresholds[:, None]), lower.shape[1]
            )
            candidates.append(
                (
                    rows[row],
                    column + point_block.start,
                    lower[row, column] + query_terms[rows[row]],
                )
            )

    query_rows, point_rows, lower_bounds = map(np.concatenate, zip(*candidates))
    mask = lower_bounds <= max_distances[query_rows] ** 2
    return (
        query_rows[mask],
        point_rows[mask],
        pair_distances(queries, query_rows[mask], points, point_rows[mask]),
    )


def find_nearest_centroid(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each vector's nearest centroid, breaking ties by lowest index."""
    rows, cells, distances = find_candidate_pairs(
        vectors, centroids, np.full(len(vectors), np.inf), k=1
    )
    order = np.lexsort((cells, distances, rows))
    nearest = order[np.unique(rows[order], return_index=True)[1]]
    return cells[nearest], distances[nearest]


def sum_rows_by_group(
    groups: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct groups in ascending order and the float64 sum of each group's rows."""
    unique_groups, group_indices = np.unique(groups, return_inverse=True)
    width = matrix.shape[1]
    flat_indices = (group_indices[:, None] * width + np.arange(width)).ravel()
    return unique_groups, np.bincount(flat_indices, matrix.ravel()).reshape(-1, width)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return (matrix / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32)
