"""DataFrame operators for validating, packing, storing and summing vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from skyloom.functions.vectors import (
    DIMENSION,
    is_valid_vector,
    to_fixed_vector,
    vector_validation_status,
)
from skyloom.operators.keys import quarantine_rows
from skyloom.operators.matrices import (
    to_list_array,
    as_matrix,
    to_binary_array,
    iter_blocks,
    pair_distances,
    sum_rows_by_group,
    normalize_rows,
    iter_valid_blocks,
)
from skyloom.sources.tables import Table

# A digest of a packed vector, used as a compact join key.
DIGEST_EXPR = "unhex(sha2(vec, 256)) AS digest"


def _is_packed(df: DataFrame) -> bool:
    return isinstance(df.schema["vec"].dataType, BinaryType)


def filter_valid_vectors(df: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Keep the rows whose ``vec`` has ``dim`` finite elements; packed vectors were validated when packed."""
    return df.filter(
        "vec IS NOT NULL" if _is_packed(df) else is_valid_vector("vec", dim)
    )


def quarantine_invalid_vectors(
    df: DataFrame, table: Table, key: str, dim: int = DIMENSION
) -> None:
    """Quarantine the rows with an invalid ``vec``, recording the reason."""
    quarantine_rows(
        df.filter(~is_valid_vector("vec", dim)).withColumn(
            "reason", vector_validation_status("vec", dim)
        ),
        table,
        [key],
    )


def append_vectors(
    df: DataFrame, table: Table, dim: int = DIMENSION, label: str = ""
) -> Table:
    """Append rows without deduplicating. An invalid ``vec`` fails the write and nothing is added."""
    return table.append(df.withColumn("vec", to_fixed_vector("vec", dim)), label)


def map_vectors(
    df: DataFrame,
    transform: Callable[[np.ndarray], Sequence],
    output_ddl: str,
    dim: int = DIMENSION,
    packed_type: type = np.float32,
) -> DataFrame:
    """Drop invalid rows and replace ``vec`` with the ``output_ddl`` columns that ``transform`` computes from its matrix."""
    passthrough_fields = [field for field in df.schema if field.name != "vec"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        new_columns = map(pa.array, transform(as_matrix(batch["vec"], packed_type)))
        return pa.record_batch(
            [*batch.drop_columns("vec").columns, *new_columns], names=schema.names
        )

    return df.mapInArrow(
        lambda batches: map(transform_batch, iter_valid_blocks(batches, dim)), schema
    )


def pack_vectors(df: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Drop invalid rows and serialize ``vec`` as float32 bytes; equal vectors get identical bytes."""
    if _is_packed(df):
        return filter_valid_vectors(df)
    # Adding zero normalizes -0.0 to 0.0.
    return map_vectors(
        df,
        lambda matrix: [to_binary_array(matrix.astype(np.float32) + 0)],
        "vec binary",
        dim,
    )


def unpack_vectors(df: DataFrame) -> DataFrame:
    return map_vectors(df, lambda matrix: [to_list_array(matrix)], "vec array<float>")


def compute_pair_distances(
    left: pa.Array, right: pa.Array, encode: Callable[[pa.Array], tuple]
) -> pa.Array:
    """Return the distance of each pair in a batch, or null if either side is null.

    ``encode`` converts values to a matrix and returns it with each value's row index.
    """
    both_non_null = pc.and_(left.is_valid(), right.is_valid())
    distances = pa.nulls(len(left), pa.float64())
    if not both_non_null.true_count:
        return distances
    matrix, row_indices = encode(
        pa.concat_arrays(
            [left.filter(both_non_null), right.filter(both_non_null).cast(left.type)]
        )
    )
    left_rows, right_rows = np.split(np.asarray(row_indices), 2)
    return pc.replace_with_mask(
        distances, both_non_null, pair_distances(matrix, left_rows, matrix, right_rows)
    )


def batched_distance(left: str, right: str) -> Column:
    """Compute the distance between two columns of valid vectors, packed or not, several times faster than ``l2_distance``."""

    def compute_distances(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return compute_pair_distances(
            left_vectors,
            right_vectors,
            lambda vectors: (as_matrix(vectors), np.arange(len(vectors))),
        )

    return F.arrow_udf(compute_distances, "double").asNondeterministic()(left, right)


def partial_sums(keys: pa.Array, matrix: np.ndarray) -> pa.RecordBatch:
    """Sum a batch's rows by key, in order of first appearance, as input for :func:`merge_sums`."""
    encoded_keys = keys.dictionary_encode()
    _, sums = sum_rows_by_group(encoded_keys.indices.to_numpy(), matrix)
    return pa.record_batch(
        {"key": encoded_keys.dictionary, "vec": to_binary_array(sums)}
    )


def merge_sums(partials: DataFrame) -> DataFrame:
    """Merge per-task partial sums (``key`` and ``vec``, packed doubles) into one row per key.

    Rows are streamed in batches, so memory use does not depend on the number of rows per key.
    """

    def sum_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_sum = None
        for batch in iter_blocks(batches):
            if pending_sum is not None:
                batch = pa.concat_batches([pending_sum.cast(batch.schema), batch])
            sums = partial_sums(batch["key"], as_matrix(batch["vec"], np.float64))
            pending_sum = sums.slice(len(sums) - 1)
            yield sums.slice(0, len(sums) - 1)
        if pending_sum is not None:
            yield pending_sum

    return (
        partials.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(sum_sorted_batches, partials.schema)
    )


def collect_sums(partials: DataFrame, num_keys: int, width: int) -> np.ndarray:
    """Merge partial sums and collect them into a ``num_keys`` by ``width`` matrix, using the keys as row indices."""
    merged = merge_sums(partials).toArrow()
    totals = np.zeros((num_keys, width))
    if len(merged):
        totals[merged["key"].to_numpy()] = as_matrix(merged["vec"], np.float64)
    return totals


def mean_direction(df: DataFrame, key: str) -> DataFrame:
    """Return the sum of each key's vectors, normalized to unit length and packed."""
    schema = f"key {df.schema[key].dataType.simpleString()}, vec binary"
    partials = df.select(key, "vec").mapInArrow(
        lambda batches: (
            partial_sums(batch[key], as_matrix(batch["vec"]))
            for batch in iter_blocks(batches)
        ),
        schema,
    )
    sums = merge_sums(partials).withColumnRenamed("key", key)
    return map_vectors(
        sums,
        lambda matrix: [to_binary_array(normalize_rows(matrix))],
        "vec binary",
        packed_type=np.float64,
    )
