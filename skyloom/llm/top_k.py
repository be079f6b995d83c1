"""Exact top-k inner product search over integer vectors, using best-first search of one M-tree per corpus tile."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyloom.llm.mtree import MAX_EXACT_DOUBLE_INT, PAGE_CAPACITY, MTree
from skyloom.operators.ordering import top_k_per_group
from skyloom.parameters import validate_count

TILE_COMPONENTS = 1 << 21
MAX_SQUARED_NORM = 2.0**63
MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.int64)]
)


def quantize_vector(vector_col: str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``; values that are non-finite or overflow int64 become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector_col, quantize_component)


def _extract_valid_vectors(
    rows: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the ids, zero-padded matrix and maximum squared norm of the valid vectors."""
    vectors = rows["vector"].combine_chunks()
    components = vectors.flatten()
    is_present = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix = np.zeros(is_present.shape, np.int64)
    is_null = np.zeros(is_present.shape, bool)
    matrix[is_present] = components.fill_null(0).to_numpy()
    is_null[is_present] = components.is_null().to_numpy(zero_copy_only=False)
    sq_norms = np.square(matrix, dtype=np.float64).sum(axis=1)
    is_valid = ~is_null.any(axis=1) & (sq_norms < MAX_SQUARED_NORM)
    return (
        rows["id"].to_numpy()[is_valid],
        matrix[is_valid],
        sq_norms[is_valid].max(initial=0),
    )


def _search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool, page_entries: int
) -> pa.Table:
    dim = max(table["width"].to_numpy().max(initial=0) for table in (queries, corpus))
    query_ids, query_vectors, max_query_sq_norm = _extract_valid_vectors(queries, dim)
    corpus_ids, corpus_vectors, max_corpus_sq_norm = _extract_valid_vectors(corpus, dim)
    matches = []
    if len(corpus_ids) and len(query_ids):
        if max(max_query_sq_norm, max_corpus_sq_norm) < MAX_EXACT_DOUBLE_INT:
            query_vectors = query_vectors.astype(np.float64)
            corpus_vectors = corpus_vectors.astype(np.float64)
        tree = MTree(corpus_ids, corpus_vectors, page_entries)
        for query_id, query in zip(query_ids.tolist(), query_vectors):
            matches += [
                (query_id, *match)
                for match in tree.top(query, k, query_id if skip_own_id else None)
            ]
    match_array = np.array(matches, MATCH_DTYPE)
    return pa.table({name: match_array[name].copy() for name in MATCH_DTYPE.names})


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    tile_components: int = TILE_COMPONENTS,
    page_entries: int = PAGE_CAPACITY,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches by inner product.

    ``queries`` needs a ``query_id`` column, ``corpus`` needs ``vec_id``, and both need an integer array ``vector``.
    Both are partitioned into chunks of about ``tile_components`` values. Every query block searches every
    corpus tile's tree, and each tile emits at most ``k`` matches per query. No vectors are broadcast or collected.

    Ties are broken by ascending ``vec_id``, and all candidates are returned if there are fewer than ``k``.
    A row is skipped if its id, its vector or any component is null, or if its squared norm overflows
    int64. Shorter vectors are zero-padded. Duplicate corpus rows are separate candidates, and queries
    with the same id share one ranking. The result is empty if either input is empty. Other columns
    are ignored.
    """
    validate_count(k, "k", minimum=1)

    def prepare_vectors(
        df: DataFrame, id_col: str, min_partitions: int
    ) -> tuple[DataFrame, int]:
        vectors_df = df.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.col("vector").cast("array<bigint>"),
        ).dropna()
        vectors_df = vectors_df.withColumn("width", F.size("vector"))
        num_components = (
            vectors_df.agg(F.count("*") * (F.max("width") + k)).first()[0] or 0
        )
        return vectors_df, max(
            min_partitions, math.ceil(num_components / tile_components)
        )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        partitioned_df = df.withColumn(
            partition_col, F.pmod(F.hash("id", "vector"), F.lit(num_partitions))
        )
        return partitioned_df.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        ).groupBy("tile", "block")

    query_vectors_df, num_blocks = prepare_vectors(queries, "query_id", 1)
    corpus_vectors_df, num_tiles = prepare_vectors(
        corpus, "vec_id", corpus.sparkSession.sparkContext.defaultParallelism
    )
    query_blocks = partition_and_replicate(
        query_vectors_df.distinct(), "block", num_blocks, "tile", num_tiles
    )
    matches_df = query_blocks.cogroup(
        partition_and_replicate(
            corpus_vectors_df, "tile", num_tiles, "block", num_blocks
        )
    ).applyInArrow(
        lambda block, tile: _search_tile(block, tile, k, skip_own_id, page_entries),
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked_df = top_k_per_group(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, number="rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
