"""Exact nearest-neighbour and radius joins on ``vec`` by Euclidean distance.

Rows without a valid vector are dropped. ``options`` are passed to :class:`~skyloom.operators.scanning.SearchSpec`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.distribution import collect_sample, salted_join
from skyloom.operators.matrices import to_list_array
from skyloom.operators.scanning import (
    SearchSpec,
    rank_pairs,
    run_search,
    scan_with_broadcast,
)
from skyloom.operators.vectors import batched_distance, filter_valid_vectors
from skyloom.sources.scratch import materialize

DEFAULT_MATCHES = 3
DEFAULT_CANDIDATES = 100
NUM_EVAL_QUERIES = 512


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    query_key: str,
    key: str,
    k: int = DEFAULT_MATCHES,
    **options,
) -> DataFrame:
    """Find the ``k`` nearest corpus rows for each query, breaking ties by lowest ``key``."""
    return run_search(SearchSpec([query_key], key, k, **options), queries, corpus)


def radius_join(
    queries: DataFrame,
    corpus: DataFrame,
    query_key: str,
    key: str,
    radius: float,
    **options,
) -> DataFrame:
    """Find every corpus row strictly within ``radius`` of each query."""
    return run_search(
        SearchSpec([query_key], key, None, radius, **options), queries, corpus
    )


def _search_numbered_queries(
    spec: SearchSpec, vectors: pa.Array | pa.ChunkedArray, corpus: DataFrame
) -> DataFrame:
    queries = pa.table({"_query": np.arange(len(vectors)), "vec": vectors})
    return rank_pairs(spec, scan_with_broadcast(spec, queries, corpus))


def knn_search(
    corpus: DataFrame,
    query_vec: Sequence[float],
    key: str,
    k: int = DEFAULT_MATCHES,
    **options,
) -> DataFrame:
    """Find the ``k`` corpus rows nearest to a single query vector, nearest first."""
    spec = SearchSpec(["_query"], key, k, **options)
    vector = np.asarray(query_vec, np.float32)
    if vector.shape != (spec.dim,) or not np.isfinite(vector).all():
        raise ValueError(f"the query vector must have {spec.dim} finite numbers")
    return (
        _search_numbered_queries(spec, to_list_array(vector[None]), corpus)
        .drop("_query")
        .orderBy("match_rank")
        .limit(k)
    )


def compute_ground_truth(
    queries: DataFrame,
    query_count: int,
    corpus: DataFrame,
    query_key: str,
    key: str,
    k: int,
    **options,
) -> tuple[pa.Table, pa.Table]:
    """Compute exact matches for a fixed-size query sample in one scan, for evaluating an index.

    Returns two aligned tables with one row per true match: the queries and their matches.
    """
    spec = SearchSpec(["_query"], key, k, **options)
    sample = collect_sample(
        filter_valid_vectors(queries, spec.dim),
        query_key,
        NUM_EVAL_QUERIES,
        query_count,
    )
    matches = (
        _search_numbered_queries(spec, sample["vec"], corpus)
        .toArrow()
        .sort_by("match_rank")
        .sort_by("_query")
    )
    return sample.take(matches["_query"]), matches


def rerank(
    candidates: DataFrame,
    queries: DataFrame,
    corpus: DataFrame,
    query_key: str,
    key: str,
    k: int,
) -> DataFrame:
    """Join candidate pairs to their full vectors and keep each query's ``k`` nearest by exact distance."""
    # Materialize the candidates so Spark knows their size and can use a broadcast join if they are small.
    enriched = salted_join(
        materialize(candidates.select(query_key, key)), corpus, key, salt_by=query_key
    )
    pairs = enriched.join(
        queries.select(query_key, F.col("vec").alias("_query_vec")), query_key
    )
    scored = pairs.withColumn("distance", batched_distance("vec", "_query_vec"))
    return rank_pairs(
        SearchSpec([query_key], key, k),
        scored.select(query_key, *corpus.drop("vec").columns, "distance"),
    )
