"""A persistent index for sparse vectors: an LSH forest of MinHash prefix trees (Bawa, Condie and Ganesan, 2005).

Sparse encodings, such as trigram counts, do not cluster around centroids, so an IVF index suits them
poorly. Here each tree samples a few of a vector's dimensions, so that similar vectors tend to get the
same signature, and every prefix of that signature is a *band* with a stored posting list. A vector is
indexed under its shortest band whose list is not full, so bands are longer in dense regions of the
index. Each append tunes the size of its own posting lists against measured recall.

The posting lists of the longest bands grow with the corpus, so a search never materializes candidate pairs
as rows: a list is cogrouped with the queries that probe it, and the task emits only each probe's nearest vectors.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.functions.vectors import DIMENSION
from skyloom.operators.distribution import (
    find_hot_keys,
    force_shuffle_join,
    ensure_parallelism,
)
from skyloom.operators.keys import filter_new_keys
from skyloom.operators.matrices import (
    to_list_array,
    as_matrix,
    block_slices,
    find_candidate_pairs,
)
from skyloom.operators.nearest import DEFAULT_MATCHES, knn_join, compute_ground_truth
from skyloom.operators.ordering import top_k_per_group
from skyloom.operators.scanning import TILE_ROWS
from skyloom.operators.vectors import map_vectors, pack_vectors
from skyloom.parameters import validate_count, validate_fraction
from skyloom.session import use_small_arrow_batches
from skyloom.sources.folders import Folder
from skyloom.sources.scratch import materialize, scratch_scope
from skyloom.sources.tables import Table

logger = logging.getLogger(__name__)

NUM_TREES = 24
TREE_DEPTH = 4
MIN_POSTING_LIST_SIZE = 4
DEFAULT_RECALL = 0.87
# Most posting lists are short, so a larger batch would waste its matrix product on other probes' lists.
PROBE_BATCH_SIZE = 128
POSTING_SCHEMA = "band bigint, vec_hash bigint"
_SPARSE_ENTRY_DTYPE = np.dtype([("dimension", "<u2"), ("value", "<f4")])
# One weight per hash function and dimension. RandomState is stable across NumPy versions, as a stored index requires.
_MINHASH_WEIGHTS = (
    np.random.RandomState(0)
    .standard_exponential((NUM_TREES * TREE_DEPTH, DIMENSION))
    .astype(np.float32)
)
_DIMENSION_BITS = DIMENSION.bit_length()
# Sparser vectors take priority: each shared dimension contributes more to their similarity to a query.
_PRIORITY = "struct(length(vec) AS entries, vec_hash)"


def _to_sparse(matrix: np.ndarray) -> pa.Array:
    rows, dimensions = np.nonzero(matrix)
    entries = np.rec.fromarrays(
        [dimensions, matrix[rows, dimensions]], _SPARSE_ENTRY_DTYPE
    )
    offsets = (
        np.searchsorted(rows, np.arange(len(matrix) + 1)) * _SPARSE_ENTRY_DTYPE.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
    )


def _from_sparse(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    entries = np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), _SPARSE_ENTRY_DTYPE
    )
    rows = np.repeat(
        np.arange(len(column)),
        pc.binary_length(column).to_numpy() // _SPARSE_ENTRY_DTYPE.itemsize,
    )
    matrix = np.zeros((len(column), DIMENSION), np.float32)
    matrix[rows, entries["dimension"]] = entries["value"]
    return matrix


def _compute_bands(matrix: np.ndarray) -> np.ndarray:
    """Return each vector's bands, ordered by tree and prefix length; a band bit-packs its tree and dimensions."""
    rows, dimensions = np.nonzero(matrix)
    nonzero_rows, starts = np.unique(rows, return_index=True)
    # Positive floats sort like their bit patterns, so the low bits can carry the dimension through the min reduction.
    hashes = (
        _MINHASH_WEIGHTS.take(dimensions, axis=1)
        / np.abs(matrix[rows, dimensions], dtype=np.float32)
    ).view(np.int32)
    hashes = hashes >> _DIMENSION_BITS << _DIMENSION_BITS | dimensions.astype(np.int32)
    signatures = np.full((len(matrix), NUM_TREES * TREE_DEPTH), DIMENSION + 1)
    signatures[nonzero_rows] = (
        np.minimum.reduceat(hashes, starts, axis=1).T % (1 << _DIMENSION_BITS) + 1
    )
    prefixes = (
        signatures.reshape(-1, NUM_TREES, TREE_DEPTH)
        << _DIMENSION_BITS * np.arange(TREE_DEPTH)[::-1]
    ).cumsum(axis=2)
    return (
        prefixes + (np.arange(NUM_TREES)[:, None] << _DIMENSION_BITS * TREE_DEPTH)
    ).reshape(len(matrix), -1)


def _with_bands(df: DataFrame) -> DataFrame:
    """Convert each valid ``vec`` to its sparse encoding and add the ``bands`` and ``vec_hash`` columns."""
    output_ddl = "vec binary, bands array<bigint>"
    sparse_df = map_vectors(
        df,
        lambda matrix: [_to_sparse(matrix), to_list_array(_compute_bands(matrix))],
        output_ddl,
    )
    return sparse_df.withColumn("vec_hash", F.xxhash64("vec"))


def _tune_posting_list_size(
    vectors: DataFrame, examples: DataFrame, recall: float, skip_self_match: bool
) -> int:
    """Estimate the posting list size needed to reach the target ``recall`` on sample queries."""
    examples = examples.selectExpr("xxhash64(vec) AS example", "vec")
    k = DEFAULT_MATCHES + skip_self_match
    queries, neighbors = compute_ground_truth(
        examples,
        examples.count(),
        vectors,
        "example",
        "vec_hash",
        k,
        decode=_from_sparse,
    )
    eval_mask = pc.greater(neighbors["match_rank"], int(skip_self_match))
    queries = queries.filter(eval_mask)
    neighbors = neighbors.filter(eval_mask)
    if not len(neighbors):
        return MIN_POSTING_LIST_SIZE

    # A true neighbor is retrieved if it ranks within the list size on any band it shares with its query.
    bands = as_matrix(neighbors["bands"])
    depths = (
        (_compute_bands(as_matrix(queries["vec"])) == bands)
        .reshape(-1, NUM_TREES, TREE_DEPTH)
        .sum(axis=2)
    )
    # In each tree, its best rank is on the longest shared band.
    pairs, trees = np.nonzero(depths)
    band_indices = trees * TREE_DEPTH + depths[pairs, trees] - 1
    shared_bands = pa.table(
        {
            "pair": pairs,
            "band": bands[pairs, band_indices],
            "own": neighbors["priority"].take(pairs),
        }
    )
    # The broadcast size is bounded by the number of sample queries.
    shared_bands_df = F.broadcast(vectors.sparkSession.createDataFrame(shared_bands))
    postings = vectors.select("priority", F.explode("bands").alias("band"))
    band_ranks = (
        postings.join(shared_bands_df, "band")
        .filter("priority <= own")
        .groupBy("pair", "band")
        .count()
    )
    sizes = sorted(
        size for _, size in band_ranks.groupBy("pair").min("count").collect()
    )
    if len(sizes) < recall * len(neighbors):
        logger.warning(
            "only %d of %d trial matches share a band with their query",
            len(sizes),
            len(neighbors),
        )
    return max([MIN_POSTING_LIST_SIZE, *sizes[: math.ceil(recall * len(neighbors))]])


def _postings(vectors: DataFrame, list_size: int) -> DataFrame:
    """Build one posting per vector and tree, plus one under its own hash. The longest bands have no size limit."""
    candidates = vectors.select(
        "priority", "vec_hash", F.posexplode("bands").alias("place", "band")
    )
    is_max_depth = F.col("place") % TREE_DEPTH == TREE_DEPTH - 1
    top_candidates = top_k_per_group(
        candidates.filter(~is_max_depth), ["band"], ["priority"], list_size
    ).drop("match_rank")
    by_tree = top_candidates.union(candidates.filter(is_max_depth)).groupBy(
        "vec_hash", F.expr(f"place div {TREE_DEPTH}")
    )
    tree_postings = by_tree.agg(F.min("band").alias("band")).select("band", "vec_hash")
    return tree_postings.union(
        vectors.select("vec_hash", "vec_hash")
    ).sortWithinPartitions("band")


def _knn_in_posting_lists(probes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest vectors in the same ``_list`` for each probe in a small batch; ties go to the lower hash."""
    queries = _from_sparse(probes["vec"])
    distance_bounds = np.full(len(probes), np.inf)
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for block in block_slices(len(candidates)):
        groups = probes["_list"].to_numpy(), candidates["_list"][block].to_numpy()
        left, right, distances = find_candidate_pairs(
            queries,
            _from_sparse(candidates["vec"][block]),
            distance_bounds,
            k,
            groups=groups,
        )
        block_matches = left, candidates["vec_hash"][block].to_numpy()[right], distances
        left, hashes, distances = map(np.concatenate, zip(top_k, block_matches))
        order = np.lexsort((hashes, distances, left))
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(left[order], left[order]) < k
        ]
        top_k = left[top_indices], hashes[top_indices], distances[top_indices]
    left, hashes, distances = top_k
    return pa.table(
        {
            "_query": probes["_query"].take(left),
            "vec_hash": hashes,
            "distance": distances,
        }
    )


def _search_posting_lists(
    probes: DataFrame, candidates: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Return ``_query``, ``vec_hash`` and ``distance`` of the ``k`` nearest vectors on each probe's band.

    ``candidates`` holds the ``postings`` joined to their vectors. Posting lists are hashed into buckets. Hot
    bands are salted on both sides, and every split of the list is paired with every split of the probes.
    """
    hot_keys = {
        "_probe_part": find_hot_keys(probes, "band"),
        "_list_part": find_hot_keys(postings, "band"),
    }
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism, probes.count() // TILE_ROWS, postings.count() // TILE_ROWS
    )

    def group_by_bucket(
        df: DataFrame, key: str, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        salted_df = df.withColumn(salt_col, hot_keys[salt_col].salt("band", key))
        replicated_df = salted_df.withColumn(
            other_salt_col,
            F.explode(
                F.sequence(F.lit(0), hot_keys[other_salt_col].parts_of("band") - 1)
            ),
        )
        keyed_df = replicated_df.select(
            key, "vec", F.xxhash64("band", *hot_keys).alias("_list")
        )
        return keyed_df.withColumn(
            "_shelf", F.pmod("_list", F.lit(num_buckets))
        ).groupBy("_shelf")

    def search_bucket(probe_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not len(probe_rows):
            return _knn_in_posting_lists(probe_rows, candidate_rows[:0], k)
        probe_rows, candidate_rows = probe_rows.sort_by(
            "_list"
        ), candidate_rows.sort_by("_list")
        list_ids = candidate_rows["_list"].to_numpy()
        probed_list_ids = probe_rows["_list"].to_numpy()
        starts = np.searchsorted(list_ids, probed_list_ids)
        ends = np.searchsorted(list_ids, probed_list_ids, "right")
        return pa.concat_tables(
            _knn_in_posting_lists(
                probe_rows[block], candidate_rows[starts[block][0] : ends[block][-1]], k
            )
            for block in block_slices(len(probe_rows), PROBE_BATCH_SIZE)
        ).combine_chunks()

    schema = probes.selectExpr(
        "_query", "0L AS vec_hash", "0D AS distance"
    ).schema.toNullable()
    probe_buckets = group_by_bucket(probes, "_query", "_probe_part", "_list_part")
    list_buckets = group_by_bucket(candidates, "vec_hash", "_list_part", "_probe_part")
    return probe_buckets.cogroup(list_buckets).applyInArrow(search_bucket, schema)


def _get_queries_with_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the queries that match at least ``k`` distinct vectors, with the top ``k`` in ``_nearest``."""
    # A vector retrieved from several bands has the same distance in each, so its duplicates share one rank.
    rank = F.dense_rank().over(
        Window.partitionBy("_query").orderBy("distance", "vec_hash")
    )
    top_k_by_query = (
        matches.withColumn("_rank", rank).filter(f"_rank <= {k}").groupBy("_query")
    )
    return top_k_by_query.agg(
        F.expr("collect_set(struct(vec_hash, distance)) AS _nearest")
    ).filter(F.size("_nearest") == k)


class SignatureIndex:
    """A sparse vector index stored under a path, opened at its current version by default."""

    def __init__(
        self, spark: SparkSession, path: str, version: Folder | None = None
    ) -> None:
        folder = version or Folder(spark, path).current_version()
        self.table = Table(spark, folder.path, "vectors")
        self.postings = Table(spark, folder.path, "postings")

    def append(
        self,
        df: DataFrame,
        examples: DataFrame | None = None,
        recall: float = DEFAULT_RECALL,
    ) -> SignatureIndex:
        """Append the valid rows whose key is not yet indexed, without rewriting existing rows or postings.

        New posting lists are tuned using the ``vec`` of ``examples`` as sample queries, or the new rows by default.
        """
        validate_fraction(recall, "recall")
        (key,) = self.table.key
        with scratch_scope(), use_small_arrow_batches(df.sparkSession):
            new_df = materialize(
                pack_vectors(
                    filter_new_keys(df, self.table.read(), [key])
                    if self.table.last_commit
                    else df
                )
            )
            distinct_vectors = _with_bands(
                ensure_parallelism(new_df.select("vec").distinct())
            )
            vectors = materialize(
                distinct_vectors.withColumn("priority", F.expr(_PRIORITY))
            )
            list_size = _tune_posting_list_size(
                vectors,
                new_df if examples is None else examples,
                recall,
                examples is None,
            )
            # Orphaned postings match nothing, so the insert only takes effect once the rows are committed.
            self.postings.append(_postings(vectors, list_size))
            sparse_df = map_vectors(
                new_df, lambda matrix: [_to_sparse(matrix)], "vec binary"
            )
            self.table.append(sparse_df.withColumn("vec_hash", F.xxhash64("vec")))
        return self

    def search(
        self, queries: DataFrame, query_key: str, k: int = DEFAULT_MATCHES
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbors, scanning only the posting lists of its bands.

        A query with fewer than ``k`` distinct candidate vectors falls back to an exact search over all rows.
        """
        validate_count(k, "k", minimum=1)
        (key,), corpus = self.table.key, self.table.read()
        with scratch_scope() as materialize_result:
            keyed_queries = (
                queries.select(query_key, "vec")
                .toDF("_query", "vec")
                .dropna(subset="_query")
            )
            banded_queries = ensure_parallelism(materialize(_with_bands(keyed_queries)))
            probes = banded_queries.selectExpr(
                "_query", "vec", "explode(concat(bands, array(vec_hash))) AS band"
            )
            probed_postings = self.postings.read().join(
                force_shuffle_join(probes.select("band").distinct()), "band"
            )
            postings = materialize(probed_postings.distinct())
            vectors = top_k_per_group(corpus, ["vec_hash"], [key], 1, "_copy").select(
                "vec_hash", "vec"
            )
            matches = _search_posting_lists(
                probes,
                postings.join(force_shuffle_join(vectors), "vec_hash"),
                postings,
                k,
            )
            matched_queries = materialize_result(
                _get_queries_with_k_matches(matches, k).withColumnRenamed(
                    "_query", query_key
                )
            )

        neighbors = matched_queries.select(query_key, F.inline("_nearest"))
        top_rows_per_vector = top_k_per_group(
            corpus.drop("vec"), ["vec_hash"], [key], k, "_copy"
        )
        approx_matches = top_k_per_group(
            neighbors.join(force_shuffle_join(top_rows_per_vector), "vec_hash"),
            [query_key],
            ["distance", key],
            k,
        )
        fallback_queries = queries.join(
            force_shuffle_join(matched_queries.select(query_key)),
            query_key,
            "left_anti",
        )
        exact_matches = knn_join(
            fallback_queries,
            corpus.drop("vec_hash"),
            query_key,
            key,
            k,
            decode=_from_sparse,
        )
        return approx_matches.select(exact_matches.columns).union(exact_matches)


def build_signature_index(
    corpus: DataFrame,
    path: str,
    key: str,
    examples: DataFrame | None = None,
    recall: float = DEFAULT_RECALL,
) -> SignatureIndex:
    """Index the valid rows of a possibly empty corpus of sparse vectors, replacing any index under ``path``."""
    spark = corpus.sparkSession
    with Folder(spark, path).new_version() as version:
        index = SignatureIndex(spark, path, version)
        index.table.create_if_absent(_with_bands(corpus).drop("bands").schema, [key])
        index.postings.create_if_absent(POSTING_SCHEMA)
        index.append(corpus, examples, recall)
    return SignatureIndex(spark, path)
