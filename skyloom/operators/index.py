"""A persistent inverted-file (IVF) index (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the *cell* of its nearest centroid, and a query probes only its nearest
cells. Neighbouring cells share a partition (the ``shelf`` column), so most partitions can be pruned.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.vectors import DIMENSION
from skyloom.operators.clustering import (
    DEFAULT_ITERATIONS,
    CellCentroids,
    fit_centroids,
)
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.keys import filter_new_keys
from skyloom.operators.matrices import (
    to_list_array,
    as_matrix,
    to_binary_array,
    block_slices,
    squared_norms,
)
from skyloom.operators.nearest import DEFAULT_MATCHES, compute_ground_truth
from skyloom.operators.scanning import (
    MAX_BROADCAST_QUERIES,
    SearchSpec,
    run_search,
    choose_num_buckets,
)
from skyloom.operators.vectors import map_vectors, pack_vectors
from skyloom.parameters import validate_count, validate_fraction
from skyloom.session import get_shuffle_partitions, use_small_arrow_batches
from skyloom.sources.folders import Folder
from skyloom.sources.scratch import materialize, scratch_scope
from skyloom.sources.tables import Table

MANIFEST_FILE = "_index.json"
SEARCH_TUNING_FILE = "_effort.json"
CENTROID_SCHEMA = "cell_id int, centre array<float>, rows bigint, shelf int"
_SCORES_PER_BLOCK = 1 << 24


def _assign_to_cells(vectors: DataFrame, key: str, cells: pa.Table) -> DataFrame:
    """Assign vectors to their nearest cells and repartition for writing, splitting large partitions across tasks."""
    partition_ids = cells["shelf"].to_numpy()
    cell_sizes = cells["rows"].to_numpy()
    num_tasks = get_shuffle_partitions(vectors.sparkSession)
    centroids = CellCentroids.on_shelves(
        as_matrix(cells["centre"]), cell_sizes, partition_ids
    )
    row_fractions = np.bincount(partition_ids, cell_sizes) / max(1, cell_sizes.sum())
    writer_offsets = ((row_fractions.cumsum() - row_fractions) * num_tasks).astype(
        np.int32
    )
    writer_counts = (row_fractions * num_tasks).astype(np.int32) + 1
    columns = (
        cells["cell_id"].to_numpy(),
        partition_ids,
        writer_offsets[partition_ids],
        writer_counts[partition_ids],
    )
    cells_bc = vectors.sparkSession.sparkContext.broadcast((vars(centroids), columns))

    def assign_batch(matrix: np.ndarray) -> list:
        centroid_fields, cell_columns = cells_bc.value
        nearest, distances = CellCentroids(**centroid_fields).nearest(matrix)
        cell_ids, *partition_columns = (column[nearest] for column in cell_columns)
        return [
            to_binary_array(matrix.astype(np.float32) + 0),
            cell_ids,
            distances,
            *partition_columns,
        ]

    output_schema = "vec binary, cell_id int, centre_distance double, shelf int, _first_writer int, _writers int"
    assigned_df = map_vectors(
        vectors, assign_batch, output_schema, centroids.centres.shape[1]
    )
    partitioned_df = assigned_df.repartitionById(
        num_tasks, F.col("_first_writer") + F.pmod(F.hash(key), F.col("_writers"))
    )
    return partitioned_df.drop("_first_writer", "_writers").sortWithinPartitions(
        "shelf", "cell_id"
    )


def _nearest_cells(
    matrix: np.ndarray, centroids: pa.Table, n_probe: int, min_rows: int
) -> pa.Array:
    """Return each vector's ``n_probe`` nearest cells in order, adding more as needed to cover ``min_rows`` rows."""
    centroid_matrix = as_matrix(centroids["centre"])
    half_sq_norms = squared_norms(centroid_matrix) / 2
    max_probes = min(len(centroid_matrix), max(n_probe, min_rows))
    nearest = np.empty((len(matrix), max_probes), np.int64)
    for query_slice in block_slices(
        len(matrix), max(1, _SCORES_PER_BLOCK // len(centroid_matrix))
    ):
        queries = matrix[query_slice].astype(np.float64)
        scores = half_sq_norms - np.hstack(
            [
                queries @ centroid_matrix[block].T
                for block in block_slices(len(centroid_matrix))
            ]
        )
        top_indices = np.argpartition(scores, max_probes - 1)[:, :max_probes]
        nearest[query_slice] = np.take_along_axis(
            top_indices, np.take_along_axis(scores, top_indices, 1).argsort(), 1
        )
    cell_sizes = centroids["rows"].to_numpy()[nearest]
    probe_mask = (np.arange(max_probes) < n_probe) | (
        cell_sizes.cumsum(axis=1) - cell_sizes < min_rows
    )
    offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, centroids["cell_id"].to_numpy()[nearest[probe_mask]]
    )


def _probes_to_reach(
    matrix: np.ndarray, cell_ids: pa.ChunkedArray, centroids: pa.Table
) -> list[int]:
    """Return the number of probes each vector needs to reach its target cell in ``cell_ids``."""
    probe_order = as_matrix(
        _nearest_cells(matrix, centroids, len(centroids), min_rows=0)
    )
    return ((probe_order == cell_ids.to_numpy()[:, None]).argmax(axis=1) + 1).tolist()


class VectorIndex:
    """An IVF index stored at a path. Opens the current version by default."""

    def __init__(
        self, spark: SparkSession, path: str, version: Folder | None = None
    ) -> None:
        self.spark = spark
        self.folder = version or Folder(spark, path).current_version()
        manifest = self.folder.read_json(MANIFEST_FILE)
        self.key = manifest["key"]
        self.dim = manifest["dim"]
        self.table = Table(spark, self.folder.path, "vectors")

    def centres(self) -> DataFrame:
        """Return each cell's centroid, partition and row count at build time."""
        return self.spark.read.schema(CENTROID_SCHEMA).parquet(
            (self.folder / "centres").path
        )

    @cached_property
    def _centres(self) -> pa.Table:
        return self.centres().toArrow().sort_by("cell_id").combine_chunks()

    @cached_property
    def _shared_centres(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self._centres)

    @property
    def cell_count(self) -> int:
        return len(self._centres)

    @property
    def default_probes(self) -> int:
        """The default ``n_probe``: a heuristic for well-clustered vectors, or the tuned value if it is higher."""
        tuned_probes = (
            self.folder.read_json(SEARCH_TUNING_FILE)["n_probe"]
            if (self.folder / SEARCH_TUNING_FILE).exists()
            else 1
        )
        return min(
            self.cell_count,
            max(tuned_probes, math.ceil(2 * math.sqrt(self.cell_count))),
        )

    def read(self, with_commit: bool = False) -> DataFrame:
        """Return the indexed rows with ``cell_id``, ``centre_distance`` and a packed ``vec``."""
        return self.table.read(with_commit)

    def _on_shelves_of(
        self, df: DataFrame, cell_ids: pa.Array | pa.ChunkedArray
    ) -> DataFrame:
        partition_ids = (
            self._centres["shelf"]
            .filter(pc.is_in(self._centres["cell_id"], cell_ids))
            .unique()
        )
        return df.filter(f"shelf IN ({', '.join(map(str, partition_ids)) or 'NULL'})")

    def read_cell(self, cell_id: int) -> DataFrame:
        """Read one cell, scanning only its partition."""
        return self._on_shelves_of(self.read(), pa.array([cell_id], pa.int32())).filter(
            F.col("cell_id") == cell_id
        )

    def append(self, df: DataFrame) -> VectorIndex:
        """Append valid rows whose key is not yet indexed, leaving centroids and existing rows unchanged."""
        with use_small_arrow_batches(self.spark):
            self.table.append(
                _assign_to_cells(
                    filter_new_keys(df, self.read(), [self.key]),
                    self.key,
                    self._centres,
                )
            )
        return self

    def route(
        self, queries: DataFrame, n_probe: int, k: int = DEFAULT_MATCHES
    ) -> DataFrame:
        """Add the ``cells`` to probe for each valid query, nearest first, including enough for ``k`` matches."""
        validate_count(n_probe, "n_probe", minimum=1)
        centroids_bc = self._shared_centres
        return map_vectors(
            queries,
            lambda matrix: [
                to_binary_array(matrix.astype(np.float32)),
                _nearest_cells(matrix, centroids_bc.value, n_probe, k),
            ],
            "vec binary, cells array<int>",
            self.dim,
        )

    def search_routed(
        self,
        routed_df: DataFrame,
        query_keys: list[str],
        k: int,
        n_probe: int,
        **options,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its probed cells, reading only their partitions."""

        def prune_partitions(df: DataFrame, queries: pa.Table) -> DataFrame:
            return self._on_shelves_of(df, pc.list_flatten(queries["cells"]))

        # Each query's cell list is broadcast with it and counts towards the broadcast size limit.
        options.setdefault(
            "max_broadcast", MAX_BROADCAST_QUERIES * self.dim // (self.dim + n_probe)
        )
        num_buckets = choose_num_buckets(
            self.spark, pc.sum(self._centres["rows"]).as_py()
        )
        cells_per_bucket = math.ceil(self.cell_count / num_buckets)
        spec = SearchSpec(
            query_keys,
            self.key,
            k,
            shelves=num_buckets,
            neighbouring_cells=cells_per_bucket,
            dim=self.dim,
            **options,
        )
        return run_search(
            spec, routed_df, self.read().drop("centre_distance"), prune_partitions
        ).drop("shelf")

    def search(
        self,
        queries: DataFrame,
        query_key: str,
        k: int = DEFAULT_MATCHES,
        n_probe: int | None = None,
        **options,
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours, with exact distances, probing ``n_probe`` cells."""
        n_probe = self.default_probes if n_probe is None else n_probe
        routed_df = self.route(queries.select(query_key, "vec"), n_probe, k)
        return self.search_routed(routed_df, [query_key], k, n_probe, **options)

    def _effort(self, queries: pa.Table, matches: pa.Table, recall: float) -> int:
        validate_fraction(recall, "recall")
        probe_counts = [
            count
            for block in block_slices(
                len(matches), max(1, _SCORES_PER_BLOCK // self.cell_count)
            )
            for count in _probes_to_reach(
                as_matrix(queries["vec"][block]),
                matches["cell_id"][block],
                self._centres,
            )
        ]
        return (
            sorted(probe_counts)[math.ceil(recall * len(probe_counts)) - 1]
            if probe_counts
            else 1
        )

    def effort_for_recall(
        self,
        queries: DataFrame,
        query_key: str,
        recall: float,
        k: int = DEFAULT_MATCHES,
    ) -> int:
        """Estimate the smallest ``n_probe`` that achieves the target ``recall`` on representative queries."""
        queries = queries.select(query_key, "vec")
        corpus = self.read().select(self.key, "cell_id", "vec")
        return self._effort(
            *compute_ground_truth(
                queries, queries.count(), corpus, query_key, self.key, k, dim=self.dim
            ),
            recall,
        )

    def effort_for_own_vectors(self, recall: float, k: int = DEFAULT_MATCHES) -> int:
        """Estimate the smallest ``n_probe`` that achieves the target ``recall``, using indexed vectors as queries.

        Self-matches and exact duplicates are excluded: they are always in the first probed cell and inflate recall.
        """
        corpus = self.read().selectExpr("xxhash64(vec) AS vec_hash", "cell_id", "vec")
        options = {"dim": self.dim, "repeated_keys": True}
        queries, matches = compute_ground_truth(
            corpus, corpus.count(), corpus, "vec_hash", "vec_hash", k + 1, **options
        )
        non_self_mask = pc.greater(matches["distance"], 0)
        return self._effort(
            queries.filter(non_self_mask), matches.filter(non_self_mask), recall
        )


def build_vector_index(
    corpus: DataFrame,
    path: str,
    key: str,
    n_cells: int | None = None,
    seed: int = 42,
    dim: int = DIMENSION,
    passes: int = DEFAULT_ITERATIONS,
    training_share: float = 1.0,
    partition_per_cell: bool = False,
    recall: float | None = None,
    examples: DataFrame | None = None,
) -> VectorIndex:
    """Build an index over the valid rows of a corpus, replacing any existing index at ``path``.

    Centroids and rows are published as one version. ``n_cells`` defaults to the square root of the row
    count. Centroids are trained on the fraction ``training_share`` of the rows, but all rows are indexed.
    If ``recall`` is set, an extra scan tunes ``n_probe`` to that target and saves it as a lower bound on
    the search default. Tuning queries come from the ``vec`` column of ``examples`` if given, otherwise
    from the indexed vectors.
    """
    if n_cells is not None:
        validate_count(n_cells, "n_cells", minimum=1)
    validate_fraction(training_share, "training_share")
    spark = corpus.sparkSession
    with scratch_scope(), use_small_arrow_batches(spark), Folder(
        spark, path
    ).new_version() as version:
        vectors = materialize(ensure_parallelism(pack_vectors(corpus, dim)))
        row_count = vectors.count()
        centroids = fit_centroids(
            vectors,
            row_count,
            n_cells or math.ceil(math.sqrt(row_count)),
            dim,
            seed,
            passes,
            training_share,
        )
        cell_ids = np.arange(len(centroids.centres), dtype=np.int32)
        partition_ids = cell_ids if partition_per_cell else centroids.shelves
        centroid_lists = to_list_array(centroids.centres)
        cells = pa.table(
            {
                "cell_id": cell_ids,
                "centre": centroid_lists,
                "rows": centroids.sizes,
                "shelf": partition_ids,
            }
        )

        table = Table(spark, version.path, "vectors").replace(
            _assign_to_cells(vectors, key, cells), [key], ["shelf"]
        )
        cell_sizes = table.read().groupBy("cell_id").agg(F.count("*").alias("rows"))
        centroids_df = spark.createDataFrame(cells)
        used_centroids_df = (
            centroids_df.drop("rows").join(cell_sizes, "cell_id")
            if row_count
            else centroids_df
        )
        used_centroids_df.coalesce(1).write.parquet((version / "centres").path)
        version.write_json(MANIFEST_FILE, {"key": key, "dim": dim})
        if recall is not None:
            index = VectorIndex(spark, path, version)
            if examples is None:
                n_probe = index.effort_for_own_vectors(recall)
            else:
                n_probe = index.effort_for_recall(
                    examples.withColumn("example", F.xxhash64("*")), "example", recall
                )
            version.write_json(SEARCH_TUNING_FILE, {"n_probe": n_probe})
    return VectorIndex(spark, path)


def append_to_index(df: DataFrame, path: str) -> VectorIndex:
    """Append new rows to the index at ``path`` without rebuilding it."""
    return VectorIndex(df.sparkSession, path).append(df)


def approx_nearest_k(
    queries: DataFrame,
    path: str,
    query_key: str,
    k: int = DEFAULT_MATCHES,
    n_probe: int | None = None,
) -> DataFrame:
    """Run an approximate k-NN search on the index at ``path``, probing ``n_probe`` cells per query."""
    return VectorIndex(queries.sparkSession, path).search(
        queries, query_key, k, n_probe
    )
