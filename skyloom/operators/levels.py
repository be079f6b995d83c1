"""A hierarchical k-means index that recursively splits cells until none exceeds the leaf size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.vectors import DIMENSION
from skyloom.operators.distribution import salted_join
from skyloom.operators.matrices import (
    to_list_array,
    as_matrix,
    to_binary_array,
    iter_blocks,
    find_nearest_centroid,
    sum_rows_by_group,
)
from skyloom.operators.nearest import DEFAULT_MATCHES, knn_join, compute_ground_truth
from skyloom.operators.scanning import (
    MAX_BROADCAST_QUERIES,
    SearchSpec,
    filter_and_sort_probed_cells,
    run_search,
    choose_num_buckets,
)
from skyloom.operators.vectors import (
    map_vectors,
    merge_sums,
    pack_vectors,
    partial_sums,
)
from skyloom.parameters import validate_count, validate_fraction
from skyloom.sources.scratch import materialize, scratch_scope

LEAF_SIZE = 64
FANOUT = 16
ROWS_PER_TASK = 4096
SPLIT_ITERATIONS = 4
DEFAULT_BEAM_WIDTH = 12
# Target recall on the tuning sample, with enough margin for unsampled queries to still reach 90%.
DEFAULT_RECALL = 0.97
PREFIX_LEVELS = 3
ROWS_PER_BRANCH = 1 << 18
_ASSIGNMENT_SCHEMA = "cell_path array<int>, vec binary"


def _fit_split_centroids(
    matrix: np.ndarray, cell_size: int, leaf_size: int, fanout: int, seed: int
) -> np.ndarray:
    """Run k-means on distinct vectors and return the centroids of two or more non-empty clusters."""
    num_clusters = min(fanout, len(matrix), -(-2 * cell_size // leaf_size))
    centroids = matrix[
        np.random.default_rng([len(matrix), seed]).choice(
            len(matrix), num_clusters, replace=False
        )
    ]
    labels, _ = find_nearest_centroid(matrix, centroids)
    for _ in range(SPLIT_ITERATIONS):
        cluster_ids, sums = sum_rows_by_group(labels, matrix)
        means = (sums / np.bincount(labels)[cluster_ids, None]).astype(np.float32)
        new_labels, _ = find_nearest_centroid(matrix, means)
        if new_labels.min() == new_labels.max():
            break
        centroids, labels = means, new_labels
    return centroids[np.unique(labels)]


def _build_assignment_table(
    paths: list[list[int]], vectors: pa.ChunkedArray
) -> pa.Table:
    return pa.table(
        {"cell_path": pa.array(paths, pa.list_(pa.int32())), "vec": vectors}
    )


def _split_large_cells(
    cells: DataFrame, leaf_size: int, fanout: int, seed: int
) -> DataFrame:
    """Split cells that span multiple tasks by one level, using centroids fitted on one partition of each cell."""

    def fit_child_centroids(partition: pa.Table) -> pa.Table:
        matrix = as_matrix(partition.sort_by("vec")["vec"])
        centroids = _fit_split_centroids(
            matrix, partition["size"][0].as_py(), leaf_size, fanout, seed
        )
        return (
            partition[:1]
            .select(["cell_path", "parts"])
            .append_column("centres", to_binary_array(centroids.reshape(1, -1)))
        )

    def assign_to_children(partition: pa.Table, centroids: pa.Table) -> pa.Table:
        if not len(partition):
            return _build_assignment_table([], partition["vec"])
        matrix = as_matrix(partition["vec"])
        path = partition["cell_path"][0].as_py()
        labels, _ = find_nearest_centroid(
            matrix, as_matrix(centroids["centres"]).reshape(-1, matrix.shape[1])
        )
        return _build_assignment_table(
            [[*path, child] for child in labels.tolist()], partition["vec"]
        )

    partitioned_df = cells.withColumn(
        "part", F.expr("pmod(hash(cell_path, vec), parts)")
    )
    child_centroids = partitioned_df.filter("part = 0").groupBy("cell_path")
    child_centroids = child_centroids.applyInArrow(
        fit_child_centroids, "cell_path array<int>, parts int, centres binary"
    )
    child_centroids = child_centroids.selectExpr(
        "cell_path", "centres", "explode(sequence(0, parts - 1)) AS part"
    )
    cogrouped = partitioned_df.groupBy("cell_path", "part").cogroup(
        child_centroids.groupBy("cell_path", "part")
    )
    return cogrouped.applyInArrow(assign_to_children, _ASSIGNMENT_SCHEMA)


def _split_small_cells(
    cells: DataFrame, leaf_size: int, fanout: int, seed: int
) -> DataFrame:
    """Split cells that fit in a single task into leaves of at most ``leaf_size`` vectors."""

    def split_into_leaves(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec")
        matrix = as_matrix(cell["vec"])
        paths = cell["cell_path"].to_pylist()
        stack = [np.arange(len(cell))]
        while stack:
            row_indices = stack.pop()
            if len(row_indices) > leaf_size:
                points = matrix[row_indices]
                labels, _ = find_nearest_centroid(
                    points,
                    _fit_split_centroids(points, len(points), leaf_size, fanout, seed),
                )
                for row_index, child in zip(row_indices.tolist(), labels.tolist()):
                    paths[row_index].append(child)
                stack += [row_indices[labels == child] for child in np.unique(labels)]
        return _build_assignment_table(paths, cell["vec"])

    return cells.groupBy("cell_path").applyInArrow(
        split_into_leaves, _ASSIGNMENT_SCHEMA
    )


def split_into_levels(
    distinct_df: DataFrame,
    leaf_size: int = LEAF_SIZE,
    fanout: int = FANOUT,
    task_rows: int = ROWS_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Assign each distinct packed ``vec`` to a leaf cell of at most ``leaf_size`` vectors.

    ``cell_path`` lists the child indices from the root to that leaf. Each task holds at most roughly
    ``task_rows`` vectors, regardless of skew in cell sizes.
    """
    validate_count(leaf_size, "leaf_size", minimum=1)
    validate_count(fanout, "fanout", minimum=2)
    validate_count(task_rows, "task_rows", minimum=max(leaf_size, LEAF_SIZE))
    cells = materialize(
        distinct_df.selectExpr("cast(array() AS array<int>) AS cell_path", "vec")
    )
    small_cell_dfs = []
    while True:
        large_cell_sizes = (
            cells.groupBy("cell_path")
            .agg(F.count("*").alias("size"))
            .filter(f"size > {task_rows}")
        )
        if large_cell_sizes.isEmpty():
            return _split_small_cells(
                reduce(DataFrame.unionByName, small_cell_dfs, cells),
                leaf_size,
                fanout,
                seed,
            )
        large_cells = materialize(
            large_cell_sizes.withColumn(
                "parts", F.expr(f"int(ceil(size / {task_rows}))")
            )
        )
        joined_df = salted_join(
            cells, large_cells, "cell_path", salt_by="vec", how="left"
        )
        small_cell_dfs.append(
            joined_df.filter("parts IS NULL").select("cell_path", "vec")
        )
        cells = materialize(
            _split_large_cells(
                joined_df.filter("parts IS NOT NULL"), leaf_size, fanout, seed
            )
        )


def compute_level_centroids(assigned_df: DataFrame) -> DataFrame:
    """Return every cell in the tree with its ``level``, vector count (``vectors``) and centroid (``centre``)."""

    def sum_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches):
            matrix = as_matrix(batch["vec"])
            yield partial_sums(
                batch["key"], np.column_stack([matrix, np.ones(len(matrix))])
            )

    def sum_by_ancestor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            partial_sums(batch["key"], as_matrix(batch["vec"], np.float64))
            for batch in iter_blocks(batches)
        )

    def compute_means(totals: np.ndarray) -> list:
        return [
            totals[:, -1].astype(np.int64),
            to_list_array((totals[:, :-1] / totals[:, -1:]).astype(np.float32)),
        ]

    path_sql = "from_json(key, 'array<int>')"
    ancestors_sql = f"transform(sequence(0, size({path_sql})), depth -> to_json(slice({path_sql}, 1, depth)))"
    leaf_sums = assigned_df.selectExpr("to_json(cell_path) AS key", "vec").mapInArrow(
        sum_by_leaf, "key string, vec binary"
    )
    ancestor_sums = leaf_sums.selectExpr(
        f"explode({ancestors_sql}) AS key", "vec"
    ).mapInArrow(sum_by_ancestor, leaf_sums.schema)
    cells = map_vectors(
        merge_sums(ancestor_sums),
        compute_means,
        "vectors bigint, centre array<float>",
        packed_type=np.float64,
    )
    return cells.selectExpr(
        f"size({path_sql}) AS level", f"{path_sql} AS cell_path", "vectors", "centre"
    )


def cell_id(path: str) -> str:
    """Build SQL for a cell ID: the path hash in the high bits, its first child indices (4 bits each) in the low bits."""
    prefix = " + ".join(
        f"shiftleft(nvl(get({path}, {level}), 0) % 16, {4 * level})"
        for level in range(PREFIX_LEVELS)
    )
    return f"shiftleft(shiftrightunsigned(xxhash64({path}), {4 * PREFIX_LEVELS + 1}), {4 * PREFIX_LEVELS}) + {prefix}"


def branch_count(num_vectors: int) -> int:
    """Choose the number of ``branch`` partitions; ``cell_id`` modulo this number encodes a prefix of the cell path."""
    counts = [16**levels for levels in range(1, PREFIX_LEVELS + 1)]
    return next(
        (count for count in counts if count * ROWS_PER_BRANCH >= num_vectors),
        counts[-1],
    )


def _build_cell_search(
    query_key: str, key: str, k: int, num_buckets: int, cells_per_query: int
) -> SearchSpec:
    """Build a search spec whose query broadcast limit decreases as ``cells_per_query`` grows."""
    max_broadcast = (
        MAX_BROADCAST_QUERIES * DIMENSION // (DIMENSION + 2 * cells_per_query)
    )
    return SearchSpec(
        [query_key], key, k, shelves=num_buckets, max_broadcast=max_broadcast
    )


def _beam_search(
    queries: DataFrame,
    cells: DataFrame,
    query_key: str,
    beam: int,
    depth: int,
    num_buckets: int,
) -> DataFrame:
    """Traverse the tree, keeping each query's ``beam`` nearest cells per level, and return its leaves as ``cells``."""
    root_sql = f"array({cell_id('cast(array() AS array<int>)')})"
    frontier = queries.selectExpr(
        query_key, "vec", f"{root_sql} AS cells", f"{root_sql} AS leaves"
    )
    tree = cells.selectExpr(
        "level",
        f"{cell_id('cell_path')} AS child",
        f"vectors <= {LEAF_SIZE} AS is_leaf",
        f"{cell_id('slice(cell_path, 1, level - 1)')} AS cell_id",
        "centre AS vec",
    )
    for level in range(1, depth + 1):
        children = tree.filter(f"level = {level}").drop("level")
        nearest = run_search(
            _build_cell_search(query_key, "child", beam, num_buckets, beam),
            frontier,
            children,
        )
        selected_cells = nearest.groupBy(query_key).agg(
            F.expr("collect_list(child) FILTER (WHERE NOT is_leaf) AS inner"),
            F.expr("collect_list(child) FILTER (WHERE is_leaf) AS reached"),
        )
        leaves_sql = (
            "reached" if level == 1 else "coalesce(concat(leaves, reached), leaves)"
        )
        state_exprs = (
            query_key,
            "vec",
            "nvl(inner, array()) AS cells",
            f"{leaves_sql} AS leaves",
        )
        frontier = materialize(
            frontier.join(selected_cells, query_key, "left").selectExpr(*state_exprs)
        )
    return frontier.selectExpr(query_key, "vec", "leaves AS cells")


def _sample_tuning_queries(
    queries: DataFrame, corpus: DataFrame, query_key: str, key: str, k: int
) -> DataFrame:
    """Sample queries for tuning, listing the leaves that contain their ground-truth matches in ``wanted``."""
    sampled_queries, matches = compute_ground_truth(
        queries,
        queries.count(),
        corpus.select(key, "cell_id", "vec"),
        query_key,
        key,
        k,
    )
    ground_truth = pa.table(
        {
            "trial": matches["_query"],
            "vec": sampled_queries["vec"],
            "leaf": matches["cell_id"],
        }
    )
    ground_truth_df = queries.sparkSession.createDataFrame(
        ground_truth, "trial bigint, vec binary, leaf bigint"
    )
    return materialize(
        ground_truth_df.groupBy("trial", "vec").agg(
            F.collect_list("leaf").alias("wanted")
        )
    )


def search_levels(
    queries: DataFrame,
    cells: DataFrame,
    corpus: DataFrame,
    query_key: str,
    key: str,
    k: int = DEFAULT_MATCHES,
    beam: int = DEFAULT_BEAM_WIDTH,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Run a beam search for each query, then score the ``corpus`` rows in the leaves it reaches.

    The beam width starts at ``beam`` and doubles until a sample of the queries achieves the target
    ``recall``. If the beam covers the widest level, the search falls back to an exact k-NN join.

    Centroids are joined level by level and never broadcast, so their number is not limited. ``corpus`` has a
    ``cell_id`` column and is partitioned by ``branch``. After one full scan for tuning, small query batches
    read only the partitions they probe.
    """
    validate_count(beam, "beam", minimum=k)
    validate_fraction(recall, "recall")
    level_stats = cells.groupBy("level").agg(
        F.count("*").alias("width"), F.max("vectors").alias("size")
    )
    depth, max_width, num_vectors = level_stats.select(
        *(F.zeroifnull(F.max(name)) for name in level_stats.columns)
    ).first()
    num_buckets = choose_num_buckets(queries.sparkSession, num_vectors)
    queries = materialize(pack_vectors(queries.select(query_key, "vec")))

    def meets_target_recall(tuning_queries: DataFrame, beam: int) -> bool:
        with scratch_scope():
            result_df = _beam_search(
                tuning_queries, cells, "trial", beam, depth, num_buckets
            ).join(tuning_queries.drop("vec"), "trial")
            hits_sql = "sum(size(filter(wanted, leaf -> array_contains(cells, leaf))))"
            return (
                result_df.selectExpr(f"nvl({hits_sql} / sum(size(wanted)), 1)").first()[
                    0
                ]
                >= recall
            )

    if beam < max_width:
        with scratch_scope():
            tuning_queries = _sample_tuning_queries(queries, corpus, query_key, key, k)
            while beam < max_width and not meets_target_recall(tuning_queries, beam):
                beam *= 2
    if beam >= max_width:
        return knn_join(queries, corpus.drop("cell_id", "branch"), query_key, key, k)

    def prune_partitions(df: DataFrame, query_batch: pa.Table) -> DataFrame:
        partition_ids = np.unique(
            pc.list_flatten(query_batch["cells"]).to_numpy() % branch_count(num_vectors)
        )
        return filter_and_sort_probed_cells(
            df.filter(f"branch IN ({', '.join(map(str, partition_ids)) or 'NULL'})"),
            query_batch,
        )

    routed_df = _beam_search(queries, cells, query_key, beam, depth, num_buckets)
    spec = _build_cell_search(query_key, key, k, num_buckets, beam * depth)
    return run_search(spec, routed_df, corpus, prune_partitions).drop("branch")
