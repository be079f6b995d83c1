"""Broadcast and tiled scan strategies shared by all exact and indexed vector searches.

The cross join is never materialized: each task multiplies a block of queries by a block of the
corpus and emits only the candidate pairs that survive pruning. A query side of at most
``max_broadcast`` rows is broadcast, so the corpus is scanned once and never shuffled. Otherwise,
both sides are partitioned into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from skyloom.functions.vectors import DIMENSION
from skyloom.operators.distribution import collect_if_small
from skyloom.operators.keys import dedupe_by_key
from skyloom.operators.matrices import (
    as_matrix,
    to_binary_array,
    find_candidate_pairs,
    iter_valid_blocks,
)
from skyloom.operators.ordering import top_k_per_group
from skyloom.operators.vectors import pack_vectors, filter_valid_vectors
from skyloom.parameters import validate_count, validate_number
from skyloom.sources.records import create_empty_df
from skyloom.sources.scratch import materialize

# 16,384 vectors of 384 floats take 24 MiB.
MAX_BROADCAST_QUERIES = 16_384
TILE_ROWS = 16_384
SCAN_ROWS = 2048
MAX_UNPRUNED_DUPLICATES = 4
MAX_BUCKETS = 1 << 18


@dataclass(frozen=True)
class SearchSpec:
    """Match criteria and execution settings for a vector search.

    Attributes:
        query_keys: The columns that identify a query.
        key: The corpus column that identifies a match and breaks ties.
        k: Matches per query, or None for all within ``radius``.
        radius: Exclusive upper bound on the match distance.
        decimals: Rank by the distance rounded to this many decimal places.
        repeated_keys: Whether corpus rows may share a key. If so, matches are deduplicated
            by key, keeping the nearest row.
        as_of: The query and corpus time columns for a point-in-time search. Corpus rows
            later than the query are excluded.
        shelves: The number of buckets that cells are assigned to for tiling. If set, a query
            matches only rows whose ``cell_id`` is in its ``cells``.
        neighbouring_cells: The number of consecutive cell IDs assigned to the same bucket.
        decode: Converts the corpus ``vec`` column to a matrix.
        dim: The expected vector dimension; rows with any other length are dropped.
        max_broadcast: The maximum number of queries to broadcast.
        tile_rows: The target number of rows on each side of a tile.
        reach: The query column holding each query's maximum match distance (inclusive).
    """

    query_keys: Sequence[str]
    key: str
    k: int | None
    radius: float = math.inf
    decimals: int | None = None
    repeated_keys: bool = False
    as_of: tuple[str, str] | None = None
    shelves: int | None = None
    neighbouring_cells: int = 1
    decode: Callable[[pa.Array], np.ndarray] = as_matrix
    dim: int = DIMENSION
    max_broadcast: int = MAX_BROADCAST_QUERIES
    tile_rows: int = TILE_ROWS
    reach: str | None = None

    def __post_init__(self) -> None:
        validate_number(self.radius, "radius")
        if self.k is not None:
            validate_count(self.k, "k", minimum=1)

    def shelf_of(self, cell: Column) -> Column:
        return (
            F.call_function("div", cell, F.lit(self.neighbouring_cells)) % self.shelves
        )


def _prune_duplicate_vectors(spec: SearchSpec, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop duplicate vectors that are outranked for every query by ``k`` other copies in the same cell."""
    packed = (
        to_binary_array(as_matrix(batch["vec"]))
        if pa.types.is_nested(batch["vec"].type)
        else batch["vec"]
    )
    vector_ids = packed.dictionary_encode().indices.to_numpy()
    if spec.shelves:
        cells = batch["cell_id"].dictionary_encode().indices.to_numpy()
        _, vector_ids = np.unique(
            cells * np.int64(len(batch)) + vector_ids, return_inverse=True
        )
    if np.bincount(vector_ids).max() <= spec.k + MAX_UNPRUNED_DUPLICATES:
        return batch
    rows = pd.DataFrame(
        {"copy_of": vector_ids, "key": pc.rank(batch[spec.key], tiebreaker="dense")}
    )
    rows["time"] = batch[spec.as_of[1]].to_numpy() if spec.as_of else 0
    rows = rows.drop_duplicates()
    is_top_k = rows.groupby("copy_of")["key"].rank(method="dense") <= spec.k
    latest_top_k_time = (
        rows["time"].where(is_top_k).groupby(rows["copy_of"]).transform("max")
    )
    return batch.take(
        rows.index[is_top_k | (rows["time"] < latest_top_k_time)].to_numpy()
    )


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


class _PartitionScanner:
    """Scans one task's corpus batches against a non-empty table of queries."""

    def __init__(
        self, spec: SearchSpec, queries: pa.Table, passthrough_cols: Sequence[str]
    ) -> None:
        self.search = spec
        self.queries = queries
        self.carried = passthrough_cols
        self.vectors = as_matrix(queries["vec"])
        # Per-query distance threshold for pruning, tightened as closer rows are found.
        self.reach = np.full(len(queries), float(spec.radius))
        if spec.reach:
            self.reach = np.minimum(self.reach, queries[spec.reach].to_numpy())
        if spec.shelves:
            cells = queries["cells"].combine_chunks()
            self.probing = _group_by_cell(
                pc.list_parent_indices(cells).to_numpy(), cells.flatten().to_numpy()
            )

    def _meetings(self, batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the (query indices, batch row indices) groups to compare."""
        if not self.search.shelves:
            return [(np.arange(len(self.queries)), np.arange(len(batch)))]
        rows_by_cell = _group_by_cell(
            np.arange(len(batch)), batch["cell_id"].to_numpy()
        )
        return [
            (self.probing[cell], rows)
            for cell, rows in rows_by_cell.items()
            if cell in self.probing
        ]

    def _compare(
        self,
        batch: pa.RecordBatch,
        points: np.ndarray,
        query_rows: np.ndarray,
        rows: np.ndarray,
    ) -> tuple:
        spec = self.search
        max_distances = self.reach[query_rows]
        options = {}
        if spec.decimals is not None:
            options["slack"] = 10.0**-spec.decimals
        if spec.repeated_keys:
            options["counted"] = (
                ~batch[spec.key].take(rows).to_pandas().duplicated().to_numpy()
            )
        if spec.as_of:
            query_time_col, corpus_time_col = spec.as_of
            options["times"] = (
                self.queries[query_time_col].to_numpy()[query_rows],
                batch[corpus_time_col].to_numpy()[rows],
            )
        left, right, distances = find_candidate_pairs(
            self.vectors[query_rows], points[rows], max_distances, spec.k, **options
        )
        self.reach[query_rows] = max_distances
        return query_rows[left], rows[right], distances

    def pairs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs that survive pruning, with their distances."""
        for block in iter_valid_blocks(batches, self.search.dim, SCAN_ROWS):
            batch = (
                _prune_duplicate_vectors(self.search, block) if self.search.k else block
            )
            comparisons = self._meetings(batch)
            if not comparisons:
                continue
            points = self.search.decode(batch["vec"])
            candidates = [
                self._compare(batch, points, query_rows, rows)
                for query_rows, rows in comparisons
            ]
            left, right, distances = map(np.concatenate, zip(*candidates))
            mask = (distances <= self.reach[left]) & (distances < self.search.radius)
            columns = {
                name: self.queries[name].take(left[mask]).combine_chunks()
                for name in self.search.query_keys
            }
            columns |= {name: batch[name].take(right[mask]) for name in self.carried}
            yield pa.record_batch({**columns, "distance": distances[mask]})


def _pair_schema(
    spec: SearchSpec, query_schema: StructType, corpus: DataFrame
) -> tuple[list[str], StructType]:
    excluded_cols = ("vec", "cell_id") if spec.shelves else ("vec",)
    passthrough_fields = [
        field for field in corpus.schema if field.name not in excluded_cols
    ]
    fields = [*(query_schema[name] for name in spec.query_keys), *passthrough_fields]
    return [field.name for field in passthrough_fields], StructType(fields).add(
        "distance", "double"
    )


def scan_with_broadcast(
    spec: SearchSpec, queries: pa.Table, corpus: DataFrame
) -> DataFrame:
    """Broadcast the collected queries and return their candidate pairs from a single corpus scan."""
    passthrough_cols, schema = _pair_schema(
        spec, from_arrow_schema(queries.schema, prefer_timestamp_ntz=True), corpus
    )
    if not len(queries):
        return create_empty_df(corpus.sparkSession, schema)
    queries_bc = corpus.sparkSession.sparkContext.broadcast(queries)
    return corpus.mapInArrow(
        lambda batches: _PartitionScanner(
            spec, queries_bc.value, passthrough_cols
        ).pairs(batches),
        schema,
    )


def choose_num_buckets(spark: SparkSession, num_rows: int) -> int:
    """Choose a bucket count that uses every core and lets most buckets fit in one tile."""
    return min(
        MAX_BUCKETS,
        max(spark.sparkContext.defaultParallelism, 2 * num_rows // TILE_ROWS),
    )


def _scan_in_tiles(
    spec: SearchSpec, queries: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Run a block nested-loop join within each bucket, splitting skewed buckets into more tiles."""
    passthrough_cols, schema = _pair_schema(spec, queries.schema, corpus)
    queries = materialize(pack_vectors(queries, spec.dim))
    if spec.shelves:
        queries = queries.withColumn(
            "_shelf", F.explode(F.array_distinct(F.transform("cells", spec.shelf_of)))
        )
        queries = queries.withColumn(
            "cells",
            F.filter("cells", lambda cell: spec.shelf_of(cell) == F.col("_shelf")),
        )
        corpus = corpus.withColumn("_shelf", spec.shelf_of(F.col("cell_id")))
    else:
        queries = queries.withColumn("_shelf", F.lit(0))
        corpus = corpus.withColumn("_shelf", F.lit(0))

    def count_parts(df: DataFrame, part_col: str) -> DataFrame:
        return df.groupBy("_shelf").agg(
            F.expr(f"int(ceil(count(*) / {spec.tile_rows})) AS {part_col}s")
        )

    # Safe to broadcast: one row per bucket, up to MAX_BUCKETS. Counting does not read or compute any vectors.
    counts = count_parts(queries, "_query_part").join(
        count_parts(corpus, "_corpus_part"), "_shelf"
    )
    layout = F.broadcast(
        corpus.sparkSession.createDataFrame(counts.toArrow(), counts.schema)
    )

    def group_by_tile(
        df: DataFrame, keys: Sequence[str], part_col: str, other_part_col: str
    ) -> GroupedData:
        assigned = df.join(layout, "_shelf").withColumn(
            part_col, F.pmod(F.hash(*keys), F.col(f"{part_col}s"))
        )
        replicated = assigned.withColumn(
            other_part_col, F.expr(f"explode(sequence(0, {other_part_col}s - 1))")
        )
        return replicated.drop(f"{part_col}s", f"{other_part_col}s").groupBy(
            "_shelf", "_query_part", "_corpus_part"
        )

    def scan_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        fields = [
            *query_table.select(spec.query_keys).schema,
            *corpus_table.select(passthrough_cols).schema,
        ]
        output_schema = pa.schema(
            [
                *(field.with_nullable(True) for field in fields),
                ("distance", pa.float64()),
            ]
        )
        combined = (
            corpus_table.sort_by("cell_id") if spec.shelves else corpus_table
        ).combine_chunks()
        pairs = (
            _PartitionScanner(spec, query_table, passthrough_cols).pairs(
                combined.to_batches()
            )
            if len(query_table)
            else []
        )
        return pa.Table.from_batches(pairs, output_schema)

    query_tiles = group_by_tile(queries, spec.query_keys, "_query_part", "_corpus_part")
    corpus_tiles = group_by_tile(
        pack_vectors(corpus, spec.dim), [spec.key, "vec"], "_corpus_part", "_query_part"
    )
    return query_tiles.cogroup(corpus_tiles).applyInArrow(
        scan_tile, schema.toNullable()
    )


def rank_pairs(spec: SearchSpec, pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs if keys may repeat, then rank and keep each query's ``k`` nearest if ``k`` is set."""
    if spec.repeated_keys:
        pairs = dedupe_by_key(pairs, [*spec.query_keys, spec.key], ["distance"])
    if spec.k is None:
        return pairs
    score = "distance" if spec.decimals is None else F.round("distance", spec.decimals)
    ranked = top_k_per_group(pairs, spec.query_keys, [score, spec.key], spec.k)
    return ranked.select(
        *spec.query_keys, "match_rank", *pairs.columns[len(spec.query_keys) :]
    )


def run_search(
    spec: SearchSpec,
    queries: DataFrame,
    corpus: DataFrame,
    prefilter: Callable[[DataFrame, pa.Table], DataFrame] | None = None,
) -> DataFrame:
    """Return the query keys, ``match_rank``, corpus columns except ``vec``, and ``distance`` of each match.

    If the query side is small enough to collect, ``prefilter`` can use it to prune the corpus scan.
    """
    required_cols = [
        *spec.query_keys,
        "vec",
        *(spec.as_of or ())[:1],
        *(["cells"] if spec.shelves else []),
    ]
    if spec.reach:
        required_cols.append(spec.reach)
    queries = filter_valid_vectors(queries.select(*required_cols), spec.dim)
    if spec.as_of:
        queries = queries.dropna(subset=spec.as_of[0])
        corpus = corpus.dropna(subset=spec.as_of[1])
    collected = (
        collect_if_small(queries, spec.max_broadcast) if spec.max_broadcast else None
    )
    if collected is None:
        return rank_pairs(spec, _scan_in_tiles(spec, queries, corpus))
    return rank_pairs(
        spec,
        scan_with_broadcast(
            spec, collected, prefilter(corpus, collected) if prefilter else corpus
        ),
    )


def filter_and_sort_probed_cells(corpus: DataFrame, queries: pa.Table) -> DataFrame:
    """Filter a corpus that is not stored by cell to the probed cells, and sort each partition by ``cell_id``."""
    probed_cells = pa.table({"cell_id": pc.list_flatten(queries["cells"]).unique()})
    # Safe to broadcast: this is smaller than the collected queries, which already passed the size check.
    probed_cells_df = F.broadcast(corpus.sparkSession.createDataFrame(probed_cells))
    return corpus.join(probed_cells_df, "cell_id", "left_semi").sortWithinPartitions(
        "cell_id"
    )
