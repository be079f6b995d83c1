"""Size-balanced sharding with sampled split keys, as in sample sort, using only built-in Spark functions.

Records are sorted by text hash, then by id hash. A size-weighted sample of these keys defines the
boundaries of many small ranges. Exact range sizes are then computed, oversized ranges are resampled
and split, and each shard is assigned a contiguous sequence of ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from skyloom.llm.frames import nest_row, nested_literal, deterministic_rand, unnest_row
from skyloom.parameters import validate_count, validate_fraction
from skyloom.sources.folders import Folder
from skyloom.sources.scratch import materialize, scratch_scope

TOLERANCE = 0.04
RANGES_PER_TOLERANCE = 4
SAMPLES_PER_RANGE = 16
MAX_RANGE_BYTES = 4 << 30
LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1

SortKey = tuple[int, int]


def _range_index(boundaries: Sequence[SortKey]) -> Column:
    """Return a row's range index: the number of sorted boundaries at or below its key, found by binary search."""
    keys = [{"group": text_hash, "tie": id_hash} for text_hash, id_hash in boundaries]
    boundary_array = nested_literal(keys, "array<struct<group: long, tie: long>>")
    steps = nested_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= F.struct("group", "tie"),
            index + step,
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _lookup_by_range(values: Mapping[int, dict], fields: str) -> Column:
    """Look up a struct by the row's ``range``, returning null if the range is not in ``values``."""
    lookup_table = [
        values.get(range_id) for range_id in range(max(values, default=-1) + 1)
    ]
    return F.get(
        nested_literal(lookup_table, f"array<struct<{fields}>>"), F.col("range")
    )


def _collect_range_stats(ranged_df: DataFrame) -> list[Row]:
    """Collect each range's byte, row and key counts and whether it has multiple groups, sorted by range."""
    stats_df = ranged_df.groupBy("range").agg(
        F.sum("size").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.count("*").alias("keys"),
        (F.min("group") < F.max("group")).alias("mixed"),
    )
    return sorted(stats_df.collect())


def _sample_split_keys(
    ranged_df: DataFrame,
    oversized: Sequence[Row],
    target_bytes: float,
    samples_per_range: int,
    seed: int,
) -> set[SortKey]:
    """Sample keys from the oversized ranges, weighted by size, and return split keys about every ``target_bytes``.

    In a range with multiple groups, split keys are placed on both sides of an entire group, so a large
    group gets its own range and a small group is never split.
    """
    is_mixed = _lookup_by_range(
        {row["range"]: {"mixed": row["mixed"]} for row in oversized}, "mixed: boolean"
    )["mixed"]
    stride = target_bytes / samples_per_range
    sample_df = ranged_df.withColumn("mixed", is_mixed).dropna(subset="mixed")
    sample_df = sample_df.filter(
        deterministic_rand(F.lit(seed), "group", "tie") * stride < F.col("size")
    )
    weighted_df = sample_df.withColumn("weight", F.greatest("size", F.lit(stride)))
    # The sample has about `samples_per_range` keys per output range, regardless of the input row count.
    cum_weight = F.sum("weight").over(
        Window.partitionBy("range").orderBy("group", "tie")
    )
    quantiles_df = weighted_df.withColumn(
        "crosses",
        F.floor(cum_weight / target_bytes)
        > F.floor((cum_weight - F.col("weight")) / target_bytes),
    )
    split_keys = set()
    for text_hash, id_hash, has_multiple_groups in (
        quantiles_df.filter("crosses").select("group", "tie", "mixed").collect()
    ):
        bounds = (
            (LEAST_LONG, GREATEST_LONG)
            if has_multiple_groups
            else (id_hash, min(id_hash + 1, GREATEST_LONG))
        )
        split_keys.update((text_hash, bound) for bound in bounds)
    return split_keys


def _plan_shards(
    keys_df: DataFrame, shards: int, tolerance: float, samples_per_range: int
) -> tuple[list[SortKey], dict[int, dict]]:
    """Return the range boundaries and a mapping from each range to its shard and row offset within that shard."""
    boundaries: list[SortKey] = []
    for attempt in count():
        ranged_df = keys_df.withColumn("range", _range_index(boundaries))
        range_stats = _collect_range_stats(ranged_df)
        total_bytes = sum(row["bytes"] for row in range_stats)
        max_bytes = min(MAX_RANGE_BYTES, tolerance * total_bytes / shards)
        oversized = [
            row for row in range_stats if row["bytes"] > max_bytes and row["keys"] > 1
        ]
        if not oversized:
            break
        split_keys = _sample_split_keys(
            ranged_df,
            oversized,
            max_bytes / RANGES_PER_TOLERANCE,
            samples_per_range,
            attempt,
        )
        boundaries = sorted(split_keys.union(boundaries))

    layout = {}
    cum_bytes = 0
    shard_row_counts = [0] * shards
    for row in range_stats:
        shard = math.floor((cum_bytes + row["bytes"] / 2) * shards / total_bytes)
        layout[row["range"]] = {"shard": shard, "before": shard_row_counts[shard]}
        cum_bytes += row["bytes"]
        shard_row_counts[shard] += row["rows"]
    return boundaries, layout


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = TOLERANCE,
    samples_per_range: int = SAMPLES_PER_RANGE,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus 1), ``shard`` and ``slot`` (zero-based row number within the shard).

    Each shard's size deviates from the mean by at most ``tolerance`` times the mean or the size of the
    largest row, whichever is greater. Identical texts are adjacent and share a shard unless their combined
    size exceeds that tolerance. The result does not depend on the input's partitioning.

    A null text has size 1, and a null id is treated as a regular id. Rows with the same text and id get
    consecutive slots in one shard. Small inputs may leave some shards empty, and empty input gives empty
    output. Existing columns with the output names are overwritten. Only per-range summaries and split
    keys are collected to the driver.
    """
    validate_count(shards, "shards", minimum=1)
    validate_count(samples_per_range, "samples_per_range", minimum=1)
    validate_fraction(tolerance, "tolerance")
    size = F.zeroifnull(F.octet_length("text")).cast("bigint") + 1
    keyed_df = nest_row(
        docs, size=size, group=F.xxhash64("text"), tie=F.xxhash64("doc_id")
    )
    with scratch_scope():
        keys_df = keyed_df.groupBy("group", "tie").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        boundaries, layout = _plan_shards(
            materialize(keys_df), shards, tolerance, samples_per_range
        )

    assignment = _lookup_by_range(layout, "shard: int, before: long")
    range_row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("group", "tie")
    )
    numbered_df = keyed_df.withColumn("range", _range_index(boundaries)).withColumn(
        "inside", range_row_number
    )
    assigned_df = numbered_df.withColumns(
        {
            "shard": assignment["shard"],
            "slot": assignment["before"] + F.col("inside") - 1,
        }
    )
    return unnest_row(assigned_df, ["size", "shard", "slot"])


def write_shards(assigned_df: DataFrame, path: str) -> str:
    """Publish the output of :func:`assign_shards` as a new version under ``path`` and return the version's path.

    Each shard is a Parquet partition ``shard=<number>``. Reading its files in name order yields rows in slot order.
    """
    folder = Folder(assigned_df.sparkSession, path)
    with scratch_scope(), folder.new_version() as pending_version:
        materialize(assigned_df).orderBy("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(pending_version.path)
    return folder.current_version().path
