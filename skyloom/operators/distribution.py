"""Utilities for repartitioning small inputs, handling skewed join keys and collecting bounded results."""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.session import get_shuffle_partitions

SPLIT_BYTES = 128 << 20
HOT_KEY_ROWS = 10_000
HOT_KEY_SAMPLE = 0.005
# Salt buckets are hash-partitioned across tasks, so several small buckets balance better than one large one.
HOT_KEY_SALT_FACTOR = 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. Use it to choose a plan, never as a memory bound."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_balanced_file_scan(df: DataFrame, num_cores: int) -> bool:
    """Say whether ``df`` only filters and projects files, none of which holds more than two cores' share."""
    plan = df._jdf.queryExecution().sparkPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.getClass().getSimpleName() != "FileSourceScanExec":
        return False
    # Compare files rather than splits: a Parquet file with one row group is read by one task however it is split.
    file_sizes = [
        file.fileSize() for file in plan.selectedPartitions().toPartitionArray()
    ]
    return max(file_sizes, default=0) * num_cores <= 2 * sum(file_sizes)


def ensure_parallelism(df: DataFrame, keep_even_files: bool = False) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses every core.

    Large and streaming inputs are returned unchanged. With ``keep_even_files``, balanced file scans
    are also returned unchanged to avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= num_cores * SPLIT_BYTES:
        return df
    return (
        df
        if keep_even_files and _is_balanced_file_scan(df, num_cores)
        else df.repartition(num_cores)
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected to the driver for a broadcast.

    Spark chooses broadcast joins by file size, which is a poor estimate for exploded or compressed rows.
    """
    return df.hint("merge")


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Return all rows if there are at most ``max_rows``, else None."""
    rows = df.limit(max_rows + 1).toArrow()
    return rows.combine_chunks() if len(rows) <= max_rows else None


def collect_sample(
    df: DataFrame, key: str, count: int, rows: int, seed: int = 0
) -> pa.Table:
    """Collect a deterministic sample of up to ``count`` distinct rows, where ``rows`` is the input row count.

    Selects the rows with the lowest ``key`` hashes, filtering on the hash first to keep the shuffle small.
    """
    hashed_df = df.withColumn(
        "_lot", F.expr(f"xxhash64({int(seed)}, `{key}`) / pow(2, 64) + 0.5")
    )
    fraction = 4 * count / max(1, rows)
    while True:
        sample = (
            hashed_df.filter(F.col("_lot") <= fraction)
            .distinct()
            .orderBy("_lot")
            .limit(count)
            .toArrow()
        )
        if len(sample) == count or fraction >= 1:
            return sample.drop_columns("_lot")
        fraction *= 16


class HotKeys(NamedTuple):
    """Hashes of skewed keys, with the salt bucket counts needed for the largest key and for all of them combined."""

    hashes: list[int]
    parts: int = 1
    total_parts: int = 1

    def covers(self, key: str) -> Column:
        hash_literals = ", ".join(f"{value}L" for value in self.hashes)
        return F.expr(
            f"xxhash64(`{key}`) IN ({hash_literals})" if hash_literals else "false"
        )

    def parts_of(self, key: str) -> Column:
        return F.when(self.covers(key), self.parts).otherwise(1)

    def salt(self, key: str, salt_by: str) -> Column:
        """Return each row's salt bucket within its key."""
        return F.pmod(F.hash(salt_by), self.parts_of(key))


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate which keys exceed half an average shuffle partition's rows; there are at most two per partition."""
    key_counts = (
        df.select(F.xxhash64(key).alias("hash"))
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy("hash")
        .count()
    )
    sample_size, max_count = key_counts.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(max(count))"
    ).first()
    threshold = max(
        HOT_KEY_ROWS * HOT_KEY_SAMPLE,
        sample_size / get_shuffle_partitions(df.sparkSession) / 2,
    )
    if max_count <= threshold:
        return HotKeys([])
    hot_counts = dict(key_counts.filter(F.col("count") > threshold).collect())
    bucket_size = threshold / HOT_KEY_SALT_FACTOR
    return HotKeys(
        sorted(hot_counts),
        math.ceil(max_count / bucket_size),
        math.ceil(sum(hot_counts.values()) / bucket_size),
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a dimension table of any size, salting hot keys to avoid skew.

    Fact rows with a hot key are salted by the hash of ``salt_by``, and only those keys' dimension rows
    are replicated. AQE skew join handling does not apply when the dimension comes directly from an
    aggregation. ``how`` is ``inner`` or ``left``; ``hot`` may be precomputed from a cheaper form of the facts.
    """
    hot = hot or find_hot_keys(fact_df, key)
    if not hot.hashes:
        return fact_df.join(dim_df, key, how)
    salted_df = fact_df.withColumn("_salt", hot.salt(key, salt_by))
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.parts_of(key) - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
