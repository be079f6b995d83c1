"""Row numbers, running totals, runs and medians without sending a whole table or hot key to one task.

A window function processes each window partition in a single task. To avoid that bottleneck, the
table, or each hot key, is first range-partitioned into bounded *slices* (:func:`with_range_slices`).
Windows run within a slice, and only a summary of each slice is carried over to the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.expressions import ColumnOrName
from skyloom.operators.distribution import HotKeys, find_hot_keys
from skyloom.parameters import validate_count
from skyloom.sources.scratch import checkpoint_df, materialize

SLICE_COL = "_slice"


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], number: str
) -> DataFrame:
    """Sort by ``order_by``, which must be unique, and prepend a 1-based row number column named ``number``.

    The row number is the row's position in its range partition plus the sizes of all preceding partitions.
    """
    # Spark stores the partition ID above the lowest 33 bits of monotonically_increasing_id().
    position_sql = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) + 1 AS _place"
    sorted_df = checkpoint_df(
        df.orderBy(*order_by).selectExpr(
            "*", f"spark_partition_id() AS {SLICE_COL}", position_sql
        )
    )
    sizes = dict(sorted_df.groupBy(SLICE_COL).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return sorted_df.select(
        F.expr(f"array({offsets_sql})[{SLICE_COL}] + _place").alias(number), *df.columns
    )


def sort_and_number_rows(
    df: DataFrame, sort_col: str, tiebreaker: str, number: str = "report_row"
) -> DataFrame:
    """Sort by ``sort_col`` (ascending, nulls last), then by the unique ``tiebreaker``, and number rows from 1."""
    return with_row_numbers(df, [F.asc_nulls_last(sort_col), tiebreaker], number)


def with_range_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` and add the 1-based partition ID as ``_slice``.

    Spark resamples range boundaries in every job, so the result is materialized to keep slice assignments stable.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(SLICE_COL, F.spark_partition_id() + 1))


def with_hot_key_slices(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Range-partition hot keys into slices by ``order_by`` and assign all other keys to slice 0.

    ``hot_keys`` may be precomputed from a cheaper representation of the same rows.
    """
    hot_keys = hot_keys or find_hot_keys(df, key)
    non_hot_df = df.filter(~hot_keys.covers(key)).withColumn(SLICE_COL, F.lit(0))
    if not hot_keys.hashes:
        return non_hot_df
    return non_hot_df.unionByName(
        with_range_slices(
            df.filter(hot_keys.covers(key)), [key, *order_by], hot_keys.total_parts
        )
    )


def with_running_totals_and_lags(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums (``totals``) and lagged values (``previous``) per key, ordered by ``order_by``.

    ``order_by`` must be unique within a key, and keys must not be null. The input is read twice.
    """
    totals, previous = totals or {}, previous or {}
    slice_keys = [*keys, SLICE_COL]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_slices_window = key_window.rowsBetween(Window.unboundedPreceding, -1)

    slice_groups = sliced_df.filter(f"{SLICE_COL} > 0").groupBy(*slice_keys)
    summaries = slice_groups.agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            F.max_by(value, F.struct(*order_by)).alias(name)
            for name, value in previous.items()
        ),
    )
    carry = F.struct(
        *(F.sum(name).over(prior_slices_window).alias(name) for name in totals),
        *(F.lag(name).over(key_window).alias(name) for name in previous),
    )
    joined = sliced_df.join(
        summaries.select(*slice_keys, carry.alias("_carry")), slice_keys, "left"
    )

    new_cols = {
        name: F.sum(value).over(running_window) + F.zeroifnull(f"_carry.{name}")
        for name, value in totals.items()
    }
    is_slice_start = F.row_number().over(slice_window) == 1
    for name, value in previous.items():
        new_cols[name] = F.when(is_slice_start, F.col(f"_carry.{name}")).otherwise(
            F.lag(value).over(slice_window)
        )
    return joined.select(
        *sliced_df.columns, *(value.alias(name) for name, value in new_cols.items())
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    number: str = "match_rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in the ``number`` column.

    For ``k`` up to 1000, Spark applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    validate_count(k, "k", minimum=1)
    ranked = df.withColumn(
        number, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{number} <= {k}")


def _collapse_runs_within_slices(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Keep the last row of each run in a slice, numbered as ``piece``, and derive its start from the previous run."""
    over_clause = (
        f"OVER (PARTITION BY `{key}`, {SLICE_COL} ORDER BY {', '.join(order_by)})"
    )
    rows = sliced_df.select(
        SLICE_COL,
        key,
        *order_by,
        F.struct(*order_by).alias("last"),
        F.struct(*value_cols).alias("value"),
    )
    run_ends = rows.selectExpr(
        "*",
        f"row_number() {over_clause} AS row_no",
        f"lead(value) {over_clause} AS next_value",
        f"lead(last) {over_clause} AS following",
        f"nth_value(last, 1) {over_clause} AS slice_first",
    ).filter("value IS DISTINCT FROM next_value")
    return run_ends.selectExpr(
        SLICE_COL,
        f"`{key}`",
        f"bigint(row_number() {over_clause}) AS piece",
        "value",
        f"coalesce(lag(following) {over_clause}, slice_first) AS first",
        "last",
        f"bigint(row_no - lag(row_no, 1, 0) {over_clause}) AS rows",
        "following",
    )


def collapse_runs(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run (gaps and islands).

    Adds ``run_no`` (1-based), ``rows``, and three structs of the ``order_by`` columns: the run's
    ``first`` and ``last`` row, and the row ``following`` it, if any. The input must be sliced by
    the same key and ordering. Keys must not be null, and ``order_by`` must be unique within a key.
    """
    partial_runs = materialize(
        _collapse_runs_within_slices(sliced_df, key, order_by, value_cols)
    )

    # Only a hot key's first and last run in each slice can cross a slice boundary.
    is_boundary = F.expr(f"{SLICE_COL} > 0 AND (piece = 1 OR following IS NULL)")
    key_window = Window.partitionBy(key).orderBy(SLICE_COL, "piece")
    continues_run = F.lag("value").over(key_window).eqNullSafe(F.col("value"))
    boundary_runs = (
        partial_runs.filter(is_boundary)
        .withColumns(
            {
                "advance": F.when(F.col("piece") > 1, F.col("piece") - 1)
                .when(continues_run, 0)
                .otherwise(1),
                "following": F.coalesce("following", F.lead("first").over(key_window)),
            }
        )
        .withColumn(
            "run_no",
            F.sum("advance").over(key_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    merged_runs = boundary_runs.groupBy(key, "run_no").agg(
        F.first("value").alias("value"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
        F.max_by("following", "last").alias("following"),
    )

    # Safe to broadcast: at most one key per slice starts in an earlier slice, so the task count bounds the offsets.
    offsets = boundary_runs.filter("piece = 1 AND run_no > 1").select(
        SLICE_COL, key, F.expr("run_no - 1 AS runs_before")
    )
    interior_runs = partial_runs.filter(~is_boundary).join(
        F.broadcast(offsets), [SLICE_COL, key], "left"
    )
    interior_runs = interior_runs.withColumn(
        "run_no", F.expr("piece + zeroifnull(runs_before)")
    ).select(*merged_runs.columns)
    return merged_runs.unionByName(interior_runs).select(
        key, "run_no", "value.*", "first", "last", "following", "rows"
    )


def exact_median(df: DataFrame, key: str, col: str) -> DataFrame:
    """Return the exact ``median`` of a 32-bit integer column for each key with a non-null value.

    A histogram over the upper 16 bits finds the buckets containing the median, and a second one
    counts the values in those buckets. Neither has more than 2 ** 17 rows per key.
    """
    if df.schema[col].dataType.simpleString() not in ("tinyint", "smallint", "int"):
        raise TypeError(f"{col} must be an integer column of at most 32 bits")
    # Wrap the key in a struct to make the join null-safe.
    values = df.filter(F.isnotnull(col)).select(
        F.struct(key).alias("group"),
        F.shiftright(col, 16).alias("bucket"),
        F.col(col).alias("value"),
    )
    contains_median = "2 * before <= total AND 2 * (before + count) >= total"
    buckets = values.groupBy("group", "bucket").count()
    buckets = buckets.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY group ORDER BY bucket) - count AS before",
        "sum(count) OVER (PARTITION BY group) AS total",
    ).filter(contains_median)
    value_counts = (
        values.groupBy("group", "bucket", "value")
        .count()
        .join(buckets.drop("count"), ["group", "bucket"])
    )
    preceding_count = F.expr(
        "before + sum(count) OVER (PARTITION BY group, bucket ORDER BY value) - count"
    )
    middle_values = value_counts.withColumn("before", preceding_count).filter(
        contains_median
    )
    return (
        middle_values.groupBy("group")
        .agg(F.avg("value").alias("median"))
        .select("group.*", "median")
    )
