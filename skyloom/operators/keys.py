"""Primary key enforcement for Parquet tables: validation, deduplication, upserts and quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.expressions import ColumnOrName
from skyloom.operators.columns import align_by_name
from skyloom.operators.distribution import estimated_bytes
from skyloom.sources.tables import Table

SIZE_RATIO_THRESHOLD = 20


def nulls_last(*columns: str) -> list[Column]:
    """Build ascending, nulls-last sort keys for operators that compare rows as structs."""
    return [sort_key for name in columns for sort_key in (F.isnull(name), F.col(name))]


def dedupe_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName] | None = None,
    last: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first (or ``last``) row according to ``order_by``.

    The default order is the non-key columns, ascending with nulls last. Partial aggregation
    means each task emits one row per key, regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    if not value_cols:
        return df.distinct()
    agg_func = F.max_by if last else F.min_by
    selected_row = agg_func(
        F.struct(*value_cols), F.struct(*(order_by or nulls_last(*value_cols)))
    )
    return (
        df.groupBy(*key_cols)
        .agg(selected_row.alias("_row"))
        .select(*key_cols, "_row.*")
        .select(*df.columns)
    )


def filter_new_keys(
    batch_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``existing_df``."""
    existing_keys = existing_df.select(*key_cols)
    batch_keys = batch_df.select(*key_cols)
    if estimated_bytes(existing_keys) > SIZE_RATIO_THRESHOLD * estimated_bytes(
        batch_keys
    ):
        # An anti join cannot broadcast its small left side. This semi join can broadcast the batch keys,
        # so the large table is scanned without a shuffle.
        existing_keys = existing_keys.join(batch_keys, list(key_cols), "left_semi")
    return batch_df.join(existing_keys, list(key_cols), "left_anti").select(
        *batch_df.columns
    )


def find_key_violations(
    df: DataFrame, key: str, *extra_aggs: Column, rows: Column | None = None
) -> DataFrame:
    """Return null and duplicate keys as ``violation``, the key column and ``row_count``.

    ``extra_aggs`` are additional aggregates per key. For pre-aggregated input, ``rows`` is the
    number of source rows that each input row represents.
    """
    key_counts = df.groupBy(key).agg(
        F.sum(F.lit(1) if rows is None else rows).alias("row_count"), *extra_aggs
    )
    violation = F.when(F.isnull(key), "null_key").when(
        F.col("row_count") > 1, "repeated"
    )
    return key_counts.select(violation.alias("violation"), "*").filter(
        "violation IS NOT NULL"
    )


def insert_new(df: DataFrame, table: Table, label: str = "") -> Table:
    """Append rows whose key is not in the table. ``df`` must already be deduplicated by key.

    A null key fails the load and leaves the table unchanged.
    """
    key_cols = table.key
    if not key_cols:
        raise ValueError(f"table {table.name} has no key")
    new_df = filter_new_keys(df, table.read(), key_cols) if table.last_commit else df
    null_checks = {
        name: F.coalesce(
            name, F.raise_error(f"null in key column {name} of {table.name}")
        )
        for name in key_cols
    }
    return table.append(new_df.withColumns(null_checks), label)


def insert_or_ignore(
    df: DataFrame,
    table: Table,
    order_by: Sequence[ColumnOrName] | None = None,
    label: str = "",
) -> Table:
    """Insert the first row for each new key. Existing rows are never updated, so the load is idempotent."""
    return insert_new(
        dedupe_by_key(align_by_name(df, table.schema), table.key, order_by),
        table,
        label,
    )


def upsert_newer(df: DataFrame, table: Table, order_by: Sequence[str]) -> Table:
    """Upsert the latest row per key by ``order_by``, unless the existing row is at least as recent."""
    key_cols = table.key
    latest_df = dedupe_by_key(
        align_by_name(df, table.schema), key_cols, order_by, last=True
    )
    if table.last_commit:
        existing_df = table.read().select(
            *key_cols, F.struct(*order_by).alias("_stored")
        )
        is_newer = F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored"))
        latest_df = (
            latest_df.join(existing_df, key_cols, "left")
            .filter(is_newer)
            .drop("_stored")
        )
    return table.upsert(latest_df)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for rows rejected from ``table``."""
    return table.companion("quarantine")


def quarantine_rows(
    rejected_df: DataFrame, table: Table, key_cols: Sequence[str]
) -> None:
    """Write rejected rows to the quarantine table for ``table``, deduplicating by key within and across loads."""
    quarantine_table = get_quarantine_table(table).create_if_absent(
        rejected_df.schema, key_cols
    )
    insert_new(rejected_df.dropDuplicates(list(key_cols)), quarantine_table)
