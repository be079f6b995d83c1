"""Load extracted records into the keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.keys import dedupe_by_key, insert_new, upsert_newer
from skyloom.operators.ordering import sort_and_number_rows
from skyloom.operators.sampling import sample_exact
from skyloom.parameters import validate_number
from skyloom.plans.galaxies.rules import (
    COLUMNS,
    DEFAULT_TABLE,
    DEFAULT_THRESHOLD,
    DISTANCE_COL,
    RECENCY_ORDER,
    VALUE_COLUMNS,
    open_galaxy_table,
    filter_qualifying_records,
    get_rejected_records,
    quarantine_rejected,
)
from skyloom.sources.records import create_empty_df
from skyloom.sources.tables import Table, scan_table

DEFAULT_SAMPLE_SIZE = 20
MERGE_LINEAGE_SCHEMA = "extracted_at timestamp_ntz, record_id bigint"


def insert_first_per_name(
    records: DataFrame, table: Table, order_by: Sequence[str]
) -> None:
    """Insert the first record of each new name, with whichever lineage columns the table has."""
    target_columns = table.schema.names
    insert_columns = [name for name in records.columns if name in target_columns]
    candidates = records.select(
        *insert_columns, F.struct(*order_by).alias("_precedence")
    )
    insert_new(
        dedupe_by_key(candidates, ["name"], ["_precedence"]).select(*insert_columns),
        table,
    )


def store_records(
    records: DataFrame, table: Table, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Quarantine invalid records below the distance threshold and insert the earliest qualifying one per new name."""
    quarantine_rejected(get_rejected_records(records, threshold), table)
    insert_first_per_name(
        filter_qualifying_records(records, threshold), table, ["record_id"]
    )


def load_records(
    records: DataFrame, table: Table, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Store the records and signal the update."""
    store_records(records, table, threshold)
    table.signal_update()


def load_galaxies(
    extracts: DataFrame,
    location: str,
    table_name: str = DEFAULT_TABLE,
    threshold: float = DEFAULT_THRESHOLD,
    sample_size: int | None = None,
    seed: int = 42,
) -> Table:
    """Run the keyed load on all extracts, or on ``sample_size`` records sampled before any filtering.

    Existing rows are never updated, so the job is idempotent and can be restarted at any point.
    """
    validate_number(threshold, "threshold")
    if sample_size is not None:
        extracts = sample_exact(extracts, sample_size, "record_id", seed)
    table = open_galaxy_table(extracts.sparkSession, location, table_name)
    load_records(extracts, table, threshold)
    return table


def build_galaxy_report(table: Table) -> DataFrame:
    """Return the full table sorted by ascending distance, including rows from runs with a higher threshold."""
    return sort_and_number_rows(scan_table(table, COLUMNS), DISTANCE_COL, "name")


def upsert_latest_records(
    extracts: DataFrame,
    location: str,
    table_name: str = DEFAULT_TABLE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Upsert the latest qualifying record for each name and return the table's rows.

    ``action`` reports what this run did to each row. The table stores each row's extraction
    timestamp, so a late-arriving older record changes nothing. A table that lacks the
    lineage columns is rewritten once to add them.
    """
    validate_number(threshold, "threshold")
    table = open_galaxy_table(
        extracts.sparkSession, location, table_name, MERGE_LINEAGE_SCHEMA
    )
    if "extracted_at" not in table.schema.names:
        migrated_df = table.read().unionByName(
            create_empty_df(table.spark, MERGE_LINEAGE_SCHEMA), allowMissingColumns=True
        )
        table.replace(migrated_df, table.key)
    before_df = table.read().select("name", F.struct(*VALUE_COLUMNS).alias("before"))

    quarantine_rejected(get_rejected_records(extracts, threshold), table)
    upsert_newer(
        filter_qualifying_records(extracts, threshold).select(*COLUMNS, *RECENCY_ORDER),
        table,
        RECENCY_ORDER,
    )
    table.signal_update()

    has_changed = F.col("before") != F.struct(*VALUE_COLUMNS)
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(before_df, "name", "left")
        .select(*COLUMNS, action.alias("action"))
    )
