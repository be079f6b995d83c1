"""Streaming ingestion and monitoring of galaxy records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.operators.keys import get_quarantine_table
from skyloom.parameters import validate_number
from skyloom.plans.galaxies.feed import parse_and_materialize_feed
from skyloom.plans.galaxies.load import store_records
from skyloom.plans.galaxies.rules import (
    COLUMNS,
    DEFAULT_THRESHOLD,
    DISTANCE_COL,
    open_galaxy_table,
)
from skyloom.sources.datasets import SCHEMAS
from skyloom.sources.tables import Table
from skyloom.streaming.runner import (
    APPEND_COMPACTION_GROWTH_RATIO,
    COMPACTION_INTERVAL,
    deduplicate_stream,
    upsert_streaming_aggregate,
    start_stream,
)

RECORD_LINEAGE = "record_id bigint"
FEED_RECORD_SCHEMA = f"line_id bigint, file_name string, {SCHEMAS['galaxy_catalog']}"
FEED_REJECT_SCHEMA = "line_id bigint, file_name string, reason string, raw_line string"
LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def _compact_with_quarantine(table: Table) -> None:
    for target in (table, get_quarantine_table(table)):
        target.compact(COMPACTION_INTERVAL, APPEND_COMPACTION_GROWTH_RATIO)


def incremental_load(
    extracts: DataFrame,
    table: Table,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch by key. The table is the only state, and a batch with no new records is a no-op."""
    validate_number(threshold, "threshold")
    open_galaxy_table(table.spark, table.location, table.name, RECORD_LINEAGE)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        store_records(batch_df, table, threshold)
        _compact_with_quarantine(table)
        table.signal_update(only_if_changed=True)

    return start_stream(extracts, checkpoint, process_batch, interval)


def ingest_feed(
    lines: DataFrame, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Parse each feed line and write it exactly once, to the target table if valid or to quarantine otherwise."""
    table.create_if_absent(FEED_RECORD_SCHEMA)
    quarantine_table = get_quarantine_table(table).create_if_absent(FEED_REJECT_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = parse_and_materialize_feed(
            batch_df.select("line_id", "file_name", "raw_line")
        )
        rejected_df = parsed_df.filter("verdict <> 'ok'").selectExpr(
            "line_id", "file_name", "verdict AS reason", "raw_line"
        )
        quarantine_table.append(rejected_df, label)
        table.append(
            parsed_df.filter("verdict = 'ok'").select("line_id", "file_name", *COLUMNS),
            label,
        )
        _compact_with_quarantine(table)

    return start_stream(lines, checkpoint, process_batch, interval)


def count_feed_lines(table: Table, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Count valid, rejected and near-galaxy lines per file from the two output tables of :func:`ingest_feed`."""
    valid_df = table.read().select(
        "file_name",
        F.lit(True).alias("valid"),
        (F.col(DISTANCE_COL) < threshold).alias("near"),
    )
    rejected_df = (
        get_quarantine_table(table)
        .read()
        .selectExpr("file_name", "false AS valid", "false AS near")
    )
    return (
        valid_df.unionByName(rejected_df)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(valid) AS valid_lines"),
            F.expr("count_if(NOT valid) AS rejected_lines"),
            F.expr("count_if(near) AS near_lines"),
        )
    )


def monitor_extracts(
    extracts: DataFrame,
    table: Table,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts of deduplicated records by extraction date, including late-arriving records."""
    validate_number(threshold, "threshold")
    flagged_df = extracts.select(
        "record_id",
        F.expr("date(extracted_at) AS extract_date"),
        (F.col(DISTANCE_COL) < threshold).alias("near"),
        F.expr("name IS NULL AS unnamed"),
        F.expr(f"landed_at > extracted_at + {LATE_ARRIVAL_THRESHOLD} AS late"),
    )
    count_exprs = [
        F.count_if(flag).alias(f"{flag}_records")
        for flag in ("near", "unnamed", "late")
    ]
    daily_counts_df = (
        deduplicate_stream(flagged_df, "record_id")
        .groupBy("extract_date")
        .agg(F.count("*").alias("records"), *count_exprs)
    )
    return upsert_streaming_aggregate(
        daily_counts_df, table, ["extract_date"], checkpoint, interval
    )
