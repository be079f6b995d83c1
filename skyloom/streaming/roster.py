"""Streaming jobs for roster responses, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.operators.keys import dedupe_by_key, upsert_newer
from skyloom.parameters import validate_count
from skyloom.plans.roster.payloads import (
    COUNT_SCHEMA,
    DEFAULT_FALLBACK,
    POLL_ORDER,
    people_set_op_sql,
    extract_snapshots,
    with_fallback,
)
from skyloom.plans.roster.report import format_count_line
from skyloom.sources.http import MIN_ERROR_STATUS
from skyloom.sources.scratch import materialize
from skyloom.sources.tables import Table
from skyloom.streaming.runner import (
    COMPACTION_INTERVAL,
    deduplicate_stream,
    start_table_consumer,
    upsert_streaming_aggregate,
    start_stream,
)

HEAD_COUNT_SCHEMA = (
    "endpoint_id bigint, response_id bigint, fetched_at timestamp_ntz, used_fallback boolean, "
    "declared_count bigint, line string"
)
INCIDENT_SCHEMA = "endpoint_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint"
INCIDENT_GAP_HOURS = 36


def track_sightings(
    responses: DataFrame, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the first-seen time, last-seen time and snapshot count per person and craft."""
    successful_df = responses.filter(f"status_code < {MIN_ERROR_STATUS}")
    deduped_df = deduplicate_stream(
        successful_df.select(*POLL_ORDER, "status_code", "body"), "response_id"
    )
    sightings_df = (
        extract_snapshots(deduped_df)
        .selectExpr("inline(people)", "fetched_at")
        .groupBy("name", "craft")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("snapshots"),
        )
    )
    return upsert_streaming_aggregate(
        sightings_df, table, ["name", "craft"], checkpoint, interval
    )


def track_head_counts(
    responses: DataFrame,
    table: Table,
    checkpoint: str,
    fallback: Mapping = DEFAULT_FALLBACK,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each endpoint's latest head-count message, parsing only its latest response in each batch."""
    table.create_if_absent(HEAD_COUNT_SCHEMA, key=["endpoint_id"])

    def process_batch(batch_df: DataFrame, _: str) -> None:
        latest_df = with_fallback(
            dedupe_by_key(batch_df, ["endpoint_id"], POLL_ORDER, last=True),
            fallback,
            COUNT_SCHEMA,
        )
        declared_count = F.col("payload.number")
        head_counts_df = latest_df.withColumns(
            {
                "declared_count": declared_count,
                "line": format_count_line(declared_count),
            }
        )
        upsert_newer(
            head_counts_df.select(*table.schema.names), table, POLL_ORDER
        ).compact(COMPACTION_INTERVAL)

    projected_df = responses.select("endpoint_id", *POLL_ORDER, "status_code", "body")
    return start_stream(projected_df, checkpoint, process_batch, interval)


def stream_roster_updates(
    roster_table: Table,
    target_table: Table,
    checkpoint: str,
    order: Sequence[str] = POLL_ORDER,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each roster update to the target exactly once, with counts of people, arrivals and departures.

    Changes are relative to the endpoint's previous update by ``order``, which is stored in a companion table.
    """
    state_table = target_table.companion("last_delivered").create_if_absent(
        roster_table.schema, ["endpoint_id"]
    )

    def compute_change_counts(updates_df: DataFrame) -> DataFrame:
        previous_df = (
            state_table.read()
            .join(updates_df, "endpoint_id", "left_semi")
            .withColumn("_is_new", F.lit(False))
        )
        history_df = previous_df.unionByName(
            updates_df.withColumn("_is_new", F.lit(True))
        )
        lagged_df = history_df.withColumn(
            "before",
            F.lag("people").over(Window.partitionBy("endpoint_id").orderBy(*order)),
        )
        counts_df = lagged_df.filter("_is_new").selectExpr(
            *updates_df.drop("people").columns,
            "bigint(size(people)) AS people",
            f"bigint(size(nvl({people_set_op_sql('array_except', 'people', 'before')}, people))) AS arrived",
            f"bigint(zeroifnull(array_size({people_set_op_sql('array_except', 'before', 'people')}))) AS departed",
        )
        return transform(counts_df)

    def process_batch(updates_df: DataFrame, label: str) -> None:
        target_table.append(compute_change_counts(updates_df), label)
        upsert_newer(updates_df, state_table, order).compact(COMPACTION_INTERVAL)

    target_table.create_if_absent(compute_change_counts(roster_table.read()).schema)
    return start_table_consumer(roster_table, checkpoint, process_batch, interval)


def _merge_failure_intervals(intervals_df: DataFrame, gap: str) -> DataFrame:
    """Merge each endpoint's failure intervals that overlap or are at most ``gap`` apart."""
    endpoint_window = Window.partitionBy("endpoint_id").orderBy(
        "started_at", "ended_at"
    )
    previous_max_end = F.max("ended_at").over(
        endpoint_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens", F.col("started_at") > previous_max_end + F.expr(f"INTERVAL {gap}")
    )
    sessionized_df = flagged_df.withColumn(
        "incident", F.count_if("opens").over(endpoint_window)
    )
    incidents_df = sessionized_df.groupBy("endpoint_id", "incident").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
    )
    return incidents_df.drop("incident")


def track_outages(
    responses: DataFrame,
    table: Table,
    checkpoint: str,
    gap_hours: int = INCIDENT_GAP_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each endpoint's failed polls into incidents, grouping failures at most ``gap_hours`` apart.

    A late-arriving failure can merge two existing incidents.
    """
    validate_count(gap_hours, "gap_hours", minimum=1)
    gap = f"{gap_hours} hours"
    table.create_if_absent(INCIDENT_SCHEMA, key=["endpoint_id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Failures in one gap-sized window share an incident; pre-aggregating keeps the sort small for busy endpoints.
        intervals_df = batch_df.groupBy("endpoint_id", F.window("fetched_at", gap)).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
        intervals_df = materialize(intervals_df.drop("window"))
        existing_df = table.read().join(intervals_df, "endpoint_id", "left_semi")
        table.upsert(
            _merge_failure_intervals(existing_df.unionByName(intervals_df), gap), label
        ).compact(COMPACTION_INTERVAL)

    failed_df = responses.filter(
        f"status_code IS NULL OR status_code >= {MIN_ERROR_STATUS}"
    )
    deduped_df = deduplicate_stream(
        failed_df.select("endpoint_id", *POLL_ORDER), "response_id"
    )
    return start_stream(deduped_df, checkpoint, process_batch, interval)
