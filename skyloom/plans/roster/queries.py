"""Run the roster jobs with default settings on a directory of input datasets, writing to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyloom.plans.roster import health, history, payloads, polling, report
from skyloom.sources.datasets import read_dataset, split_at_timestamp
from skyloom.sources.scratch import scratch_path
from skyloom.sources.tables import Table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "roster_responses")


def roster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one line per person and a head count line for every response, and read them back."""
    return report.write_response_reports(
        _read_responses(spark, data_dir), scratch_path(spark)
    ).read()


def roster_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response's outcome, and compare its declared and listed counts."""
    return payloads.classify_payload_outcomes(_read_responses(spark, data_dir))


def roster_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per person record in every valid response, and read the table back."""
    people = payloads.explode_people(_read_responses(spark, data_dir))
    return (
        Table(spark, scratch_path(spark), "roster_people")
        .replace(people, ["response_id", "person_no"])
        .read()
    )


def roster_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Python greeting function to every person, aggregating results and failures per response."""
    calls_table = Table(spark, scratch_path(spark), "person_calls")
    responses = _read_responses(spark, data_dir)
    return report.map_people(
        responses,
        calls_table,
        report.greet_person,
        "string",
        greeting=report.DEFAULT_GREETING,
    )


def roster_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into the current roster in two batches, ordered by ``landed_at``."""
    table = Table(spark, scratch_path(spark), "current_roster")
    for batch in split_at_timestamp(_read_responses(spark, data_dir), "landed_at"):
        polling.upsert_roster(batch, table)
    return polling.read_current_people(table)


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List arrivals and departures between consecutive snapshots."""
    return history.find_arrivals_and_departures(_read_responses(spark, data_dir))


def roster_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshots into continuous stays per person and craft."""
    return history.compute_stays(_read_responses(spark, data_dir))


def craft_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people aboard each craft per day."""
    return history.compute_daily_occupancy(_read_responses(spark, data_dir))


def crew_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into connected components linked by shared crafts."""
    return history.find_crew_networks(_read_responses(spark, data_dir))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures masked by the fallback, per endpoint and failure type."""
    return health.summarize_endpoint_health(
        read_dataset(spark, data_dir, "roster_endpoints"),
        _read_responses(spark, data_dir),
    )


def endpoint_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the endpoints that failed five or more consecutive polls."""
    return health.find_failure_streaks(_read_responses(spark, data_dir))


def endpoint_poll_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoints for the next poll, excluding those paused after repeated failures."""
    return health.get_endpoints_to_poll(
        read_dataset(spark, data_dir, "roster_endpoints"),
        _read_responses(spark, data_dir),
    )
