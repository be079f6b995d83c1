"""Endpoint health checks that surface polling failures masked by the fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.distribution import find_hot_keys
from skyloom.operators.ordering import collapse_runs, with_hot_key_slices
from skyloom.parameters import validate_count
from skyloom.plans.roster.payloads import COUNT_SCHEMA, POLL_ORDER, with_payloads

PAUSE_AFTER_FAILURES = 5
PAUSE_HOURS = 72


def summarize_endpoint_health(endpoints: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each endpoint's polls and failures by type, including endpoints never polled or no longer listed."""
    polls = (
        with_payloads(responses, COUNT_SCHEMA)
        .select("endpoint_id", *POLL_ORDER, "outcome")
        .distinct()
    )
    poll_stats = polls.groupBy("endpoint_id").agg(
        F.expr("count(*) AS polls"),
        F.expr("count_if(outcome = 'no_reply') AS no_reply"),
        F.expr("count_if(outcome = 'http_error') AS http_errors"),
        F.expr("count_if(outcome IN ('malformed', 'missing_key')) AS bad_bodies"),
        F.expr("count_if(outcome <> 'ok') / count(*) AS fallback_share"),
        F.expr("max(fetched_at) FILTER (WHERE outcome = 'ok') AS last_good_at"),
    )
    joined = endpoints.select("endpoint_id", "url").join(
        poll_stats, "endpoint_id", "full"
    )
    return joined.fillna(0, ["polls", "no_reply", "http_errors", "bad_bodies"])


def find_failure_streaks(
    responses: DataFrame, min_failures: int = PAUSE_AFTER_FAILURES
) -> DataFrame:
    """Return each endpoint's streaks of at least ``min_failures`` consecutive failed polls."""
    validate_count(min_failures, "min_failures", minimum=1)
    polls = with_payloads(responses, COUNT_SCHEMA).selectExpr(
        "endpoint_id", *POLL_ORDER, "outcome = 'ok' AS good"
    )
    polls = with_hot_key_slices(
        polls.distinct(),
        "endpoint_id",
        POLL_ORDER,
        find_hot_keys(responses, "endpoint_id"),
    )
    streaks = collapse_runs(polls, "endpoint_id", POLL_ORDER, ["good"]).filter(
        f"NOT good AND rows >= {min_failures}"
    )
    return streaks.selectExpr(
        "endpoint_id",
        "first.response_id AS first_response_id",
        "first.fetched_at AS started_at",
        "last.fetched_at AS ended_at",
        "rows AS failures",
        "following IS NOT NULL AS recovered",
    )


def get_endpoints_to_poll(
    endpoints: DataFrame,
    responses: DataFrame,
    min_failures: int = PAUSE_AFTER_FAILURES,
    pause_hours: int = PAUSE_HOURS,
    now: str | None = None,
) -> DataFrame:
    """Filter out endpoints that are paused because their last ``min_failures`` or more polls all failed.

    A paused endpoint is retried ``pause_hours`` after its last poll. ``now`` defaults to the latest poll time overall.
    """
    validate_count(pause_hours, "pause_hours", minimum=1)
    as_of = (
        F.lit(now).cast("timestamp_ntz")
        if now
        else responses.agg(F.max("fetched_at")).scalar()
    )
    in_cooldown = (
        F.col("ended_at") + F.make_dt_interval(hours=F.lit(pause_hours)) > as_of
    )
    paused = find_failure_streaks(responses, min_failures).filter(
        ~F.col("recovered") & in_cooldown
    )
    return endpoints.join(paused, "endpoint_id", "left_anti")
