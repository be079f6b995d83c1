"""Poll the endpoints and publish the current roster of people in space."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.keys import filter_new_keys, upsert_newer
from skyloom.plans.roster.payloads import (
    DEFAULT_FALLBACK,
    NAMED_PEOPLE_EXPR,
    POLL_ORDER,
    extract_snapshots,
)
from skyloom.plans.roster.report import (
    DEFAULT_GREETING,
    parse_for_report,
    write_report_lines,
)
from skyloom.sources.http import HTTP_CLIENT, REPLY_SCHEMA, Client, http_json_source
from skyloom.sources.tables import Table

REPLIES_TABLE = "poll_replies"
LINES_TABLE = "poll_lines"
POLLED_ROSTER_TABLE = "poll_roster"
POLLS_PER_COMPACTION = 30
POLL_KEY = ["poll_id", "endpoint_id"]
LANDED_SCHEMA = f"poll_id string, endpoint_id bigint, fetched_at timestamp, url string, {REPLY_SCHEMA}"
ROSTER_SCHEMA = (
    "endpoint_id bigint, response_id bigint, fetched_at timestamp_ntz, declared_count bigint, "
    "people array<struct<name: string, craft: string>>"
)


def land_replies(
    endpoints: DataFrame, location: str, poll_id: str, client: Client = HTTP_CLIENT
) -> DataFrame:
    """Fetch and store replies for endpoints not yet fetched in this poll, then return all of the poll's replies."""
    table = Table(endpoints.sparkSession, location, REPLIES_TABLE)
    table.create_if_absent(LANDED_SCHEMA, POLL_KEY)
    poll_filter = F.col("poll_id") == poll_id
    pending = endpoints.select("endpoint_id", "url", *client.argument_cols)
    if table.last_commit:
        pending = filter_new_keys(
            pending, table.read().filter(poll_filter), ["endpoint_id"]
        )
    replies = http_json_source(pending, "url", client)
    with_metadata = replies.withColumns(
        {"poll_id": F.lit(poll_id), "fetched_at": F.current_timestamp()}
    )
    return table.append(with_metadata).read().filter(poll_filter)


def poll_roster(
    endpoints: DataFrame,
    location: str,
    poll_id: str,
    client: Client = HTTP_CLIENT,
    fallback: Mapping = DEFAULT_FALLBACK,
    greeting: str = DEFAULT_GREETING,
) -> DataFrame:
    """Fetch every endpoint, publish the roster and return the report lines.

    Failed fetches use the fallback payload. All output derives from the landed replies, so rerunning a
    ``poll_id`` fetches only endpoints with no stored reply. The roster keeps each endpoint's latest reply:
    retrying an old poll does not overwrite newer data, and a partial poll leaves other endpoints unchanged.
    """
    spark = endpoints.sparkSession
    replies = land_replies(endpoints, location, poll_id, client)
    parsed = parse_for_report(replies, [*POLL_KEY, "fetched_at"], fallback)
    lines_table = write_report_lines(
        parsed, POLL_KEY, Table(spark, location, LINES_TABLE), greeting
    )

    roster = parsed.selectExpr(
        *POLL_KEY,
        "fetched_at",
        "used_fallback",
        "payload.number AS declared_count",
        f"{NAMED_PEOPLE_EXPR} AS people",
    )
    roster_table = Table(spark, location, POLLED_ROSTER_TABLE).create_if_absent(
        roster.schema, ["endpoint_id"]
    )
    upsert_newer(roster, roster_table, ["fetched_at", "poll_id"]).compact(
        POLLS_PER_COMPACTION
    ).signal_update()
    return lines_table.read().filter(F.col("poll_id") == poll_id).drop("poll_id")


def upsert_roster(responses: DataFrame, table: Table) -> Table:
    """Upsert the latest snapshot for each endpoint, ignoring failed polls and older snapshots."""
    table.create_if_absent(ROSTER_SCHEMA, key=["endpoint_id"])
    upsert_newer(
        extract_snapshots(responses).select(*table.schema.names), table, POLL_ORDER
    ).signal_update()
    return table


def read_current_people(table: Table) -> DataFrame:
    """Read the roster table as one row per endpoint, name and craft."""
    return table.read().selectExpr(
        "endpoint_id", "inline(people)", "response_id", "fetched_at"
    )
