"""Derive crew changes, stays, occupancy and crew networks from the roster snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.components import connected_components
from skyloom.operators.distribution import salted_join
from skyloom.operators.ordering import (
    SLICE_COL,
    with_hot_key_slices,
    with_running_totals_and_lags,
)
from skyloom.plans.roster.payloads import (
    POLL_ORDER,
    people_set_op_sql,
    extract_snapshots,
)
from skyloom.sources.scratch import materialize

STAY_KEY = ["endpoint_id", "name", "craft"]
WEEKDAYS = range(7)
_ARRIVALS_EXPR = people_set_op_sql("array_except", "people", "before")
_DEPARTURES_EXPR = people_set_op_sql("array_except", "before", "people")


def _get_sliced_snapshots(responses: DataFrame) -> DataFrame:
    """Parse each snapshot once and slice hot endpoints' histories across tasks to reduce skew."""
    snapshots = materialize(
        extract_snapshots(responses)
        .select("endpoint_id", *POLL_ORDER, "people")
        .distinct()
    )
    return with_hot_key_slices(snapshots, "endpoint_id", POLL_ORDER)


def find_arrivals_and_departures(responses: DataFrame) -> DataFrame:
    """List who ``arrived`` on or ``left`` a craft between consecutive snapshots of an endpoint."""
    lagged_snapshots = with_running_totals_and_lags(
        _get_sliced_snapshots(responses),
        ["endpoint_id"],
        POLL_ORDER,
        previous={"before": "people"},
    )
    changes_expr = f"stack(2, 'arrived', {_ARRIVALS_EXPR}, 'left', {_DEPARTURES_EXPR})"
    changes = lagged_snapshots.selectExpr(
        "endpoint_id", *POLL_ORDER, f"{changes_expr} AS (change, movers)"
    )
    return changes.selectExpr(
        "response_id", "inline(movers)", "endpoint_id", "fetched_at", "change"
    )


def _get_stay_bounds(snapshots: DataFrame) -> DataFrame:
    """Return two boundary rows per stay: its first snapshot (``opens`` is true) and its last."""
    lagged_snapshots = with_running_totals_and_lags(
        snapshots,
        ["endpoint_id"],
        POLL_ORDER,
        totals={"number": F.lit(1)},
        previous={"before": "people", "before_at": "fetched_at"},
    )
    bounds_expr = f"""
        stack(2, true, number, fetched_at, coalesce({_ARRIVALS_EXPR}, people),
                 false, number - 1, before_at, {_DEPARTURES_EXPR})
        AS (opens, snapshot_no, seen_at, movers)"""
    ongoing_bounds = snapshots.groupBy("endpoint_id").agg(
        F.max(SLICE_COL).alias(SLICE_COL),
        F.lit(False).alias("opens"),
        F.count("*").alias("snapshot_no"),
        F.max("fetched_at").alias("seen_at"),
        F.max_by("people", F.struct(*POLL_ORDER)).alias("movers"),
        F.lit(True).alias("ongoing"),
    )
    bounds = lagged_snapshots.selectExpr(
        SLICE_COL, "endpoint_id", bounds_expr, "false AS ongoing"
    ).unionByName(ongoing_bounds)
    return bounds.selectExpr("*", "inline(movers)").drop("movers")


def compute_stays(responses: DataFrame) -> DataFrame:
    """Return one row per stay: a sequence of an endpoint's consecutive snapshots listing a person on a craft.

    Rows are generated only for snapshots where a person appears or disappears, so the cost scales with
    the number of stays rather than the number of observations.
    """
    bounds = materialize(_get_stay_bounds(_get_sliced_snapshots(responses)))
    numbered_bounds = with_running_totals_and_lags(
        bounds,
        STAY_KEY,
        ["snapshot_no", F.expr("NOT opens")],
        {"stay_no": F.expr("int(opens)")},
    )
    return numbered_bounds.groupBy(*STAY_KEY, F.expr("int(stay_no) AS stay_no")).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.expr("max(snapshot_no) - min(snapshot_no) + 1 AS snapshots"),
        F.bool_or("ongoing").alias("ongoing"),
    )


def compute_daily_occupancy(responses: DataFrame) -> DataFrame:
    """Count the distinct people and reporting endpoints per craft per day.

    A craft's people and endpoints rarely change between days, so weekly bitmasks are used to reduce shuffle size.
    The grouping key still includes name and endpoint, so a craft with a large crew is spread across all tasks.
    """
    roster_entries = extract_snapshots(responses).selectExpr(
        "date(fetched_at) AS fetch_date", "endpoint_id", "inline(people)"
    )
    # A null date is counted as day 0 of a null week.
    observations = roster_entries.selectExpr(
        "trunc(fetch_date, 'week') AS week",
        "zeroifnull(weekday(fetch_date)) AS day",
        "craft",
        "stack(2, name, NULL, NULL, endpoint_id) AS (name, endpoint_id)",
    )
    weekly_bitmasks = observations.groupBy("week", "craft", "name", "endpoint_id").agg(
        F.expr("bit_or(shiftleft(1, day)) AS days")
    )
    pivoted_counts = weekly_bitmasks.groupBy("week", "craft").agg(
        *(
            F.expr(
                f"count({column}) FILTER (WHERE getbit(days, {day}) = 1) AS {column}_{day}"
            )
            for column in ("name", "endpoint_id")
            for day in WEEKDAYS
        )
    )
    stack_args = ", ".join(f"{day}, name_{day}, endpoint_id_{day}" for day in WEEKDAYS)
    daily_counts = pivoted_counts.selectExpr(
        "week",
        "craft",
        f"stack({len(WEEKDAYS)}, {stack_args}) AS (day, people, endpoints)",
    )
    return daily_counts.filter("people > 0").selectExpr(
        "date_add(week, day) AS fetch_date", "craft", "people", "endpoints"
    )


def find_crew_networks(responses: DataFrame) -> DataFrame:
    """Group people into connected components by shared crafts, labeling each with its minimum member name.

    Crafts are the graph's nodes, and people who served on multiple crafts form the edges. A crew
    of any size is a single node, which avoids generating pairs of people.
    """
    assignments = materialize(
        extract_snapshots(responses).selectExpr("inline(people)").distinct()
    )
    representative_crafts = assignments.groupBy("name").agg(
        F.min("craft").alias("home"), F.count("*").alias("crafts")
    )
    edges = salted_join(
        assignments, representative_crafts.filter("crafts > 1"), "name", salt_by="craft"
    ).filter("craft <> home")
    components = connected_components(edges.selectExpr("home AS a", "craft AS b")).toDF(
        "home", "fleet"
    )

    members = salted_join(
        representative_crafts, components, "home", salt_by="name", how="left"
    )
    members = materialize(members.selectExpr("name", "coalesce(fleet, home) AS fleet"))
    networks = members.groupBy("fleet").agg(
        F.min("name").alias("network"), F.count("*").alias("network_size")
    )
    return salted_join(members, networks, "fleet", salt_by="name").select(
        "name", "network", "network_size"
    )
