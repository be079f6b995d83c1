"""Jobs that process a log of load runs, each with its own distance threshold.

Whether a run fails depends only on its own records, and each name is inserted by the earliest successful
run that keeps it. Any number of runs can therefore be applied in two passes, without looping over runs.
Spark broadcasts the log only if its measured size is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.keys import dedupe_by_key, filter_new_keys
from skyloom.operators.ordering import with_running_totals_and_lags, with_range_slices
from skyloom.plans.galaxies.load import insert_first_per_name
from skyloom.plans.galaxies.rules import (
    COLUMNS,
    DEFAULT_TABLE,
    DEFAULT_THRESHOLD,
    DISTANCE_COL,
    IS_INVALID,
    open_galaxy_table,
)
from skyloom.sources.scratch import materialize
from skyloom.sources.staging import StagingDirectory
from skyloom.sources.tables import Table

RUN_LINEAGE_SCHEMA = "loaded_by_run bigint"
RUN_LOG_SCHEMA = "run_id bigint, started_at timestamp_ntz, threshold double, invalid bigint, failed boolean"
RUN_ORDER = ["started_at", "run_id"]
_IS_BELOW_THRESHOLD = f"{DISTANCE_COL} < threshold"


def resolve_run_thresholds(runs: DataFrame) -> DataFrame:
    """Return each run's ``threshold``, falling back to the default when it is null or NaN."""
    return runs.selectExpr(
        *RUN_ORDER,
        f"coalesce(nanvl(closeness_threshold, NULL), {DEFAULT_THRESHOLD}) AS threshold",
    )


def filter_near_records(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows strictly below their run's threshold; runs missing from the log use the default."""
    joined = extracts.join(resolve_run_thresholds(runs), "run_id", "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return joined.filter(_IS_BELOW_THRESHOLD).select(
        "record_id", "run_id", "threshold", *COLUMNS
    )


def stage_near_records(
    extracts: DataFrame, runs: DataFrame, staging_dir: str
) -> StagingDirectory:
    """Stage the records below their run's threshold, overwriting only the partitions of runs in ``extracts``."""
    staging = StagingDirectory(extracts.sparkSession, staging_dir, "run_id")
    staging.replace(filter_near_records(extracts, runs), extracts.select("run_id"))
    return staging


def _filter_below_threshold(extracts: DataFrame, thresholds: DataFrame) -> DataFrame:
    return extracts.join(thresholds, "run_id").filter(_IS_BELOW_THRESHOLD)


def get_run_log(table: Table) -> Table:
    """Open or create the log of runs applied to ``table`` and their failure status."""
    return table.companion("runs").create_if_absent(RUN_LOG_SCHEMA, key=["run_id"])


def apply_runs(
    extracts: DataFrame, runs: DataFrame, location: str, table_name: str = DEFAULT_TABLE
) -> Table:
    """Apply pending runs to the table in order.

    A run inserts nothing if any record below its threshold has a null name or a distance that
    overflows its column. Runs are logged after their rows are written, so none are lost on restart.
    """
    table = open_galaxy_table(
        extracts.sparkSession, location, table_name, RUN_LINEAGE_SCHEMA
    )
    run_log = get_run_log(table)
    pending_runs = filter_new_keys(
        resolve_run_thresholds(runs), run_log.read(), ["run_id"]
    )
    invalid_counts = (
        _filter_below_threshold(extracts.filter(IS_INVALID), pending_runs)
        .groupBy("run_id")
        .agg(F.countDistinct("record_id").alias("invalid"))
    )
    run_statuses = pending_runs.join(invalid_counts, "run_id", "left").fillna(
        {"invalid": 0}
    )
    run_statuses = materialize(run_statuses.selectExpr("*", "invalid > 0 AS failed"))

    candidates = _filter_below_threshold(
        extracts, run_statuses.filter("NOT failed")
    ).selectExpr("*", "run_id AS loaded_by_run")
    insert_first_per_name(candidates, table, [*RUN_ORDER, "record_id"])
    run_log.append(run_statuses)
    table.signal_update()
    return table


def audit_runs(extracts: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute per-run load metrics as if all runs were applied to ``catalog`` in order; no table is modified."""
    thresholds = resolve_run_thresholds(runs)
    records = extracts.join(thresholds, "run_id")
    records = records.selectExpr(
        "run_id",
        "record_id",
        f"{_IS_BELOW_THRESHOLD} AS kept",
        f"{IS_INVALID} AS unfit",
    ).distinct()
    run_counts = records.groupBy("run_id").agg(
        F.expr("count(*) AS extracted"),
        F.expr("count_if(kept) AS kept"),
        F.expr("count_if(kept AND unfit) AS invalid"),
    )
    run_counts = materialize(
        thresholds.join(run_counts, "run_id", "left")
        .fillna(0)
        .selectExpr("*", "invalid > 0 AS failed")
    )

    candidates = _filter_below_threshold(
        extracts, run_counts.filter("NOT failed")
    ).select("name", *RUN_ORDER)
    inserted = filter_new_keys(
        dedupe_by_key(candidates, ["name"], RUN_ORDER), catalog, ["name"]
    )
    inserted = inserted.groupBy("run_id").agg(F.count("*").alias("inserted"))
    run_metrics = run_counts.join(inserted, "run_id", "left").fillna({"inserted": 0})

    running_totals = with_running_totals_and_lags(
        with_range_slices(run_metrics, RUN_ORDER),
        [],
        RUN_ORDER,
        totals={"added": "inserted"},
    )
    table_rows = F.col("added") + catalog.agg(F.count("*")).scalar()
    return running_totals.select(
        "run_id",
        "extracted",
        "kept",
        "invalid",
        "failed",
        "inserted",
        table_rows.alias("table_rows"),
    )


def sweep_thresholds(
    extracts: DataFrame, runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the records and names that a full load would keep and insert for each threshold in the run log.

    Records, names (at their minimum distance) and thresholds are unioned and ordered by distance, so a
    running total gives the counts for every threshold without a cross join against the records.
    """
    distances = extracts.filter(f"{DISTANCE_COL} IS NOT NULL").selectExpr(
        "record_id", "name", f"double({DISTANCE_COL}) AS point"
    )
    records = (
        distances.select("record_id", "point")
        .distinct()
        .selectExpr("point", "'record' AS kind")
    )
    names = (
        distances.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("point").alias("point"))
    )
    names = names.join(
        catalog.selectExpr("name", "'stored_name' AS kind"), "name", "left"
    )
    names = names.selectExpr("point", "coalesce(kind, 'new_name') AS kind")
    thresholds = resolve_run_thresholds(runs).selectExpr(
        "threshold AS point", "'threshold' AS kind"
    )

    counts_by_distance = (
        records.unionByName(names)
        .unionByName(thresholds)
        .groupBy("point")
        .agg(
            F.expr("count_if(kind = 'record') AS kept_records"),
            F.expr("count_if(kind IN ('stored_name', 'new_name')) AS kept_names"),
            F.expr("count_if(kind = 'new_name') AS new_names"),
            F.expr("bool_or(kind = 'threshold') AS is_threshold"),
        )
    )
    count_columns = ["kept_records", "kept_names", "new_names"]
    running_totals = with_running_totals_and_lags(
        with_range_slices(counts_by_distance, ["point"]),
        [],
        ["point"],
        {f"{column}_so_far": column for column in count_columns},
    )
    exclusive_count_exprs = [
        f"{column}_so_far - {column} AS {column}" for column in count_columns
    ]
    return running_totals.filter("is_threshold").selectExpr(
        "point AS threshold", *exclusive_count_exprs
    )
