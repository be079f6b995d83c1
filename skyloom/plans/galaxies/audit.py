"""Audit reports on how the keyed load handles the extracts and which records it excludes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.text import normalize_name
from skyloom.operators.distribution import find_hot_keys, salted_join
from skyloom.operators.keys import (
    dedupe_by_key,
    find_key_violations,
    get_quarantine_table,
)
from skyloom.operators.ordering import collapse_runs, with_hot_key_slices
from skyloom.plans.galaxies.rules import (
    COLUMNS,
    DEFAULT_THRESHOLD,
    DISTANCE_COL,
    HAS_OVERFLOW,
    RECENCY_ORDER,
    VALUE_COLUMNS,
    filter_qualifying_records,
)
from skyloom.sources.scratch import materialize
from skyloom.sources.tables import Table


def name_violations(extracts: DataFrame) -> DataFrame:
    """List the names that would violate the primary key; more than one version means conflicting values."""
    records = extracts.groupBy("record_id", *COLUMNS).agg(F.count("*").alias("rows"))
    versions = records.groupBy(*COLUMNS).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("records")
    )
    aggregates = [
        F.sum("records").alias("record_count"),
        F.count("*").alias("version_count"),
    ]
    return find_key_violations(versions, "name", *aggregates, rows=F.col("rows"))


def classify_record_outcomes(
    extracts: DataFrame, target_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Label each record with its load outcome: ``insert``, or the first reason it would be excluded."""
    rejection_reason = (
        F.when(F.isnull(DISTANCE_COL), "no_distance")
        .when(F.col(DISTANCE_COL) >= threshold, "too_far")
        .when(F.isnull("name"), "null_name")
        .when(F.expr(HAS_OVERFLOW), "overflow")
    )
    records = extracts.select(
        "record_id", "name", rejection_reason.alias("own_fault")
    ).distinct()
    names = (
        filter_qualifying_records(extracts, threshold)
        .groupBy("name")
        .agg(F.min("record_id").alias("first_id"))
    )
    names = names.join(
        target_df.selectExpr("name", "true AS is_stored"), "name", "left"
    )
    outcome = """
        CASE WHEN own_fault IS NOT NULL THEN own_fault
             WHEN is_stored THEN 'already_stored'
             WHEN record_id > first_id THEN 'duplicate'
             ELSE 'insert' END AS outcome"""
    joined_df = salted_join(
        records,
        names,
        "name",
        salt_by="record_id",
        how="left",
        hot=find_hot_keys(extracts, "name"),
    )
    return joined_df.selectExpr("record_id", "name", outcome)


def summarize_quarantine(table: Table) -> DataFrame:
    """Count a table's quarantined rows by source and reason, with an example id for each group."""
    by_reason = get_quarantine_table(table).read().groupBy("source", "reason")
    return by_reason.agg(
        F.count("*").alias("rejected"), F.min("source_id").alias("example_id")
    )


def find_ignored_changes(extracts: DataFrame, target_df: DataFrame) -> DataFrame:
    """List each field in which a stored row differs from the latest record with the same name."""
    latest_df = dedupe_by_key(
        extracts.select(*COLUMNS, *RECENCY_ORDER), ["name"], RECENCY_ORDER, last=True
    )
    stack_args = ", ".join(
        f"'{name}', string(stored.{name}), string(latest.{name})"
        for name in VALUE_COLUMNS
    )
    unpivot_expr = f"stack({len(VALUE_COLUMNS)}, {stack_args}) AS (field, stored_value, latest_value)"
    joined_df = target_df.alias("stored").join(latest_df.alias("latest"), "name")
    return joined_df.selectExpr("name", unpivot_expr, "latest.record_id").filter(
        "stored_value IS DISTINCT FROM latest_value"
    )


def reconcile(
    extracts: DataFrame, target_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Reconcile the table with each name's latest non-null distance, flagging ``missing``, ``unsourced`` and ``far``."""
    non_null_df = extracts.filter(f"name IS NOT NULL AND {DISTANCE_COL} IS NOT NULL")
    source_df = non_null_df.groupBy("name").agg(
        F.max_by(DISTANCE_COL, F.struct(*RECENCY_ORDER)).alias("source_distance")
    )
    joined_df = target_df.selectExpr(
        "name", f"{DISTANCE_COL} AS stored_distance", "true AS is_stored"
    ).join(source_df, "name", "full")
    is_near = F.col("source_distance") < threshold
    finding = (
        F.when(F.isnull("is_stored"), F.when(is_near, "missing"))
        .when(F.isnull("source_distance"), "unsourced")
        .when(~is_near, "far")
    )
    findings = joined_df.select(
        "name", finding.alias("finding"), "stored_distance", "source_distance"
    )
    return findings.filter("finding IS NOT NULL")


def build_version_history(extracts: DataFrame) -> DataFrame:
    """Build each galaxy's SCD Type 2 history with validity intervals; reverting to old values starts a new version."""
    named_df = extracts.filter("name IS NOT NULL").select(*COLUMNS, *RECENCY_ORDER)
    records = with_hot_key_slices(
        named_df.distinct(), "name", RECENCY_ORDER, find_hot_keys(named_df, "name")
    )
    return collapse_runs(records, "name", RECENCY_ORDER, VALUE_COLUMNS).selectExpr(
        "name",
        "run_no AS version_no",
        *VALUE_COLUMNS,
        "first.extracted_at AS valid_from",
        "following.extracted_at AS valid_to",
        "rows AS record_count",
    )


def find_name_variants(extracts: DataFrame, target_df: DataFrame) -> DataFrame:
    """List the names that differ from another only in case, whitespace or Unicode normalization form."""
    record_counts = (
        extracts.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.countDistinct("record_id").alias("records"))
    )
    names = record_counts.join(
        target_df.selectExpr("name", "true AS in_table"), "name", "full"
    )
    normalized_df = materialize(names.withColumn("folded_name", normalize_name("name")))
    collisions = (
        normalized_df.groupBy("folded_name")
        .agg(F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return salted_join(
        normalized_df, collisions, "folded_name", salt_by="name"
    ).selectExpr(
        "name",
        "folded_name",
        "spellings",
        "in_table IS TRUE AS is_stored",
        "zeroifnull(records) AS record_count",
    )
