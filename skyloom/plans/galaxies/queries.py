"""Query entry points that run the galaxy jobs with default settings on a directory of input datasets.

Jobs that write use their own copy of the catalog in a scratch directory; the inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators.sampling import sample_exact
from skyloom.plans.galaxies import (
    audit,
    classification,
    feed,
    load,
    matching,
    reports,
    runs,
)
from skyloom.plans.galaxies.rules import COLUMNS, DISTANCE_COL, open_galaxy_table
from skyloom.sources.datasets import read_dataset
from skyloom.sources.scratch import scratch_path
from skyloom.sources.tables import COMMIT, Table


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "galaxy_extracts")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "galaxy_catalog")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "load_runs")


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "galaxy_feed_lines")


def catalog_copy(spark: SparkSession, data_dir: str, lineage: str = "") -> Table:
    """Create a scratch table, keyed by name, with the catalog as its first commit."""
    return open_galaxy_table(spark, scratch_path(spark), lineage=lineage).append(
        _read_catalog(spark, data_dir)
    )


def with_origin(table: Table, *lineage: str) -> DataFrame:
    """Read a catalog copy with an ``origin`` column: ``stored`` for first-commit rows, ``new`` otherwise."""
    return table.read(with_commit=True).selectExpr(
        *COLUMNS, f"if({COMMIT} = 1, 'stored', 'new') AS origin", *lineage
    )


def galaxy_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert nearby galaxies with new names and return a report of the full table ordered by distance."""
    table = catalog_copy(spark, data_dir)
    return load.build_galaxy_report(
        load.load_galaxies(_read_extracts(spark, data_dir), table.location, table.name)
    )


def galaxy_etl_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a deterministic sample of 20 records and return the table."""
    table = catalog_copy(spark, data_dir)
    load.load_galaxies(
        _read_extracts(spark, data_dir),
        table.location,
        table.name,
        sample_size=load.DEFAULT_SAMPLE_SIZE,
    )
    return with_origin(table)


def galaxy_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each logged run atomically and return the table with the ID of the run that loaded each row."""
    table = catalog_copy(spark, data_dir, runs.RUN_LINEAGE_SCHEMA)
    return runs.apply_runs(
        _read_extracts(spark, data_dir),
        _runs(spark, data_dir),
        table.location,
        table.name,
    ).read()


def galaxy_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each galaxy's latest measurement below the distance threshold into the table."""
    table = catalog_copy(spark, data_dir, load.MERGE_LINEAGE_SCHEMA)
    return load.upsert_latest_records(
        _read_extracts(spark, data_dir), table.location, table.name
    )


def _load_from_both_sources(spark: SparkSession, data_dir: str) -> Table:
    table = catalog_copy(spark, data_dir, feed.SOURCE_LINEAGE_SCHEMA)
    return feed.load_extracts_and_feed(
        _read_extracts(spark, data_dir),
        _read_feed_lines(spark, data_dir),
        table.location,
        table.name,
    )


def galaxy_two_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load extracts and feed lines into one table and label each row with its source."""
    loaded_df = _load_from_both_sources(spark, data_dir).read()
    return loaded_df.selectExpr(*COLUMNS, "coalesce(source, 'stored') AS origin")


def galaxy_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources and count the quarantined records by source and reason."""
    return audit.summarize_quarantine(_load_from_both_sources(spark, data_dir))


def galaxy_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into a typed row, or report why it failed validation."""
    return feed.parse_feed_lines(
        _read_feed_lines(spark, data_dir).select("line_id", "raw_line")
    ).drop("raw_line")


def galaxy_feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed files whose JSON keys differ from the table schema."""
    return feed.detect_schema_drift(_read_feed_lines(spark, data_dir))


def galaxy_near_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records below each run's threshold, partitioned by run, and read them back."""
    return runs.stage_near_records(
        _read_extracts(spark, data_dir), _runs(spark, data_dir), scratch_path(spark)
    ).read()


def galaxy_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each run extracted, kept and inserted."""
    return runs.audit_runs(
        _read_extracts(spark, data_dir),
        _runs(spark, data_dir),
        _read_catalog(spark, data_dir),
    )


def galaxy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and names across all extracts that fall below each threshold in the run log."""
    return runs.sweep_thresholds(
        _read_extracts(spark, data_dir),
        _runs(spark, data_dir),
        _read_catalog(spark, data_dir),
    )


def galaxy_exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of the records, rounded up, in random order."""
    records = _read_extracts(spark, data_dir).select(
        "record_id", "run_id", "name", DISTANCE_COL
    )
    return sample_exact(
        records, (records.select("record_id").distinct().count() + 9) // 10, "record_id"
    )


def galaxy_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate and null names in the extracts."""
    return audit.name_violations(_read_extracts(spark, data_dir))


def galaxy_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the outcome for each record."""
    return audit.classify_record_outcomes(
        _read_extracts(spark, data_dir), _read_catalog(spark, data_dir)
    )


def galaxy_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the updates that an insert-only load ignores."""
    return audit.find_ignored_changes(
        _read_extracts(spark, data_dir), _read_catalog(spark, data_dir)
    )


def galaxy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog against the latest measurements."""
    return audit.reconcile(
        _read_extracts(spark, data_dir), _read_catalog(spark, data_dir)
    )


def galaxy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each galaxy's version history (SCD Type 2) to a table and read it back."""
    history = audit.build_version_history(_read_extracts(spark, data_dir))
    return (
        Table(spark, scratch_path(spark), "galaxy_history")
        .replace(history, ["name", "version_no"])
        .read()
    )


def galaxy_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a name that exact matching treats as different keys."""
    return audit.find_name_variants(
        _read_extracts(spark, data_dir), _read_catalog(spark, data_dir)
    )


def galaxy_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV files ordered by distance, and read them back."""
    export_dir = scratch_path(spark)
    reports.export_report(_read_catalog(spark, data_dir), export_dir)
    return reports.read_report(spark, export_dir)


def galaxy_nearest_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten nearest galaxies of each type."""
    return reports.find_nearest_per_type(_read_catalog(spark, data_dir))


def galaxy_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog by type."""
    return reports.summarize_types(_read_catalog(spark, data_dir))


def galaxy_distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct names."""
    return reports.estimate_distinct_name_growth(_read_extracts(spark, data_dir))


def galaxy_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance quantiles per type, i.e. the thresholds that would keep given fractions of its records."""
    return reports.estimate_distance_quantiles(_read_extracts(spark, data_dir))


def galaxy_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match manually entered names against the catalog."""
    return matching.fuzzy_match_names(
        read_dataset(spark, data_dir, "galaxy_name_list"),
        _read_catalog(spark, data_dir),
    )


def galaxy_description_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearby galaxies of each type whose descriptions are most similar to 'faint trailing stream'."""
    return matching.search_descriptions(
        _read_catalog(spark, data_dir), "faint trailing stream"
    )


def galaxy_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on descriptions and distances, and predict the type of every stored galaxy."""
    return classification.train_type_model(
        _read_catalog(spark, data_dir), scratch_path(spark)
    ).predictions
