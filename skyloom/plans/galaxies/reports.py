"""Reports on the galaxy catalog and approximate statistics on the extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators.ordering import (
    exact_median,
    sort_and_number_rows,
    top_k_per_group,
)
from skyloom.plans.galaxies.rules import COLUMNS, DEFAULT_THRESHOLD, DISTANCE_COL
from skyloom.sources.datasets import SCHEMAS
from skyloom.sources.exports import read_csv_export, write_csv_export

REPORT_SCHEMA = f"report_row bigint, {SCHEMAS['galaxy_catalog']}"
DEFAULT_PERCENTS = (10, 25, 50, 75, 90, 99)
# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_PRECISION = 15
# A KLL sketch of this size stores 64-bit values without precision loss and has a rank error of at most about 0.1%.
QUANTILE_SKETCH_SIZE = 4000


def export_report(galaxies: DataFrame, export_dir: str) -> None:
    """Write the report as CSV files sorted by distance, overwriting any previous export in ``export_dir``."""
    write_csv_export(
        sort_and_number_rows(galaxies.select(*COLUMNS), DISTANCE_COL, "name"),
        export_dir,
    )


def read_report(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_csv_export(spark, export_dir, REPORT_SCHEMA)


def find_nearest_per_type(galaxies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest galaxies of each type, breaking ties by name in ascending order."""
    with_distance = galaxies.filter(F.isnotnull(DISTANCE_COL))
    nearest = top_k_per_group(
        with_distance, ["type_of_galaxy"], [DISTANCE_COL, "name"], k, "place"
    )
    return nearest.select("type_of_galaxy", "place", "name", DISTANCE_COL)


def summarize_types(
    galaxies: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return galaxy counts and the minimum, exact median and maximum distance for each type."""
    type_stats = galaxies.groupBy("type_of_galaxy").agg(
        F.count("*").alias("galaxies"),
        F.count_if(F.col(DISTANCE_COL) < threshold).alias("near_galaxies"),
        F.min(DISTANCE_COL).alias("min_distance"),
        F.max(DISTANCE_COL).alias("max_distance"),
    )
    medians = exact_median(galaxies, "type_of_galaxy", DISTANCE_COL).toDF(
        "median_of", "median_distance"
    )
    return type_stats.join(
        medians, F.expr("type_of_galaxy <=> median_of"), "left"
    ).select(
        "type_of_galaxy",
        "galaxies",
        "near_galaxies",
        "min_distance",
        "median_distance",
        "max_distance",
    )


def estimate_distinct_name_growth(extracts: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct names using one HyperLogLog sketch per day."""
    # Names are hashed first because the sketch skips empty strings.
    sketch_expr = f"hll_sketch_agg(if(name IS NULL, NULL, xxhash64(name)), {SKETCH_PRECISION}) AS sketch"
    daily_sketches = extracts.groupBy(F.expr("date(extracted_at) AS extract_date")).agg(
        F.count("*").alias("row_count"), F.expr(sketch_expr)
    )
    return daily_sketches.selectExpr(
        "extract_date",
        "row_count",
        "hll_sketch_estimate(sketch) AS day_names",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY extract_date)) AS names_so_far",
    )


def estimate_distance_quantiles(
    extracts: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTS
) -> DataFrame:
    """Estimate the given distance percentiles for each galaxy type using a KLL sketch."""
    records = (
        extracts.filter(F.isnotnull(DISTANCE_COL))
        .select("record_id", "type_of_galaxy", DISTANCE_COL)
        .distinct()
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(DISTANCE_COL, QUANTILE_SKETCH_SIZE), ranks
    )
    type_stats = records.groupBy("type_of_galaxy").agg(
        F.count("*").alias("records"), quantiles.alias("distances")
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "distances")
    ).alias("pct", "distance")
    return type_stats.select("*", exploded_quantiles).select(
        "type_of_galaxy", "pct", "records", "distance"
    )
