"""Galaxy table definition and record validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators.columns import filter_below
from skyloom.operators.keys import quarantine_rows
from skyloom.sources.datasets import SCHEMAS
from skyloom.sources.tables import Table

DEFAULT_TABLE = "galaxy_data"
# In light years. A galaxy is near if its distance from the Milky Way is strictly below the threshold.
DEFAULT_THRESHOLD = 500_000

DISTANCE_COL = "distance_from_milkyway"
DISTANCE_COLUMNS = [DISTANCE_COL, "distance_from_solarsystem"]
VALUE_COLUMNS = [*DISTANCE_COLUMNS, "type_of_galaxy", "characteristics"]
COLUMNS = ["name", *VALUE_COLUMNS]
RECENCY_ORDER = ["extracted_at", "record_id"]

# The table stores distances as 32-bit integers. Both predicates may evaluate to null instead of false.
HAS_OVERFLOW = " OR ".join(
    f"{column} < {-(2**31)} OR {column} >= {2**31}" for column in DISTANCE_COLUMNS
)
IS_INVALID = f"name IS NULL OR {HAS_OVERFLOW}"


def open_galaxy_table(
    spark: SparkSession, location: str, name: str = DEFAULT_TABLE, lineage: str = ""
) -> Table:
    """Open or create the galaxy table, keyed by name; ``lineage`` is the DDL for any extra lineage columns."""
    schema = ", ".join(filter(None, [SCHEMAS["galaxy_catalog"], lineage]))
    return Table(spark, location, name).create_if_absent(schema, key=["name"])


def filter_qualifying_records(records: DataFrame, threshold: float) -> DataFrame:
    """Return the valid records below the distance threshold."""
    return filter_below(records, DISTANCE_COL, threshold).filter(
        f"({IS_INVALID}) IS NOT TRUE"
    )


def get_rejected_records(records: DataFrame, threshold: float) -> DataFrame:
    """Return the invalid records below the distance threshold, in the quarantine schema."""
    return (
        filter_below(records, DISTANCE_COL, threshold)
        .filter(IS_INVALID)
        .select(
            F.lit("extract").alias("source"),
            F.expr("string(record_id) AS source_id"),
            F.expr("if(name IS NULL, 'null_name', 'overflow') AS reason"),
            F.to_json(F.struct(*COLUMNS)).alias("raw_text"),
        )
    )


def quarantine_rejected(rejected: DataFrame, table: Table) -> None:
    """Quarantine rejected rows with the columns ``source``, ``source_id``, ``reason`` and ``raw_text``."""
    quarantine_rows(rejected, table, ["source", "source_id"])
