"""Create DataFrames from records, text files and array columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def records_source(
    spark: SparkSession,
    records: Iterable[Mapping] | str | PathLike,
    schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame from a small in-memory collection, or from a path to JSON Lines files of any size.

    A JSON record that does not match the schema fails the read instead of being parsed as nulls.
    """
    if isinstance(records, (str, PathLike)):
        return spark.read.schema(schema).json(str(records), mode="FAILFAST")
    return spark.createDataFrame(list(records), schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so no tasks are scheduled for it."""
    return spark.createDataFrame([], schema).filter("false")


def lines_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under a folder as ``file_name`` and ``raw_line``, including blank lines."""
    lines = spark.read.text(str(folder), lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


def list_source(df: DataFrame, list_col: str, keep_empty: bool = False) -> DataFrame:
    """Explode an array column into one row per element, with ``list_pos`` (zero-based) and ``text``.

    With ``keep_empty``, a null or empty array produces one row in which both are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return df.select("*", explode(list_col).alias("list_pos", "text")).drop(list_col)
