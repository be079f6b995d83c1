"""Exports for downstream systems: ordered CSV reports and JSON vector entries.

Each export is published as the folder's next version, so it replaces the previous one only
once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from skyloom.functions.vectors import pack_entries, parse_entry, unpack_entries
from skyloom.sources.folders import Folder

CSV_NULL = r"\N"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.regexp_replace(name, pattern, replacement) for name in string_cols}
    )


def write_csv_export(df: DataFrame, folder: str) -> None:
    r"""Write CSV files that preserve the row order of ``df`` when read in filename order.

    Null is written as ``\N``; strings that could be mistaken for it are escaped with an extra backslash.
    """
    escaped = _replace_in_string_columns(df, r"\A(\\+N)\z", r"\\$1")
    with Folder(df.sparkSession, folder).new_version() as pending:
        escaped.write.options(**CSV_OPTIONS).csv(pending.path)


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the current CSV export, restoring escaped strings to their original values."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return _replace_in_string_columns(
        reader.csv(Folder(spark, folder).current_version().path), r"\A\\(\\+N)\z", "$1"
    )


def write_entries(vectors: DataFrame, folder: str) -> None:
    """Write one JSON line ``{"<text>": [<numbers>]}`` for each row with a non-null ``text``."""
    lines = vectors.filter("text IS NOT NULL").select(
        F.to_json(pack_entries("text", "vec"))
    )
    with Folder(vectors.sparkSession, folder).new_version() as pending:
        lines.write.text(pending.path)


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current JSON vector export as ``text`` and ``vec`` columns."""
    lines = spark.read.text(Folder(spark, folder).current_version().path)
    return lines.select(unpack_entries(parse_entry("value")))
