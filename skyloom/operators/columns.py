"""Row-level operators: filters, schema alignment and fallback values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from skyloom.functions.text import (
    MAX_QUERY_LENGTH,
    MIN_QUERY_LENGTH,
    is_valid_query_text,
)
from skyloom.parameters import validate_number


def filter_below(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Keep rows where ``col`` is strictly below ``threshold``; equal, null and NaN values are dropped."""
    validate_number(threshold, "threshold")
    if isinstance(df.schema[col].dataType, IntegralType) and abs(threshold) < 2**63:
        # The filter is equivalent, but only an integer comparison is pushed down to the Parquet scan.
        return df.filter(F.col(col) < math.ceil(threshold))
    return df.filter(F.col(col) < float(threshold))


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to a schema. Missing columns become null; extra columns and overflows raise errors."""
    target_columns = {name.lower() for name in schema.names}
    extra_columns = [name for name in df.columns if name.lower() not in target_columns]
    if extra_columns:
        raise ValueError(f"the target has no columns named {extra_columns}")
    return df.to(schema.toNullable())


def validate_query_text(
    df: DataFrame,
    col: str,
    min_len: int = MIN_QUERY_LENGTH,
    max_len: int = MAX_QUERY_LENGTH,
) -> DataFrame:
    """Add ``is_valid``: whether the text in ``col`` has an allowed length."""
    return df.withColumn("is_valid", is_valid_query_text(col, min_len, max_len))


def fallback_on_error(
    df: DataFrame, succeeded: Column, fallback: Column, col: str = "payload"
) -> DataFrame:
    """Replace the entire value of ``col`` with ``fallback`` unless ``succeeded`` is true, and add ``used_fallback``."""
    failed = ~succeeded.eqNullSafe(True)
    return df.withColumns(
        {col: F.when(failed, fallback).otherwise(F.col(col)), "used_fallback": failed}
    )
