"""Operators for exploding and mapping nested records."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def explode_records(
    df: DataFrame,
    array_col: str,
    position_col: str = "record_no",
    /,
    **constants: object,
) -> DataFrame:
    """Explode an array of structs into rows with a 1-based position, the struct fields and ``constants`` as literals."""
    exploded = df.select("*", F.posexplode(array_col).alias("_position", "_record"))
    passthrough_cols = [name for name in df.columns if name != array_col]
    literal_cols = [F.lit(value).alias(name) for name, value in constants.items()]
    return exploded.select(
        *passthrough_cols,
        F.expr(f"_position + 1 AS {position_col}"),
        "_record.*",
        *literal_cols,
    )


def _outcomes_to_arrow(outcomes: list[tuple], outcome_type: pa.StructType) -> pa.Array:
    """Convert a batch to Arrow, bisecting on failure to isolate unconvertible results and record them as errors."""
    try:
        return pa.array(outcomes, outcome_type)
    except (TypeError, ValueError, OverflowError) as error:
        if len(outcomes) == 1:
            return pa.array([(None, repr(error))], outcome_type)
    mid = len(outcomes) // 2
    return pa.concat_arrays(
        [
            _outcomes_to_arrow(outcomes[:mid], outcome_type),
            _outcomes_to_arrow(outcomes[mid:], outcome_type),
        ]
    )


def map_records(
    df: DataFrame,
    record_col: str,
    fn: Callable,
    result_type: str,
    /,
    **constants: object,
) -> DataFrame:
    """Call ``fn(record, **constants)`` on each non-null record, adding ``result`` and ``error`` columns.

    Exceptions and results that do not match ``result_type`` are captured per record and do not fail the batch.
    Spark may retry a task, so ``fn`` must be idempotent.
    """
    outcome_schema = StructType.fromDDL(f"result {result_type}, error string")
    outcome_type = to_arrow_type(outcome_schema)

    def process_record(record: object) -> tuple:
        try:
            return (None if record is None else fn(record, **constants)), None
        except Exception as error:
            return None, repr(error)

    def process_batch(records: pa.Array) -> pa.Array:
        return _outcomes_to_arrow(
            [process_record(record) for record in records.to_pylist()], outcome_type
        )

    outcome = F.arrow_udf(process_batch, outcome_schema).asNondeterministic()(
        record_col
    )
    return df.withColumn("_outcome", outcome).select(*df.columns, "_outcome.*")
