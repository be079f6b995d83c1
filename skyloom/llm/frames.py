"""Helpers for appending result columns to a DataFrame without column name collisions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyloom.llm.texts import CHUNK_BYTES, TextBuffer, iter_row_chunks

ROW_COL = "row"


def nest_row(df: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct so they cannot collide with the added working columns."""
    aliased_cols = (
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in working_cols.items()
    )
    return df.select(F.struct("*").alias(ROW_COL), *aliased_cols)


def unnest_row(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Undo :func:`nest_row` and append ``result_cols``, replacing input columns with the same names."""
    input_cols = df.schema[ROW_COL].dataType.names
    reserved = {name.lower() for name in result_cols}
    names = [*input_cols, *result_cols]
    # Select by position because the input may have duplicate column names.
    flat_df = df.select(f"{ROW_COL}.*", *result_cols).toDF(*map(str, range(len(names))))
    output_indices = (
        i
        for i, name in enumerate(names)
        if i >= len(input_cols) or name.lower() not in reserved
    )
    return flat_df.select(*(F.col(str(i)).alias(names[i]) for i in output_indices))


def unnest_with_results(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch, TextBuffer], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Undo :func:`nest_row` and append the results of applying ``compute`` to each chunk of the working columns.

    Only the working columns are sent to Python. They must include a binary ``text`` column.
    """
    result_schema = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk, texts in iter_row_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield pa.record_batch(compute(chunk, texts)).select(
                result_schema.names
            ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on a result field.
    compute_udf = F.arrow_udf(process_batches, result_schema).asNondeterministic()
    result_col = compute_udf(
        F.struct(*(name for name in df.columns if name != ROW_COL))
    )
    return unnest_row(
        df.select(ROW_COL, result_col.alias("result")).select(ROW_COL, "result.*"),
        result_schema.names,
    )


def with_text_results(
    docs: DataFrame,
    compute: Callable[[TextBuffer], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns that ``compute`` returns for each chunk of texts; only ``text`` is sent to Python."""
    nested_df = nest_row(docs, text=F.col("text").cast("binary"))
    return unnest_with_results(
        nested_df, lambda _, texts: compute(texts), schema, chunk_bytes
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts; the optimizer parses it once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash the given columns to a pseudorandom number from 0 to 1 that is stable across task retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hash, added as ``lot``; a prefilter keeps the shuffle small."""
    fraction = (2 * size + 100) / max(1, df.count())
    return (
        df.withColumn("lot", deterministic_rand(*keys))
        .filter(F.col("lot") <= fraction)
        .orderBy("lot")
        .limit(size)
    )
