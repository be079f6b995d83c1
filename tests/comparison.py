"""Helpers for comparing Spark results with DuckDB reference queries over the same datasets."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skyloom.sources.datasets import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple[tuple, tuple]]:
    """Return sorted rows as (exact values, doubles) pairs, so that doubles can be compared with a tolerance."""
    double_cols = [field.name for field in table.schema if field.type == pa.float64()]
    rows = [
        (tuple(row.pop(name) for name in double_cols), tuple(row.values()))
        for row in table.to_pylist()
    ]
    return sorted(
        ((exact_values, double_values) for double_values, exact_values in rows),
        key=repr,
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame and the DuckDB result have the same schema and rows, ignoring row order."""
    expected_table = run_sql(query, data_dir)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(
            expected_table.schema, prefer_timestamp_ntz=True
        ).simpleString()
    )
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected_table)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or actual == (
            expected[0],
            pytest.approx(expected[1], rel=1e-12, abs=1e-12),
        ), (actual, expected)
    assert len(actual_rows) == len(expected_rows)
