"""Test data builders and assertion helpers."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyloom.session import setting
from skyloom.sources.datasets import SCHEMAS
from skyloom.sources.folders import Folder


def make_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or a dataset name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_datasets(spark: SparkSession, output_dir, **datasets) -> str:
    """Write each named dataset as Parquet and return the output directory."""
    for name, data in datasets.items():
        make_df(spark, name, data).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def assert_rows(df: DataFrame, expected_rows, *columns: str) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = Counter(map(repr, rows(df, *columns)))
    expected = Counter(map(repr, expected_rows))
    assert (
        actual == expected
    ), f"unexpected: {str(actual - expected)[:1000]}\nmissing: {str(expected - actual)[:1000]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a linear plan and return the number of rows written by each shuffle, in reverse execution order."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    row_counts = []
    while not node.children().isEmpty():
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        node = node.children().head()
    return row_counts


def timestamp_at_hour(number: float) -> datetime:
    return datetime(2024, 7, 1) + timedelta(hours=number)


def make_extract_row(
    record_id, name, distance=100, *, second=None, run=1, at=0, landed=None, kind="Wisp"
) -> tuple:
    second = distance if second is None else second
    return (
        record_id,
        run,
        timestamp_at_hour(at),
        timestamp_at_hour(at if landed is None else landed),
        name,
        distance,
        second,
        kind,
        None,
    )


def make_response_body(*people: tuple[str, str], number=None) -> str:
    records = [{"name": name, "craft": craft} for name, craft in people]
    return json.dumps(
        {"number": len(people) if number is None else number, "people": records}
    )


def make_response_row(response_id, body, *, endpoint=1, at=None, status=200) -> tuple:
    timestamp = timestamp_at_hour(response_id if at is None else at)
    return response_id, endpoint, timestamp, timestamp, status, None, body


def make_clustered_vectors(
    count: int, dim: int = 384, topics: int = 8, seed: int = 0
) -> np.ndarray:
    """Sample vectors around fixed topic centroids, quantized so that distance ties can occur."""
    centroids = np.random.default_rng(99).normal(size=(topics, dim))
    rng = np.random.default_rng(seed)
    samples = centroids[rng.integers(topics, size=count)] + 0.5 * rng.normal(
        size=(count, dim)
    )
    return (
        np.round(samples / np.linalg.norm(samples, axis=1)[:, None] * 64) / 64
    ).astype(np.float32)


def make_vector_df(spark: SparkSession, matrix, id_col: str = "vector_id") -> DataFrame:
    data = [(i, f"word {i}", vec) for i, vec in enumerate(np.asarray(matrix).tolist())]
    return make_df(spark, f"{id_col} bigint, text string, vec array<float>", data)


def pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from every query to every point by brute force."""
    return np.array(
        [
            np.sqrt(np.square(points.astype(float) - query).sum(axis=1))
            for query in queries
        ]
    )


@contextmanager
def batches_of_at_most(spark: SparkSession, most: int) -> Iterator[None]:
    """Patch ``mapInArrow`` to fail if an input batch exceeds ``most`` rows."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if len(batch) > most:
            raise ValueError(f"a batch has {len(batch)} rows")
        return batch

    def patched_map_in_arrow(df: DataFrame, func, schema) -> DataFrame:
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    with mock.patch.object(df_class, "mapInArrow", patched_map_in_arrow):
        yield


@contextmanager
def joins_of_at_most(spark: SparkSession, most: int) -> Iterator[None]:
    """Patch ``join`` to fail if its output exceeds ``most`` rows."""
    df_class = type(spark.range(0))
    original_join = df_class.join

    def patched_join(df: DataFrame, *args) -> DataFrame:
        joined = original_join(df, *args)
        count = joined.count()
        assert count <= most, f"a join has {count} rows"
        return joined

    with mock.patch.object(df_class, "join", patched_join):
        yield


@contextmanager
def stop_before_publishing(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after a commit's files are written to the table but before they are published."""
    original_publishing = Folder.publishing

    @contextmanager
    def patched_publishing(folder: Folder, name: str):
        if f"/{table_name}/" not in folder.path or not name.startswith("table_commit"):
            with original_publishing(folder, name) as pending:
                yield pending
            return
        yield folder / "_pending-abandoned"
        raise RuntimeError("made-up stop")

    with mock.patch.object(Folder, "publishing", patched_publishing), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield
