"""SparkSession setup and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SPARK_SHUFFLE_PARTITIONS = 200
ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# 3 MiB per batch at 384 floats per vector.
VECTOR_BATCH_ROWS = 2048


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings; jobs also run on any other session."""
    builder = SparkSession.builder.appName("skyloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size, since a Python worker holds several copies of each batch."""
    configured_rows = int(spark.conf.get(ARROW_BATCH_ROWS_KEY))
    return setting(
        spark,
        ARROW_BATCH_ROWS_KEY,
        str(
            configured_rows
            if 0 < configured_rows < VECTOR_BATCH_ROWS
            else VECTOR_BATCH_ROWS
        ),
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution must not coalesce."""
    cores = spark.sparkContext.defaultParallelism
    default_partitions = cores if is_local(spark) else SPARK_SHUFFLE_PARTITIONS
    return max(
        cores,
        int(spark.conf.get("spark.sql.shuffle.partitions", str(default_partitions))),
    )
