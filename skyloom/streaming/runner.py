"""Helpers for starting streaming queries that write micro-batches to tables.

These jobs do not set a watermark, so late data is never dropped. The resulting unbounded
state is stored on disk, either in RocksDB or in the target table itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyloom.session import get_shuffle_partitions
from skyloom.sources.folders import Folder
from skyloom.sources.scratch import scratch_scope
from skyloom.sources.tables import Table

BatchHandler = Callable[[DataFrame, str], object]
"""Callback that takes a micro-batch and an idempotency label, which is stable across replays of that batch."""

# Number of commits between compactions. Bounds the read cost of tables that are upserted in every batch.
COMPACTION_INTERVAL = 30
# Append-only tables must also double in size before they are compacted.
APPEND_COMPACTION_GROWTH_RATIO = 1.0
SOURCE_METADATA_FILE = "followed.json"
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys so that a stream inherits them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``. If unset, process all available data and stop."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = Folder(spark, checkpoint).read_json("metadata")["id"]
        with scratch_scope():
            batch_handler(batch_df, f"{query_id}.{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(
        spark,
        {
            **STATE_STORE_CONFIG,
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        },
    ):
        return writer.start(checkpointLocation=str(checkpoint))


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    table: Table,
    key: list[str],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the groups updated in each micro-batch."""
    table.create_if_absent(aggregate_df.schema, key)
    return start_stream(
        aggregate_df,
        checkpoint,
        lambda batch_df, _: table.upsert(batch_df).compact(COMPACTION_INTERVAL),
        interval,
        "update",
    )


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate by ``id_col`` across batches and restarts, keeping the first row for each ID."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])
            for batch in batches
        )

    # Streaming dropDuplicates has no map-side step, so deduplicate locally first to avoid shuffle skew on a hot key.
    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([id_col])


def start_table_consumer(
    source_table: Table,
    checkpoint: str,
    batch_handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a consumer of a table's existing and future rows. Resuming fails if the table was replaced."""
    checkpoint_dir = Folder(source_table.spark, checkpoint)
    if not (checkpoint_dir / SOURCE_METADATA_FILE).exists():
        checkpoint_dir.write_json(
            SOURCE_METADATA_FILE,
            {"version": source_table.folder.current_version().name},
        )
    starting_version = checkpoint_dir.read_json(SOURCE_METADATA_FILE)["version"]
    if source_table.replaced_since(starting_version):
        raise ValueError(
            f"table {source_table.name} has been rewritten; start again with a new checkpoint and target"
        )
    return start_stream(
        source_table.read_stream(starting_version), checkpoint, batch_handler, interval
    )


def stream_table_updates(
    source_table: Table,
    target_table: Table,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to source rows added since the last run and append them to the target exactly once."""
    target_table.create_if_absent(transform(source_table.read()).schema)
    return start_table_consumer(
        source_table,
        checkpoint,
        lambda batch_df, label: target_table.append(transform(batch_df), label),
        interval,
    )
