"""Queries that run the streaming jobs over all available data in a directory, writing to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.plans.galaxies.load import load_records
from skyloom.plans.galaxies.queries import catalog_copy, with_origin
from skyloom.plans.roster.polling import upsert_roster
from skyloom.sources.datasets import read_dataset, split_at_timestamp, stream_dataset
from skyloom.sources.scratch import scratch_path
from skyloom.sources.tables import Table
from skyloom.streaming import galaxies, roster, search
from skyloom.streaming.runner import stream_table_updates

THIRD_LOAD_START_DATE = "2024-07-17"


def _new_target(spark: SparkSession, name: str) -> tuple[Table, str]:
    """Return a target table that has not been created yet and a checkpoint path for its stream."""
    location = scratch_path(spark)
    return Table(spark, location, name), f"{location}/checkpoint"


def galaxy_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extracts into a copy of the catalog and return the resulting rows."""
    table = catalog_copy(spark, data_dir, galaxies.RECORD_LINEAGE)
    extracts_df = stream_dataset(spark, data_dir, "galaxy_extracts")
    galaxies.incremental_load(
        extracts_df, table, f"{table.location}/checkpoint"
    ).awaitTermination()
    return with_origin(table, "record_id")


def galaxy_table_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a consumer of the keyed table before, between and after two loads, and return all rows it received."""
    table = catalog_copy(spark, data_dir)
    target_table, checkpoint = _new_target(spark, "received_galaxies")

    def run_consumer(delivery_no: int) -> None:
        query = stream_table_updates(
            table,
            target_table,
            checkpoint,
            lambda df: df.withColumn("delivery", F.lit(delivery_no)),
        )
        query.awaitTermination()

    run_consumer(0)
    for delivery_no, records_df in enumerate(
        split_at_timestamp(
            read_dataset(spark, data_dir, "galaxy_extracts"), "extracted_at"
        ),
        1,
    ):
        load_records(records_df, table)
        run_consumer(delivery_no)
    run_consumer(3)
    return target_table.read()


def galaxy_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines into a typed table and a quarantine table, and return line counts per file."""
    table, checkpoint = _new_target(spark, "feed_records")
    galaxies.ingest_feed(
        stream_dataset(spark, data_dir, "galaxy_feed_lines"), table, checkpoint
    ).awaitTermination()
    return galaxies.count_feed_lines(table)


def galaxy_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed extracts by extraction date."""
    table, checkpoint = _new_target(spark, "daily_counts")
    galaxies.monitor_extracts(
        stream_dataset(spark, data_dir, "galaxy_extracts"), table, checkpoint
    ).awaitTermination()
    return table.read()


def corpus_stream_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corpus into a vector table with one embedding per distinct text."""
    table, checkpoint = _new_target(spark, "text_vectors")
    search.embed_arriving_texts(
        stream_dataset(spark, data_dir, "corpus_texts"), table, checkpoint
    ).awaitTermination()
    return table.read()


def vector_stream_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbors of each saved query among the streamed vectors."""
    table, checkpoint = _new_target(spark, "nearest_matches")
    vectors_df = stream_dataset(spark, data_dir, "word_vectors")
    queries_df = read_dataset(spark, data_dir, "query_vectors")
    search.maintain_nearest_neighbors(
        vectors_df, queries_df, table, checkpoint
    ).awaitTermination()
    return table.read()


def search_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reply per streamed search request."""
    table, checkpoint = _new_target(spark, "request_replies")
    requests_df = stream_dataset(spark, data_dir, "search_requests")
    search.answer_arriving_requests(requests_df, table, checkpoint).awaitTermination()
    return table.read()


def roster_table_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the roster in three loads, replay the first, and return the updates consumed after each load."""
    target_table, checkpoint = _new_target(spark, "received_rosters")
    roster_table = Table(spark, target_table.location, "roster")
    first_load_df, remaining_df = split_at_timestamp(
        read_dataset(spark, data_dir, "roster_responses"), "landed_at"
    )

    def run_consumer(delivery_no: int) -> None:
        def add_delivery_number(updates_df: DataFrame) -> DataFrame:
            return updates_df.select(F.lit(delivery_no).alias("delivery"), "*").drop(
                "fetched_at"
            )

        roster.stream_roster_updates(
            roster_table, target_table, checkpoint, transform=add_delivery_number
        ).awaitTermination()

    for delivery_no, responses_df in enumerate(
        [
            first_load_df,
            *split_at_timestamp(remaining_df, "landed_at", THIRD_LOAD_START_DATE),
            first_load_df,
        ],
        start=1,
    ):
        upsert_roster(responses_df, roster_table)
        run_consumer(delivery_no)
    return target_table.read()


def roster_stream_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sighting per person and craft from the streamed responses."""
    table, checkpoint = _new_target(spark, "sightings")
    roster.track_sightings(
        stream_dataset(spark, data_dir, "roster_responses"), table, checkpoint
    ).awaitTermination()
    return table.read()


def roster_stream_head_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest head-count message per endpoint from the streamed responses."""
    table, checkpoint = _new_target(spark, "head_counts")
    roster.track_head_counts(
        stream_dataset(spark, data_dir, "roster_responses"), table, checkpoint
    ).awaitTermination()
    return table.read()


def roster_stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the streamed failures into incidents per endpoint."""
    table, checkpoint = _new_target(spark, "incidents")
    roster.track_outages(
        stream_dataset(spark, data_dir, "roster_responses"), table, checkpoint
    ).awaitTermination()
    return table.read()
