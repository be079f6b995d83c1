"""Schemas and readers for the input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skyloom.session import get_shuffle_partitions

SCHEMAS = {
    "galaxy_extracts": (
        "record_id bigint, run_id bigint, extracted_at timestamp_ntz, landed_at timestamp_ntz, name string, "
        "distance_from_milkyway bigint, distance_from_solarsystem bigint, type_of_galaxy string, "
        "characteristics string"
    ),
    "galaxy_catalog": (
        "name string, distance_from_milkyway int, distance_from_solarsystem int, type_of_galaxy string, "
        "characteristics string"
    ),
    "load_runs": "run_id bigint, started_at timestamp_ntz, run_type string, closeness_threshold double",
    "galaxy_feed_lines": "line_id bigint, file_name string, landed_at timestamp_ntz, raw_line string",
    "galaxy_name_list": "entry_id bigint, typed_name string",
    "corpus_texts": "text_id bigint, text string, added_at timestamp_ntz",
    "search_requests": (
        "request_id bigint, requested_at timestamp_ntz, word_of_interest string, list_of_words array<string>"
    ),
    "word_vectors": "vector_id bigint, text string, vec array<float>, encoded_at timestamp_ntz",
    "query_vectors": "query_id bigint, text string, vec array<float>, asked_at timestamp_ntz",
    "roster_endpoints": "endpoint_id bigint, url string",
    "roster_responses": (
        "response_id bigint, endpoint_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
        "status_code int, fetch_error string, body string"
    ),
}
BATCH_BYTES_PER_PARTITION = 128 << 20
# Start date of the second load for jobs that ingest a dataset in two loads.
SECOND_LOAD_START_DATE = "2024-07-16"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def split_at_timestamp(
    df: DataFrame, time_col: str, cutoff: str = SECOND_LOAD_START_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows before ``cutoff`` and the rest, which includes null timestamps."""
    is_before_cutoff = F.col(time_col) < F.lit(cutoff).cast("timestamp_ntz")
    return df.filter(is_before_cutoff), df.filter(
        ~is_before_cutoff | F.isnull(time_col)
    )


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a stream reader that processes a backlog in bounded micro-batches without skipping old files."""
    batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a streaming file source."""
    # The streaming file source accepts a single file only when the path is a glob pattern.
    return create_file_stream_reader(spark, SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
