"""Run the library's jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators.embedding import Encoder
from skyloom.operators.encoders import (
    SENTENCE_MODEL,
    SentenceModelEncoder,
    trigram_encoder,
)
from skyloom.operators.index import approx_nearest_k
from skyloom.operators.nearest import DEFAULT_MATCHES
from skyloom.plans.galaxies import feed, load, reports, rules, runs
from skyloom.plans.galaxies import queries as galaxy_queries
from skyloom.plans.roster import payloads, polling, report
from skyloom.plans.roster import queries as roster_queries
from skyloom.plans.search import indexing, word_model, words
from skyloom.plans.search import queries as search_queries
from skyloom.session import get_session
from skyloom.sources.datasets import SCHEMAS, create_file_stream_reader
from skyloom.sources.http import DEFAULT_TIMEOUT, Client
from skyloom.sources.records import records_source
from skyloom.sources.tables import Table
from skyloom.streaming import galaxies as galaxy_streams
from skyloom.streaming import queries as stream_queries
from skyloom.streaming import roster as roster_streams
from skyloom.streaming import search as search_streams

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Maps each streaming job name to its input dataset and start function.
STREAMS = {
    "load": ("galaxy_extracts", galaxy_streams.incremental_load),
    "daily-counts": ("galaxy_extracts", galaxy_streams.monitor_extracts),
    "feed": ("galaxy_feed_lines", galaxy_streams.ingest_feed),
    "embed": ("corpus_texts", search_streams.embed_arriving_texts),
    "replies": ("search_requests", search_streams.answer_arriving_requests),
    "sightings": ("roster_responses", roster_streams.track_sightings),
    "head-counts": ("roster_responses", roster_streams.track_head_counts),
    "outages": ("roster_responses", roster_streams.track_outages),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (galaxy_queries, search_queries, roster_queries, stream_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _read_dataset(
    spark: SparkSession, path: str, dataset: str, file_format: str = "parquet"
) -> DataFrame:
    if file_format == "json":
        return records_source(spark, path, SCHEMAS[dataset])
    return spark.read.schema(SCHEMAS[dataset]).parquet(path)


def _create_numbered_df(
    spark: SparkSession, values: Sequence[str], id_col: str, value_col: str
) -> DataFrame:
    records = [
        {id_col: row_id, value_col: value}
        for row_id, value in enumerate(values, start=1)
    ]
    return records_source(spark, records, f"{id_col} bigint, {value_col} string")


def _get_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder:
    if args.word_model:
        return word_model.word_model_encoder(
            Table(spark, args.location, args.word_model)
        )
    return (
        SentenceModelEncoder(args.sentence_model)
        if args.sentence_model
        else trigram_encoder
    )


def _load_galaxies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Insert new galaxies within the distance threshold, and report the table by distance."""
    extracts_df = _read_dataset(spark, args.extracts, "galaxy_extracts", args.format)
    table = load.load_galaxies(
        extracts_df,
        args.location,
        args.table,
        args.threshold,
        args.sample_size,
        args.seed,
    )
    return load.build_galaxy_report(table)


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load JSON Lines files from a landing directory, and report the table by distance."""
    return load.build_galaxy_report(
        feed.load_feed_files(
            spark, args.folder, args.location, args.table, args.threshold
        )
    )


def _apply_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply pending load runs to the table, and list the outcome of all runs."""
    extracts_df = _read_dataset(spark, args.extracts, "galaxy_extracts")
    runs_df = _read_dataset(spark, args.runs, "load_runs")
    return (
        runs.get_run_log(
            runs.apply_runs(extracts_df, runs_df, args.location, args.table)
        )
        .read()
        .orderBy(*runs.RUN_ORDER)
    )


def _export_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the galaxy table as CSV files ordered by distance."""
    reports.export_report(Table(spark, args.location, args.table).read(), args.folder)
    return reports.read_report(spark, args.folder)


def _search_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Embed a corpus or a list of words, and show the nearest neighbors of a query."""
    if args.corpus:
        corpus_df = _read_dataset(spark, args.corpus, "corpus_texts")
    else:
        corpus_df = _create_numbered_df(spark, args.words, "text_id", "text")
    return words.search_words(
        corpus_df,
        args.location,
        args.query,
        _get_encoder(spark, args),
        args.table,
        args.matches,
    )


def _insert_texts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Embed new texts and insert them into an indexed table, creating it if needed."""
    path = f"{args.location}/{args.table}"
    encoder = _get_encoder(spark, args)
    words.create_text_index(spark, path, encoder)
    index = words.insert_texts(
        _read_dataset(spark, args.corpus, "corpus_texts"), path, encoder
    )
    return index.table.read().select("text_id", "text")


def _search_texts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search an indexed table for the texts nearest to each word. Use the encoder that populated the table."""
    encoder = _get_encoder(spark, args)
    queries_df = words.embed_words(
        _create_numbered_df(spark, args.words, "word_id", "word"), "word", encoder
    )
    index = words.open_text_index(spark, f"{args.location}/{args.table}", encoder)
    return index.search(queries_df, "word", args.matches).orderBy("word", "match_rank")


def _train_word_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a word model on the word lists in search requests."""
    table = Table(spark, args.location, args.table)
    return (
        word_model.train_word_model(
            _read_dataset(spark, args.requests, "search_requests"), table
        )
        .read()
        .drop("vec")
    )


def _build_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a vector index, replacing any existing one, and list its cells."""
    vectors_df = _read_dataset(spark, args.vectors, "word_vectors")
    return (
        indexing.index_vectors(
            vectors_df, args.location, args.table, recall=args.recall
        )
        .centres()
        .drop("centre")
    )


def _search_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search a stored index for the approximate nearest neighbors of each query vector."""
    queries_df = _read_dataset(spark, args.queries, "query_vectors")
    return approx_nearest_k(
        queries_df,
        f"{args.location}/{args.table}",
        "query_id",
        args.matches,
        args.probes,
    )


def _poll_roster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Poll endpoints for the people currently in space, publish the roster and show the report."""
    if args.endpoints:
        endpoints_df = _read_dataset(spark, args.endpoints, "roster_endpoints")
    else:
        endpoints_df = _create_numbered_df(spark, args.urls, "endpoint_id", "url")
    client = Client(timeout=args.timeout)
    report_df = polling.poll_roster(
        endpoints_df, args.location, args.poll_id, client, args.fallback, args.greeting
    )
    return report_df.orderBy("endpoint_id", "line_no")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job on the Parquet files that arrive in a directory."""
    (dataset, start_query), table = STREAMS[args.name], Table(
        spark, args.location, args.table
    )
    stream_df = create_file_stream_reader(spark, SCHEMAS[dataset]).parquet(args.folder)
    start_query(
        stream_df,
        table,
        (table.folder / f"checkpoint-{args.name}").path,
        interval=args.interval,
    ).awaitTermination()
    return table.read()


def _compact_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a table by dropping superseded rows and merging small files. Not safe with concurrent writers."""
    return Table(spark, args.location, args.table).compact().read()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of datasets."""
    return get_named_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str,
        job: Job,
        default_table: str | None = None,
        needs_location: bool = True,
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
        if needs_location:
            command.add_argument(
                "--location", required=True, help="shared folder that holds the tables"
            )
        if default_table:
            command.add_argument(
                "--table", default=default_table, help="name of the table (%(default)s)"
            )
        return command

    def add_encoder_options(command: argparse.ArgumentParser) -> None:
        encoder_group = command.add_mutually_exclusive_group()
        encoder_group.add_argument(
            "--sentence-model",
            nargs="?",
            const=SENTENCE_MODEL,
            help="match by meaning, not spelling",
        )
        encoder_group.add_argument(
            "--word-model", help="match by use, with this table from train-words"
        )

    threshold_kwargs = {
        "type": float,
        "default": rules.DEFAULT_THRESHOLD,
        "help": "light years (%(default)s)",
    }

    command = add_job("load-galaxies", _load_galaxies, rules.DEFAULT_TABLE)
    command.add_argument("extracts")
    command.add_argument("--format", choices=["parquet", "json"], default="parquet")
    command.add_argument("--threshold", **threshold_kwargs)
    command.add_argument(
        "--sample-size", type=int, help="load only this many records, drawn at random"
    )
    command.add_argument("--seed", type=int, default=42)

    command = add_job("load-feed", _load_feed, rules.DEFAULT_TABLE)
    command.add_argument("folder")
    command.add_argument("--threshold", **threshold_kwargs)

    command = add_job("apply-runs", _apply_runs, rules.DEFAULT_TABLE)
    command.add_argument("extracts")
    command.add_argument("runs")

    add_job("export-report", _export_report, rules.DEFAULT_TABLE).add_argument("folder")

    command = add_job("search-words", _search_words, words.DEFAULT_TABLE)
    command.add_argument("--query", default=words.DEFAULT_QUERY)
    command.add_argument("--matches", type=int, default=DEFAULT_MATCHES)
    corpus_group = command.add_mutually_exclusive_group()
    corpus_group.add_argument("--corpus", help="Parquet texts to search")
    corpus_group.add_argument(
        "--words", nargs="+", default=words.DEFAULT_WORDS, help="words to search"
    )
    add_encoder_options(command)

    command = add_job("insert-texts", _insert_texts, "text_index")
    command.add_argument("corpus")
    add_encoder_options(command)

    command = add_job("search-texts", _search_texts, "text_index")
    command.add_argument("words", nargs="+")
    command.add_argument("--matches", type=int, default=DEFAULT_MATCHES)
    add_encoder_options(command)

    add_job("train-words", _train_word_model, "word_model").add_argument("requests")

    command = add_job("build-index", _build_index, indexing.DEFAULT_INDEX)
    command.add_argument("vectors")
    command.add_argument(
        "--recall",
        type=float,
        default=indexing.INDEX_RECALL,
        help="aim of the default search effort",
    )

    command = add_job("search-index", _search_index, indexing.DEFAULT_INDEX)
    command.add_argument("queries")
    command.add_argument("--matches", type=int, default=DEFAULT_MATCHES)
    command.add_argument("--probes", type=int, help="cells to score for each query")

    command = add_job("poll-roster", _poll_roster)
    endpoint_group = command.add_mutually_exclusive_group(required=True)
    endpoint_group.add_argument("--endpoints", help="Parquet table of addresses")
    endpoint_group.add_argument("--urls", nargs="+")
    command.add_argument(
        "--poll-id",
        required=True,
        help="names this poll; repeat it to resume after a stop",
    )
    command.add_argument(
        "--fallback",
        type=json.loads,
        default=payloads.DEFAULT_FALLBACK,
        help="payload as JSON",
    )
    command.add_argument("--greeting", default=report.DEFAULT_GREETING)
    command.add_argument(
        "--timeout", type=float, default=DEFAULT_TIMEOUT, help="seconds per request"
    )

    command = add_job("stream", _run_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("folder")
    command.add_argument(
        "--table", required=True, help="name of the table to keep current"
    )
    command.add_argument(
        "--interval",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    add_job("compact", _compact_table).add_argument("table")

    command = add_job("query", _run_query, needs_location=False)
    command.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result_df = args.job(get_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=100)
