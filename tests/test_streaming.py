"""Test that streaming jobs produce the correct table across multiple input batches and a mid-write failure."""

from collections.abc import Callable

import pytest

from skyloom.operators.keys import get_quarantine_table
from skyloom.plans.galaxies.rules import COLUMNS
from skyloom.plans.galaxies.sql import LOADED_REPORT, IS_QUALIFYING
from skyloom.sources.datasets import SCHEMAS, stream_dataset
from skyloom.sources.folders import Folder
from skyloom.sources.scratch import scratch_path
from skyloom.streaming import galaxies, queries, roster, search
from skyloom.streaming.runner import COMPACTION_INTERVAL, stream_table_updates
from tests.comparison import run_sql
from tests.helpers import (
    assert_rows,
    make_response_body,
    make_extract_row,
    make_df,
    timestamp_at_hour,
    make_response_row,
    rows,
    stop_before_publishing,
    make_vector_df,
    write_datasets,
)


@pytest.fixture
def deliver(spark, tmp_path, table) -> Callable:
    """Return a runner that processes one batch, fails on the second, restarts, and reruns with no new input."""

    def run_with_restarts(
        dataset: str, start_query: Callable, first_batch: list, second_batch: list
    ) -> None:
        def append_input(data: list) -> None:
            make_df(spark, dataset, data).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/{dataset}.parquet"
            )

        def run_stream() -> None:
            start_query(
                stream_dataset(spark, tmp_path, dataset), f"{tmp_path}/checkpoint"
            ).awaitTermination()

        append_input(first_batch)
        run_stream()
        append_input(second_batch)
        with stop_before_publishing(table.name):
            run_stream()
        run_stream()
        # Delete the last checkpoint commit file so the stream replays a batch that was already written.
        for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        run_stream()
        last_commit = table.last_commit
        run_stream()
        assert table.last_commit == last_commit

    return run_with_restarts


def test_incremental_load_deduplicates_by_name(deliver, table):
    first_batch = [
        make_extract_row(5, "a"),
        make_extract_row(6, None),
        make_extract_row(7, "far", 600_000),
    ]
    deliver(
        "galaxy_extracts",
        lambda stream, checkpoint: galaxies.incremental_load(stream, table, checkpoint),
        first_batch,
        [
            *first_batch,
            make_extract_row(1, "a"),
            make_extract_row(8, "far", 5, at=-500),
        ],
    )
    assert_rows(table.read(), [("a", 5), ("far", 8)], "name", "record_id")
    assert rows(get_quarantine_table(table).read(), "source_id") == [("6",)]


def test_streaming_load_stores_same_names_as_batch_load(spark, small_data):
    loaded_df = queries.galaxy_stream_load(spark, small_data)
    assert_rows(
        loaded_df,
        [(name,) for name in run_sql(LOADED_REPORT, small_data)["name"].to_pylist()],
        "name",
    )
    qualifying_records = run_sql(
        f"SELECT {', '.join(COLUMNS)}, record_id FROM galaxy_extracts WHERE {IS_QUALIFYING}",
        small_data,
    )
    new_rows = set(rows(loaded_df.filter("origin = 'new'").drop("origin")))
    assert new_rows and new_rows <= {
        tuple(record.values()) for record in qualifying_records.to_pylist()
    }


def test_each_feed_line_is_routed_to_one_output_exactly_once(deliver, table):
    nearby_galaxy_json = '{"name": "a", "distance_from_milkyway": 1}'
    deliver(
        "galaxy_feed_lines",
        lambda stream, checkpoint: galaxies.ingest_feed(stream, table, checkpoint),
        [
            (1, "f", timestamp_at_hour(0), nearby_galaxy_json),
            (2, "g", timestamp_at_hour(0), ""),
        ],
        [
            (3, "f", timestamp_at_hour(0), nearby_galaxy_json),
            (4, "f", timestamp_at_hour(0), '{"name": "b"}'),
            (5, "f", timestamp_at_hour(0), "[]"),
        ],
    )
    assert_rows(galaxies.count_feed_lines(table), [("f", 3, 1, 2), ("g", 0, 1, 0)])


def test_monitor_extracts_deduplicates_and_counts_late_records_by_event_date(
    deliver, table
):
    first_batch = [
        make_extract_row(1, "a"),
        make_extract_row(1, "a"),
        make_extract_row(2, None, None, at=240, landed=264),
    ]
    deliver(
        "galaxy_extracts",
        lambda stream, checkpoint: galaxies.monitor_extracts(stream, table, checkpoint),
        first_batch,
        [*first_batch, make_extract_row(3, "b", 500_000, at=23, landed=400)],
    )
    assert_rows(
        table.read(),
        [
            (timestamp_at_hour(0).date(), 2, 1, 0, 1),
            (timestamp_at_hour(240).date(), 1, 0, 1, 0),
        ],
    )


def test_stored_texts_are_not_reencoded(deliver, table, tmp_path):
    call_log_path = tmp_path / "calls.txt"

    def encoder(texts):
        with call_log_path.open("a") as log:
            log.write("".join(texts))
        return [[1.0] * 384] * len(texts)

    deliver(
        "corpus_texts",
        lambda stream, checkpoint: search.embed_arriving_texts(
            stream, table, checkpoint, encoder
        ),
        [
            (1, "a", timestamp_at_hour(0)),
            (2, "a", timestamp_at_hour(0)),
            (3, None, timestamp_at_hour(0)),
        ],
        [
            (4, "a", timestamp_at_hour(0)),
            (5, "A", timestamp_at_hour(0)),
            (6, "", timestamp_at_hour(0)),
        ],
    )
    assert_rows(table.read(), [("a",), ("A",)], "text")
    assert call_log_path.read_text().count("a") == 1


def test_new_vectors_are_merged_into_stored_nearest_neighbors(spark, deliver, table):
    def make_vector_row(vector_id, position):
        return vector_id, None, [float(position)] + [0.0] * 383, timestamp_at_hour(0)

    query_vectors_df = make_vector_df(spark, [[0.0] * 384], "query_id")
    deliver(
        "word_vectors",
        lambda stream, checkpoint: search.maintain_nearest_neighbors(
            stream, query_vectors_df, table, checkpoint
        ),
        [make_vector_row(5, 1), make_vector_row(6, 3), make_vector_row(7, 9)],
        [
            make_vector_row(1, 3),
            make_vector_row(2, 2),
            (3, None, [0.0], timestamp_at_hour(0)),
        ],
    )
    assert_rows(
        table.read(), [(0, 1, 5, None, 1.0), (0, 2, 2, None, 2.0), (0, 3, 1, None, 3.0)]
    )


def test_each_search_request_gets_exactly_one_response(deliver, table):
    deliver(
        "search_requests",
        lambda stream, checkpoint: search.answer_arriving_requests(
            stream, table, checkpoint
        ),
        [
            (1, timestamp_at_hour(0), "star", ["", None, "x", "star"]),
            (2, timestamp_at_hour(0), None, ["a"]),
        ],
        [
            (3, timestamp_at_hour(0), "a", ["", None]),
            (4, timestamp_at_hour(0), "a", []),
            (5, timestamp_at_hour(0), "a", None),
        ],
    )
    unmatched = [(2, "invalid"), (3, "no_match"), (4, "no_match"), (5, "invalid")]
    assert_rows(
        table.read(),
        [
            (1, "matched", "star", 0.0),
            *((*response, None, None) for response in unmatched),
        ],
    )


def test_sightings_count_each_snapshot_once(deliver, table):
    first_batch = [
        make_response_row(
            5, make_response_body(("Ada", "Kite"), ("Ada", "Kite"), ("Bo", "Kite"))
        )
    ]
    deliver(
        "roster_responses",
        lambda stream, checkpoint: roster.track_sightings(stream, table, checkpoint),
        first_batch,
        [
            *first_batch,
            make_response_row(1, make_response_body(("Ada", "Kite")), endpoint=2),
            make_response_row(9, make_response_body(("Ada", "Kite")), status=500),
        ],
    )
    assert_rows(
        table.read(),
        [
            ("Ada", "Kite", timestamp_at_hour(1), timestamp_at_hour(5), 2),
            ("Bo", "Kite", timestamp_at_hour(5), timestamp_at_hour(5), 1),
        ],
    )


def test_sightings_filter_failed_responses_before_stateful_deduplication(
    spark, table, tmp_path
):
    response_body = make_response_body(("Ada", "Kite"))
    failed_responses = [
        make_response_row(hour, response_body, status=status)
        for hour, status in enumerate([400, 503, None], start=10)
    ]
    data_dir = write_datasets(
        spark,
        tmp_path,
        roster_responses=[
            make_response_row(1, response_body, status=399),
            *failed_responses,
        ],
    )
    query = roster.track_sightings(
        stream_dataset(spark, data_dir, "roster_responses"),
        table,
        tmp_path / "checkpoint",
    )
    query.awaitTermination()
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert [
        operator.numRowsUpdated
        for operator in state_operators
        if operator.operatorName == "dedupe"
    ] == [1]
    assert_rows(
        table.read(), [("Ada", "Kite", timestamp_at_hour(1), timestamp_at_hour(1), 1)]
    )


def test_sightings_skip_malformed_bodies_and_duplicates(deliver, table):
    # The response bodies are synthetic, and most are intentionally malformed.
    response_body = make_response_body(("", ""), ("Ada", None), (None, "Kite"))
    edge_case_rows = [
        make_response_row(hour, body)
        for hour, body in enumerate(
            [response_body, None, "", response_body[:-1], make_response_body()]
        )
    ]
    edge_case_rows.append(make_response_row(8, response_body, status=None))
    deliver(
        "roster_responses",
        lambda stream, checkpoint: roster.track_sightings(stream, table, checkpoint),
        edge_case_rows * 2,
        [*edge_case_rows, (9, None, None, None, 200, None, response_body)],
    )
    assert_rows(table.read(), [("", "", timestamp_at_hour(0), timestamp_at_hour(0), 2)])


def test_late_response_does_not_overwrite_latest_head_count(deliver, table):
    deliver(
        "roster_responses",
        lambda stream, checkpoint: roster.track_head_counts(stream, table, checkpoint),
        [
            make_response_row(5, make_response_body(number=4)),
            make_response_row(6, make_response_body(number=4), endpoint=2),
        ],
        [
            make_response_row(7, make_response_body(number=9), at=1),
            make_response_row(8, None, endpoint=2, at=6, status=None),
        ],
    )
    expected = [
        (1, 5, False, "4 people are in space!"),
        (2, 8, True, "12 people are in space!"),
    ]
    assert_rows(
        table.read(), expected, "endpoint_id", "response_id", "used_fallback", "line"
    )


def test_late_failure_merges_two_outages(deliver, table):
    first_batch = [
        make_response_row(hour, None, status=503) for hour in (0, 72, 109)
    ] + [make_response_row(500, None, endpoint=2, status=None)]
    deliver(
        "roster_responses",
        lambda stream, checkpoint: roster.track_outages(stream, table, checkpoint),
        first_batch,
        [
            first_batch[0],
            make_response_row(36, None, status=400),
            make_response_row(90, ""),
        ],
    )
    assert_rows(
        table.read(),
        [
            (1, timestamp_at_hour(0), timestamp_at_hour(72), 3),
            (1, timestamp_at_hour(109), timestamp_at_hour(109), 1),
            (2, timestamp_at_hour(500), timestamp_at_hour(500), 1),
        ],
    )


def test_running_consumer_receives_rows_appended_to_empty_table(spark, table, tmp_path):
    table.create_if_absent("id bigint")
    sink_table = table.companion("copy")
    consumer = stream_table_updates(
        table, sink_table, tmp_path / "checkpoint", interval="100 milliseconds"
    )
    try:
        for start in (0, 2):
            table.append(spark.range(start, start + 2))
            consumer.processAllAvailable()
    finally:
        consumer.stop()
    assert_rows(sink_table.read(with_commit=True), [(0, 1), (1, 1), (2, 2), (3, 2)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_consumer_resumes_after_compaction_but_fails_after_table_replacement(
    spark, table, tmp_path
):
    def consume_updates(name):
        stream_table_updates(
            table, table.companion(name), tmp_path / name
        ).awaitTermination()
        return table.companion(name).read()

    table.replace(spark.range(2))
    consume_updates("early")
    table.append(spark.range(2, 4)).compact().append(
        spark.range(4, 6)
    ).compact().append(spark.range(6, 8))
    for name in ("early", "late"):
        assert_rows(consume_updates(name), [(i,) for i in range(8)])
    table.replace(spark.range(1)).compact()
    with pytest.raises(ValueError, match="rewritten"):
        consume_updates("early")


def make_single_row_batch_stream(spark, base_dir, dataset, data):
    """Return a streaming DataFrame that reads one row per micro-batch."""
    make_df(spark, dataset, data).coalesce(1).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{base_dir}/in")
    return (
        spark.readStream.schema(SCHEMAS[dataset])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{base_dir}/in")
    )


def test_batches_without_new_rows_add_no_commit_or_signal(spark, table, tmp_path):
    stream = make_single_row_batch_stream(
        spark, tmp_path, "galaxy_extracts", [make_extract_row(1, "a")] * 5
    )
    galaxies.incremental_load(
        stream, table, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert (
        table.last_commit,
        get_quarantine_table(table).last_commit,
        table.signals().count(),
    ) == (1, 0, 1)


def test_long_running_stream_cleans_up_scratch_dirs_and_compacts_table(
    spark, table, tmp_path
):
    lines = [
        (line_id, "f", timestamp_at_hour(0), '{"name": "a"}') for line_id in range(50)
    ]
    scratch_root = Folder(spark, scratch_path(spark).rpartition("/")[0])
    initial_scratch_count = scratch_root.count("skyloom-*")
    stream = make_single_row_batch_stream(spark, tmp_path, "galaxy_feed_lines", lines)
    galaxies.ingest_feed(stream, table, f"{tmp_path}/checkpoint").awaitTermination()
    assert scratch_root.count("skyloom-*") == initial_scratch_count
    assert table.last_commit < COMPACTION_INTERVAL
    assert_rows(table.read(), [(line_id,) for line_id in range(50)], "line_id")
