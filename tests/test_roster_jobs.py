"""Tests for the roster jobs. Names, URLs and tokens are synthetic, and no real HTTP requests are made."""

import io
import random
import urllib.error
from email.message import Message
from unittest import mock

import pytest

from skyloom.operators.keys import get_quarantine_table
from skyloom.operators.records import explode_records
from skyloom.plans.roster import health, history, polling, queries, report, sql
from skyloom.sources import http
from skyloom.sources.http import Client, http_get, http_json_source
from skyloom.sources.tables import Table
from skyloom.streaming.roster import stream_roster_updates
from tests.comparison import assert_matches_sql
from tests.helpers import (
    assert_rows,
    make_response_body,
    make_df,
    timestamp_at_hour,
    make_response_row,
    rows,
    get_shuffle_row_counts,
    stop_before_publishing,
)


def make_responses_df(spark, *data):
    return make_df(spark, "roster_responses", data)


def test_http_source_returns_a_row_for_each_error_type(spark):
    def fetcher(url, timeout, token):
        if url.endswith("slow"):
            raise urllib.error.URLError(TimeoutError())
        if url.endswith("down"):
            raise ConnectionError("refused")
        if url.endswith("garbled"):
            return 200, b"\xff"
        return int(url[-3:]), f"{token} {timeout}"

    cases = [
        (None, None, None, "bad_url"),
        ("HTTP://a.example/200", None, None, "bad_url"),
        ("file:///200", None, None, "bad_url"),
        ("http://a.example/slow", None, None, "timeout"),
        ("http://a.example/down", None, None, "no_reply"),
        ("http://a.example/garbled", None, None, "no_reply"),
        ("https://a.example/503", 503, "t 2.5", "http_error"),
        ("https://a.example/200", 200, "t 2.5", None),
    ]
    urls_df = make_df(
        spark, "url string, token string", [(case[0], "t") for case in cases]
    )
    responses_df = http_json_source(
        urls_df, client=Client(fetcher, timeout=2.5, argument_cols=["token"])
    )
    assert_rows(responses_df.drop("error_detail"), cases)


def test_http_get_sets_timeout_and_returns_error_statuses():
    headers = Message()
    headers["Content-Type"] = "text/plain; charset=latin-1"
    http_error = urllib.error.HTTPError(
        "http://a.example", 404, "Not Found", headers, io.BytesIO(b"caf\xe9")
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert http_get("http://a.example", timeout=3) == (404, "café")
    assert urlopen.call_args.kwargs == {"timeout": 3}
    with pytest.raises(ValueError, match="timeout"):
        Client(timeout=0)


def test_http_get_times_out_on_unbounded_response_body():
    with mock.patch("urllib.request.urlopen") as urlopen, pytest.raises(TimeoutError):
        urlopen.return_value.read1.return_value = b"."
        http_get("http://a.example", timeout=0.05)


def test_restarted_poll_reuses_stored_responses(spark, tmp_path):
    response_body = make_response_body(("Ada", "Kite"), number=5)
    call_log_path = tmp_path / "calls.txt"

    def fetcher(url, timeout):
        with call_log_path.open("a") as log:
            log.write(url + "\n")
        return (200, response_body) if url.endswith("up") else (500, response_body)

    def poll(poll_id):
        endpoints_df = make_df(
            spark,
            "roster_endpoints",
            [(1, "http://a.example/up"), (2, "http://a.example/broken")],
        )
        fallback = {"number": 7, "people": [{"name": "Nobody", "craft": "Raft"}]}
        return polling.poll_roster(
            endpoints_df,
            tmp_path,
            poll_id,
            Client(fetcher),
            fallback,
            greeting="100% {}",
        )

    with stop_before_publishing(polling.POLLED_ROSTER_TABLE):
        poll("monday")
    expected = [
        (1, 0, "5 people are in space!", False),
        (1, 1, "Ada is in space flying on the Kite! 100% {}", False),
        (2, 0, "7 people are in space!", True),
        (2, 1, "Nobody is in space flying on the Raft! 100% {}", True),
    ]
    assert_rows(poll("monday"), expected)
    assert len(call_log_path.read_text().split()) == 2

    assert_rows(poll("tuesday"), expected)
    assert len(call_log_path.read_text().split()) == 4
    roster_table = Table(spark, tmp_path, polling.POLLED_ROSTER_TABLE)
    expected_roster = [("tuesday", 5, ["Ada"]), ("tuesday", 7, ["Nobody"])]
    assert_rows(
        roster_table.read(), expected_roster, "poll_id", "declared_count", "people.name"
    )
    assert roster_table.signals().count() == 2


def test_retried_and_partial_polls_preserve_latest_roster_and_stream_updates_once(
    spark, tmp_path
):
    roster_table, sink_table = (
        Table(spark, tmp_path, name)
        for name in (polling.POLLED_ROSTER_TABLE, "received")
    )

    def poll(poll_id, endpoint_ids, *names):
        response_body = make_response_body(*((name, "Kite") for name in names))
        endpoints_df = make_df(
            spark,
            "roster_endpoints",
            [(endpoint_id, "http://a.example") for endpoint_id in endpoint_ids],
        )
        polling.poll_roster(
            endpoints_df,
            tmp_path,
            poll_id,
            Client(lambda url, timeout: (200, response_body)),
        )

    def consume_updates():
        stream_roster_updates(
            roster_table, sink_table, tmp_path / "checkpoint", order=["fetched_at"]
        ).awaitTermination()

    poll("mon", [1, 2], "Ada")
    consume_updates()
    poll("tue", [1, 2], "Bo", "Cy")
    poll("mon", [1, 2], "Ada")
    roster_table.compact()
    poll("wed", [2], "Bo")
    consume_updates()
    assert_rows(
        roster_table.read(),
        [(1, "tue", ["Bo", "Cy"]), (2, "wed", ["Bo"])],
        "endpoint_id",
        "poll_id",
        "people.name",
    )
    expected_updates = [
        (1, "mon", 1, 0),
        (2, "mon", 1, 0),
        (1, "tue", 2, 1),
        (2, "tue", 2, 1),
        (2, "wed", 0, 1),
    ]
    assert_rows(
        sink_table.read(),
        expected_updates,
        "endpoint_id",
        "poll_id",
        "arrived",
        "departed",
    )


def test_responses_match_urls_when_size_limit_splits_batch(spark, monkeypatch):
    monkeypatch.setattr(http, "BATCH_CHARACTERS", 50)
    urls_df = spark.range(500).selectExpr("concat('http://a.example/', id) AS url")
    responses_df = http_json_source(
        urls_df, client=Client(lambda url, timeout: (200, url))
    )
    assert rows(responses_df, "count(DISTINCT url)", "count_if(body = url)") == [
        (500, 500)
    ]


def test_paused_endpoint_is_retried_after_cooldown(spark):
    endpoints_df = make_df(spark, "roster_endpoints", [(1, "http://a.example")])
    failures_df = make_responses_df(
        spark, *(make_response_row(i, None, status=503) for i in range(5))
    )
    assert health.get_endpoints_to_poll(
        endpoints_df, failures_df, now=str(timestamp_at_hour(75))
    ).isEmpty()
    assert (
        health.get_endpoints_to_poll(
            endpoints_df, failures_df, now=str(timestamp_at_hour(76))
        ).count()
        == 1
    )


def test_report_quarantines_incomplete_records_and_is_idempotent(spark, tmp_path):
    mixed_body = '{"number": "3", "people": [{"name": "Ada"}, null, {"name": "Bo", "craft": "Kite"}, "Cy"]}'
    responses_df = make_responses_df(
        spark,
        make_response_row(1, mixed_body),
        make_response_row(1, mixed_body),
        make_response_row(2, make_response_body()),
    )
    for _ in range(2):
        table = report.write_response_reports(responses_df, tmp_path)
    expected = [
        (1, 0, None),
        (1, 3, "Bo is in space flying on the Kite! Hello! :)"),
        (2, 0, "0 people are in space!"),
    ]
    assert_rows(table.read().drop("used_fallback"), expected)
    expected_quarantined = [
        (1, 1, "no_craft", '{"name":"Ada"}'),
        (1, 2, "no_name", "null"),
        (1, 4, "no_name", '"Cy"'),
    ]
    assert_rows(get_quarantine_table(table).read(), expected_quarantined)


def test_explode_records_adds_position_and_literal_columns(spark):
    arrays_df = make_df(
        spark,
        "id int, items array<struct<size: int>>",
        [(1, [{"size": 5}, None]), (2, [])],
    )
    assert_rows(
        explode_records(arrays_df, "items", unit="kg"),
        [(1, 1, 5, "kg"), (1, 2, None, "kg")],
    )


def test_map_people_applies_custom_function_and_stores_failed_records(spark, table):
    bodies = [
        '{"number": 0, "people": [3, "x", null, 1]}',
        '{"number": 0, "people": 5}',
        '{"number": 0, "people": [2]}',
    ]
    responses_df = make_responses_df(
        spark, *(make_response_row(i, body) for i, body in enumerate([*bodies, "{}"]))
    )
    result_df = report.map_people(
        responses_df, table, lambda value, factor: value * factor, "bigint", factor=10
    )
    assert_rows(
        result_df,
        [(0, [30, 10], 2, "failed"), (1, [], 0, "skipped"), (2, [20], 0, "success")],
    )
    errors_by_record = dict(
        rows(table.read().filter("error IS NOT NULL"), "record", "error")
    )
    assert (
        errors_by_record.keys() == {'"x"', "null"}
        and "TypeError" in errors_by_record["null"]
    )


def test_upsert_roster_only_applies_newer_snapshots(spark, table):
    response_body = make_response_body(("Ada", "Kite"), ("Ada", "Kite"), ("Bo", "Kite"))
    first_df = make_responses_df(
        spark,
        *(
            make_response_row(endpoint, response_body, endpoint=endpoint, at=5)
            for endpoint in (1, 2, 3)
        ),
    )
    second_df = make_responses_df(
        spark,
        make_response_row(4, make_response_body(("Cy", "Kite")), endpoint=1, at=5),
        make_response_row(5, make_response_body(), endpoint=2, at=6),
        make_response_row(6, make_response_body(("Old", "Kite")), endpoint=3, at=4),
        make_response_row(
            7, make_response_body(("Lost", "Kite")), endpoint=3, at=9, status=500
        ),
    )
    for batch_df in (first_df, second_df, first_df):
        polling.upsert_roster(batch_df, table)
    assert_rows(
        polling.read_current_people(table),
        [(1, "Cy"), (3, "Ada"), (3, "Bo")],
        "endpoint_id",
        "name",
    )
    assert table.signals().count() == 3


def test_large_rosters_are_compared_without_truncation(spark):
    crew = [(f"🌠 {i}", "Kite") for i in range(60_000)]
    first_body = make_response_body(*crew, ("ab", "c"), ("", ""))
    second_body = make_response_body(*crew, *crew, ("a", "bc"))
    changes_df = history.find_arrivals_and_departures(
        make_responses_df(
            spark, make_response_row(1, first_body), make_response_row(2, second_body)
        )
    )
    assert_rows(
        changes_df,
        [("ab", "c", "left"), ("", "", "left"), ("a", "bc", "arrived")],
        "name",
        "craft",
        "change",
    )


def test_occupancy_shuffles_each_crew_member_once_per_week_per_task(spark):
    response_body = make_response_body(*((f"Person {i}", "Kite") for i in range(20)))
    responses_df = make_responses_df(
        spark,
        *(make_response_row(hour, response_body, at=hour) for hour in range(7 * 24)),
    )
    occupancy_df = history.compute_daily_occupancy(responses_df)
    totals_shuffle_rows, member_shuffle_rows, _ = get_shuffle_row_counts(occupancy_df)
    assert member_shuffle_rows <= (20 + 1) * spark.sparkContext.defaultParallelism
    assert totals_shuffle_rows <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_rows(
        occupancy_df,
        [(timestamp_at_hour(24 * day).date(), "Kite", 20, 1) for day in range(7)],
    )


def test_occupancy_handles_date_boundaries_duplicates_and_missing_values(spark):
    single_body = make_response_body(("Ada", "Kite"))
    mixed_body = make_response_body(
        ("Ada", "Kite"), ("Ada", "Kite"), ("Ada", ""), ("", "Kite")
    )
    # Cover a week boundary (Sunday to Monday), a year boundary and a date before the Unix epoch.
    days = [6, 7, 183, 184, -20_000]
    responses = [
        make_response_row(day, single_body, at=24 * day + 23.999) for day in days
    ]
    responses += [
        make_response_row(1, mixed_body, endpoint=2, at=24 * 7),
        make_response_row(2, single_body, endpoint=None, at=24 * 9),
        make_response_row(
            3, make_response_body((None, "Kite"), ("Bo", None)), at=24 * 10
        ),
        make_response_row(4, None, at=24 * 11),
        (5, 1, None, None, 200, None, mixed_body),
    ]
    expected = [
        (timestamp_at_hour(24 * day).date(), "Kite", *((2, 2) if day == 7 else (1, 1)))
        for day in days
    ]
    expected += [
        (timestamp_at_hour(24 * 7).date(), "", 1, 1),
        (timestamp_at_hour(24 * 9).date(), "Kite", 1, 0),
    ]
    expected += [(None, "Kite", 2, 1), (None, "", 1, 1)]
    assert_rows(
        history.compute_daily_occupancy(
            make_responses_df(spark, *responses, *responses)
        ),
        expected,
    )
    assert_rows(history.compute_daily_occupancy(make_responses_df(spark)), [])


@pytest.fixture(scope="module")
def busy_endpoint(spark, tmp_path_factory) -> str:
    """Return a directory of responses skewed toward one endpoint, with tied timestamps, outages and crew changes."""
    rng, responses, crew = random.Random(4), [], set()
    for i in range(400):
        crew ^= (
            {(rng.choice("ABCD"), rng.choice("XY"))} if rng.random() < 0.3 else set()
        )
        status = 503 if i % 100 > 75 or rng.random() < 0.1 else 200
        body = (
            make_response_body(*crew, *list(crew)[:1])
            if rng.random() < 0.95
            else '{"number": 1, "people": null}'
        )
        responses.append(
            make_response_row(
                i, body, endpoint=rng.choice([1, 1, 1, 2, 3]), at=i // 7, status=status
            )
        )
    data_dir = tmp_path_factory.mktemp("busy")
    make_responses_df(spark, *responses, *responses[::9]).write.parquet(
        str(data_dir / "roster_responses.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.roster_changes, sql.ARRIVALS_AND_DEPARTURES),
        (queries.roster_stays, sql.STAYS),
        (queries.endpoint_failure_streaks, sql.FAILURE_STREAKS),
        (queries.crew_networks, sql.CREW_NETWORKS),
    ],
    ids=["changes", "stays", "streaks", "networks"],
)
@pytest.mark.usefixtures("small_keys_are_hot")
def test_history_queries_match_sql_when_skewed_endpoint_spans_many_slices(
    spark, busy_endpoint, query, statement
):
    assert_matches_sql(query(spark, busy_endpoint), statement, busy_endpoint)
