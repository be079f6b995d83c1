import json

import pytest

from skyloom.cli import main, get_named_queries
from tests.helpers import (
    assert_rows,
    make_df,
    timestamp_at_hour,
    make_response_row,
    write_datasets,
)


def test_loading_json_records_prints_the_report(spark, tmp_path, capsys):
    records = [
        {
            "record_id": distance,
            "name": f"g{distance}",
            "distance_from_milkyway": distance,
        }
        for distance in (30, 10, 20)
    ]
    (tmp_path / "in.json").write_text("\n".join(map(json.dumps, records)))
    main(
        [
            "load-galaxies",
            f"{tmp_path}/in.json",
            "--format=json",
            f"--location={tmp_path}",
            "--threshold=25",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.index("g10") < stdout.index("g20") and "g30" not in stdout
    main(["export-report", f"{tmp_path}/export", f"--location={tmp_path}"])
    assert "g20" in next((tmp_path / "export").glob("*/*.csv")).read_text()


def test_search_words_writes_matches(spark, tmp_path):
    options = [f"--location={tmp_path}", f"--output={tmp_path}/out", "--matches=2"]
    main(["search-words", *options, "--words", "moon", "stars", "star"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(1, "star"), (2, "stars")],
        "match_rank",
        "text",
    )


def test_index_is_searchable_across_runs(spark, small_data, tmp_path):
    main(
        ["build-index", f"{small_data}/word_vectors.parquet", f"--location={tmp_path}"]
    )
    main(
        [
            "search-index",
            f"{small_data}/query_vectors.parquet",
            f"--location={tmp_path}",
            f"--output={tmp_path}/out",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out")
        .groupBy("query_id")
        .count()
        .select("count")
        .distinct(),
        [(3,)],
    )


def test_inserted_texts_are_searchable_across_runs(spark, tmp_path):
    data_dir = write_datasets(
        spark,
        tmp_path,
        corpus_texts=[
            (1, "moon", timestamp_at_hour(0)),
            (2, "stars", timestamp_at_hour(0)),
        ],
    )
    main(["insert-texts", f"{data_dir}/corpus_texts.parquet", f"--location={tmp_path}"])
    main(
        [
            "search-texts",
            "star",
            "--matches=1",
            f"--location={tmp_path}",
            f"--output={tmp_path}/out",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), [("star", "stars")], "word", "text"
    )


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    for run_number in (1, 2):
        failed_responses_df = make_df(
            spark, "roster_responses", [make_response_row(run_number, None, status=503)]
        )
        failed_responses_df.write.mode("append").parquet(f"{tmp_path}/in")
        options = [
            f"--location={tmp_path}",
            "--table=incidents",
            f"--output={tmp_path}/out{run_number}",
        ]
        main(["stream", "outages", f"{tmp_path}/in", *options])
        main(["compact", "incidents", f"--location={tmp_path}"])
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out{run_number}"),
            [(run_number,)],
            "failures",
        )


def test_polling_invalid_url_reports_fallback(spark, tmp_path, capsys):
    main(
        [
            "poll-roster",
            "--urls",
            "no-scheme.example",
            "--poll-id=first",
            f"--location={tmp_path}",
        ]
    )
    assert "12 people are in space!" in capsys.readouterr().out


def test_named_queries_are_documented_and_runnable(spark, small_data, capsys):
    assert all(query.__doc__ for query in get_named_queries().values())
    main(["query", "galaxy_nearest_per_type", small_data])
    assert "type_of_galaxy" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "catalog_copy", small_data])
