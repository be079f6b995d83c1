"""Test that input is repartitioned only when its file layout would leave most cores idle."""

from unittest import mock

import pytest

from skyloom.operators.distribution import ensure_parallelism
from skyloom.plans.roster import queries as roster
from skyloom.plans.search import queries as search
from tests.helpers import (
    assert_rows,
    make_response_body,
    make_df,
    timestamp_at_hour,
    get_physical_plan,
    make_response_row,
)


def write_one_file_per_row(spark, data_dir, dataset, data) -> str:
    make_df(spark, dataset, data).coalesce(1).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{data_dir}/{dataset}.parquet")
    return str(data_dir)


def has_round_robin_partitioning(df) -> bool:
    return "RoundRobinPartitioning" in get_physical_plan(df)


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


def test_skips_repartition_only_for_simple_scan_of_evenly_sized_files(
    spark, tmp_path, cores
):
    if cores < 3:
        pytest.skip("no file can hold more than two cores' share")
    spark.range(100 * cores, numPartitions=cores).write.parquet(f"{tmp_path}/rows")
    balanced_df = spark.read.parquet(f"{tmp_path}/rows")
    assert not has_round_robin_partitioning(
        ensure_parallelism(
            balanced_df.filter("id > 1").selectExpr("id + 1"), keep_even_files=True
        )
    )
    assert has_round_robin_partitioning(ensure_parallelism(balanced_df))
    assert has_round_robin_partitioning(
        ensure_parallelism(balanced_df.distinct(), keep_even_files=True)
    )
    assert has_round_robin_partitioning(
        ensure_parallelism(spark.range(9, numPartitions=1), keep_even_files=True)
    )

    spark.range(100_000, numPartitions=1).write.mode("append").parquet(
        f"{tmp_path}/rows"
    )
    assert has_round_robin_partitioning(
        ensure_parallelism(spark.read.parquet(f"{tmp_path}/rows"), keep_even_files=True)
    )


def test_ensure_parallelism_handles_empty_directory(spark, tmp_path):
    assert_rows(
        ensure_parallelism(
            spark.read.schema("id bigint").parquet(str(tmp_path)), keep_even_files=True
        ),
        [],
    )


def test_exports_valid_vectors_from_evenly_sized_files_without_shuffle(
    spark, tmp_path, cores
):
    vec = [0.5] * 384
    valid_rows = [("", vec), *[("a", vec)] * cores]
    invalid_rows = [
        (None, vec),
        ("a", None),
        ("a", []),
        ("a", [None, *vec[1:]]),
        ("a", [float("nan"), *vec[1:]]),
    ]
    data_dir = write_one_file_per_row(
        spark,
        tmp_path,
        "word_vectors",
        [(1, *row, timestamp_at_hour(0)) for row in valid_rows + invalid_rows],
    )
    with mock.patch.object(
        search, "write_entries", wraps=search.write_entries
    ) as write_entries_spy:
        assert_rows(search.vector_entry_exchange(spark, data_dir), valid_rows)
    assert "Exchange" not in get_physical_plan(write_entries_spy.call_args.args[0])


def test_parses_responses_from_evenly_sized_files_without_repartition(
    spark, tmp_path, cores
):
    # The response bodies are synthetic, and some are intentionally malformed.
    body = make_response_body(("Ada", "Kite"))
    valid_rows = [make_response_row(i, body, endpoint=i, at=0) for i in range(cores)]
    invalid_rows = [
        make_response_row(-1, None),
        make_response_row(-2, body[:-1]),
        make_response_row(-3, body, status=None),
    ]
    data_dir = write_one_file_per_row(
        spark, tmp_path, "roster_responses", valid_rows * 2 + invalid_rows
    )
    occupancy_df = roster.craft_daily_occupancy(spark, data_dir)
    assert not has_round_robin_partitioning(occupancy_df)
    assert_rows(occupancy_df, [(timestamp_at_hour(0).date(), "Kite", 1, cores)])
