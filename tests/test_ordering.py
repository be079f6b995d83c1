"""Test the sliced operators against plain Python results when a hot key spans many slices."""

import random
import statistics
from itertools import accumulate, groupby

import pytest

from skyloom.operators.components import connected_components
from skyloom.operators.ordering import (
    SLICE_COL,
    collapse_runs,
    exact_median,
    sort_and_number_rows,
    top_k_per_group,
    with_hot_key_slices,
    with_running_totals_and_lags,
    with_range_slices,
)
from tests.helpers import assert_rows, make_df, get_physical_plan, rows

SCHEMA = "key string, step int, value int"

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    """Return sorted rows for two hot keys (one with long runs, one with short runs) and many low-frequency keys."""
    rng = random.Random(1)
    long_run_rows = [("steady", step, [0, None, 0][step // 100]) for step in range(300)]
    short_run_rows = [
        ("restless", step, rng.choice([1, 2, None])) for step in range(300)
    ]
    rare_key_rows = [
        (f"é{rng.randrange(60)}", step, rng.choice([1, 2])) for step in range(300)
    ]
    return sorted(
        long_run_rows + short_run_rows + rare_key_rows, key=lambda row: row[:2]
    )


def make_random_order_df(spark, data):
    return make_df(spark, SCHEMA, random.Random(2).sample(data, len(data)))


def test_slices_preserve_sort_order_and_split_hot_keys(spark, history):
    sliced_rows = sorted(
        rows(
            with_hot_key_slices(make_random_order_df(spark, history), "key", ["step"]),
            "key",
            "step",
            SLICE_COL,
        )
    )
    groups = [(key, slice_id) for key, _, slice_id in sliced_rows]
    assert groups == sorted(groups)
    assert max(map(groups.count, set(groups))) < len(history) / 10


def test_running_totals_and_lags_carry_across_slices(spark, history):
    expected = []
    for _, group in groupby(history, key=lambda row: row[0]):
        group = list(group)
        totals, lag_values = accumulate(row[1] for row in group), [
            None,
            *(row[2] for row in group),
        ]
        expected += [
            (*row, total, lag_value)
            for row, total, lag_value in zip(group, totals, lag_values)
        ]
    sliced_df = with_hot_key_slices(
        make_random_order_df(spark, history), "key", ["step"]
    )
    assert_rows(
        with_running_totals_and_lags(
            sliced_df, ["key"], ["step"], {"total": "step"}, {"before": "value"}
        ).drop(SLICE_COL),
        expected,
    )


def test_runs_are_merged_across_slices(spark, history):
    expected = []
    for key, group in groupby(history, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        starts = [*(run[0][1] for run in runs), None]
        expected += [
            (key, n, run[0][2], run[0][1], run[-1][1], starts[n], len(run))
            for n, run in enumerate(runs, 1)
        ]
    result_df = collapse_runs(
        with_hot_key_slices(make_random_order_df(spark, history), "key", ["step"]),
        "key",
        ["step"],
        ["value"],
    )
    assert_rows(
        result_df,
        expected,
        "key",
        "run_no",
        "value",
        "first.step",
        "last.step",
        "following.step",
        "rows",
    )


def test_report_is_sorted_with_nulls_last_and_numbered(spark, history):
    data = [(f"{key}/{step}", step, value) for key, step, value in history] + [
        ("\uffff", 0, 1),
        ("🌠", 0, 1),
    ]
    sorted_rows = sorted(data, key=lambda row: (row[2] is None, row[2] or 0, row[0]))
    report_df = sort_and_number_rows(make_random_order_df(spark, data), "value", "key")
    assert rows(report_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_row_numbers_and_running_totals_carry_across_partitions(spark):
    descending_df = spark.range(200_000).selectExpr(
        "200000 - id AS id", "md5(string(id)) AS pad"
    )
    report_df = sort_and_number_rows(descending_df, "id", "pad")
    assert report_df.rdd.getNumPartitions() > 1
    assert rows(report_df, "count_if(report_row = id)") == [(200_000,)]
    totals_df = with_running_totals_and_lags(
        with_range_slices(descending_df, ["id"]), [], ["id"], {"total": "id"}
    )
    assert rows(
        totals_df, "count_if(2 * total = id * (id + 1))", f"max({SLICE_COL}) > 1"
    ) == [(200_000, True)]


def test_top_k_is_applied_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
        2,
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
    assert_rows(top_k_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


def test_median_is_exact(spark):
    rng = random.Random(3)
    groups = {
        f"g{size}": [rng.randrange(-200_000, 200_000) for _ in range(size)]
        for size in range(1, 12)
    }
    groups |= {
        None: [5, 5, 5, 9],
        "wide": [-(2**31), 2**31 - 1],
        "top": [2**31 - 1] * 2,
        "edge": [65_535, 65_536],
    }
    data = [
        (key, 0, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", 0, None)]
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows(exact_median(make_df(spark, SCHEMA, data), "key", "value"), expected)


@pytest.mark.parametrize("task_edges", [20, 1000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, task_edges):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(node, 200) for node in range(201, 260)]
        + [(301, 300)] * 2
    )
    labelled_nodes = sorted(
        rows(
            connected_components(make_df(spark, "a int, b int", edges), task_edges),
            "component",
            "node",
        )
    )
    components = sorted(
        [node for _, node in members]
        for _, members in groupby(labelled_nodes, key=lambda row: row[0])
    )
    assert components == [list(range(151)), list(range(200, 260)), [300, 301]]
