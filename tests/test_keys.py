import hashlib
import math
import re

import pytest

from skyloom.operators.columns import filter_below, validate_query_text
from skyloom.operators.distribution import find_hot_keys, salted_join
from skyloom.operators.keys import (
    dedupe_by_key,
    insert_or_ignore,
    find_key_violations,
    filter_new_keys,
    upsert_newer,
)
from skyloom.operators.sampling import sample_exact
from skyloom.sources.records import list_source, records_source
from tests.helpers import assert_rows, make_df, get_physical_plan, rows

SCHEMA = "name string, size int"


def test_records_source_applies_schema_to_in_memory_and_file_records(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"size": 1, "name": "a"}\n{"name": "b"}\n')
    (tmp_path / "bad.json").write_text('{"size": "many"}\n')
    for records in ([{"size": 1, "name": "a"}, {"name": "b"}], tmp_path / "good.json"):
        assert_rows(records_source(spark, records, SCHEMA), [("a", 1), ("b", None)])
    with pytest.raises(Exception, match="FAILFAST|FAILED_READ_FILE"):
        records_source(spark, tmp_path / "bad.json", SCHEMA).collect()


def test_list_source_preserves_order_nulls_and_duplicates(spark):
    lists_df = make_df(
        spark,
        "id int, words array<string>",
        [(1, ["b", None, "b"]), (2, []), (3, None)],
    )
    assert_rows(
        list_source(lists_df, "words"), [(1, 0, "b"), (1, 1, None), (1, 2, "b")]
    )


def test_filter_below_threshold_is_exclusive_and_may_be_fractional(spark):
    values_df = make_df(
        spark, "value double", [(-1.0,), (5.0,), (6.0,), (None,), (math.nan,)]
    )
    assert_rows(filter_below(values_df, "value", 5), [(-1.0,)])
    assert_rows(filter_below(values_df, "value", 5.5), [(-1.0,), (5.0,)])


@pytest.mark.parametrize("threshold", ["5", None, True, math.nan])
def test_filter_below_rejects_non_numeric_threshold(spark, threshold):
    with pytest.raises(ValueError, match="number"):
        filter_below(spark.range(1), "id", threshold)


def test_query_text_length_is_measured_in_code_points(spark):
    cases = [
        (None, False),
        ("", False),
        (" ", True),
        ("🌠" * 50, True),
        ("a" * 51, False),
    ]
    assert_rows(
        validate_query_text(
            make_df(spark, "text string", [case[:1] for case in cases]), "text"
        ),
        cases,
    )


def test_insert_or_ignore_keeps_existing_rows_and_is_idempotent(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]), key=["name"])
    batch_df = make_df(
        spark,
        SCHEMA,
        [("a", 9), ("A", 2), ("a ", 3), ("", 4), ("b", None), ("b", 6), ("b", 5)],
    )
    for _ in range(2):
        assert_rows(
            insert_or_ignore(batch_df, table).read(),
            [("a", 1), ("A", 2), ("a ", 3), ("", 4), ("b", 5)],
        )


def test_null_key_fails_entire_load(spark, table):
    table.create_if_absent(SCHEMA, key=["name"])
    with pytest.raises(Exception, match="null in key column name"):
        insert_or_ignore(make_df(spark, SCHEMA, [("a", 1), (None, 2)]), table)
    assert rows(table.read()) == []


def test_key_helpers(spark):
    batch_df = make_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    assert_rows(
        find_key_violations(batch_df, "name"),
        [("repeated", "a", 2), ("null_key", None, 1)],
    )
    assert_rows(
        dedupe_by_key(batch_df, ["name"], ["size"], last=True),
        [("a", 2), ("b", 3), (None, 4)],
    )
    assert_rows(
        filter_new_keys(batch_df, make_df(spark, SCHEMA, [("a", 0)]), ["name"]),
        [("b", 3), (None, 4)],
    )


def test_small_batch_does_not_shuffle_large_table(spark):
    new_rows_df = filter_new_keys(
        spark.range(9_999_998, 10_000_002), spark.range(10_000_000), ["id"]
    )
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_physical_plan(new_rows_df))
    assert_rows(new_rows_df, [(10_000_000,), (10_000_001,)])


def test_upsert_does_not_overwrite_newer_rows(spark, table):
    table.create_if_absent(SCHEMA, key=["name"])
    upsert_newer(
        make_df(spark, SCHEMA, [("a", 5), ("a", 4), ("b", 1)]), table, ["size"]
    )
    upsert_newer(
        make_df(spark, SCHEMA, [("a", 3), ("b", 2), ("c", 1)]), table, ["size"]
    )
    assert_rows(table.read(), [("a", 5), ("b", 2), ("c", 1)])


@pytest.mark.parametrize("size", [0, 7, 400, 1000])
def test_sample_is_exact_and_ignores_duplicates(spark, size):
    skewed_df = spark.range(6000, numPartitions=3).selectExpr("least(id, 499) AS id")
    keys_in_hash_order = sorted(
        range(500), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    assert_rows(
        sample_exact(skewed_df, size, "id", seed=7),
        enumerate(keys_in_hash_order[:size], start=1),
    )


@pytest.mark.parametrize("size", [-1, 2.5, "3", True])
def test_sample_size_must_be_non_negative_integer(spark, size):
    with pytest.raises(ValueError, match="sample size"):
        sample_exact(spark.range(1), size, "id")


def test_salted_join_splits_hot_keys_without_losing_rows(spark):
    fact_df = spark.range(150_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    dimension_df = spark.range(100).selectExpr("id AS key", "id + 1 AS value")
    hot_keys = find_hot_keys(fact_df, "key")
    assert len(hot_keys.hashes) == 2 and hot_keys.parts > 1
    joined_df = salted_join(fact_df, dimension_df, "key", salt_by="id", how="left")
    assert "_salt" in get_physical_plan(joined_df)
    assert joined_df.count() == 150_000
    assert joined_df.exceptAll(fact_df.join(dimension_df, "key", "left")).isEmpty()
