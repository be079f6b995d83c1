from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyloom.operators.ordering import sort_and_number_rows
from skyloom.sources import scratch
from skyloom.sources.exports import (
    read_csv_export,
    read_entries,
    write_csv_export,
    write_entries,
)
from skyloom.sources.folders import Folder
from skyloom.sources.staging import StagingDirectory
from skyloom.sources.tables import Table, scan_table
from tests.helpers import assert_rows, make_df, rows, stop_before_publishing

SCHEMA = "id int, value string"


def test_create_if_absent_preserves_existing_definition_and_rows(spark, table):
    assert rows(table.create_if_absent(SCHEMA, key=["id"]).read()) == []
    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    reopened_table = Table(spark, table.location, table.name).create_if_absent(
        "other double"
    )
    assert reopened_table.key == ["id"]
    assert rows(scan_table(reopened_table, ["value"])) == [("a",)]


def test_columns_are_matched_by_name(spark, table):
    table.create_if_absent(SCHEMA)
    table.append(make_df(spark, "value string, id bigint", [("a", 1)])).append(
        make_df(spark, "id int", [(2,)])
    )
    with pytest.raises(ValueError, match="colour"):
        table.append(make_df(spark, "id int, colour string", [(3, "red")]))
    with pytest.raises(Exception, match="OVERFLOW"):
        table.append(make_df(spark, "id bigint", [(4,), (2**31,)]))
    assert_rows(table.read(), [(1, "a"), (2, None)])


def test_labelled_write_is_idempotent_after_compaction(spark, table):
    batch_df = make_df(spark, SCHEMA, [(1, "a")])
    table.create_if_absent(SCHEMA).append(batch_df, "load-11").append(
        batch_df, "load-11"
    ).compact().append(batch_df, "load-11")
    assert table.read().count() == 1
    assert not table.has_commit("11")


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_empty_write_adds_no_commit(spark, table, partition_by):
    batch_df = make_df(spark, SCHEMA, [(1, "a")])
    table.create_if_absent(SCHEMA, ["id"], partition_by).append(
        batch_df.filter("id > 1")
    ).upsert(batch_df.limit(0))
    assert table.last_commit == 0 and table.folder.count("*/*") == 1
    assert table.append(batch_df).last_commit == 1


def test_compaction_is_skipped_below_min_growth(spark, table):
    table.replace(spark.range(50_000)).append(spark.range(1, numPartitions=1))
    assert table.compact(2, min_growth=1.0).last_commit == 2
    assert table.append(spark.range(60_000)).compact(2, min_growth=1.0).last_commit == 1


def test_uncommitted_write_is_not_visible_to_readers(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    with stop_before_publishing(table.name):
        table.append(make_df(spark, SCHEMA, [(2, "b")]))
    with stop_before_publishing(table.name):
        table.replace(make_df(spark, "other int", [(3,)]))
    assert rows(table.read()) == [(1, "a")]


def test_table_can_be_replaced_by_query_on_itself(spark, table):
    original_df = table.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b")])).read()
    table.replace(table.read().filter("id = 2").select(F.upper("value").alias("loud")))
    assert table.read().columns == ["loud"]
    assert rows(table.read()) == [("B",)]
    assert original_df.count() == 2
    assert [version.name for version in table.folder.old_versions()] == ["v000001"]


def test_upsert_replaces_all_rows_with_matching_keys(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c")]), key=["id"])
    table.upsert(make_df(spark, SCHEMA, [(1, "x"), (3, "y")])).upsert(
        make_df(spark, SCHEMA, [(3, "z"), (3, "zz")])
    )
    expected = [(1, "x"), (2, "c"), (3, "z"), (3, "zz")]
    assert_rows(table.read(), expected)
    assert table.compact(min_commits=4).last_commit == 3
    assert_rows(table.compact(min_commits=3).read(), expected)
    assert table.last_commit == 1


def test_signals_record_last_commit(spark, table):
    assert rows(table.create_if_absent(SCHEMA).signals()) == []
    table.signal_update()
    table.append(make_df(spark, SCHEMA, [(1, "a")])).signal_update()
    assert_rows(
        table.signals(),
        [(1, 0, True), (2, 1, True)],
        "signal_no",
        "last_commit",
        "signalled_at IS NOT NULL",
    )


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="table name"):
        Table(spark, tmp_path, name)


def test_staging_overwrites_only_specified_partitions(spark, tmp_path):
    staging = StagingDirectory(spark, tmp_path, "id")
    staging.replace(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), spark.range(1, 4)
    )
    staging.replace(make_df(spark, SCHEMA, [(2, "new")]), spark.range(2, 4))
    assert_rows(staging.read(), [(1, "a"), (2, "new")])
    assert rows(staging.read(2)) == [(2, "new")]
    assert rows(staging.read(3)) == []


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\\N",
        "\\\\N",
        "\\",
        '\\"',
    ]
    texts += ["#x", "null", "é🌠", "\t", "\ufeffa", "a\0b", "x" * 70_000]
    data = [(i, text, text) for i, text in enumerate(texts)]
    write_csv_export(
        make_df(spark, "id int, value string, last string", data), tmp_path
    )
    assert_rows(
        read_csv_export(spark, tmp_path, "id int, value string, last string"), data
    )


def test_csv_export_is_sorted_across_files_and_replaces_previous_export(
    spark, tmp_path
):
    write_csv_export(spark.range(5), tmp_path)
    descending_df = spark.range(200_000).selectExpr(
        "199999 - id AS id", "md5(string(id)) AS pad"
    )
    write_csv_export(
        sort_and_number_rows(descending_df, "id", "pad").drop("report_row"), tmp_path
    )
    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "v000002").glob("*.csv"))
    ]
    assert len(lines_per_file) > 1
    assert all(lines[0] == "id,pad" for lines in lines_per_file)
    assert [
        int(line.split(",")[0]) for lines in lines_per_file for line in lines[1:]
    ] == list(range(200_000))


def test_vector_entries_round_trip(spark, tmp_path):
    vec = [0.1, -0.0, 1e-45, 3.4e38, 1 / 3]
    texts = [
        "a.b",
        "a.b",
        ' "q" ',
        "back\\slash",
        "two\nlines\r",
        "é🌠\u2028",
        "",
        'a":[1]}',
        "x" * 100_000,
    ]
    vectors_df = make_df(
        spark, "text string, vec array<float>", [(text, vec) for text in [*texts, None]]
    )
    write_entries(vectors_df, tmp_path)
    assert_rows(read_entries(spark, tmp_path), rows(vectors_df.dropna()))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(mock_spark)


def test_scratch_scope_removes_its_own_dirs_and_preserves_result(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope() as retain:
        inner_df = scratch.materialize(outer_df)
        scratch_dir = Folder(spark, scratch.scratch_path(spark))
        retained_df = retain(inner_df.filter("id > 0"))
    assert (
        not scratch_dir.exists()
        and not Folder(spark, inner_df.inputFiles()[0]).exists()
    )
    assert (outer_df.count(), retained_df.count()) == (3, 2)
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_KEY) == "false"
