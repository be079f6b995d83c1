from pyspark.sql import functions as F

from skyloom.llm.frames import nest_row, sample_by_hash, unnest_row
from tests.helpers import get_physical_plan, rows


def test_unnest_preserves_duplicate_column_names_and_overwrites_output_columns(spark):
    df = spark.range(1).selectExpr("1 AS twin", "2 AS twin", "3 AS Score", "4 AS row")
    result = unnest_row(nest_row(df, score=F.lit(5)), ["score"])
    assert result.columns == ["twin", "twin", "row", "score"]
    assert rows(result) == [(1, 2, 4, 5)]


def test_unused_nested_column_is_pruned(spark, tmp_path):
    spark.range(3).selectExpr("id", "string(id) AS text").write.parquet(
        f"{tmp_path}/rows"
    )
    shuffled = nest_row(spark.read.parquet(f"{tmp_path}/rows"), key="id").repartition(
        "key"
    )
    assert "ReadSchema: struct<id:bigint>" in get_physical_plan(
        unnest_row(shuffled, ["key"]).select("id", "key")
    )


def test_sample_by_hash_is_independent_of_partitioning(spark):
    first, second = (
        rows(sample_by_hash(spark.range(5000, numPartitions=n), 10, "id"))
        for n in (1, 7)
    )
    assert first == second and len(first) == 10
