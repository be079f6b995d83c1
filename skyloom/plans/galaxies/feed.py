"""Ingest the second galaxy source: JSON Lines files in a landing folder."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from skyloom.functions.expressions import expand_struct_once, bind_once
from skyloom.functions.json_values import (
    allow_duplicate_keys,
    has_value,
    json_keys,
    parse_json_object,
    json_quoted_integer,
    json_typed_field,
)
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.keys import insert_or_ignore
from skyloom.parameters import validate_number
from skyloom.plans.galaxies.load import insert_first_per_name
from skyloom.plans.galaxies.rules import (
    COLUMNS,
    DEFAULT_TABLE,
    DEFAULT_THRESHOLD,
    DISTANCE_COLUMNS,
    open_galaxy_table,
    filter_qualifying_records,
    get_rejected_records,
    quarantine_rejected,
)
from skyloom.sources.records import lines_source
from skyloom.sources.scratch import materialize
from skyloom.sources.tables import Table

SOURCE_LINEAGE_SCHEMA = "source string"


def _extract_typed_value(document: Column, name: str) -> Column:
    if name in DISTANCE_COLUMNS:
        return F.coalesce(
            json_typed_field(document, name, IntegerType()),
            json_quoted_integer(document, name, IntegerType()),
        )
    return json_typed_field(document, name, StringType())


def _with_verdict(document: Column, record: Column) -> Column:
    has_invalid_value = reduce(
        or_, (F.isnull(record[name]) & has_value(document, name) for name in COLUMNS)
    )
    validation_status = (
        F.when(F.isnull(document), "malformed")
        .when(
            F.size(F.array_except(json_keys(document), F.lit(COLUMNS))) > 0,
            "unknown_field",
        )
        .when(has_invalid_value, "bad_value")
        .when(F.isnull(record["name"]), "null_name")
        .otherwise("ok")
    )
    return F.struct(validation_status.alias("verdict"), record.alias("_record"))


def _parse_record(document: Column) -> Column:
    record = F.struct(
        *(_extract_typed_value(document, name).alias(name) for name in COLUMNS)
    )
    return bind_once(record, lambda typed_record: _with_verdict(document, typed_record))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``raw_line`` against the table's schema, adding a ``verdict`` and the five columns.

    The verdict is the first of ``malformed``, ``unknown_field``, ``bad_value`` and ``null_name``
    that applies, or ``ok``. The columns are null unless it is ``ok``. Distances may be quoted.
    """
    allow_duplicate_keys(lines.sparkSession)
    parsed_df = ensure_parallelism(lines).select(
        "*", expand_struct_once(bind_once(parse_json_object("raw_line"), _parse_record))
    )
    value_exprs = [
        f"if(verdict = 'ok', _record.{name}, NULL) AS {name}" for name in COLUMNS
    ]
    return parsed_df.selectExpr("*", *value_exprs).drop("_record")


def parse_and_materialize_feed(lines: DataFrame) -> DataFrame:
    """Parse lines and materialize the result for reuse; only rejected lines keep their raw text."""
    return materialize(
        parse_feed_lines(lines).withColumn(
            "raw_line", F.expr("if(verdict = 'ok', NULL, raw_line)")
        )
    )


def _get_rejected_lines(parsed_df: DataFrame, source_id_expr: str) -> DataFrame:
    return parsed_df.filter("verdict <> 'ok'").selectExpr(
        "'feed' AS source",
        f"{source_id_expr} AS source_id",
        "verdict AS reason",
        "raw_line AS raw_text",
    )


def load_feed_files(
    spark: SparkSession,
    input_folder: str,
    location: str,
    table_name: str = DEFAULT_TABLE,
    threshold: float = DEFAULT_THRESHOLD,
) -> Table:
    """Load a landing folder: quarantine invalid lines and insert new galaxies below the distance threshold.

    Lines read from files are unordered, so duplicates of a name are resolved by keeping the one whose values sort first.
    """
    validate_number(threshold, "threshold")
    parsed_df = parse_and_materialize_feed(lines_source(spark, input_folder))
    table = open_galaxy_table(spark, location, table_name)
    quarantine_rejected(
        _get_rejected_lines(parsed_df, "concat(file_name, '#', md5(raw_line))"), table
    )
    insert_or_ignore(
        filter_qualifying_records(parsed_df, threshold).select(*COLUMNS), table
    )
    table.signal_update()
    return table


def load_extracts_and_feed(
    extracts: DataFrame,
    lines: DataFrame,
    location: str,
    table_name: str = DEFAULT_TABLE,
    threshold: float = DEFAULT_THRESHOLD,
) -> Table:
    """Load extracts and feed lines together; for a new name, extracts take precedence, then the lowest id."""
    validate_number(threshold, "threshold")
    table = open_galaxy_table(
        extracts.sparkSession, location, table_name, SOURCE_LINEAGE_SCHEMA
    )
    parsed_df = parse_and_materialize_feed(lines.select("line_id", "raw_line"))
    quarantine_rejected(
        get_rejected_records(extracts, threshold).unionByName(
            _get_rejected_lines(parsed_df, "string(line_id)")
        ),
        table,
    )

    extract_records = extracts.selectExpr(
        *COLUMNS, "'extract' AS source", "1 AS source_rank", "record_id AS source_id"
    )
    feed_records = parsed_df.selectExpr(
        *COLUMNS, "'feed' AS source", "2 AS source_rank", "line_id AS source_id"
    )
    insert_first_per_name(
        filter_qualifying_records(extract_records.unionByName(feed_records), threshold),
        table,
        ["source_rank", "source_id"],
    )
    table.signal_update()
    return table


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """List, per file, the keys that are ``extra`` in or ``missing`` from some of its JSON objects."""
    allow_duplicate_keys(lines.sparkSession)
    keys = expand_struct_once(
        F.struct(json_keys(parse_json_object("raw_line")).alias("keys"))
    )
    objects = (
        ensure_parallelism(lines)
        .select("file_name", "line_id", keys)
        .filter("keys IS NOT NULL")
    )

    # Every object is also counted under a null sentinel field, which gives the file's total in the same pass.
    expected_keys = F.lit(COLUMNS)
    drifted_keys = F.concat(
        F.array_except("keys", expected_keys),
        F.array_except(expected_keys, "keys"),
        F.array(F.lit(None)),
    )
    counts = materialize(
        objects.select("file_name", "line_id", F.explode(drifted_keys).alias("field"))
        .groupBy("file_name", "field")
        .agg(
            F.count("*").alias("affected_lines"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    totals = counts.filter("field IS NULL").selectExpr(
        "file_name", "affected_lines AS object_lines"
    )
    drift = F.when(F.col("field").isin(COLUMNS), "missing").otherwise("extra")
    return (
        counts.filter("field IS NOT NULL")
        .join(totals, "file_name")
        .select(
            "file_name",
            "field",
            drift.alias("drift"),
            "affected_lines",
            "first_line_id",
            "object_lines",
        )
    )
