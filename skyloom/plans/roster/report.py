"""Build the roster report: one line per person and one for the head count."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.expressions import ColumnOrName
from skyloom.functions.json_values import json_elements, parse_json_object
from skyloom.functions.text import format_record_line
from skyloom.operators.keys import insert_new, quarantine_rows
from skyloom.operators.records import explode_records, map_records
from skyloom.plans.roster.payloads import (
    DEFAULT_FALLBACK,
    UNTYPED_PEOPLE_SCHEMA,
    with_fallback,
    with_payloads,
)
from skyloom.sources.scratch import materialize
from skyloom.sources.tables import Table

# Report line templates and the default greeting.
PERSON_LINE_TEMPLATE = "{} is in space flying on the {}! {}"
COUNT_LINE_TEMPLATE = "{} people are in space!"
DEFAULT_GREETING = "Hello! :)"


def format_count_line(
    count: ColumnOrName, template: str = COUNT_LINE_TEMPLATE
) -> Column:
    """Format a payload's declared count as a report line; the count may differ from the length of its list."""
    return format_record_line(template, count)


def parse_for_report(
    responses: DataFrame, key: Sequence[str], fallback: Mapping
) -> DataFrame:
    """Parse, deduplicate and materialize the responses, keeping ``raw_people`` where a person record is incomplete."""
    has_incomplete = F.expr(
        "exists(payload.people, person -> person.name IS NULL OR person.craft IS NULL)"
    )
    raw_people = F.when(
        has_incomplete & ~F.col("used_fallback"),
        json_elements(parse_json_object("body"), "people"),
    )
    parsed = with_fallback(responses, fallback).select(
        *key, "payload", "used_fallback", raw_people.alias("raw_people")
    )
    return materialize(parsed.distinct())


def write_report_lines(
    parsed: DataFrame, key: Sequence[str], table: Table, greeting: str
) -> Table:
    """Quarantine incomplete person records, then insert lines not yet in the table; line 0 is the head count."""
    zipped = F.arrays_zip("raw_people", F.col("payload.people").alias("person")).alias(
        "elements"
    )
    elements = explode_records(
        parsed.filter("raw_people IS NOT NULL").select(*key, zipped),
        "elements",
        "line_no",
    )
    incomplete = elements.filter(
        "person.name IS NULL OR person.craft IS NULL"
    ).selectExpr(
        *key,
        "line_no",
        "if(person.name IS NULL, 'no_name', 'no_craft') AS reason",
        "raw_people AS raw_text",
    )
    quarantine_rows(incomplete, table, [*key, "line_no"])

    people_arrays = parsed.select(*key, "used_fallback", "payload.people")
    people = explode_records(people_arrays, "people", "line_no", greeting=greeting)
    person_line = format_record_line(PERSON_LINE_TEMPLATE, "name", "craft", "greeting")
    people = people.select(
        *key, "line_no", person_line.alias("line"), "used_fallback"
    ).filter("line IS NOT NULL")
    count_line = format_count_line("payload.number")
    counts = parsed.select(
        *key, F.lit(0).alias("line_no"), count_line.alias("line"), "used_fallback"
    )
    return insert_new(
        people.unionByName(counts),
        table.create_if_absent(counts.schema, [*key, "line_no"]),
    )


def write_response_reports(
    responses: DataFrame,
    location: str,
    table_name: str = "roster_lines",
    fallback: Mapping = DEFAULT_FALLBACK,
    greeting: str = DEFAULT_GREETING,
) -> Table:
    """Write the report for every landed response; reruns are idempotent."""
    table = Table(responses.sparkSession, location, table_name)
    key = ["response_id"]
    return write_report_lines(
        parse_for_report(responses, key, fallback), key, table, greeting
    )


def greet_person(person: object, greeting: str) -> str:
    """Format the report line for one person record, for use with :func:`map_people`."""
    if not isinstance(person, dict) or not all(
        isinstance(person.get(key), str) for key in ("name", "craft")
    ):
        raise ValueError("a person needs a name and a craft")
    return PERSON_LINE_TEMPLATE.format(person["name"], person["craft"], greeting)


def map_people(
    responses: DataFrame,
    table: Table,
    fn: Callable,
    result_type: str,
    /,
    **fn_kwargs: object,
) -> DataFrame:
    """Call ``fn(element, **fn_kwargs)`` on every decoded element of each valid response's ``people`` array.

    Overwrites ``table`` with the call results; failed calls include their input record and error. Returns
    one row per response with the ``results`` in array order, the number of ``failures`` and the ``state``.
    """
    valid = with_payloads(responses, UNTYPED_PEOPLE_SCHEMA).filter("outcome = 'ok'")
    lists = valid.selectExpr(
        "response_id", "transform(payload.people, person -> to_json(person)) AS people"
    ).distinct()
    records = lists.select(
        "response_id", F.posexplode_outer("people").alias("position", "record")
    )
    call_results = map_records(
        records,
        "record",
        lambda record: fn(json.loads(record), **fn_kwargs),
        result_type,
    )
    table.replace(
        call_results.withColumn("record", F.expr("if(error IS NULL, NULL, record)"))
    )

    # collect_list is bounded: each group comes from a single response's array, which already fit in one row.
    results_expr = "collect_list(struct(position, result)) FILTER (WHERE position IS NOT NULL AND error IS NULL)"
    by_response = table.read().groupBy("response_id")
    return by_response.agg(
        F.expr(
            f"array_sort({results_expr}, (a, b) -> a.position - b.position).result AS results"
        ),
        F.expr("int(count(error)) AS failures"),
        F.expr(
            "if(count(position) = 0, 'skipped', if(count(error) > 0, 'failed', 'success')) AS state"
        ),
    )
