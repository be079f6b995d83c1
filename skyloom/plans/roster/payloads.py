"""Parse the bodies of roster responses.

A response is *valid* if its status is below 400 and its body is a JSON object with the keys
``number`` and ``people``. A *snapshot* is a valid response whose ``people`` is an array.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from skyloom.functions.expressions import expand_struct_once
from skyloom.functions.json_values import allow_duplicate_keys, parse_json_payload
from skyloom.operators.columns import fallback_on_error
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.records import explode_records
from skyloom.sources.http import MIN_ERROR_STATUS

PERSON_SCHEMA = StructType().add("name", "string").add("craft", "string")
COUNT_SCHEMA = StructType().add("number", "long")
PAYLOAD_SCHEMA = (
    StructType().add("number", "long").add("people", ArrayType(PERSON_SCHEMA))
)
UNTYPED_PEOPLE_SCHEMA = StructType().add("people", ArrayType(VariantType()))
POLL_ORDER = ["fetched_at", "response_id"]

# Replaces the entire payload of an invalid response. Its declared count differs from the length of its list.
DEFAULT_FALLBACK = {
    "number": 12,
    "people": [
        {"name": "Standby One", "craft": "Reserve"},
        {"name": "Standby Two", "craft": "Reserve"},
    ],
}

SHORT_LIST_THRESHOLD = 32


def people_set_op_sql(function: str, *array_exprs: str) -> str:
    """Build a SQL expression that applies ``array_distinct`` or ``array_except`` to arrays of people.

    Spark compares structs pairwise but hashes strings, so elements of long arrays are encoded as strings first.
    """
    to_text = "person -> concat(lpad(length(person.name), 10, '0'), person.name, person.craft)"
    length = "int(left(text, 10))"
    to_person = f"text -> struct(substring(text, 11, {length}) AS name, substring(text, 11 + {length}) AS craft)"
    encoded = ", ".join(f"transform({people}, {to_text})" for people in array_exprs)
    direct = f"{function}({', '.join(array_exprs)})"
    hashed = f"transform({function}({encoded}), {to_person})"
    return (
        f"if(array_size({array_exprs[0]}) > {SHORT_LIST_THRESHOLD}, {hashed}, {direct})"
    )


# The distinct people in a payload that have both a name and a craft.
NAMED_PEOPLE_EXPR = people_set_op_sql(
    "array_distinct",
    "filter(payload.people, listed -> listed.name IS NOT NULL AND listed.craft IS NOT NULL)",
)


def with_payloads(
    responses: DataFrame, schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Add the parsed ``payload`` and an ``outcome``: ``ok`` for a valid response, otherwise the failure reason.

    Jobs that do not need ``people`` can pass ``COUNT_SCHEMA`` to skip decoding the array.
    """
    allow_duplicate_keys(responses.sparkSession)
    success_body = F.expr(f"if(status_code < {MIN_ERROR_STATUS}, body, NULL)")
    payload = expand_struct_once(
        parse_json_payload(success_body, schema, PAYLOAD_SCHEMA.names)
    )
    parsed = ensure_parallelism(responses, keep_even_files=True).select("*", payload)
    outcome = f"""
        CASE WHEN status_code IS NULL THEN 'no_reply'
             WHEN status_code >= {MIN_ERROR_STATUS} THEN 'http_error'
             ELSE coalesce(problem, 'ok') END AS outcome"""
    return parsed.selectExpr("*", outcome).drop("problem")


def with_fallback(
    responses: DataFrame,
    fallback: Mapping = DEFAULT_FALLBACK,
    schema: StructType = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Like :func:`with_payloads`, but invalid responses get the fallback payload, flagged by ``used_fallback``."""
    missing_keys = [key for key in PAYLOAD_SCHEMA.names if key not in fallback]
    if missing_keys:
        raise ValueError(f"the fallback payload lacks {missing_keys}")
    fallback_payload = F.from_json(
        F.lit(json.dumps(dict(fallback))), schema, {"mode": "FAILFAST"}
    )
    return fallback_on_error(
        with_payloads(responses, schema), F.expr("outcome = 'ok'"), fallback_payload
    )


def extract_snapshots(responses: DataFrame) -> DataFrame:
    """Return the snapshots with their ``declared_count`` and distinct ``people``; rows are not deduplicated."""
    snapshots = with_payloads(responses).filter(
        "outcome = 'ok' AND payload.people IS NOT NULL"
    )
    flattened = snapshots.selectExpr(
        "*", "payload.number AS declared_count", f"{NAMED_PEOPLE_EXPR} AS people"
    )
    return flattened.drop(
        "landed_at", "status_code", "fetch_error", "body", "payload", "outcome"
    )


def classify_payload_outcomes(
    responses: DataFrame, fallback: Mapping = DEFAULT_FALLBACK
) -> DataFrame:
    """Return each response's outcome, flagging fallback use and mismatches between declared and listed counts."""
    counts = with_fallback(responses, fallback).selectExpr(
        "response_id",
        "outcome",
        "used_fallback",
        "payload.number AS declared_count",
        "array_size(payload.people) AS listed_count",
    )
    return counts.distinct().selectExpr(
        "*", "declared_count <> listed_count AS count_mismatch"
    )


def explode_people(responses: DataFrame) -> DataFrame:
    """Explode each valid response's ``people`` into rows; a non-string name or craft becomes null."""
    valid_responses = with_payloads(responses).filter("outcome = 'ok'")
    people_arrays = valid_responses.select(
        "response_id", "endpoint_id", "fetched_at", "payload.people"
    ).distinct()
    people = explode_records(people_arrays, "people", "person_no")
    return people.select(
        "response_id", "person_no", "endpoint_id", "fetched_at", "name", "craft"
    )
