"""Test strict JSON parsing. All feed lines and response bodies are synthetic, and most are deliberately invalid."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from skyloom.functions.json_values import parse_json_payload
from skyloom.plans.galaxies.feed import parse_feed_lines, detect_schema_drift
from skyloom.plans.roster.payloads import explode_people, classify_payload_outcomes
from tests.helpers import assert_rows, make_df, make_response_row

INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    '"{}"',
    '[{"name": "a"}]',
    "{'name': 'a'}",
    '{"name": "a"',
    '{"name": "a",}',
    '{"name": "a"} x',
    '{"name": "a"}{"name": "b"}',
    '{"name": "a"},{"name": "b"}',
    '{"name": "a"},1]',
    '{"name": "a\tb"}',
    '{"name": NaN}',
    '{"name": 01}',
    '{name: "a"}',
    '{"name": "a" /* note */}',
]


def test_feed_lines_are_classified_by_first_matching_rule(spark):
    def make_line(distance: str) -> str:
        return f'{{"name": "a", "distance_from_milkyway": {distance}}}'

    cases = [(text, "malformed", None, None) for text in INVALID_JSON_OBJECTS]
    bad_distances = [
        "1.0",
        "1e2",
        "2147483648",
        "true",
        "[1]",
        "{}",
        '""',
        '" 1"',
        '"1\\n"',
        '"1.0"',
        '"2147483648"',
    ]
    cases += [
        (make_line(distance), "bad_value", None, None) for distance in bad_distances
    ]
    cases += [
        (make_line("-2147483648"), "ok", "a", -(2**31)),
        (make_line('"-12"'), "ok", "a", -12),
        (make_line("null"), "ok", "a", None),
        (' {"name": " \\u00e9\\ud83c\\udf20\\"" }\r', "ok", ' é🌠"', None),
        ('{"name": ""}', "ok", "", None),
        ('{"name": 1, "name": "last"}', "ok", "last", None),
        ('{"name": "a", "extra": null}', "unknown_field", None, None),
        ('{"Name": 1}', "unknown_field", None, None),
        ('{"name": 1}', "bad_value", None, None),
        ('{"type_of_galaxy": {"a": "b"}}', "bad_value", None, None),
        ('{"name": "a", "characteristics": false}', "bad_value", None, None),
        ('{"name": null, "distance_from_milkyway": 1}', "null_name", None, None),
        ("{}", "null_name", None, None),
    ]
    parsed_df = parse_feed_lines(
        make_df(spark, "raw_line string", [case[:1] for case in cases])
    )
    assert_rows(
        parsed_df, cases, "raw_line", "verdict", "name", "distance_from_milkyway"
    )


def test_schema_drift_counts_only_json_objects(spark):
    base_record = dict.fromkeys(
        [
            "name",
            "distance_from_milkyway",
            "distance_from_solarsystem",
            "type_of_galaxy",
        ]
    )
    texts = [
        json.dumps({**base_record, "characteristics": None}),
        json.dumps({**base_record, "": 1}),
        json.dumps(base_record),
        "[]",
    ]
    lines = [(line_id, "f", text) for line_id, text in enumerate(texts)] + [
        (9, "clean", texts[0])
    ]
    drift_df = detect_schema_drift(
        make_df(spark, "line_id bigint, file_name string, raw_line string", lines)
    )
    assert_rows(
        drift_df,
        [("f", "", "extra", 1, 1, 3), ("f", "characteristics", "missing", 2, 1, 3)],
    )


def test_fallback_applies_only_on_fetch_error_parse_error_or_missing_key(spark):
    valid_body = '{"number": 1, "people": [7]}'
    cases = [
        (200, text, "malformed", 12, 2)
        for text in [*INVALID_JSON_OBJECTS, None, valid_body + "]"]
    ]
    cases += [
        (None, valid_body, "no_reply", 12, 2),
        (400, valid_body, "http_error", 12, 2),
        (399, valid_body, "ok", 1, 1),
        (200, '{"people": [], "meta": {"number": 1}}', "missing_key", 12, 2),
        (200, '{"number": 1, "People": []}', "missing_key", 12, 2),
        (200, '{"number": null,\n"people": null}', "ok", None, None),
        (200, '{"number": "3", "people": "[1]"}', "ok", None, None),
        (200, '{"number": 3.0, "people": {"name": "a"}}', "ok", None, None),
        (
            200,
            '{"number": 9223372036854775807, "people": [null, [], "x"]}',
            "ok",
            2**63 - 1,
            3,
        ),
        (200, '{"number": 9223372036854775808, "people": []}', "ok", None, 0),
    ]
    responses = [
        make_response_row(response_id, case[1], status=case[0])
        for response_id, case in enumerate(cases)
    ]
    outcomes_df = classify_payload_outcomes(
        make_df(spark, "roster_responses", responses * 2)
    )
    expected = [(response_id, *case[2:]) for response_id, case in enumerate(cases)]
    assert_rows(
        outcomes_df,
        expected,
        "response_id",
        "outcome",
        "declared_count",
        "listed_count",
    )


def test_parses_nested_schema_of_strings_integers_arrays_and_structs(spark):
    schema = StructType.fromDDL("parts array<struct<id: int, tags: array<string>>>")
    json_df = make_df(
        spark,
        "text string",
        [('{"parts": [{"id": 1, "tags": ["a", 2]}, {"id": "2"}, 3]}',)],
    )
    (parts,) = json_df.select(
        parse_json_payload("text", schema)["payload"]["parts"]
    ).first()
    assert [part and tuple(part) for part in parts] == [
        (1, ["a", None]),
        (None, None),
        None,
    ]


_json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from(["name", "craft", "x"]), inner),
    max_leaves=4,
)
_people = (
    st.fixed_dictionaries(
        {"name": _json_values | st.text(), "craft": _json_values | st.text()}
    )
    | _json_values
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(people=st.lists(_people, min_size=20, max_size=40), escaped=st.booleans())
def test_explode_people_matches_python_reference(spark, people, escaped):
    def get_string_field(person, key):
        return (
            person[key]
            if isinstance(person, dict) and isinstance(person.get(key), str)
            else None
        )

    body = json.dumps({"number": 0, "people": people}, ensure_ascii=escaped)
    expected = [
        (person_no, get_string_field(person, "name"), get_string_field(person, "craft"))
        for person_no, person in enumerate(people, start=1)
    ]
    result_df = explode_people(
        make_df(spark, "roster_responses", [make_response_row(1, body)])
    )
    assert_rows(result_df, expected, "person_no", "name", "craft")


def test_valid_json_exceeding_spark_parser_limits_is_marked_malformed(spark):
    over_limit_fields = [
        '"' + "k" * 50_001 + '": 1',
        '"k": ' + "1" * 1100,
        '"k": ' + "[" * 1100 + "]" * 1100,
    ]
    within_limit_fields = [
        '"' + "k" * 50_000 + '": 1',
        '"k": ' + "1" * 300,
        '"k": ' + "[" * 900 + "]" * 900,
    ]
    bodies = [
        '{"number": 0, "people": [], ' + field + "}"
        for field in over_limit_fields + within_limit_fields
    ]
    outcomes_df = classify_payload_outcomes(
        make_df(
            spark,
            "roster_responses",
            [make_response_row(*pair) for pair in enumerate(bodies)],
        )
    )
    assert_rows(
        outcomes_df, enumerate(["malformed"] * 3 + ["ok"] * 3), "response_id", "outcome"
    )


def test_unpaired_surrogate_is_parsed_as_question_mark(spark):
    body = '{"number": 1, "people": [{"name": "\\ud800", "craft": "\\ud801"}]}'
    assert_rows(
        explode_people(
            make_df(spark, "roster_responses", [make_response_row(1, body)])
        ),
        [("?", "?")],
        "name",
        "craft",
    )
