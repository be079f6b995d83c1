"""Synthetic rows for every dataset. Small value pools make ties, duplicates, nulls and boundary values common."""

from __future__ import annotations

import json
import math
import random

from tests.helpers import timestamp_at_hour

NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\uffff",
    "🌠",
    'q"\\',
    "a\nb",
    "\\N",
]
TEXTS = [*NAMES, "star", "stars", "a a a", "x" * 50, "x" * 51]
SMALL_DISTANCES = [None, -(2**31), -1, 0, 499_999, 500_000, 2**31 - 1]
DISTANCES = [*SMALL_DISTANCES * 8, 2**31, -(2**31) - 1]
# Hour offsets at or near the late-arrival threshold, the incident gap and the start of the second load.
HOURS = [0, 24, 24.001, 36, 72.001, 359.999, 360]
RUN_IDS = range(-12, 0)


def _ids(count: int) -> list[int]:
    return [2**63 - 1, -(2**63), *range(2 - count, 0)]


def _random_vector(rng: random.Random) -> list | None:
    valid_vector = [rng.choice([-0.0, 0.0, 0.25, 0.5]) for _ in range(3)] + [0.0] * 381
    invalid_vectors = [
        None,
        [],
        valid_vector[1:],
        [None, *valid_vector[1:]],
        [math.nan, *valid_vector[1:]],
        [*valid_vector[1:], -math.inf],
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.15 else valid_vector


def _random_fields(rng: random.Random, field_options: dict[str, list]) -> dict:
    return {
        field: rng.choice(options)
        for field, options in field_options.items()
        if rng.random() < 0.9
    }


def _random_feed_line(rng: random.Random) -> str:
    distances = [*DISTANCES, "7", "-7", "7 kly", 1.5, True]
    record = _random_fields(
        rng,
        {
            "name": [*NAMES, 1],
            "distance_from_milkyway": distances,
            "type_of_galaxy": [None, "", "Wisp"],
        },
    )
    line = json.dumps(
        record | rng.choice([{}] * 8 + [{"Name": None}]),
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [line] * 12 + [f" {line} ", line[:-1], line + line, f"[{line}]", ""]
    )


def _random_response_body(rng: random.Random) -> str | None:
    person_options = {"name": [*NAMES[:7], 1], "craft": ["Kite", "kite", "", None]}
    people = [
        rng.choice([_random_fields(rng, person_options)] * 6 + [None, "a"])
        for _ in range(rng.randrange(5))
    ]
    body = json.dumps(
        _random_fields(
            rng,
            {"number": [0, 2, -1, 2.5, "2", None], "people": [people] * 6 + [None, {}]},
        )
    )
    return rng.choice([body] * 12 + [None, body[:-1], body + "}"])


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Return rows by dataset name. IDs are negative or extreme, and only extracts and responses have duplicate IDs."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return timestamp_at_hour(choice(HOURS))

    def random_attributes(distances: list) -> tuple:
        return (
            choice(distances),
            choice(distances),
            choice([None, "", "Wisp"]),
            choice([None, "", "faint stream"]),
        )

    attribute_pool = [random_attributes(DISTANCES) for _ in range(10)]
    extracts = [
        (
            key,
            choice([*RUN_IDS, 0]),
            random_timestamp(),
            random_timestamp(),
            choice(NAMES),
            *choice(attribute_pool),
        )
        for key in _ids(150)
    ]
    endpoint_ids = [-1, -1, -2, 0]
    status_codes = [200] * 6 + [399, 400, None]
    responses = [
        (
            key,
            choice(endpoint_ids),
            random_timestamp(),
            random_timestamp(),
            choice(status_codes),
            None,
            _random_response_body(rng),
        )
        for key in _ids(120)
    ]
    thresholds = [None, math.nan, 0.0, 500_000.5, math.inf]
    candidate_lists = [
        None,
        [],
        *([choice(TEXTS) for _ in range(size)] for size in range(1, 9)),
    ]
    return {
        "galaxy_extracts": extracts + extracts[::3],
        "galaxy_catalog": [
            (name, *random_attributes(SMALL_DISTANCES))
            for name in rng.sample(NAMES[1:], 5)
        ],
        "load_runs": [
            (key, random_timestamp(), "manual", choice(thresholds)) for key in RUN_IDS
        ],
        "galaxy_feed_lines": [
            (key, choice(["", "a/b"]), random_timestamp(), _random_feed_line(rng))
            for key in _ids(100)
        ],
        "galaxy_name_list": [(key, choice(TEXTS)) for key in _ids(15)],
        "corpus_texts": [(key, choice(TEXTS), random_timestamp()) for key in _ids(40)],
        "search_requests": [
            (key, random_timestamp(), choice(TEXTS), choice(candidate_lists))
            for key in _ids(50)
        ],
        "word_vectors": [
            (key, choice(TEXTS), _random_vector(rng), random_timestamp())
            for key in _ids(150)
        ],
        "query_vectors": [
            (key, choice(TEXTS), _random_vector(rng), random_timestamp())
            for key in _ids(20)
        ],
        "roster_endpoints": [
            (key, choice([None, "a.example", "http://a.example"])) for key in _ids(5)
        ],
        "roster_responses": responses + responses[::3],
    }
