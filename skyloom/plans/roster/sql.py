"""Reference implementations of the roster queries in DuckDB SQL, used by tests to compute expected results."""

_FALLBACK = """'{"number": 12, "people": [
    {"name": "Standby One", "craft": "Reserve"}, {"name": "Standby Two", "craft": "Reserve"}]}'"""
_PERSON_LINE_EXPR = "name || ' is in space flying on the ' || craft || '! Hello! :)'"


def parsed_responses_sql(
    source_sql: str = "SELECT DISTINCT * FROM roster_responses",
) -> str:
    """Build the ``payloads``, ``elements``, ``snapshots`` and ``listed`` CTEs over the responses in ``source_sql``."""
    return rf"""
    bodies AS (
        SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') THEN body END AS object
        FROM ({source_sql})),
    payloads AS (
        SELECT *,
               CASE WHEN status_code IS NULL THEN 'no_reply' WHEN status_code >= 400 THEN 'http_error'
                    WHEN object IS NULL THEN 'malformed'
                    WHEN NOT list_has_all(json_keys(object), ['number', 'people']) THEN 'missing_key'
                    ELSE 'ok' END AS outcome,
               outcome <> 'ok' AS used_fallback,
               if(used_fallback, {_FALLBACK}, object) AS payload,
               CASE WHEN json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(payload ->> '$.number' AS BIGINT) END AS declared_count,
               CASE WHEN json_type(payload, '$.people') = 'ARRAY' THEN payload -> '$.people[*]' END AS people
        FROM bodies),
    elements AS (
        SELECT *,
               CASE WHEN json_type(person, '$.name') = 'VARCHAR' THEN person ->> '$.name' END AS name,
               CASE WHEN json_type(person, '$.craft') = 'VARCHAR' THEN person ->> '$.craft' END AS craft
        FROM (SELECT response_id, endpoint_id, fetched_at, used_fallback,
                     generate_subscripts(people, 1)::INT AS person_no, unnest(people) AS person
              FROM payloads)),
    snapshots AS (
        SELECT response_id, endpoint_id, fetched_at,
               row_number() OVER (PARTITION BY endpoint_id ORDER BY fetched_at, response_id) AS snapshot_no,
               snapshot_no = count(*) OVER (PARTITION BY endpoint_id) AS is_last
        FROM payloads WHERE NOT used_fallback AND people IS NOT NULL),
    listed AS (
        SELECT DISTINCT snapshots.*, name, craft FROM snapshots JOIN elements USING (response_id)
        WHERE name IS NOT NULL AND craft IS NOT NULL)"""


def report_lines_sql(key: str) -> str:
    """Build the query for the report lines of parsed responses, keyed by ``key``."""
    return f"""
    SELECT {key}, 0 AS line_no, declared_count || ' people are in space!' AS line, used_fallback FROM payloads
    UNION ALL SELECT {key}, person_no, {_PERSON_LINE_EXPR} AS line, used_fallback FROM elements WHERE line IS NOT NULL"""


REPORT_LINES = f"WITH {parsed_responses_sql()} {report_lines_sql('response_id')}"

PAYLOAD_OUTCOMES = f"""
    WITH {parsed_responses_sql()}
    SELECT response_id, outcome, used_fallback, declared_count, len(people)::INT AS listed_count,
           declared_count <> listed_count AS count_mismatch
    FROM payloads"""

LISTED_PEOPLE = f"""
    WITH {parsed_responses_sql()}
    SELECT response_id, person_no, endpoint_id, fetched_at, name, craft FROM elements WHERE NOT used_fallback"""

GREETED_PEOPLE = f"""
    WITH {parsed_responses_sql()}, calls AS (SELECT response_id, person_no, {_PERSON_LINE_EXPR} AS result FROM elements)
    SELECT response_id, coalesce(list(result ORDER BY person_no) FILTER (result IS NOT NULL), []) AS results,
           (count(person_no) - count(result))::INT AS failures,
           CASE WHEN count(person_no) = 0 THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'success' END AS state
    FROM payloads LEFT JOIN calls USING (response_id) WHERE NOT used_fallback GROUP BY response_id"""

CURRENT_PEOPLE = f"WITH {parsed_responses_sql()} SELECT endpoint_id, name, craft, response_id, fetched_at FROM listed WHERE is_last"

ARRIVALS_AND_DEPARTURES = f"""
    WITH {parsed_responses_sql()},
    now AS (SELECT endpoint_id, snapshot_no, name, craft FROM listed),
    before AS (SELECT endpoint_id, snapshot_no + 1 AS snapshot_no, name, craft FROM listed),
    changes AS (
        SELECT *, 'arrived' AS change FROM (FROM now EXCEPT FROM before)
        UNION ALL SELECT *, 'left' FROM (FROM before EXCEPT FROM now))
    SELECT response_id, name, craft, endpoint_id, fetched_at, change
    FROM changes JOIN snapshots USING (endpoint_id, snapshot_no) WHERE snapshot_no > 1"""

STAYS = f"""
    WITH {parsed_responses_sql()},
    islands AS (
        SELECT *, snapshot_no - row_number() OVER (PARTITION BY endpoint_id, name, craft ORDER BY snapshot_no) AS missed
        FROM listed)
    SELECT endpoint_id, name, craft,
           row_number() OVER (PARTITION BY endpoint_id, name, craft ORDER BY missed)::INT AS stay_no,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS snapshots,
           bool_or(is_last) AS ongoing
    FROM islands GROUP BY endpoint_id, name, craft, missed"""

DAILY_OCCUPANCY = f"""
    WITH {parsed_responses_sql()}
    SELECT fetched_at::DATE AS fetch_date, craft, count(DISTINCT name) AS people,
           count(DISTINCT endpoint_id) AS endpoints
    FROM listed GROUP BY ALL"""

CREW_NETWORKS = f"""
    WITH RECURSIVE {parsed_responses_sql()},
    served AS (SELECT DISTINCT name, craft FROM listed),
    linked AS (
        SELECT DISTINCT one.craft, other.craft AS next_craft FROM served AS one JOIN served AS other USING (name)),
    reached AS (
        SELECT craft, min(name) AS label FROM served GROUP BY craft
        UNION SELECT next_craft, label FROM reached JOIN linked USING (craft))
    SELECT name, min(label) AS network, count(*) OVER (PARTITION BY min(label)) AS network_size
    FROM served JOIN reached USING (craft) GROUP BY name"""

ENDPOINT_HEALTH = f"""
    WITH {parsed_responses_sql()}
    SELECT endpoint_id, url, count(outcome) AS polls, count(*) FILTER (outcome = 'no_reply') AS no_reply,
           count(*) FILTER (outcome = 'http_error') AS http_errors,
           count(*) FILTER (used_fallback AND status_code < 400) AS bad_bodies,
           avg(used_fallback::INT) AS fallback_share, max(fetched_at) FILTER (NOT used_fallback) AS last_good_at
    FROM roster_endpoints FULL JOIN payloads USING (endpoint_id) GROUP BY ALL"""

FAILURE_STREAKS = f"""
    WITH {parsed_responses_sql()},
    polls AS (
        SELECT *, count(*) FILTER (NOT used_fallback) OVER (PARTITION BY endpoint_id) AS good_in_all,
               count(*) FILTER (NOT used_fallback) OVER (PARTITION BY endpoint_id ORDER BY fetched_at, response_id)
                   AS good_so_far
        FROM payloads)
    SELECT endpoint_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
           min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
           good_so_far < good_in_all AS recovered
    FROM polls WHERE used_fallback GROUP BY endpoint_id, good_so_far, good_in_all HAVING failures >= 5"""

UNPAUSED_ENDPOINTS = f"""
    WITH {parsed_responses_sql()},
    recent AS (
        FROM payloads
        QUALIFY row_number() OVER (PARTITION BY endpoint_id ORDER BY fetched_at DESC, response_id DESC) <= 5)
    FROM roster_endpoints
    WHERE endpoint_id NOT IN (
        SELECT endpoint_id FROM recent WHERE used_fallback GROUP BY ALL
        HAVING count(*) = 5 AND max(fetched_at) + INTERVAL 72 HOURS > (SELECT max(fetched_at) FROM roster_responses))"""
