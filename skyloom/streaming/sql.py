"""DuckDB reference SQL that the tests use to verify the final results of the streaming queries."""

from skyloom.plans.galaxies.sql import PARSED_FEED, TABLE_COLUMNS, inserted_records_sql
from skyloom.plans.roster.sql import parsed_responses_sql
from skyloom.plans.search.sql import (
    REQUEST_MATCHES,
    REQUEST_VERDICTS,
    trigram_vectors_sql,
)

DELIVERED_ROWS = f"""
    WITH loads AS (SELECT *, if(extracted_at < '2024-07-16', 1, 2) AS delivery FROM galaxy_extracts)
    SELECT *, 0 AS delivery FROM galaxy_catalog
    UNION ALL SELECT {TABLE_COLUMNS}, delivery FROM {inserted_records_sql("loads", "delivery, record_id")}"""

FEED_LINE_COUNTS = f"""
    SELECT file_name, count(*) FILTER (verdict = 'ok') AS valid_lines,
           count(*) FILTER (verdict <> 'ok') AS rejected_lines,
           count(*) FILTER (distance_from_milkyway < 500000) AS near_lines
    FROM galaxy_feed_lines JOIN ({PARSED_FEED}) USING (line_id) GROUP BY file_name"""

DAILY_COUNTS = """
    SELECT extracted_at::DATE AS extract_date, count(*) AS records,
           count(*) FILTER (distance_from_milkyway < 500000) AS near_records,
           count(*) FILTER (name IS NULL) AS unnamed_records,
           count(*) FILTER (landed_at > extracted_at + INTERVAL 24 HOURS) AS late_records
    FROM (SELECT DISTINCT * FROM galaxy_extracts) GROUP BY ALL"""

DISTINCT_TEXT_VECTORS = trigram_vectors_sql(
    "SELECT text FROM corpus_texts WHERE text <> ''"
)

REQUEST_REPLIES = f"""
    SELECT request_id,
           CASE WHEN verdict <> 'ok' THEN 'invalid' WHEN text IS NULL THEN 'no_match' ELSE 'matched' END AS state,
           text AS best_match, distance
    FROM ({REQUEST_VERDICTS}) LEFT JOIN (FROM ({REQUEST_MATCHES}) WHERE match_rank = 1) USING (request_id)"""

DELIVERED_ROSTERS = f"""
    WITH {parsed_responses_sql()},
    loaded AS (
        SELECT snapshots.*, declared_count,
               CASE WHEN landed_at < '2024-07-16' THEN 1 WHEN landed_at < '2024-07-17' THEN 2 ELSE 3 END AS delivery
        FROM snapshots JOIN payloads USING (response_id)),
    published AS (
        FROM loaded QUALIFY snapshot_no = max(snapshot_no) OVER (PARTITION BY endpoint_id ORDER BY delivery)),
    steps AS (SELECT *, lag(response_id) OVER (PARTITION BY endpoint_id ORDER BY delivery) AS before FROM published),
    counts AS (
        SELECT *,
               (SELECT count(*) FROM listed WHERE listed.response_id = steps.response_id) AS people,
               (SELECT count(*) FROM listed WHERE listed.response_id = before) AS people_before,
               (SELECT count(*) FROM listed AS later JOIN listed AS earlier USING (name, craft)
                WHERE later.response_id = steps.response_id AND earlier.response_id = before) AS stayed
        FROM steps)
    SELECT delivery, endpoint_id, response_id, declared_count, people,
           people - stayed AS arrived, people_before - stayed AS departed
    FROM counts"""

SIGHTINGS = f"""
    WITH {parsed_responses_sql()}
    SELECT name, craft, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS snapshots
    FROM listed GROUP BY ALL"""

HEAD_COUNTS = f"""
    WITH {parsed_responses_sql()}
    SELECT endpoint_id, response_id, fetched_at, used_fallback, declared_count,
           declared_count || ' people are in space!' AS line
    FROM payloads QUALIFY row_number() OVER (PARTITION BY endpoint_id ORDER BY fetched_at DESC, response_id DESC) = 1"""

INCIDENTS = """
    WITH failed AS (
        SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY endpoint_id ORDER BY fetched_at) + INTERVAL 36 HOURS
                      AS opens
        FROM (SELECT DISTINCT * FROM roster_responses WHERE status_code IS NULL OR status_code >= 400)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY endpoint_id ORDER BY fetched_at) AS incident FROM failed)
    SELECT endpoint_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures
    FROM numbered GROUP BY endpoint_id, incident"""
