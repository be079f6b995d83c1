"""Reference DuckDB SQL that the tests use to compute expected results for the galaxy queries."""

from skyloom.plans.search.sql import distance_sql, trigram_vectors_sql

_VALUE_COLUMNS = (
    "distance_from_milkyway, distance_from_solarsystem, type_of_galaxy, characteristics"
)
_EXPECTED_KEYS = "['name', 'distance_from_milkyway', 'distance_from_solarsystem', 'type_of_galaxy', 'characteristics']"
_DISTINCT_RECORDS = "(SELECT DISTINCT * FROM galaxy_extracts)"
_HAS_OVERFLOW = """(
    try_cast(distance_from_milkyway AS INT) IS DISTINCT FROM distance_from_milkyway
    OR try_cast(distance_from_solarsystem AS INT) IS DISTINCT FROM distance_from_solarsystem)"""
_LATEST_FIRST = "extracted_at DESC, record_id DESC"
_RUNS = """(
    SELECT run_id, started_at,
           if(closeness_threshold IS NULL OR isnan(closeness_threshold), 500000, closeness_threshold) AS threshold
    FROM load_runs)"""

TABLE_COLUMNS = """
    name, distance_from_milkyway::INT AS distance_from_milkyway,
    distance_from_solarsystem::INT AS distance_from_solarsystem, type_of_galaxy, characteristics"""
IS_QUALIFYING = (
    f"name IS NOT NULL AND distance_from_milkyway < 500000 AND NOT {_HAS_OVERFLOW}"
)


def inserted_records_sql(source: str, order_by: str) -> str:
    """Build a subquery selecting the first qualifying record in ``source`` for each name not in the catalog."""
    return f"""(
        SELECT * FROM {source} ANTI JOIN galaxy_catalog USING (name) WHERE {IS_QUALIFYING}
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY {order_by}) = 1)"""


def _report_sql(table: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY distance_from_milkyway NULLS LAST, name) AS report_row, * FROM {table}"


def _is_text_sql(key: str) -> str:
    return f"coalesce(json_type(object, '$.{key}'), 'NULL') IN ('NULL', 'VARCHAR')"


def _is_distance_sql(key: str) -> str:
    value = f"(object ->> '$.{key}')"
    return f"({value} IS NULL OR {value} SIMILAR TO '-?(0|[1-9][0-9]*)' AND try_cast({value} AS INT) IS NOT NULL)"


_FEED_OBJECTS = r"""(
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS object
    FROM galaxy_feed_lines)"""

SORTED_CATALOG = _report_sql("galaxy_catalog")

LOADED_REPORT = _report_sql(
    f"(FROM galaxy_catalog UNION ALL SELECT {TABLE_COLUMNS} FROM {inserted_records_sql('galaxy_extracts', 'record_id')})"
)

SAMPLED_LOAD = f"""
    WITH drawn AS (FROM {_DISTINCT_RECORDS} ORDER BY md5('42:' || record_id) LIMIT 20)
    SELECT *, 'stored' AS origin FROM galaxy_catalog
    UNION ALL SELECT {TABLE_COLUMNS}, 'new' FROM {inserted_records_sql("drawn", "record_id")}"""

MERGED_TABLE = f"""
    WITH latest AS (
        SELECT {TABLE_COLUMNS} FROM (
            FROM galaxy_extracts WHERE {IS_QUALIFYING}
            QUALIFY row_number() OVER (PARTITION BY name ORDER BY {_LATEST_FIRST}) = 1)),
    changed AS (FROM latest EXCEPT FROM galaxy_catalog)
    SELECT *, if(name IN (SELECT name FROM galaxy_catalog), 'updated', 'inserted') AS action FROM changed
    UNION ALL SELECT *, 'unchanged' FROM galaxy_catalog ANTI JOIN changed USING (name)"""

PARSED_FEED = f"""
    WITH checked AS (
        SELECT line_id, object,
               CASE WHEN object IS NULL THEN 'malformed'
                    WHEN NOT list_has_all({_EXPECTED_KEYS}, json_keys(object)) THEN 'unknown_field'
                    WHEN NOT ({_is_text_sql("name")} AND {_is_text_sql("type_of_galaxy")} AND {_is_text_sql("characteristics")}
                              AND {_is_distance_sql("distance_from_milkyway")}
                              AND {_is_distance_sql("distance_from_solarsystem")}) THEN 'bad_value'
                    WHEN (object ->> '$.name') IS NULL THEN 'null_name'
                    ELSE 'ok' END AS verdict,
               if(verdict = 'ok', object, NULL) AS record
        FROM {_FEED_OBJECTS})
    SELECT line_id, verdict, record ->> '$.name' AS name,
           (record ->> '$.distance_from_milkyway')::INT AS distance_from_milkyway,
           (record ->> '$.distance_from_solarsystem')::INT AS distance_from_solarsystem,
           record ->> '$.type_of_galaxy' AS type_of_galaxy, record ->> '$.characteristics' AS characteristics
    FROM checked"""

FEED_DRIFT = f"""
    WITH objects AS (
        SELECT file_name, line_id, json_keys(object) AS keys, count(*) OVER (PARTITION BY file_name) AS object_lines
        FROM {_FEED_OBJECTS} WHERE object IS NOT NULL),
    fields AS (SELECT *, unnest(list_distinct(keys || {_EXPECTED_KEYS})) AS field FROM objects)
    SELECT file_name, field, if(field IN keys, 'extra', 'missing') AS drift, count(*) AS affected_lines,
           min(line_id) AS first_line_id, object_lines
    FROM fields WHERE (field IN keys) <> (field IN {_EXPECTED_KEYS}) GROUP BY ALL"""

TWO_SOURCE_LOAD = f"""
    WITH offered AS (
        SELECT name, {_VALUE_COLUMNS}, 'extract' AS origin, record_id AS id FROM galaxy_extracts
        UNION ALL SELECT name, {_VALUE_COLUMNS}, 'feed', line_id FROM ({PARSED_FEED}))
    SELECT *, 'stored' AS origin FROM galaxy_catalog
    UNION ALL SELECT {TABLE_COLUMNS}, origin FROM {inserted_records_sql("offered", "origin, id")}"""

QUARANTINE_SUMMARY = f"""
    WITH rejected AS (
        SELECT 'extract' AS source, if(name IS NULL, 'null_name', 'overflow') AS reason, record_id AS id
        FROM {_DISTINCT_RECORDS} WHERE distance_from_milkyway < 500000 AND NOT ({IS_QUALIFYING})
        UNION ALL SELECT 'feed', verdict, line_id FROM ({PARSED_FEED}) WHERE verdict <> 'ok')
    SELECT source, reason, count(*) AS rejected, min(id::VARCHAR) AS example_id FROM rejected GROUP BY ALL"""

NEAR_RECORDS = f"""
    SELECT record_id, run_id, coalesce(threshold, 500000) AS threshold, name, {_VALUE_COLUMNS}
    FROM galaxy_extracts LEFT JOIN {_RUNS} AS runs USING (run_id)
    WHERE distance_from_milkyway < coalesce(runs.threshold, 500000)"""

_APPLIED_RUNS = f"""
    checked AS (
        SELECT *, distance_from_milkyway < threshold AS kept, kept AND (name IS NULL OR {_HAS_OVERFLOW}) AS invalid
        FROM {_DISTINCT_RECORDS} JOIN {_RUNS} USING (run_id)),
    added AS (
        SELECT * FROM checked ANTI JOIN galaxy_catalog USING (name)
        WHERE kept AND run_id NOT IN (SELECT run_id FROM checked WHERE invalid)
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY started_at, run_id, record_id) = 1)"""

TABLE_AFTER_RUNS = f"""
    WITH {_APPLIED_RUNS}
    SELECT *, NULL::BIGINT AS loaded_by_run FROM galaxy_catalog UNION ALL SELECT {TABLE_COLUMNS}, run_id FROM added"""

RUN_AUDIT = f"""
    WITH {_APPLIED_RUNS},
    counts AS (
        SELECT runs.run_id, runs.started_at, count(checked.record_id) AS extracted,
               count(*) FILTER (checked.kept) AS kept, count(*) FILTER (checked.invalid) AS invalid,
               count(added.record_id) AS inserted
        FROM load_runs AS runs LEFT JOIN checked USING (run_id) LEFT JOIN added USING (record_id) GROUP BY ALL)
    SELECT run_id, extracted, kept, invalid, invalid > 0 AS failed, inserted,
           ((SELECT count(*) FROM galaxy_catalog) + sum(inserted) OVER (ORDER BY started_at, run_id))::BIGINT
               AS table_rows
    FROM counts"""

THRESHOLD_SWEEP = f"""
    SELECT threshold, count(record_id) AS kept_records, count(DISTINCT name) AS kept_names,
           count(DISTINCT name) FILTER (name NOT IN (SELECT name FROM galaxy_catalog)) AS new_names
    FROM (SELECT DISTINCT threshold FROM {_RUNS}) LEFT JOIN {_DISTINCT_RECORDS} ON distance_from_milkyway < threshold
    GROUP BY threshold"""

SAMPLED_TENTH = f"""
    SELECT row_number() OVER (ORDER BY md5('42:' || record_id)) AS draw_no, record_id, run_id, name,
           distance_from_milkyway
    FROM {_DISTINCT_RECORDS} QUALIFY draw_no <= ceil(count(*) OVER () / 10)"""

KEY_VIOLATIONS = f"""
    SELECT if(name IS NULL, 'null_key', 'repeated') AS violation, name, count(*) AS row_count,
           count(DISTINCT record_id) AS record_count, count(DISTINCT row({_VALUE_COLUMNS})) AS version_count
    FROM galaxy_extracts GROUP BY name HAVING name IS NULL OR count(*) > 1"""

RECORD_OUTCOMES = f"""
    SELECT record_id, name,
           CASE WHEN distance_from_milkyway IS NULL THEN 'no_distance'
                WHEN distance_from_milkyway >= 500000 THEN 'too_far'
                WHEN name IS NULL THEN 'null_name'
                WHEN {_HAS_OVERFLOW} THEN 'overflow'
                WHEN name IN (SELECT name FROM galaxy_catalog) THEN 'already_stored'
                WHEN record_id IN (SELECT record_id FROM {inserted_records_sql("galaxy_extracts", "record_id")}) THEN 'insert'
                ELSE 'duplicate' END AS outcome
    FROM {_DISTINCT_RECORDS}"""

_FIELD_PAIRS = " UNION ALL ".join(
    f"""SELECT name, '{field}' AS field, stored.{field}::VARCHAR AS stored_value,
               latest.{field}::VARCHAR AS latest_value, record_id
        FROM galaxy_catalog AS stored JOIN latest USING (name)"""
    for field in _VALUE_COLUMNS.split(", ")
)

IGNORED_CHANGES = f"""
    WITH latest AS (FROM galaxy_extracts QUALIFY row_number() OVER (PARTITION BY name ORDER BY {_LATEST_FIRST}) = 1)
    FROM ({_FIELD_PAIRS}) WHERE stored_value IS DISTINCT FROM latest_value"""

RECONCILIATION = f"""
    WITH source AS (
        FROM galaxy_extracts WHERE name IS NOT NULL AND distance_from_milkyway IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY {_LATEST_FIRST}) = 1)
    SELECT name,
           CASE WHEN stored.name IS NULL AND source.distance_from_milkyway < 500000 THEN 'missing'
                WHEN source.name IS NULL THEN 'unsourced'
                WHEN stored.name IS NOT NULL AND source.distance_from_milkyway >= 500000 THEN 'far' END AS finding,
           stored.distance_from_milkyway AS stored_distance, source.distance_from_milkyway AS source_distance
    FROM galaxy_catalog AS stored FULL JOIN source USING (name) WHERE finding IS NOT NULL"""

VERSION_HISTORY = f"""
    WITH marked AS (
        SELECT *, lag(row({_VALUE_COLUMNS})) OVER in_time IS DISTINCT FROM row({_VALUE_COLUMNS}) AS starts
        FROM {_DISTINCT_RECORDS} WHERE name IS NOT NULL WINDOW in_time AS (PARTITION BY name ORDER BY extracted_at, record_id)),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY name ORDER BY extracted_at, record_id) AS version_no
        FROM marked)
    SELECT name, version_no, {_VALUE_COLUMNS}, min(extracted_at) AS valid_from,
           lead(min(extracted_at)) OVER (PARTITION BY name ORDER BY version_no) AS valid_to, count(*) AS record_count
    FROM numbered GROUP BY name, version_no, {_VALUE_COLUMNS}"""

NAME_VARIANTS = r"""
    WITH names AS (
        SELECT name, bool_or(record_id IS NULL) AS is_stored, count(record_id) AS record_count
        FROM (SELECT name, record_id FROM galaxy_extracts UNION SELECT name, NULL FROM galaxy_catalog)
        WHERE name IS NOT NULL GROUP BY name)
    SELECT name, trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_name,
           count(*) OVER (PARTITION BY folded_name) AS spellings, is_stored, record_count
    FROM names QUALIFY spellings > 1"""

NEAREST_PER_TYPE = """
    SELECT type_of_galaxy,
           row_number() OVER (PARTITION BY type_of_galaxy ORDER BY distance_from_milkyway, name)::INT AS place,
           name, distance_from_milkyway
    FROM galaxy_catalog WHERE distance_from_milkyway IS NOT NULL QUALIFY place <= 10"""

TYPE_SUMMARY = """
    SELECT type_of_galaxy, count(*) AS galaxies, count(*) FILTER (distance_from_milkyway < 500000) AS near_galaxies,
           min(distance_from_milkyway) AS min_distance, median(distance_from_milkyway::DOUBLE) AS median_distance,
           max(distance_from_milkyway) AS max_distance
    FROM galaxy_catalog GROUP BY type_of_galaxy"""

CLOSEST_NAMES = f"""
    WITH encoded AS (
        {trigram_vectors_sql("SELECT name FROM galaxy_catalog UNION SELECT typed_name FROM galaxy_name_list")}),
    measured AS (
        SELECT entry_id, name, distance_from_milkyway, {distance_sql("typed.vec", "stored.vec")} AS distance
        FROM galaxy_name_list JOIN encoded AS typed ON typed.text = typed_name,
             galaxy_catalog JOIN encoded AS stored ON stored.text = name
        WHERE length(typed_name) BETWEEN 1 AND 50 AND name <> '')
    SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY round(distance, 5), name)::INT AS match_rank,
           name, distance_from_milkyway, distance
    FROM measured QUALIFY match_rank <= 3"""

CLOSEST_DESCRIPTIONS = f"""
    WITH phrase AS ({trigram_vectors_sql("SELECT 'faint trailing stream'")}),
    described AS ({trigram_vectors_sql("SELECT characteristics FROM galaxy_catalog")}),
    measured AS (
        SELECT type_of_galaxy, name, characteristics, {distance_sql("phrase.vec", "described.vec")} AS distance
        FROM phrase, galaxy_catalog JOIN described ON described.text = characteristics
        WHERE distance_from_milkyway < 500000 AND characteristics <> '')
    SELECT type_of_galaxy,
           row_number() OVER (PARTITION BY type_of_galaxy ORDER BY round(distance, 5), name)::INT AS match_rank,
           name, characteristics, distance
    FROM measured QUALIFY match_rank <= 3"""
