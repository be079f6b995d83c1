"""Brute-force DuckDB reference queries that give the expected search results in tests."""


def trigram_vectors_sql(texts_sql: str) -> str:
    """Build SQL that trigram-encodes the distinct texts of a single-column query as ``text`` and ``vec``."""
    return f"""
    WITH texts AS (SELECT DISTINCT text FROM ({texts_sql}) AS given (text) WHERE text IS NOT NULL),
    counts AS (
        SELECT text, ('0x' || left(md5(substr(' ' || text || ' ', start, 3)), 8))::BIGINT % 384 AS bucket, count(*) AS n
        FROM (SELECT text, unnest(range(1, length(text) + 1)) AS start FROM texts)
        GROUP BY ALL),
    sparse AS (SELECT text, map(list(bucket), list(n)) AS buckets, sqrt(sum(n * n)) AS norm FROM counts GROUP BY text)
    SELECT text, list_transform(range(384), lambda bucket: coalesce(buckets[bucket] / norm, 0)::FLOAT) AS vec
    FROM texts LEFT JOIN sparse USING (text)"""


def distance_sql(left: str, right: str) -> str:
    return f"list_distance({left}::DOUBLE[], {right}::DOUBLE[])"


_IS_VALID_VECTOR = (
    "len(vec) = 384 AND len(list_filter(vec, lambda x: isfinite(x))) = 384"
)
_VECTOR_CTES = f"""
    stored AS (SELECT * FROM word_vectors WHERE {_IS_VALID_VECTOR}),
    asked AS (SELECT * FROM query_vectors WHERE {_IS_VALID_VECTOR}),
    pairs AS MATERIALIZED (
        SELECT query_id, asked.text AS query_text, asked_at, vector_id, stored.text, encoded_at,
               {distance_sql("asked.vec", "stored.vec")} AS distance
        FROM asked, stored)"""
_RANK_EXPR = "row_number() OVER (PARTITION BY query_id ORDER BY distance, vector_id)::INT AS match_rank"
_IS_VALID_REQUEST = (
    "length(word_of_interest) BETWEEN 1 AND 50 AND list_of_words IS NOT NULL"
)

LIST_ROWS = """
    SELECT request_id, (generate_subscripts(list_of_words, 1) - 1)::INT AS list_pos, unnest(list_of_words) AS text
    FROM search_requests"""

REQUEST_VERDICTS = """
    SELECT request_id, length(word_of_interest)::INT AS word_length, len(list_of_words)::INT AS list_size,
           CASE WHEN word_length IS NULL THEN 'null_word' WHEN word_length = 0 THEN 'empty_word'
                WHEN word_length > 50 THEN 'word_too_long' WHEN list_size IS NULL THEN 'null_list'
                ELSE 'ok' END AS verdict
    FROM search_requests"""

FREQUENT_WORDS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, word_of_interest)::INT AS place, word_of_interest,
           count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
    FROM search_requests WHERE length(word_of_interest) BETWEEN 1 AND 50
    GROUP BY word_of_interest QUALIFY place <= 20"""

CLOSEST_TEXTS = f"""
    WITH encoded AS ({trigram_vectors_sql("SELECT text FROM corpus_texts UNION SELECT 'star'")}),
    measured AS (
        SELECT text_id, text, {distance_sql("vec", "(SELECT vec FROM encoded WHERE text = 'star')")} AS distance
        FROM corpus_texts JOIN encoded USING (text) WHERE text <> '')
    SELECT row_number() OVER (ORDER BY round(distance, 5), text_id)::INT AS match_rank, *
    FROM measured QUALIFY match_rank <= 3"""

REQUEST_MATCHES = f"""
    WITH words AS (
        SELECT request_id, word_of_interest, list_pos, text
        FROM ({LIST_ROWS}) JOIN search_requests USING (request_id) WHERE text <> '' AND {_IS_VALID_REQUEST}),
    encoded AS ({trigram_vectors_sql("SELECT text FROM words UNION SELECT word_of_interest FROM words")}),
    measured AS (
        SELECT request_id, list_pos, words.text, {distance_sql("word.vec", "element.vec")} AS distance
        FROM words
        JOIN encoded AS word ON word.text = word_of_interest
        JOIN encoded AS element ON element.text = words.text)
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 5), list_pos)::INT AS match_rank,
           list_pos, text, distance
    FROM measured QUALIFY match_rank <= 3"""

CORPUS_VECTORS = f"""
    SELECT text_id, vec FROM corpus_texts LEFT JOIN ({trigram_vectors_sql("SELECT text FROM corpus_texts")}) USING (text)"""

ADDED_WORDS = f"""
    WITH added AS (
        SELECT text, count(DISTINCT request_id) AS request_count
        FROM ({LIST_ROWS}) ANTI JOIN corpus_texts USING (text) WHERE text <> '' GROUP BY text)
    SELECT text, request_count, vec FROM added JOIN ({trigram_vectors_sql("SELECT text FROM added")}) USING (text)"""

VECTOR_VERDICTS = f"""
    SELECT vector_id, len(vec)::INT AS element_count,
           CASE WHEN vec IS NULL THEN 'null_vector' WHEN len(vec) <> 384 THEN 'wrong_length'
                WHEN list_count(vec) < 384 THEN 'null_element' WHEN {_IS_VALID_VECTOR} THEN 'ok'
                ELSE 'not_finite' END AS verdict,
           CASE WHEN verdict = 'ok' THEN sqrt(list_sum(list_transform(vec::DOUBLE[], lambda x: x * x))) END AS norm
    FROM word_vectors"""

CONFLICTING_VECTORS = f"""
    SELECT vector_id, text, first(vector_id) OVER by_id AS first_id,
           {distance_sql("vec", "(first(vec) OVER by_id)")} AS distance
    FROM word_vectors WHERE text IS NOT NULL AND {_IS_VALID_VECTOR}
    WINDOW by_id AS (PARTITION BY text ORDER BY vector_id) QUALIFY distance > 0"""

APPENDED_VECTORS = f"""
    SELECT vector_id, text, vec, if(encoded_at < '2024-07-16', 1, 2) AS load_no FROM word_vectors WHERE {_IS_VALID_VECTOR}"""

REENCODED_VECTORS = f"""
    SELECT vector_id, text, encoded.vec
    FROM word_vectors JOIN ({trigram_vectors_sql("SELECT text FROM word_vectors")}) AS encoded USING (text)
    WHERE text <> ''"""

EXCHANGED_ENTRIES = (
    f"SELECT text, vec FROM word_vectors WHERE text IS NOT NULL AND {_IS_VALID_VECTOR}"
)

NEAREST_VECTORS = f"""
    WITH {_VECTOR_CTES}
    SELECT query_id, {_RANK_EXPR}, vector_id, text, distance FROM pairs QUALIFY match_rank <= 3"""

NEAREST_TO_LATEST_QUERY = f"""
    WITH {_VECTOR_CTES}
    SELECT query_id, {_RANK_EXPR}, vector_id, text, distance FROM pairs
    WHERE query_id = (SELECT query_id FROM asked ORDER BY asked_at DESC, query_id DESC LIMIT 1)
    QUALIFY match_rank <= 3"""

NEAREST_AS_OF = f"""
    WITH {_VECTOR_CTES}
    SELECT query_id, {_RANK_EXPR}, vector_id, text, distance FROM pairs WHERE encoded_at <= asked_at
    QUALIFY match_rank <= 3"""

NEAREST_TEXTS = f"""
    WITH {_VECTOR_CTES}
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY min(distance), text)::INT AS match_rank,
           text, min(distance) AS distance, count(*) AS copies
    FROM pairs WHERE text IS NOT NULL AND text IS DISTINCT FROM query_text
    GROUP BY query_id, text QUALIFY match_rank <= 3"""

VECTORS_IN_RADIUS = f"WITH {_VECTOR_CTES} SELECT query_id, vector_id, text, distance FROM pairs WHERE distance < 0.6"

RELATED_WORDS = f"""
    WITH {_VECTOR_CTES},
    links AS (
        SELECT source.vector_id AS source_id, target.vector_id
        FROM stored AS source, stored AS target WHERE source.vector_id <> target.vector_id
        QUALIFY row_number() OVER (
            PARTITION BY source.vector_id ORDER BY {distance_sql("source.vec", "target.vec")}, target.vector_id) <= 3),
    hop1 AS (SELECT query_id, vector_id FROM (SELECT *, {_RANK_EXPR} FROM pairs) WHERE match_rank <= 3),
    hop2 AS (SELECT query_id, links.vector_id FROM hop1 JOIN links ON source_id = hop1.vector_id),
    hop3 AS (SELECT query_id, links.vector_id FROM hop2 JOIN links ON source_id = hop2.vector_id)
    SELECT query_id, vector_id, text, min(hop) AS hop
    FROM (SELECT *, 1 AS hop FROM hop1 UNION SELECT *, 2 FROM hop2 UNION SELECT *, 3 FROM hop3)
    JOIN stored USING (vector_id) GROUP BY ALL"""

ENCODER_COMPARISON = f"""
    WITH {_VECTOR_CTES},
    encoded AS ({trigram_vectors_sql("SELECT text FROM stored UNION SELECT text FROM asked")}),
    ranked AS (
        SELECT query_id, vector_id,
               row_number() OVER (PARTITION BY query_id ORDER BY round(distance, 5), vector_id) AS old_rank,
               row_number() OVER (
                   PARTITION BY query_id ORDER BY round({distance_sql("word.vec", "entry.vec")}, 5), vector_id) AS new_rank
        FROM pairs
        JOIN encoded AS word ON word.text = query_text
        JOIN encoded AS entry ON entry.text = pairs.text
        WHERE query_text <> '' AND pairs.text <> '')
    SELECT query_id, arg_min(vector_id, old_rank) AS old_best_id, arg_min(vector_id, new_rank) AS new_best_id,
           count(*) FILTER (old_rank <= 3 AND new_rank <= 3)::INT AS shared_matches
    FROM ranked GROUP BY query_id"""
