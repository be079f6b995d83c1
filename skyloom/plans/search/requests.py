"""Validate and answer search requests, each with its own query word and list of candidate words."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.text import (
    MAX_QUERY_LENGTH,
    MIN_QUERY_LENGTH,
    is_valid_query_text,
)
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.embedding import TEXT_DECIMALS, Encoder, with_text_distance
from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.keys import filter_new_keys, quarantine_rows
from skyloom.operators.nearest import DEFAULT_MATCHES
from skyloom.operators.ordering import top_k_per_group
from skyloom.sources.records import list_source
from skyloom.sources.tables import Table

MATCH_SCHEMA = (
    "request_id bigint, match_rank int, list_pos int, text string, distance double"
)
VERDICT_EXPR = f"""
    CASE WHEN word_of_interest IS NULL THEN 'null_word'
         WHEN length(word_of_interest) < {MIN_QUERY_LENGTH} THEN 'empty_word'
         WHEN length(word_of_interest) > {MAX_QUERY_LENGTH} THEN 'word_too_long'
         WHEN list_of_words IS NULL THEN 'null_list'
         ELSE 'ok' END AS verdict"""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's query word length, word list size and validation ``verdict``."""
    return requests.selectExpr(
        "request_id",
        "length(word_of_interest) AS word_length",
        "array_size(list_of_words) AS list_size",
        VERDICT_EXPR,
    )


def _rank_list_words(requests: DataFrame, encoder: Encoder, k: int) -> DataFrame:
    """Rank each valid request's words by distance. Every request keeps a row, with a null distance if unmatched."""
    validated = ensure_parallelism(requests).selectExpr(
        "request_id", "word_of_interest", "list_of_words", VERDICT_EXPR
    )
    sanitized = validated.withColumn(
        "list_of_words", F.expr("if(verdict = 'ok', list_of_words, NULL)")
    )
    words = list_source(sanitized, "list_of_words", keep_empty=True).withColumn(
        "text", F.expr("nullif(text, '')")
    )
    scored = with_text_distance(words, "word_of_interest", "text", encoder)
    order_by = [F.round("distance", TEXT_DECIMALS).asc_nulls_last(), "list_pos"]
    return top_k_per_group(scored, ["request_id"], order_by, k)


def _prepare_matches_table(requests: DataFrame, table: Table, schema: str) -> None:
    table.create_if_absent(schema, key=["request_id", "match_rank"])
    quarantine_rows(
        requests.selectExpr("*", VERDICT_EXPR).filter("verdict <> 'ok'"),
        table,
        ["request_id"],
    )


def _find_new_matches(
    requests: DataFrame, table: Table, encoder: Encoder, k: int
) -> DataFrame:
    pending = (
        filter_new_keys(requests, table.read(), ["request_id"])
        if table.last_commit
        else requests
    )
    return _rank_list_words(pending, encoder, k).filter("distance IS NOT NULL")


def answer_requests(
    requests: DataFrame,
    table: Table,
    encoder: Encoder = trigram_encoder,
    k: int = DEFAULT_MATCHES,
) -> Table:
    """Quarantine invalid requests, and append the ``k`` nearest words for each valid request not yet in the table."""
    _prepare_matches_table(requests, table, MATCH_SCHEMA)
    return table.append(
        _find_new_matches(requests, table, encoder, k).select(*table.schema.names)
    )


def answer_with_fallback(
    requests: DataFrame,
    table: Table,
    encoders: Mapping[str, Encoder],
    k: int = DEFAULT_MATCHES,
) -> Table:
    """Answer each request with the first encoder that can embed its query word and at least one candidate word.

    The ``encoder`` column records its name. Distances are not comparable across encoders, so no request mixes them.
    """
    _prepare_matches_table(requests, table, f"{MATCH_SCHEMA}, encoder string")
    for name, encoder in encoders.items():
        matches = _find_new_matches(requests, table, encoder, k).withColumn(
            "encoder", F.lit(name)
        )
        table.append(matches.select(*table.schema.names))
    return table


def replies(requests: DataFrame, encoder: Encoder = trigram_encoder) -> DataFrame:
    """Return exactly one reply per request: ``matched`` with its nearest word, ``no_match`` or ``invalid``."""
    return _rank_list_words(requests, encoder, k=1).selectExpr(
        "request_id",
        "CASE WHEN verdict <> 'ok' THEN 'invalid' WHEN distance IS NULL THEN 'no_match' ELSE 'matched' END AS state",
        "if(distance IS NULL, NULL, text) AS best_match",
        "distance",
    )


def explode_distinct_words(requests: DataFrame) -> DataFrame:
    """Return one row of ``request_id`` and ``text`` per distinct, non-empty word in each word list."""
    words = list_source(
        requests.selectExpr("request_id", "array_distinct(list_of_words) AS words"),
        "words",
    )
    return words.filter("text <> ''").select("request_id", "text")


def find_frequent_words(requests: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent valid query words.

    The counts are exact: with partial aggregation before the shuffle, they cost little more than a sketch.
    """
    valid_requests = requests.filter(is_valid_query_text("word_of_interest"))
    counts = valid_requests.groupBy("word_of_interest").agg(
        F.count("*").alias("estimated_requests")
    )
    order_by = [F.desc("estimated_requests"), "word_of_interest"]
    top_words = top_k_per_group(
        counts.orderBy(*order_by).limit(top_n), [], order_by, top_n, "place"
    )
    return top_words.select(
        "place",
        *counts.columns,
        valid_requests.agg(F.count("*")).scalar().alias("total_requests"),
    )
