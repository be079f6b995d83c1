"""Validate, append to and re-encode vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.vectors import l2_distance, l2_norm, vector_validation_status
from skyloom.operators.distribution import find_hot_keys, salted_join
from skyloom.operators.embedding import Encoder
from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.keys import dedupe_by_key, filter_new_keys
from skyloom.operators.vectors import (
    append_vectors,
    quarantine_invalid_vectors,
    filter_valid_vectors,
)
from skyloom.plans.search.requests import explode_distinct_words
from skyloom.plans.search.words import embed_corpus
from skyloom.sources.tables import Table

VECTOR_SCHEMA = "vector_id bigint, text string, vec array<float>, load_no int"
DICTIONARY_SCHEMA = "text string, request_count bigint, vec array<float>"


def validate_vectors(vectors: DataFrame) -> DataFrame:
    """Return each vector's validation status as ``verdict``, and its L2 norm if it is valid."""
    validated = vectors.withColumns(
        {"element_count": F.array_size("vec"), "verdict": vector_validation_status()}
    )
    norm = F.when(F.col("verdict") == "ok", l2_norm("vec"))
    return validated.select("vector_id", "element_count", "verdict", norm.alias("norm"))


def find_conflicting_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid vectors that differ from the first vector stored for the same text, with their L2 distance.

    An encoder produces one vector per text, so a conflict means that batches were mixed or rescaled.
    """
    with_text = vectors.filter("text IS NOT NULL").select("vector_id", "text", "vec")
    valid = filter_valid_vectors(with_text)
    first_per_text = dedupe_by_key(valid, ["text"], ["vector_id"]).toDF(
        "first_id", "text", "first_vec"
    )
    conflicts = salted_join(
        valid, first_per_text, "text", "vector_id", hot=find_hot_keys(with_text, "text")
    ).filter("vec <> first_vec")
    return conflicts.select(
        "vector_id",
        "text",
        "first_id",
        l2_distance("vec", "first_vec").alias("distance"),
    )


def append_vector_batch(vectors: DataFrame, table: Table, load_no: int) -> Table:
    """Quarantine a batch's invalid vectors and append the rest; idempotent per ``load_no``."""
    table.create_if_absent(VECTOR_SCHEMA)
    quarantine_invalid_vectors(vectors, table, "vector_id")
    batch = filter_valid_vectors(vectors).select(
        "vector_id", "text", "vec", F.lit(load_no).alias("load_no")
    )
    return append_vectors(batch, table, label=f"load-{load_no}")


def reencode_table(table: Table, encoder: Encoder = trigram_encoder) -> Table:
    """Re-encode a vector table's texts with ``encoder`` and atomically replace the table."""
    return table.replace(
        embed_corpus(table.read().select("vector_id", "text"), encoder)
    )


def store_new_texts(
    texts: DataFrame, table: Table, encoder: Encoder = trigram_encoder
) -> Table:
    """Encode and append the texts that are not yet in the table; ``texts`` must already be deduplicated."""
    new_texts = (
        filter_new_keys(texts, table.read(), ["text"]) if table.last_commit else texts
    )
    return table.append(embed_corpus(new_texts, encoder))


def add_listed_words(
    requests: DataFrame,
    corpus: DataFrame,
    table: Table,
    encoder: Encoder = trigram_encoder,
) -> Table:
    """Store the words from request lists that are missing from the corpus, each with its request count."""
    table.create_if_absent(DICTIONARY_SCHEMA, key=["text"])
    word_counts = (
        explode_distinct_words(requests)
        .groupBy("text")
        .agg(F.count("*").alias("request_count"))
    )
    return store_new_texts(
        filter_new_keys(word_counts, corpus.select("text").distinct(), ["text"]),
        table,
        encoder,
    )
