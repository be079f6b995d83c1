"""End-to-end semantic search: embed, index and query texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators.columns import validate_query_text
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.embedding import TEXT_DECIMALS, Encoder, embed_query, embed_texts
from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.index import VectorIndex, build_vector_index
from skyloom.operators.keys import filter_new_keys
from skyloom.operators.nearest import DEFAULT_MATCHES, knn_join
from skyloom.operators.signatures import SignatureIndex, build_signature_index
from skyloom.sources.folders import Folder
from skyloom.sources.records import create_empty_df
from skyloom.sources.scratch import materialize
from skyloom.sources.tables import Table

# Default search parameters.
DEFAULT_TABLE = "embeddings_table"
DEFAULT_QUERY = "star"
DEFAULT_WORDS = ("sun", "rocket", "planet", "light", "happiness")
# An IVF index is tuned on its initial texts, so the recall target leaves a margin for later inserts.
DENSE_RECALL = 0.95

TextIndex = SignatureIndex | VectorIndex


def embed_corpus(
    corpus: DataFrame, encoder: Encoder = trigram_encoder, packed: bool = False
) -> DataFrame:
    """Drop rows with a null or empty ``text`` and add an embedding column ``vec`` to the rest."""
    return embed_texts(
        ensure_parallelism(corpus.filter("text <> ''")), "text", encoder, packed=packed
    )


def search_words(
    corpus: DataFrame,
    location: str,
    query: str = DEFAULT_QUERY,
    encoder: Encoder = trigram_encoder,
    table_name: str = DEFAULT_TABLE,
    k: int = DEFAULT_MATCHES,
) -> DataFrame:
    """Rebuild the vector table from a corpus of ``text_id`` and ``text``, and return the texts closest to a query."""
    query_df = embed_query(corpus.sparkSession, query, encoder)
    table = Table(corpus.sparkSession, location, table_name)
    table.replace(embed_corpus(corpus.select("text_id", "text"), encoder))
    matches = knn_join(
        query_df, table.read(), "query", "text_id", k, decimals=TEXT_DECIMALS
    )
    return matches.drop("query").orderBy("match_rank").limit(k)


def embed_words(
    words: DataFrame, word_col: str, encoder: Encoder = trigram_encoder
) -> DataFrame:
    """Return each distinct valid query word with its ``vec``, encoded once."""
    valid_words = (
        validate_query_text(words, word_col)
        .filter("is_valid")
        .select(word_col)
        .distinct()
    )
    return materialize(
        embed_texts(ensure_parallelism(valid_words), word_col, encoder, packed=True)
    )


def open_text_index(
    spark: SparkSession, path: str, encoder: Encoder = trigram_encoder
) -> TextIndex:
    """Open a signature index for sparse trigram vectors, or an IVF index for any other encoder."""
    return (
        SignatureIndex(spark, path)
        if encoder is trigram_encoder
        else VectorIndex(spark, path)
    )


def index_corpus(
    corpus: DataFrame,
    path: str,
    encoder: Encoder = trigram_encoder,
    examples: DataFrame | None = None,
) -> TextIndex:
    """Embed a corpus and publish it as an indexed vector table, replacing any existing one.

    The index is tuned on the sample queries in ``examples`` (from :func:`embed_words`), or on the corpus if omitted.
    """
    vectors = embed_corpus(corpus.select("text_id", "text"), encoder, packed=True)
    if encoder is trigram_encoder:
        return build_signature_index(vectors, path, "text_id", examples)
    return build_vector_index(
        vectors, path, "text_id", recall=DENSE_RECALL, examples=examples
    )


def create_text_index(
    spark: SparkSession, path: str, encoder: Encoder = trigram_encoder
) -> TextIndex:
    """Create an empty indexed table for :func:`insert_texts`, or open it if it already exists."""
    if Folder(spark, path).has_version():
        return open_text_index(spark, path, encoder)
    return index_corpus(
        create_empty_df(spark, "text_id bigint, text string"), path, encoder
    )


def insert_texts(
    texts: DataFrame,
    path: str,
    encoder: Encoder = trigram_encoder,
    examples: DataFrame | None = None,
) -> TextIndex:
    """Embed and index the texts whose ``text_id`` is new, without re-encoding or rewriting existing rows."""
    index = open_text_index(texts.sparkSession, path, encoder)
    if isinstance(index, VectorIndex) and index.read().isEmpty():
        # Centroids cannot be trained on an empty table, so build the index from the first batch.
        return index_corpus(texts, path, encoder, examples)
    new_texts = filter_new_keys(
        texts.select("text_id", "text"), index.table.read(), ["text_id"]
    )
    vectors = embed_corpus(new_texts, encoder, packed=True)
    return (
        index.append(vectors, examples)
        if isinstance(index, SignatureIndex)
        else index.append(vectors)
    )
