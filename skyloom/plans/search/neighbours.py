"""Exact nearest-neighbour searches over a vector table for a table of saved queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.distribution import salted_join
from skyloom.operators.embedding import TEXT_DECIMALS, Encoder
from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.nearest import DEFAULT_MATCHES, knn_join, knn_search
from skyloom.operators.ordering import top_k_per_group
from skyloom.operators.vectors import filter_valid_vectors
from skyloom.parameters import validate_count
from skyloom.plans.search.words import embed_corpus
from skyloom.sources.records import create_empty_df
from skyloom.sources.scratch import materialize

NEAREST_SCHEMA = (
    "query_id bigint, match_rank int, vector_id bigint, text string, distance double"
)


def find_nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = DEFAULT_MATCHES
) -> DataFrame:
    """Find the ``k`` nearest stored vectors for each query."""
    return knn_join(
        queries, vectors.select("vector_id", "text", "vec"), "query_id", "vector_id", k
    )


def find_nearest_to_latest_query(
    queries: DataFrame, vectors: DataFrame, k: int = DEFAULT_MATCHES
) -> DataFrame:
    """Find the ``k`` nearest vectors for the latest valid query, or return no rows if there is none."""
    latest = (
        filter_valid_vectors(queries)
        .orderBy(F.desc("asked_at"), F.desc("query_id"))
        .first()
    )
    if latest is None:
        return create_empty_df(queries.sparkSession, NEAREST_SCHEMA)
    matches = knn_search(
        vectors.select("vector_id", "text", "vec"), latest["vec"], "vector_id", k
    )
    return matches.select(
        F.lit(latest["query_id"]).cast("bigint").alias("query_id"), "*"
    )


def find_nearest_as_of(
    queries: DataFrame, vectors: DataFrame, k: int = DEFAULT_MATCHES
) -> DataFrame:
    """Find each query's nearest vectors among those that existed as of its ``asked_at`` timestamp."""
    corpus = vectors.select("vector_id", "text", "vec", "encoded_at")
    return knn_join(
        queries, corpus, "query_id", "vector_id", k, as_of=("asked_at", "encoded_at")
    ).drop("encoded_at")


def find_nearest_texts(
    queries: DataFrame, vectors: DataFrame, k: int = DEFAULT_MATCHES
) -> DataFrame:
    """Find each query's ``k`` nearest distinct texts, excluding its own, with their number of stored ``copies``."""
    text_vectors = vectors.filter("text IS NOT NULL").select("text", "vec")
    # Fetch one extra match, since one of them may be the query's own text.
    nearest = knn_join(
        queries, text_vectors, "query_id", "text", k + 1, repeated_keys=True
    )
    candidates = nearest.join(
        queries.select("query_id", "text"), ["query_id", "text"], "left_anti"
    )
    suggestions = top_k_per_group(candidates, ["query_id"], ["distance", "text"], k)
    text_counts = (
        filter_valid_vectors(text_vectors)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    return suggestions.join(text_counts, "text").select(
        "query_id", "match_rank", "text", "distance", "copies"
    )


def _build_knn_edges(source_ids: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Build edges from each vector in ``source_ids`` to its ``k`` nearest neighbours, excluding itself."""
    queries = vectors.join(source_ids, "vector_id", "left_semi").selectExpr(
        "vector_id AS query_id", "vec"
    )
    candidates = find_nearest_vectors(queries, vectors, k + 1).filter(
        "vector_id <> query_id"
    )
    edges = top_k_per_group(candidates, ["query_id"], ["distance", "vector_id"], k)
    return edges.selectExpr("query_id AS source_id", "vector_id", "text")


def expand_related(
    queries: DataFrame, vectors: DataFrame, hops: int = 3, k: int = DEFAULT_MATCHES
) -> DataFrame:
    """Traverse the k-NN graph breadth-first from each query, returning each visited row with its minimum ``hop``.

    Each hop searches the table once, expanding only the rows first visited in the previous hop.
    """
    validate_count(hops, "hops", minimum=1)
    visited = find_nearest_vectors(queries, vectors, k).selectExpr(
        "query_id", "vector_id", "text", "1 AS hop"
    )
    for hop in range(2, hops + 1):
        visited = materialize(visited)
        frontier = visited.filter(f"hop = {hop - 1}").select("query_id", "vector_id")
        edges = _build_knn_edges(frontier.select("vector_id").distinct(), vectors, k)
        neighbours = salted_join(
            frontier.toDF("query_id", "source_id"),
            edges,
            "source_id",
            salt_by="query_id",
        )
        visited = visited.unionByName(
            neighbours.selectExpr("query_id", "vector_id", "text", f"{hop} AS hop")
        )
        visited = visited.groupBy("query_id", "vector_id", "text").agg(
            F.min("hop").alias("hop")
        )
    return visited


def compare_encoders(
    queries: DataFrame,
    vectors: DataFrame,
    new_encoder: Encoder = trigram_encoder,
    k: int = DEFAULT_MATCHES,
) -> DataFrame:
    """Return each query's best match under the stored and new embeddings, and the size of their top-``k`` overlap."""
    old_queries = filter_valid_vectors(queries.filter("text <> ''")).select(
        "query_id", "text", "vec"
    )
    old_vectors = filter_valid_vectors(vectors.filter("text <> ''")).select(
        "vector_id", "text", "vec"
    )
    new_queries = embed_corpus(old_queries.drop("vec"), new_encoder, packed=True)
    new_vectors = embed_corpus(old_vectors.drop("vec"), new_encoder, packed=True)

    def rank_ids(
        query_vectors: DataFrame, corpus: DataFrame, output_col: str
    ) -> DataFrame:
        matches = knn_join(
            query_vectors,
            corpus.drop("text"),
            "query_id",
            "vector_id",
            k,
            decimals=TEXT_DECIMALS,
        )
        ranked_ids_expr = f"sort_array(collect_list(struct(match_rank, vector_id))).vector_id AS {output_col}"
        return matches.groupBy("query_id").agg(F.expr(ranked_ids_expr))

    rankings = rank_ids(old_queries, old_vectors, "old").join(
        rank_ids(new_queries, new_vectors, "new"), "query_id"
    )
    overlap_expr = "size(array_intersect(old, new)) AS shared_matches"
    return rankings.selectExpr(
        "query_id", "old[0] AS old_best_id", "new[0] AS new_best_id", overlap_expr
    )
