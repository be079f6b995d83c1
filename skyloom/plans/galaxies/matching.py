"""Embedding search on the stored galaxies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.columns import filter_below, validate_query_text
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.embedding import (
    TEXT_DECIMALS,
    Encoder,
    embed_texts,
    require_query_text,
    with_text_distance,
)
from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.nearest import DEFAULT_MATCHES, knn_join
from skyloom.operators.ordering import top_k_per_group
from skyloom.plans.galaxies.rules import DEFAULT_THRESHOLD, DISTANCE_COL
from skyloom.session import use_small_arrow_batches
from skyloom.sources.scratch import materialize


def fuzzy_match_names(
    input_names: DataFrame,
    galaxies: DataFrame,
    encoder: Encoder = trigram_encoder,
    k: int = DEFAULT_MATCHES,
) -> DataFrame:
    """Find the ``k`` stored names closest to each ``typed_name`` of valid length."""
    valid_df = validate_query_text(input_names, "typed_name").filter("is_valid")
    queries = embed_texts(valid_df, "typed_name", encoder, packed=True)
    corpus = embed_texts(
        ensure_parallelism(galaxies.filter("name <> ''").select("name", DISTANCE_COL)),
        "name",
        encoder,
        packed=True,
    )
    with use_small_arrow_batches(galaxies.sparkSession):
        return materialize(
            knn_join(queries, corpus, "entry_id", "name", k, decimals=TEXT_DECIMALS)
        )


def search_descriptions(
    galaxies: DataFrame,
    phrase: str,
    threshold: float = DEFAULT_THRESHOLD,
    encoder: Encoder = trigram_encoder,
    k: int = DEFAULT_MATCHES,
) -> DataFrame:
    """Find, for each type, the ``k`` galaxies below the distance threshold whose descriptions best match ``phrase``."""
    require_query_text(phrase)
    candidates = filter_below(galaxies, DISTANCE_COL, threshold).filter(
        "characteristics <> ''"
    )
    pairs = ensure_parallelism(
        candidates.select("type_of_galaxy", "name", "characteristics")
    ).withColumn("phrase", F.lit(phrase))
    scored_df = with_text_distance(pairs, "phrase", "characteristics", encoder).filter(
        "distance IS NOT NULL"
    )
    top_matches = top_k_per_group(
        scored_df, ["type_of_galaxy"], [F.round("distance", TEXT_DECIMALS), "name"], k
    )
    return top_matches.select(
        "type_of_galaxy", "match_rank", "name", "characteristics", "distance"
    )
