"""Streaming jobs for text embedding, nearest-neighbor search and search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyloom.operators.embedding import Encoder
from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.nearest import DEFAULT_MATCHES
from skyloom.operators.ordering import top_k_per_group
from skyloom.plans.search.neighbours import NEAREST_SCHEMA, find_nearest_vectors
from skyloom.plans.search.requests import replies
from skyloom.plans.search.storage import store_new_texts
from skyloom.sources.tables import Table
from skyloom.streaming.runner import start_stream

TEXT_VECTOR_SCHEMA = "text string, vec array<float>"
REPLY_SCHEMA = "request_id bigint, state string, best_match string, distance double"


def embed_arriving_texts(
    texts: DataFrame,
    table: Table,
    checkpoint: str,
    encoder: Encoder = trigram_encoder,
    interval: str | None = None,
) -> StreamingQuery:
    """Embed and store each distinct non-empty text the first time it arrives."""
    table.create_if_absent(TEXT_VECTOR_SCHEMA, key=["text"])
    return start_stream(
        texts.select("text"),
        checkpoint,
        lambda batch_df, _: store_new_texts(batch_df.distinct(), table, encoder),
        interval,
    )


def maintain_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    table: Table,
    checkpoint: str,
    k: int = DEFAULT_MATCHES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` nearest neighbors of static queries by merging each batch's top matches with stored ones."""
    table.create_if_absent(NEAREST_SCHEMA, key=["query_id", "match_rank"])

    def process_batch(batch_df: DataFrame, _: str) -> None:
        candidates_df = find_nearest_vectors(queries, batch_df, k).unionByName(
            table.read()
        )
        deduped_df = candidates_df.dropDuplicates(["query_id", "vector_id"])
        table.replace(
            top_k_per_group(deduped_df, ["query_id"], ["distance", "vector_id"], k),
            table.key,
        )

    return start_stream(vectors, checkpoint, process_batch, interval)


def answer_arriving_requests(
    requests: DataFrame,
    table: Table,
    checkpoint: str,
    encoder: Encoder = trigram_encoder,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one reply per request. Requests that fail validation get a reply with state ``invalid``."""
    table.create_if_absent(REPLY_SCHEMA, key=["request_id"])
    return start_stream(
        requests,
        checkpoint,
        lambda batch_df, label: table.append(replies(batch_df, encoder), label),
        interval,
    )
