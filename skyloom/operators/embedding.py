"""Embed text columns with a pluggable encoder."""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.text import MAX_QUERY_LENGTH, MIN_QUERY_LENGTH
from skyloom.functions.vectors import DIMENSION
from skyloom.operators.distribution import find_hot_keys, salted_join
from skyloom.operators.encoders import BatchEncoder, trigram_encoder
from skyloom.operators.keys import filter_new_keys
from skyloom.operators.matrices import to_list_array, to_binary_array
from skyloom.operators.vectors import (
    batched_distance,
    mean_direction,
    compute_pair_distances,
    pack_vectors,
    unpack_vectors,
)
from skyloom.sources.scratch import materialize

# Text distances are ranked at this precision so that float32 rounding error never breaks a tie.
TEXT_DECIMALS = 5


@dataclass(frozen=True)
class VocabularyEncoder:
    """Encode text by joining to a lookup table of ``text`` and ``vec``, which may be too large for one machine.

    Exact matches use the stored vector. Out-of-vocabulary texts use the mean direction of their
    in-vocabulary words, or null if there are none.
    """

    vocabulary: DataFrame

    def join_vectors(
        self, df: DataFrame, output_cols: Mapping[str, str], packed: bool
    ) -> DataFrame:
        """Add vector columns, where ``output_cols`` maps each text column to its output column name."""
        vocab_df = materialize(
            pack_vectors(self.vocabulary.selectExpr("text AS word", "vec"))
        )
        texts = (
            df.select(F.explode(F.array(*output_cols)).alias("text"))
            .dropna()
            .distinct()
        )
        oov_texts = filter_new_keys(texts, vocab_df.toDF("text", "vec"), ["text"])
        words = oov_texts.select(
            "text", F.explode(F.split("text", r"\s+")).alias("word")
        )
        vectors = vocab_df.toDF("text", "vec").unionByName(
            mean_direction(salted_join(words, vocab_df, "word", "text"), "text")
        )
        vectors = materialize(vectors if packed else unpack_vectors(vectors))

        result_df = df.withColumn("_row_hash", F.hash(*df.columns))
        for text_col, output_col in output_cols.items():
            result_df = salted_join(
                result_df,
                vectors.toDF(text_col, output_col),
                text_col,
                "_row_hash",
                "left",
                find_hot_keys(df, text_col),
            )
        return result_df.select(*df.columns, *output_cols.values())


Encoder = BatchEncoder | VocabularyEncoder


class _CloudpickleWrapper:
    """Serialize a function or object with cloudpickle, since broadcast variables only use plain pickle."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def _broadcast_encoder(spark: SparkSession, encoder: BatchEncoder) -> Broadcast:
    """Broadcast the encoder so that its model is loaded once per Python worker rather than once per task."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(encoder))


def _encode_distinct(
    encoder: BatchEncoder, texts: pa.Array, dim: int
) -> tuple[np.ndarray, pa.Array]:
    """Encode a batch's distinct texts and return the embedding matrix and each input text's row index."""
    dictionary_array = texts.dictionary_encode()
    distinct_texts = dictionary_array.dictionary.to_pylist()
    output = encoder(distinct_texts) if distinct_texts else np.empty((0, dim))
    invalid_output_error = ValueError(
        f"the encoder must return {dim} finite numbers for each text"
    )
    try:
        matrix = np.asarray(output, np.float32)
    except (TypeError, ValueError) as error:
        raise invalid_output_error from error
    if matrix.shape != (len(distinct_texts), dim) or not np.isfinite(matrix).all():
        raise invalid_output_error
    return matrix, dictionary_array.indices


def embed_texts(
    df: DataFrame,
    text_col: str = "text",
    encoder: Encoder = trigram_encoder,
    output_col: str = "vec",
    dim: int = DIMENSION,
    packed: bool = False,
) -> DataFrame:
    """Add an embedding column, which is null where the text is null.

    The job fails unless the encoder returns ``dim`` finite numbers per text. With ``packed``, vectors
    are returned as binary, which is faster when they are passed directly to a search.
    """
    if isinstance(encoder, VocabularyEncoder):
        return encoder.join_vectors(df.drop(output_col), {text_col: output_col}, packed)
    encoder_bc = _broadcast_encoder(df.sparkSession, encoder)

    def encode(texts: pa.Array) -> pa.Array:
        matrix, row_indices = _encode_distinct(encoder_bc.value, texts, dim)
        return (to_binary_array(matrix + 0) if packed else to_list_array(matrix)).take(
            row_indices
        )

    # Mark the UDF nondeterministic so that a downstream filter on the vector does not re-encode every text.
    embed_udf = F.arrow_udf(
        encode, "binary" if packed else "array<float>"
    ).asNondeterministic()
    return df.withColumn(output_col, embed_udf(text_col))


def require_query_text(text: object) -> None:
    if (
        not isinstance(text, str)
        or not MIN_QUERY_LENGTH <= len(text) <= MAX_QUERY_LENGTH
    ):
        raise ValueError(
            f"a query must have {MIN_QUERY_LENGTH} to {MAX_QUERY_LENGTH} characters, got {text!r}"
        )


def embed_query(
    spark: SparkSession, text: str, encoder: Encoder = trigram_encoder
) -> DataFrame:
    """Validate a query and encode it on an executor, returning one row of ``query`` and ``vec``."""
    require_query_text(text)
    return embed_texts(
        spark.range(1, numPartitions=1).select(F.lit(text).alias("query")),
        "query",
        encoder,
    )


def with_text_distance(
    df: DataFrame, left_col: str, right_col: str, encoder: Encoder = trigram_encoder
) -> DataFrame:
    """Add the ``distance`` between the embeddings of two text columns, or null if either text is null.

    With a batch encoder, the vectors stay inside the UDF and only the distance is returned to Spark.
    """
    if isinstance(encoder, VocabularyEncoder):
        embedded_df = encoder.join_vectors(
            df, {left_col: "_left", right_col: "_right"}, packed=True
        )
        return embedded_df.select(
            *df.columns, batched_distance("_left", "_right").alias("distance")
        )
    encoder_bc = _broadcast_encoder(df.sparkSession, encoder)

    def compute_distances(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return compute_pair_distances(
            left_texts,
            right_texts,
            lambda texts: _encode_distinct(encoder_bc.value, texts, DIMENSION),
        )

    return df.withColumn(
        "distance",
        F.arrow_udf(compute_distances, "double").asNondeterministic()(
            left_col, right_col
        ),
    )
