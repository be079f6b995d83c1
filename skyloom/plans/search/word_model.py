"""A word embedding model trained on word co-occurrence in request lists.

Each list is initialized with 384 random bits (random indexing; Kanerva et al., 2000). Word and
list vectors are then updated from each other by bitwise majority vote, so co-occurring words get
similar vectors. Training is linear in word occurrences and shuffles 48 bytes for each: no word
pairs are generated, and the vocabulary never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.vectors import DIMENSION
from skyloom.operators.distribution import HotKeys, find_hot_keys, salted_join
from skyloom.operators.embedding import VocabularyEncoder
from skyloom.operators.matrices import (
    to_list_array,
    as_matrix,
    to_binary_array,
    iter_blocks,
    normalize_rows,
)
from skyloom.operators.vectors import map_vectors, merge_sums, partial_sums
from skyloom.parameters import validate_count
from skyloom.plans.search.requests import explode_distinct_words
from skyloom.session import get_shuffle_partitions, use_small_arrow_batches
from skyloom.sources.scratch import materialize
from skyloom.sources.tables import Table

MIN_LISTS = 2


def _count_votes(occurrences: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Sum each key's bit vectors as votes of +1 or -1 per bit, appending the row count as the last element."""

    def sum_partition_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches):
            # The padding bit is always 0, so it maps to +1 and sums to the row count.
            bits = np.unpackbits(
                as_matrix(batch["vec"], np.uint8), axis=1, count=DIMENSION + 1
            )
            yield partial_sums(batch[key], 1 - 2 * bits.view(np.int8))

    # Packed bits are far smaller than partial sums, so shuffle by key before aggregating.
    partitioned = occurrences.repartition(
        get_shuffle_partitions(occurrences.sparkSession),
        key,
        hot_keys.salt(key, "listing"),
    )
    schema = f"key {occurrences.schema[key].dataType.simpleString()}, vec binary"
    return merge_sums(
        partitioned.select(key, "vec")
        .sortWithinPartitions(key)
        .mapInArrow(sum_partition_votes, schema)
    ).toDF(key, "vec")


def _majority_vote(votes: np.ndarray) -> list:
    """Return the majority bits, breaking ties with neighbouring bits' votes to avoid a bias towards 0 or 1."""
    vote_sums = votes[:, :DIMENSION]
    scores = vote_sums + sum(
        np.roll(vote_sums, shift, axis=1).clip(-1, 1) / 2**shift for shift in (1, 2, 3)
    )
    return [to_binary_array(np.packbits(scores < 0, axis=1))]


def _normalize_votes(votes: np.ndarray) -> list:
    return [
        votes[:, DIMENSION].astype(np.int64),
        to_list_array(normalize_rows(votes[:, :DIMENSION])),
    ]


def train_word_model(
    requests: DataFrame,
    table: Table,
    min_lists: int = MIN_LISTS,
    passes: int = 1,
    seed: int = 42,
) -> Table:
    """Overwrite ``table`` with a unit vector for each word that appears in at least ``min_lists`` lists."""
    validate_count(min_lists, "min_lists", minimum=1)
    validate_count(passes, "passes")
    words = explode_distinct_words(requests).withColumn(
        "listing", F.hash("request_id", "text")
    )
    hot_keys = {key: find_hot_keys(words, key) for key in ("text", "request_id")}
    vocabulary = (
        words.groupBy("text").count().filter(f"count >= {min_lists}").select("text")
    )
    occurrences = materialize(
        salted_join(words, vocabulary, "text", "listing", hot=hot_keys["text"])
    )

    bit_vectors = occurrences.withColumn(
        "vec",
        F.expr(f"unhex(sha2(concat_ws(':', {int(seed)}, request_id), {DIMENSION}))"),
    )
    for key in ("text", "request_id") * passes:
        majority_bits = map_vectors(
            _count_votes(bit_vectors, key, hot_keys[key]),
            _majority_vote,
            "vec binary",
            packed_type=np.float64,
        )
        bit_vectors = salted_join(
            occurrences, majority_bits, key, "listing", hot=hot_keys[key]
        )
    votes = _count_votes(bit_vectors, "text", hot_keys["text"])
    model = map_vectors(
        votes,
        _normalize_votes,
        "list_count bigint, vec array<float>",
        packed_type=np.float64,
    )
    with use_small_arrow_batches(requests.sparkSession):
        return table.replace(model, key=["text"])


def word_model_encoder(table: Table) -> VocabularyEncoder:
    """Return a trained model as an encoder for any of the search jobs."""
    return VocabularyEncoder(table.read())
