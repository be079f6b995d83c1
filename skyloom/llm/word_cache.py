"""Per-worker cache that tokenizes each distinct word once, for tokenizers whose tokens never cross a word start."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from skyloom.llm.texts import TextBuffer

CHUNK_BYTES = 2 << 20
CACHE_BYTES = 16 << 20
TOKEN_LIST_TYPE = pa.list_(pa.int32())


class WordCache:
    """Caches the token ids of binary words, up to ``CACHE_BYTES``."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._tokens = pa.array([], TOKEN_LIST_TYPE)
        # Word hashes in ascending order, and the cache index of the word for each hash.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def _find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. Binary search keeps lookups cheap as the cache grows."""
        if not len(self._words):
            return np.full(len(words), -1, np.int32)
        cache_indices = self._places.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        return np.where(
            pc.equal(self._words.take(cache_indices), words), cache_indices, -1
        )

    def encode(
        self,
        texts: TextBuffer,
        is_word_start: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the list of token ids for each text; ``is_word_start`` marks the bytes before which it may be split."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = TextBuffer(texts.data, word_offsets).binary().dictionary_encode()

        hashes = TextBuffer.of(encoded.dictionary).hashes()
        order = np.argsort(hashes)
        words = encoded.dictionary.take(order)
        hashes = hashes[order]
        cache_indices = self._find(words, hashes)
        is_miss = cache_indices < 0
        uncached_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(uncached_words))
        tokens = (
            pa.concat_arrays([self._tokens, encode_words(uncached_words)])
            if len(uncached_words)
            else self._tokens
        )
        if (
            len(uncached_words)
            and self._words.nbytes + uncached_words.nbytes + tokens.nbytes
            <= CACHE_BYTES
        ):
            self._words, self._tokens = (
                pa.concat_arrays([self._words, uncached_words]),
                tokens,
            )
            insert_positions = np.searchsorted(self._hashes, hashes[is_miss])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[is_miss])
            self._places = np.insert(
                self._places, insert_positions, cache_indices[is_miss]
            )

        cache_index_by_code = np.empty_like(cache_indices)
        cache_index_by_code[order] = cache_indices
        word_tokens = tokens.take(cache_index_by_code[encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(np.searchsorted(word_offsets, texts.offsets)),
            word_tokens.values,
        )


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[[bytes], Built], source: bytes
) -> Callable[[], Built]:
    """Broadcast a tokenizer file and return a getter that shares the built object across a Python worker's tasks."""
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = build(broadcast_state.value["source"])
        return broadcast_state.value["built"]

    return get_or_build
