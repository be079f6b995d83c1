from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyloom.llm.texts import TextBuffer, is_space
from skyloom.llm.word_cache import TOKEN_LIST_TYPE, WordCache


def encode_and_get_cache_misses(cache: WordCache, text: bytes) -> list[bytes]:
    """Encode the text, assert that its token IDs equal its bytes, and return the words that missed the cache."""
    texts = TextBuffer.of(pa.array([text]))
    cache_misses = []

    def encode_as_bytes(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word) for word in words.to_pylist()], TOKEN_LIST_TYPE)

    assert cache.encode(texts, is_space(texts.data), encode_as_bytes).to_pylist() == [
        list(text)
    ]
    return cache_misses


def test_lookup_does_not_rehash_cached_words():
    cache = WordCache()
    assert (
        len(
            encode_and_get_cache_misses(
                cache, b"".join(b" w%d" % i for i in range(5000))
            )
        )
        == 5000
    )
    with (
        mock.patch.object(pc, "index_in", wraps=pc.index_in) as index_in_spy,
        mock.patch.object(
            xxhash, "xxh3_64_intdigest", wraps=xxhash.xxh3_64_intdigest
        ) as hash_spy,
    ):
        assert encode_and_get_cache_misses(cache, b" w7 new w4999 new") == [b" new"]
    assert (
        hash_spy.call_count
        + sum(len(call.args[1]) for call in index_in_spy.call_args_list)
        == 3
    )
    assert (
        encode_and_get_cache_misses(cache, b" new w0")
        == encode_and_get_cache_misses(cache, b"")
        == []
    )


def test_hash_collisions_do_not_corrupt_token_ids(monkeypatch):
    monkeypatch.setattr(
        TextBuffer, "hashes", lambda texts: np.zeros(len(texts), np.uint64)
    )
    cache = WordCache()
    for text in (b" one two", b" two three one", b" three four"):
        encode_and_get_cache_misses(cache, text)
