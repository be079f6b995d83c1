"""Text encoders. An encoder is any picklable function from a list of texts to a matrix, one row per text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

import numpy as np
from numpy.typing import ArrayLike

from skyloom.functions.vectors import DIMENSION

BatchEncoder = Callable[[list[str]], ArrayLike]

# A public sentence embedding model with 384 dimensions.
SENTENCE_MODEL = "all-MiniLM-L6-v2"
CHARACTERS_PER_BATCH = 1 << 20


def trigram_encoder(texts: list[str]) -> np.ndarray:
    """Count each text's code point trigrams in 384 buckets using feature hashing (Weinberger et al., 2009).

    Each text is padded with a space at both ends, and the counts are L2-normalized. This
    requires no model and captures lexical rather than semantic similarity.
    """
    if len(texts) > 1 and sum(map(len, texts)) > CHARACTERS_PER_BATCH:
        midpoint = len(texts) // 2
        return np.vstack(
            [trigram_encoder(texts[:midpoint]), trigram_encoder(texts[midpoint:])]
        )
    joined = "".join(f" {text} " for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    offsets = np.arange(len(text_indices)) + 2 * text_indices
    trigrams = (
        code_points[offsets] << 42
        | code_points[offsets + 1] << 21
        | code_points[offsets + 2]
    )

    _, first_indices, inverse_indices = np.unique(
        trigrams, return_index=True, return_inverse=True
    )
    digests = b"".join(
        hashlib.md5(joined[i : i + 3].encode()).digest()[:4]
        for i in offsets[first_indices].tolist()
    )
    buckets = np.frombuffer(digests, ">u4") % DIMENSION
    flat_indices, counts = np.unique(
        text_indices * DIMENSION + buckets[inverse_indices], return_counts=True
    )
    norms = np.sqrt(np.bincount(flat_indices // DIMENSION, counts**2))
    vectors = np.zeros((len(texts), DIMENSION), np.float32)
    vectors.flat[flat_indices] = counts / norms[flat_indices // DIMENSION]
    return vectors


class SentenceModelEncoder:
    """Semantic encoder using a pretrained model. Executors need ``sentence-transformers`` and the model weights."""

    def __init__(self, model: str = SENTENCE_MODEL) -> None:
        self.model = model

    @cached_property
    def _loaded(self):
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "install sentence-transformers on the executors, or use another encoder"
            ) from error
        return SentenceTransformer(self.model)

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self._loaded.encode(texts, show_progress_bar=False)
