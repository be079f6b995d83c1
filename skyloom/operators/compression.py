"""Vector search over 96-byte quantized codes instead of full vectors.

A code stores a vector's distance from the mean and its PCA coordinates, with more bits allocated
to higher-variance components (transform coding; Brandt, 2010).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions.vectors import DIMENSION
from skyloom.operators.matrices import as_matrix, to_binary_array, squared_norms
from skyloom.operators.nearest import (
    DEFAULT_CANDIDATES,
    DEFAULT_MATCHES,
    knn_join,
    rerank,
)
from skyloom.operators.projection import (
    PrincipalComponents,
    fit_pca,
    load_components,
    save_components,
)
from skyloom.operators.vectors import map_vectors
from skyloom.parameters import validate_count
from skyloom.sources.folders import Folder
from skyloom.sources.tables import Table

CODE_BYTES = 96
LENGTH_BYTES = 4
MAX_BITS_PER_COMPONENT = 8


class VectorCodec:
    """Encodes vectors as quantized codes and decodes them into approximate vectors."""

    def __init__(self, components: PrincipalComponents) -> None:
        self.components = components
        variance_ratios = (
            components.variances / (components.variances.sum() or 1) + 1e-12
        )
        # Each extra bit divides a component's error by 4, so allocate bits where the remaining error is largest.
        gains = variance_ratios[:, None] / 4.0 ** np.arange(MAX_BITS_PER_COMPONENT)
        allocated_bits = np.argsort(-gains, axis=None, kind="stable")[
            : 8 * (CODE_BYTES - LENGTH_BYTES)
        ]
        self.bit_component, self.bit_place = np.divmod(
            allocated_bits, MAX_BITS_PER_COMPONENT
        )
        bit_counts = np.bincount(self.bit_component, minlength=len(variance_ratios))
        # Quantization levels span one standard deviation per bit on either side; 1.6 is optimal for a single bit.
        self.levels = 2**bit_counts
        self.steps = (
            2 * np.maximum(bit_counts, 1.6) * np.sqrt(variance_ratios) / self.levels
        )

    def encode(self, matrix: np.ndarray) -> pa.Array:
        coordinates = self.components.coordinates(matrix)
        norms = np.sqrt(squared_norms(coordinates))[:, None]
        scaled = (
            coordinates / np.where(norms > 0, norms, 1) / self.steps + self.levels / 2
        )
        quantized = np.clip(scaled, 0, self.levels - 1).astype(np.uint8)
        bits = np.packbits(
            quantized[:, self.bit_component] >> self.bit_place.astype(np.uint8) & 1,
            axis=1,
        )
        stored_norms = np.minimum(norms, np.finfo(np.float32).max).astype(np.float32)
        return to_binary_array(np.hstack([stored_norms.view(np.uint8), bits]))

    @cached_property
    def _bit_vectors(self) -> np.ndarray:
        """The contribution of each set bit to a decoded unit vector."""
        weights = self.steps[self.bit_component] * 2.0**self.bit_place
        return (
            weights[:, None] * self.components.directions[self.bit_component]
        ).astype(np.float32)

    def decode(self, codes: pa.Array) -> np.ndarray:
        code_bytes = as_matrix(codes, np.uint8)
        norms = code_bytes[:, :LENGTH_BYTES].copy().view(np.float32)
        bits = np.unpackbits(
            code_bytes[:, LENGTH_BYTES:], axis=1, count=len(self.bit_component)
        ).astype(np.float32)
        base_vector = (self.steps * (1 - self.levels) / 2) @ self.components.directions
        return self.components.mean + norms * (bits @ self._bit_vectors + base_vector)


def compress_vectors(
    corpus: DataFrame, path: str, key: str, dim: int = DIMENSION
) -> None:
    """Encode each valid vector and publish the codes under ``path``, along with the PCA components that define them."""
    vectors = corpus.select(key, "vec")
    codec = VectorCodec(fit_pca(vectors, dim))
    with Folder(corpus.sparkSession, path).new_version() as version:
        save_components(codec.components, version / "components")
        codes = map_vectors(
            vectors, lambda matrix: [codec.encode(matrix)], "code binary", dim
        )
        Table(corpus.sparkSession, version.path, "codes").replace(codes, [key])


def search_compressed(
    queries: DataFrame,
    corpus: DataFrame,
    path: str,
    query_key: str,
    k: int = DEFAULT_MATCHES,
    candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Retrieve ``candidates`` rows per query using only the codes, then rerank them by their full vectors."""
    validate_count(candidates, "candidates", minimum=k)
    version = Folder(queries.sparkSession, path).current_version()
    codec = VectorCodec(load_components(version / "components"))
    codes = Table(version.spark, version.path, "codes")
    (key,), dim = codes.key, len(codec.components.mean)
    encoded_corpus = codes.read().withColumnRenamed("code", "vec")
    shortlist = knn_join(
        queries,
        encoded_corpus,
        query_key,
        key,
        candidates,
        decode=codec.decode,
        dim=dim,
    )
    return rerank(shortlist, queries, corpus, query_key, key, k)
