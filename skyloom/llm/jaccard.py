"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count each shingle's document frequency over the whole corpus. Prune documents with too many
   unique shingles to reach the required overlap with any other document.
2. Deduplicate documents with identical shingle sets.
3. Apply prefix filtering: two similar documents share one of their few shortest posting lists.
   Each such list is assigned to the *cell* of its first document, so a document's set is shuffled
   once per cell rather than once per list.
4. Within a cell, DivideSkip heap-merges each document's short lists and probes its long ones.

An oversized cell is split into partitions of bounded size. Each is first searched independently,
with a few replicated sets to connect them. Only documents outside the cell's largest component
then probe the other partitions. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mark_run_starts,
    offsets_to_segment_ids,
)
from skyloom.llm.blocks import BLOCK_BYTES, DocumentBlocks, map_with_frequencies
from skyloom.llm.divide_skip import InvertedIndex, JaccardThreshold, UnvisitedSets
from skyloom.llm.frames import deterministic_rand
from skyloom.llm.texts import TextBuffer, TokenizedWords
from skyloom.operators.components import connected_components
from skyloom.parameters import validate_count, validate_fraction
from skyloom.sources.scratch import materialize, scratch_scope

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SHINGLES_PER_PARTITION = 1 << 18
GUEST_SHARE = 0.1
PROFILE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, shingles binary, rarest array<bigint>"
EDGE_SCHEMA = "a binary, b binary"


@dataclass(frozen=True)
class _SimilarityJoin:
    """Join steps that run on document blocks and cell partitions. Each set is identified by its ``digest``."""

    words: int
    threshold: JaccardThreshold

    def shingle_sets(
        self, rows: pa.Table
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        hashes, doc_indices, _ = TokenizedWords.of(
            TextBuffer.of(rows["text"]).ascii_lowered()
        ).shingles(self.words)
        for start, stop in pairwise(
            np.searchsorted(doc_indices, np.arange(len(rows) + 1))
        ):
            hashes[start:stop].sort()
        distinct_mask = mark_run_starts(doc_indices, hashes)
        hashes = hashes[distinct_mask]
        return hashes, (
            hashes,
            sizes_to_offsets(
                np.bincount(doc_indices[distinct_mask], minlength=len(rows))
            ),
        )

    def profile(
        self,
        rows: pa.Table,
        parsed: tuple[np.ndarray, np.ndarray],
        frequencies: np.ndarray,
    ) -> pa.Table:
        """Profile each document, retaining the shingle set and rarest shingles only for match candidates."""
        hashes, offsets = parsed
        sizes = np.diff(offsets)
        prefix_lengths = sizes - self.threshold.least_overlap(sizes) + 1
        unique_counts = np.bincount(
            offsets_to_segment_ids(offsets)[frequencies == 1], minlength=len(rows)
        )
        is_candidate = (
            (sizes > 0)
            & (unique_counts < prefix_lengths)
            & rows["doc_id"].is_valid().to_numpy()
        )
        sets, rarest = [None] * len(rows), [hashes[:0]]
        for row in np.flatnonzero(is_candidate):
            span = slice(offsets[row], offsets[row + 1])
            sets[row] = hashes[span].tobytes()
            rarest.append(
                hashes[span][
                    np.argsort(frequencies[span], kind="stable")[
                        unique_counts[row] : prefix_lengths[row]
                    ]
                ]
            )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [data and xxhash.xxh3_128_digest(data) for data in sets],
                    pa.binary(),
                ),
                "shingles": pa.array(sets, pa.binary()),
                "rarest": to_list_array(
                    np.concatenate(rarest).view(np.int64),
                    (prefix_lengths - unique_counts) * is_candidate,
                ),
            }
        )

    def _all_links(
        self, sets: Sequence[np.ndarray], is_probe: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        build_rows = np.flatnonzero(~is_probe)
        probe_rows = np.flatnonzero(is_probe)
        index = InvertedIndex([sets[row] for row in build_rows], self.threshold)
        for row in probe_rows if len(probe_rows) else build_rows:
            matches = build_rows[index.similar_to(sets[row])]
            yield from (
                (row, other) for other in matches if is_probe[row] or other < row
            )

    def _spanning_links(
        self, sets: Sequence[np.ndarray], is_probe: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges. If there are probe rows, follow only edges between probe and build rows."""
        sides = [
            UnvisitedSets(sets, np.flatnonzero(side), self.threshold)
            for side in (~is_probe, is_probe)
            if side.any()
        ]
        while sides[-1].members:
            stack = [(sides[-1].members.pop(), len(sides) - 1)]
            while stack:
                row, side = stack.pop()
                opposite = len(sides) - 1 - side
                for other in sides[opposite].take_similar(sets[row]):
                    yield row, other
                    stack.append((other, opposite))

    def search(self, partitions: DataFrame, every_link: bool) -> DataFrame:
        """Join each partition's probe (``visiting``) rows to its build rows, or self-join it if it has no probe rows."""

        def search_partition(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("digest")
            sets = [
                np.frombuffer(data, np.uint64) for data in rows["shingles"].to_pylist()
            ]
            is_probe = rows["visiting"].to_numpy()
            edges = (
                []
                if is_probe.all()
                else (self._all_links if every_link else self._spanning_links)(
                    sets, is_probe
                )
            )
            endpoints = np.sort(np.array(list(edges), np.int64).reshape(-1, 2)).T.copy()
            return pa.table(
                {
                    "a": rows["digest"].take(endpoints[0]),
                    "b": rows["digest"].take(endpoints[1]),
                }
            )

        search_input = partitions.select(
            "cell", "part", "visiting", "digest", "shingles"
        )
        return search_input.groupBy("cell", "part").applyInArrow(
            search_partition, EDGE_SCHEMA
        )


@dataclass(frozen=True)
class _JoinState:
    """The materialized intermediate state of a similarity join.

    Attributes:
        profiles: One row per document.
        sets: One row per distinct candidate set; ``class_id`` is its minimum ``doc_id``.
        seats: Partition assignments: each candidate set's ``cell`` and ``part``, and that cell's number of ``parts``.
        contents: The ``shingles`` of each assigned set, with its assignments listed in ``seats``.
    """

    join: _SimilarityJoin
    profiles: DataFrame
    sets: DataFrame
    seats: DataFrame
    contents: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        words: int,
        similarity: float,
        block_bytes: int,
        part_shingles: int,
    ) -> _JoinState:
        validate_count(words, "words", minimum=1)
        validate_fraction(similarity, "similarity")
        join = _SimilarityJoin(words, JaccardThreshold.of(similarity))
        blocks = DocumentBlocks.of(docs, block_bytes)
        profiles = materialize(
            map_with_frequencies(
                blocks, join.shingle_sets, join.profile, PROFILE_SCHEMA
            )
        )
        first_value_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "rarest")
        )
        by_digest = profiles.dropna(subset="digest").groupBy("digest")
        sets = materialize(
            by_digest.agg(F.min("doc_id").alias("class_id"), *first_value_aggs)
        )

        # Materialize the small side of each join first so adaptive query execution can split skewed keys.
        postings = sets.select("class_id", F.explode("rarest").alias("shingle"))
        posting_stats = postings.groupBy("shingle").agg(
            F.min("class_id").alias("cell"), F.count("*").alias("length")
        )
        shingle_cells = materialize(posting_stats.filter("length > 1").drop("length"))
        prefix_shingles = sets.select(
            "digest", "n_shingles", F.explode("rarest").alias("shingle")
        )
        members = materialize(
            prefix_shingles.join(shingle_cells, "shingle").drop("shingle").distinct()
        )
        num_partitions = F.least(
            F.ceil(F.sum("n_shingles") / part_shingles), F.count("*")
        )
        partition_counts = materialize(
            members.groupBy("cell").agg(num_partitions.alias("parts"))
        )
        assignments = members.join(partition_counts, "cell").withColumn(
            "part", F.pmod(F.xxhash64("digest"), "parts")
        )
        assignments = materialize(assignments.drop("n_shingles"))

        # Shingle sets are larger than their text, so deduplicate them and join their assignments in one shuffle.
        set_assignments = assignments.groupBy("digest").agg(
            F.collect_list(F.struct("cell", "part", "parts")).alias("seats")
        )
        contents = materialize(
            by_digest.agg(F.first("shingles").alias("shingles")).join(
                set_assignments, "digest"
            )
        )
        return cls(join, profiles, sets, assignments, contents)

    def links_within_parts(self, every_link: bool = False) -> DataFrame:
        """Find edges within each partition, replicating some sets to a second one to connect split clusters."""
        replica_partition = F.pmod(F.xxhash64("digest", "cell"), "parts")
        assignments = self.contents.select("digest", "shingles", F.inline("seats"))
        replicas = assignments.filter(
            (deterministic_rand("cell", "digest") < GUEST_SHARE)
            & (replica_partition != F.col("part"))
        )
        assignments = assignments.union(replicas.withColumn("part", replica_partition))
        return self.join.search(
            assignments.withColumn("visiting", F.lit(False)), every_link
        )

    def links_across_parts(
        self, probes: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Find edges between each set in ``probes`` and the sets in every other partition of its cell."""
        probe_side = probes.selectExpr(
            "cell", "digest", "part AS home", "explode(sequence(0, parts - 1)) AS part"
        )
        probe_side = probe_side.filter("part <> home").selectExpr(
            "cell", "part", "digest", "true AS visiting"
        )
        build_side = self.seats.join(
            materialize(probes.select("cell").distinct()), "cell"
        )
        assignments = probe_side.union(
            build_side.selectExpr("cell", "part", "digest", "false")
        )
        split_cell_sets = self.contents.filter("array_max(seats.parts) > 1").drop(
            "seats"
        )
        return self.join.search(assignments.join(split_cell_sets, "digest"), every_link)

    def components(self) -> DataFrame:
        """Return the ``component`` of each linked set's ``digest``."""

        def label_components(edges: DataFrame) -> DataFrame:
            return materialize(connected_components(edges).toDF("digest", "component"))

        labels = label_components(self.links_within_parts())
        split_cell_members = self.seats.filter("parts > 1")
        if split_cell_members.isEmpty():
            return labels
        labelled = split_cell_members.join(labels, "digest", "left").withColumn(
            "component", F.coalesce("component", "digest")
        )
        component_sizes = labelled.groupBy("cell", "component").count()
        largest = component_sizes.groupBy("cell").agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        probes = materialize(
            labelled.join(materialize(largest), ["cell", "component"], "left_anti")
        )
        return label_components(self.links_across_parts(probes).union(labels))


def jaccard_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
    part_shingles: int = SHINGLES_PER_PARTITION,
) -> DataFrame:
    """Group documents into connected components, linking pairs with at least the given Jaccard ``similarity``.

    A document's set is its distinct shingles of ``words`` words, split on ASCII whitespace with
    A to Z lowercased; a shorter text is one shingle. Returns each row's ``doc_id``, ``n_shingles``,
    and the minimum ``doc_id`` among documents with an identical set (``class_id``) and in its
    component (``component_id``).

    A null or blank text matches nothing. Neither does a row with a null id, whose results are
    null. Texts are never truncated, and the threshold is inclusive. Duplicate rows are preserved,
    empty input produces empty output, and other columns are ignored.
    ``block_bytes`` and ``part_shingles`` affect performance only.
    """
    with scratch_scope() as keep:
        state = _JoinState.of(docs, words, similarity, block_bytes, part_shingles)
        sets = state.sets.select("digest", "class_id").join(
            state.components(), "digest", "left"
        )
        sets = sets.withColumn("component", F.coalesce("component", "digest"))
        component_ids = materialize(
            sets.groupBy("component").agg(F.min("class_id").alias("component_id"))
        )
        labelled_sets = materialize(
            sets.join(component_ids, "component").drop("component")
        )

        profiles = state.profiles.select("doc_id", "n_shingles", "digest")
        singletons = profiles.filter("digest IS NULL").selectExpr(
            "*", "doc_id AS class_id", "doc_id AS component_id"
        )
        return keep(
            profiles.join(labelled_sets, "digest")
            .unionByName(singletons)
            .drop("digest")
        )


def jaccard_links(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
    part_shingles: int = SHINGLES_PER_PARTITION,
) -> DataFrame:
    """Return every similar pair of distinct sets, as the ``class_id`` and the larger ``other_class_id``.

    Sets, classes and edge cases are as in :func:`jaccard_components`, which returns each class's
    members. Prefer that for deduplication: a cluster of near-duplicates has quadratically many pairs.
    """
    with scratch_scope() as keep:
        state = _JoinState.of(docs, words, similarity, block_bytes, part_shingles)
        cross_partition_edges = state.links_across_parts(
            state.seats.filter("parts > 1"), every_link=True
        )
        edges = (
            state.links_within_parts(every_link=True)
            .union(cross_partition_edges)
            .distinct()
        )
        for endpoint in ("a", "b"):
            edges = edges.join(
                state.sets.selectExpr(
                    f"digest AS {endpoint}", f"class_id AS {endpoint}_id"
                ),
                endpoint,
            )
        return keep(
            edges.selectExpr(
                "least(a_id, b_id) AS class_id",
                "greatest(a_id, b_id) AS other_class_id",
            )
        )
