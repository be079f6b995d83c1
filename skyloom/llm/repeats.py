"""Exact substring deduplication across documents, using a suffix array built from a prefix-free parse.

1. Parse each block of documents into phrases and compute the document frequency of every trigger.
   A phrase whose trigger occurs in only one document cannot be a duplicate, so it is not sorted.
2. Deduplicate the remaining phrases within each block and shuffle them to shards by trigger.
   To avoid skew, phrases with a hot trigger are split into single suffixes and partitioned by content.
3. In each shard, combine the suffix arrays of the dictionary and the parse. Adjacent suffixes sharing a
   ``min_bytes`` prefix form a run, and that prefix is a duplicate in all but the run's earliest document.

Hashes are used only for routing: every match is verified against the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.llm.arrays import to_list_array, mark_run_starts
from skyloom.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    partition_into_packets,
    concat_packets,
    map_with_frequencies,
)
from skyloom.llm.frames import nest_row, unnest_row
from skyloom.llm.prefix_free import PrefixFreeParse, PrefixFreeParser, row_hashes
from skyloom.llm.texts import TextBuffer
from skyloom.parameters import validate_count
from skyloom.sources.scratch import materialize

MIN_BYTES = 50
HOT_TRIGGER_THRESHOLD = 4096
SHARDS_PER_BLOCK = 2
SPARK_HASH_SEED = 42
SENTINEL_ID = np.iinfo(np.int64).max
HOT_PHRASES_PER_STEP = 1 << 14
# `document` packs the block id into the upper 32 bits and the position in that block's document index into the lower 32.
SPAN_DTYPE = np.dtype([("document", "<i8"), ("start", "<i4"), ("end", "<i4")])
DOCUMENT_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("text_hash", "<i8")])
SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"
LABELLED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, content string"


def _label_packets(parcels: pa.Table, content_type: str) -> pa.Table:
    return parcels.append_column("content", pa.repeat(content_type, len(parcels)))


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans by document and start offset, and merge adjacent or overlapping spans."""
    spans = spans.take(np.lexsort((spans["start"], spans["document"])))
    doc_offsets = mark_run_starts(spans["document"]).cumsum() << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(0, running_max_end)[:-1]
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _build_document_index(
    rows: pa.Table, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct documents, sorted to be stable across task retries, and each row's index into them."""
    entries = np.empty(len(rows), DOCUMENT_INDEX_DTYPE)
    entries["doc_id"] = rows["doc_id"].fill_null(SENTINEL_ID).to_numpy()
    digests = (
        xxhash.xxh64_intdigest(text, SPARK_HASH_SEED)
        for text in texts.binary().to_pylist()
    )
    entries["text_hash"] = np.fromiter(digests, np.uint64).view(np.int64)
    return np.unique(entries, return_inverse=True)


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side stages of the duplicate search, run per document block and per suffix array shard."""

    parser: PrefixFreeParser
    shards: int
    hot_trigger: int

    @property
    def phrase_type(self) -> np.dtype:
        position_fields = [
            ("doc_id", "<i8"),
            ("document", "<i8"),
            ("trigger", "<i4"),
            ("nearest", "<i4"),
            ("farthest", "<i4"),
        ]
        return np.dtype([*position_fields, ("bytes", "u1", (self.parser.width,))])

    def parse(self, rows: pa.Table) -> tuple[np.ndarray, tuple]:
        """Return each document's distinct trigger hashes, and the parse with each phrase's index into those hashes."""
        texts = TextBuffer.of(rows["text"])
        parse = self.parser.parse(texts)
        hashes = self.parser.trigger_hashes(texts, parse.triggers)
        distinct_hashes, trigger_indices = np.unique(
            hashes + parse.owners.view(np.uint64), return_inverse=True
        )
        distinct_hashes[trigger_indices] = hashes
        return distinct_hashes, (texts, parse, trigger_indices)

    def _spans(self, phrases: np.ndarray) -> pa.Table:
        """Return the spans covered by the phrases' suffixes, as packets partitioned by source block."""
        spans = np.empty(len(phrases), SPAN_DTYPE)
        spans["document"], spans["start"] = (
            phrases["document"],
            phrases["trigger"] - phrases["farthest"],
        )
        spans["end"] = phrases["trigger"] - phrases["nearest"] + self.parser.depth
        spans = _merge_spans(spans)
        return _label_packets(
            partition_into_packets(spans, spans["document"] >> 32), "spans"
        )

    def send(self, rows: pa.Table, parsed: tuple, frequencies: np.ndarray) -> pa.Table:
        """Partition a block's phrases by shard, emitting spans directly for duplicates within the block."""
        texts, full_parse, trigger_indices = parsed
        block_id, (doc_index, doc_positions) = rows["block"][
            0
        ].as_py(), _build_document_index(rows, texts)
        packets = [
            _label_packets(
                partition_into_packets(doc_index, np.full(len(doc_index), block_id)),
                "directory",
            )
        ]

        def deduplicate_locally(
            parse: PrefixFreeParse,
        ) -> tuple[np.ndarray, np.ndarray]:
            phrases = np.empty(len(parse.triggers), self.phrase_type)
            phrases["doc_id"] = doc_index["doc_id"][doc_positions[parse.owners]]
            phrases["document"] = block_id << 32 | doc_positions[parse.owners]
            phrases["trigger"] = parse.triggers - texts.offsets[parse.owners]
            phrases["nearest"], phrases["farthest"] = parse.nearest, parse.farthest
            phrases["bytes"] = self.parser.surroundings(texts, parse)
            is_duplicate = _mark_duplicate_phrases(phrases)
            packets.append(self._spans(phrases.compress(is_duplicate)))
            return phrases, ~is_duplicate

        def route_to_shards(phrases: np.ndarray, keys: np.ndarray) -> None:
            packets.append(
                _label_packets(
                    partition_into_packets(
                        phrases, row_hashes(keys) % np.uint64(self.shards)
                    ),
                    "phrases",
                )
            )

        is_shared = frequencies[trigger_indices] > 1
        parse = full_parse.select(is_shared)
        is_hot = frequencies[trigger_indices[is_shared]] > self.hot_trigger
        phrases, is_unresolved = deduplicate_locally(parse)
        phrases = phrases.compress(is_unresolved & ~is_hot)
        route_to_shards(
            phrases, phrases["bytes"][:, self.parser.reach : self.parser.depth]
        )
        for batch in batched(
            np.flatnonzero(is_unresolved & is_hot), HOT_PHRASES_PER_STEP
        ):
            suffixes, is_unresolved_suffix = deduplicate_locally(
                parse.select(np.array(batch)).single_suffixes()
            )
            route_to_shards(
                suffixes.compress(is_unresolved_suffix),
                suffixes["bytes"][is_unresolved_suffix],
            )
        return pa.concat_tables(packets)

    def sort_shard(self, parcels: pa.Table) -> pa.Table:
        """Sort a shard's suffixes and return the spans that also occur in an earlier document."""
        phrases = concat_packets(parcels, self.phrase_type).copy()
        phrase_indices, trigger_distances, is_run_start = self.parser.corpus_order(
            phrases["bytes"], phrases["nearest"], phrases["farthest"]
        )
        doc_ids = phrases["doc_id"][phrase_indices]
        is_duplicate = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
                is_run_start.cumsum() - 1
            ]
        )

        # Every suffix of a phrase covers its trigger, so the duplicate suffixes merge into a single span.
        min_distance = np.full(len(phrases), self.parser.reach)
        max_distance = np.full(len(phrases), -1)
        np.minimum.at(
            min_distance, phrase_indices[is_duplicate], trigger_distances[is_duplicate]
        )
        np.maximum.at(
            max_distance, phrase_indices[is_duplicate], trigger_distances[is_duplicate]
        )
        phrases["nearest"], phrases["farthest"] = min_distance, max_distance
        return self._spans(phrases.compress(max_distance >= 0))


def _mark_duplicate_phrases(phrases: np.ndarray) -> np.ndarray:
    """Flag phrases that are identical, including their context bytes, to a phrase with a smaller ``doc_id``."""
    key_bytes = phrases.view(np.uint8).reshape(-1, phrases.itemsize)[
        :, phrases.dtype.fields["nearest"][1] :
    ]
    encoded = (
        TextBuffer(key_bytes.ravel(), np.arange(len(phrases) + 1) * key_bytes.shape[1])
        .binary()
        .dictionary_encode()
    )
    min_doc_ids = np.full(len(encoded.dictionary), SENTINEL_ID)
    codes = encoded.indices.to_numpy()
    np.minimum.at(min_doc_ids, codes, phrases["doc_id"])
    return phrases["doc_id"] > min_doc_ids[codes]


def _group_spans_by_document(parcels: pa.Table) -> pa.Table:
    """Aggregate a block's span packets into one row per document."""
    spans = _merge_spans(
        concat_packets(
            parcels.filter(pc.equal(parcels["content"], "spans")), SPAN_DTYPE
        )
    )
    doc_index = concat_packets(
        parcels.filter(pc.equal(parcels["content"], "directory")), DOCUMENT_INDEX_DTYPE
    )
    group_starts = np.flatnonzero(mark_run_starts(spans["document"]))
    doc_positions = spans["document"][group_starts] & 0xFFFFFFFF
    bounds = pa.StructArray.from_arrays(
        [spans["start"].copy(), spans["end"].copy()], ["start", "end"]
    )
    span_lists = to_list_array(bounds, np.diff(group_starts, append=len(spans)))
    return pa.table(
        {
            **{
                name: doc_index[name][doc_positions]
                for name in DOCUMENT_INDEX_DTYPE.names
            },
            "spans": span_lists,
        }
    )


def _find_spans(
    docs: DataFrame, min_bytes: int, block_bytes: int, hot_trigger: int
) -> DataFrame:
    blocks = DocumentBlocks.of(docs, block_bytes)
    search = _RepeatSearch(
        PrefixFreeParser(min_bytes), SHARDS_PER_BLOCK * blocks.count, hot_trigger
    )

    def sort_or_pass_through(key: tuple, parcels: pa.Table) -> pa.Table:
        return search.sort_shard(parcels) if key[0].as_py() == "phrases" else parcels

    block_output_df = map_with_frequencies(
        blocks, search.parse, search.send, LABELLED_PACKET_SCHEMA
    )
    shard_output_df = block_output_df.groupBy("content", "receiver").applyInArrow(
        sort_or_pass_through, LABELLED_PACKET_SCHEMA
    )
    schema = f"doc_id bigint, text_hash bigint, spans {SPAN_ARRAY_TYPE}"
    return materialize(
        shard_output_df.groupBy("receiver").applyInArrow(
            _group_spans_by_document, schema
        )
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_trigger: int = HOT_TRIGGER_THRESHOLD,
) -> DataFrame:
    """Add a ``spans`` column with the maximal UTF-8 byte ranges of ``text`` duplicated from earlier documents.

    A byte is a duplicate if it is part of a ``min_bytes``-byte substring that also occurs in a document
    with a smaller ``doc_id``. Spans are sorted and have a zero-based ``start`` and an exclusive ``end``.

    Null, empty and short texts have no spans, and long texts are not truncated. Rows with the same id
    are not deduplicated against each other, duplicate rows get identical spans, and null ids sort last.
    Empty input gives empty output, and an existing ``spans`` column is overwritten. ``block_bytes`` and
    ``hot_trigger`` affect performance only. ``docs`` is scanned three times.
    """
    validate_count(min_bytes, "min_bytes", minimum=1)
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(SENTINEL_ID)))
    keyed_df = nest_row(
        docs, doc_id=doc_id, text_hash=F.xxhash64(F.col("text").cast("binary"))
    )
    joined_df = keyed_df.join(
        _find_spans(docs, min_bytes, block_bytes, hot_trigger),
        ["doc_id", "text_hash"],
        "left",
    )
    return unnest_row(
        joined_df.withColumn(
            "spans", F.coalesce("spans", F.array().cast(SPAN_ARRAY_TYPE))
        ),
        ["spans"],
    )


def _segments_outside_spans(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    starts, ends = (iter(bound.to_pylist()) for bound in span_lists.flatten().flatten())
    for text, num_spans in zip(texts, span_lists.value_lengths().to_pylist()):
        data = text.as_py() or b""
        position = 0
        segments = []
        for _ in range(num_spans):
            segments.append(data[position : next(starts)])
            position = next(ends)
        yield [*segments, data[position:]]


def remove_byte_spans(text_col: str, spans_col: str) -> Column:
    """Return the text's bytes with the spans removed; a null text gives empty bytes."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _segments_outside_spans(texts, span_lists)), pa.binary()
        )

    return F.arrow_udf(remove_spans, "binary")(
        F.col(text_col).cast("binary"), spans_col
    )


def remove_text_spans(text_col: str, spans_col: str) -> Column:
    """Remove the spans from a text, including characters split by a span boundary; nulls are preserved."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        segment_lists = _segments_outside_spans(texts, span_lists)
        return pa.array(
            (
                "".join(segment.decode(errors="ignore") for segment in segments)
                for segments in segment_lists
            ),
            pa.string(),
        )

    has_spans = F.size(spans_col) > 0
    # Mark the UDF nondeterministic so a downstream filter on the text does not re-evaluate it in a second Python worker.
    cleaned_text = F.arrow_udf(remove_spans, "string").asNondeterministic()(
        F.when(has_spans, F.col(text_col).cast("binary")), spans_col
    )
    return F.when(has_spans, cleaned_text).otherwise(F.col(text_col))
