"""Corpus-wide processing of billions of small records, shuffled between document blocks as compressed packets.

A Spark row takes dozens of bytes and a fingerprint about three, so records with the same sender and
receiver are batched into one row. Group size is bounded regardless of corpus size or skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.llm.arrays import mark_run_starts

BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 64
MAX_FAN_OUT = 2048
PACKET_SCHEMA = "receiver bigint, sender bigint, payload binary"


def _numeric_byte_width(dtype: np.dtype) -> int:
    """Return the byte width of a record's numeric fields, excluding any trailing text field named ``bytes``."""
    return (
        dtype.fields["bytes"][1] if "bytes" in (dtype.names or ()) else dtype.itemsize
    )


def compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress fixed-width records: numeric fields byte-shuffled (grouped by byte position), then the text."""
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    numeric_width = _numeric_byte_width(records.dtype)
    return compressor.compress(
        rows[:, :numeric_width].T.tobytes() + rows[:, numeric_width:].tobytes()
    )


def decompress_packets(packets: pa.Table, dtype: np.dtype) -> list[np.ndarray]:
    """Decompress each packet into an array of records."""
    decompressor = zstandard.ZstdDecompressor()
    numeric_width = _numeric_byte_width(dtype)
    batches = []
    for payload in packets["payload"].to_pylist():
        data = np.frombuffer(decompressor.decompress(payload), np.uint8)
        rows = np.empty((len(data) // dtype.itemsize, dtype.itemsize), np.uint8)
        rows[:, :numeric_width] = (
            data[: len(rows) * numeric_width].reshape(numeric_width, -1).T
        )
        rows[:, numeric_width:] = data[len(rows) * numeric_width :].reshape(
            len(rows), -1
        )
        batches.append(rows.ravel().view(dtype))
    return batches


def concat_packets(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress all packets into a single array of records."""
    return np.frombuffer(
        b"".join(batch.view(np.uint8) for batch in decompress_packets(packets, dtype)),
        dtype,
    )


def partition_into_packets(
    records: np.ndarray, receivers: np.ndarray, sender: int = 0
) -> pa.Table:
    """Partition records into one compressed packet per receiver, preserving order within each packet."""
    order = np.argsort(receivers, kind="stable")
    records, receivers = records.take(order), receivers[order]
    starts = np.flatnonzero(mark_run_starts(receivers))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compress_records(records[start:stop], compressor)
        for start, stop in pairwise([*starts, len(records)])
    ]
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned into ``count`` blocks: ``rows`` has ``block``, ``doc_id`` and a binary ``text``."""

    rows: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        rows_df = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
        )
        total_bytes = (
            rows_df.agg(F.sum(F.zeroifnull(F.length("text")) + ROW_BYTES)).first()[0]
            or 0
        )
        count = max(
            2 * docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_bytes / block_bytes),
        )
        return cls(
            rows_df.withColumn(
                "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))
            ),
            count,
            total_bytes,
        )


@dataclass(frozen=True)
class _ButterflyAggregator:
    """Sums counts per fingerprint over a butterfly network of ``fan_out ** hops`` nodes, and sends the totals back.

    Each hop replaces one digit of the node id with a digit of the fingerprint's range id, and sums
    counts by key. A node thus receives a fingerprint at most ``fan_out`` times, and packets stay large.
    """

    fan_out: int
    hops: int
    bits: int

    REQUEST = np.dtype([("gap", "<u8"), ("count", "<u4")])
    TOTAL = np.dtype("<u4")
    # Extra key bits beyond the bit length of the corpus size in bytes, to keep collisions rare.
    SPARE_BITS = 5

    @classmethod
    def over(cls, blocks: DocumentBlocks) -> _ButterflyAggregator:
        hops = max(1, math.ceil(math.log(blocks.count, MAX_FAN_OUT)))
        fan_out = next(
            fan_out
            for fan_out in range(1, MAX_FAN_OUT + 2)
            if fan_out**hops >= blocks.count
        )
        return cls(
            fan_out, hops, min(62, blocks.total_bytes.bit_length() + cls.SPARE_BITS)
        )

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> np.uint64(64 - self.bits)

    def ask(
        self, node: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build request packets for the next hop, delta-encoding the keys, which must be sorted and distinct."""
        range_size = -(-(1 << self.bits) // self.fan_out**self.hops)
        stride = self.fan_out ** (self.hops - 1 - hop)
        digits = keys.view(np.int64) // (range_size * stride) % self.fan_out
        records = np.empty(len(keys), self.REQUEST)
        records["gap"] = np.where(
            mark_run_starts(digits), keys, keys - np.roll(keys, 1)
        )
        records["count"] = counts
        return partition_into_packets(
            records, node + (digits - node // stride % self.fan_out) * stride, node
        )

    def _merge(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys and their summed counts, plus the key index and sender of each request."""
        batches = decompress_packets(requests, self.REQUEST)
        keys, key_indices = np.unique(
            np.concatenate([batch["gap"].cumsum() for batch in batches]),
            return_inverse=True,
        )
        sums = np.bincount(
            key_indices, np.concatenate([batch["count"] for batch in batches])
        )
        senders = np.repeat(
            requests["sender"].to_numpy(), [len(batch) for batch in batches]
        )
        return (
            keys,
            np.minimum(sums, np.iinfo(self.TOTAL).max).astype(self.TOTAL),
            key_indices,
            senders,
        )

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each key that a node sent, in key order."""
        return concat_packets(replies.sort_by("sender"), self.TOTAL)

    def replies(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        """Build replies to the requests received after ``hop`` hops, forwarding them first if hops remain."""

        def forward_requests(node: tuple, packets: pa.Table) -> pa.Table:
            return self.ask(node[0].as_py(), hop, *self._merge(packets)[:2])

        def build_replies(
            node: tuple, packets: pa.Table, next_replies: pa.Table | None
        ) -> pa.Table:
            _, sums, key_indices, senders = self._merge(packets)
            return partition_into_packets(
                (sums if next_replies is None else self.totals(next_replies))[
                    key_indices
                ],
                senders,
                node[0].as_py(),
            )

        requests_by_node = requests.groupBy("receiver")
        if hop == self.hops:
            return requests_by_node.applyInArrow(
                lambda node, packets: build_replies(node, packets, None), PACKET_SCHEMA
            )
        next_replies_df = self.replies(
            requests_by_node.applyInArrow(forward_requests, PACKET_SCHEMA), hop + 1
        )
        return requests_by_node.cogroup(
            next_replies_df.groupBy("receiver")
        ).applyInArrow(build_replies, PACKET_SCHEMA)


def map_with_frequencies[Parsed](
    blocks: DocumentBlocks,
    parse: Callable[[pa.Table], tuple[np.ndarray, Parsed]],
    transform: Callable[[pa.Table, Parsed, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each block, passing it the corpus-wide frequencies of the block's fingerprints.

    ``parse`` turns a block's rows into 64-bit fingerprints and any other data ``transform`` needs. Equal
    fingerprints get equal frequencies in all blocks. Frequencies below 2 ** 32 are never undercounted,
    and are overcounted only for the few fingerprints whose leading bits collide.
    """
    aggregator = _ButterflyAggregator.over(blocks)

    def build_requests(block: tuple, rows: pa.Table) -> pa.Table:
        return aggregator.ask(
            block[0].as_py(),
            0,
            *np.unique(aggregator.keys(parse(rows)[0]), return_counts=True),
        )

    def transform_block(rows: pa.Table, replies: pa.Table) -> pa.Table:
        fingerprints, parsed = parse(rows)
        key_indices = np.unique(aggregator.keys(fingerprints), return_inverse=True)[1]
        return transform(rows, parsed, aggregator.totals(replies)[key_indices])

    rows_by_block = blocks.rows.groupBy("block")
    replies_df = aggregator.replies(
        rows_by_block.applyInArrow(build_requests, PACKET_SCHEMA)
    )
    return rows_by_block.cogroup(replies_df.groupBy("receiver")).applyInArrow(
        transform_block, schema
    )
