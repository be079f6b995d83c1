import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from skyloom.llm import queries
from skyloom.llm.datasets import read_corpus_table
from skyloom.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.helpers import assert_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def check_shard_sizes(assigned):
    """Assert that each shard's slots are contiguous from 0, then return the size of each shard."""
    slots_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    for shard, slot, size in rows(assigned, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_splits_only_hot_keys_across_shards(spark):
    data = [
        (
            doc_id,
            (
                "the same text" * 3
                if doc_id % 3 == 0
                else generate_text(doc_id // 6, 1 + doc_id // 6 % 9)
            ),
        )
        for doc_id in range(6000)
    ]
    assigned = assign_shards(make_documents_df(spark, data), 8)
    sizes = check_shard_sizes(assigned)
    assert sorted(sizes) == list(range(8))
    assert all(
        abs(size * 8 / sum(sizes.values()) - 1) <= TOLERANCE for size in sizes.values()
    )
    multi_shard_texts = (
        assigned.select("text", "shard")
        .distinct()
        .groupBy("text")
        .count()
        .filter("count > 1")
    )
    assert rows(multi_shard_texts, "text") == [("the same text" * 3,)]
    assert_rows(
        assign_shards(make_documents_df(spark, data[::-1]).repartition(5), 8),
        rows(assigned),
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (20, "é" * 500_000),
        *[(21, "again")] * 3,
    ]
    assigned = assign_shards(
        with_conflicting_columns(make_documents_df(spark, data), "shard", "size"), 4
    )
    expected = [
        (doc_id, len((text or "").encode()) + 1, "mine") for doc_id, text in data
    ]
    assert_rows(assigned, expected, "doc_id", "size", "`range`")
    assert set(check_shard_sizes(assigned)) <= {0, 1, 2, 3}
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()


def test_heavily_duplicated_row_stays_in_one_shard_with_bounded_skew(spark):
    assigned = assign_shards(
        make_documents_df(
            spark, [(1, "x")] * 3000 + [(doc_id, "x") for doc_id in range(2, 3002)]
        ),
        4,
    )
    assert len(set(rows(assigned.filter("doc_id = 1"), "shard"))) == 1
    assert max(check_shard_sizes(assigned).values()) <= 2 * (3000 + 1500)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    assigned = assign_shards(
        make_documents_df(
            spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(90)]
        ),
        3,
        tolerance=0.5,
    )
    shard_dirs = sorted(Path(write_shards(assigned, str(tmp_path))).glob("shard=*"))
    slots_by_shard = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert len(slots_by_shard) == 3 and sum(map(len, slots_by_shard)) == 90
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_shards_corpus_evenly_without_python_udfs(spark, medium_data):
    assigned = queries.shard_assignments(spark, medium_data)
    texts = rows(
        read_corpus_table(spark, medium_data, "documents"), "doc_id", "binary(text)"
    )
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows(assigned, expected, "doc_id", "size", "text_crc32")
    sizes = check_shard_sizes(assigned).values()
    assert all(
        abs(size - sum(sizes) / 16) <= max(len(text) + 1 for _, text in texts)
        for size in sizes
    )
    assert_native_plan(assigned)
