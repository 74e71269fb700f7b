"""Tests for shard assignment against a reference that recursively splits hash buckets."""

from collections import Counter

import pytest

from starmill.llm import jobs
from starmill.llm.sharding import (
    HASH_BITS,
    assign_shards,
    key_hash,
    locate_shards,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    read_sample_rows,
)
from tests.support import assert_rows

ADDED_COLUMNS = ["n_bytes", "shard_id", "prefix", "shard_bytes", "oversized"]


def _reference_shards(rows, max_bytes, prefix=""):
    """Assign (id, hash bits, size) rows to shards by recursively splitting oversized buckets."""
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= max_bytes or len({bits for _, bits, _ in rows}) == 1:
        shard = (int(f"1{prefix}", 2), prefix, total_bytes, total_bytes > max_bytes)
        return [(doc_id, size, *shard) for doc_id, _, size in rows]
    children = {
        bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
    }
    return [
        row
        for bit, child in children.items()
        for row in _reference_shards(child, max_bytes, prefix + bit)
    ]


def _assert_matches_reference(docs, max_bytes):
    rows = [
        (doc_id, f"{bits:0{HASH_BITS}b}", len((text or "").encode()))
        for doc_id, text, bits in docs.withColumn("bits", key_hash()).collect()
    ]
    expected = _reference_shards(rows, max_bytes)
    assert_rows(
        assign_shards(docs, max_bytes).select("doc_id", *ADDED_COLUMNS), expected
    )
    return {len(row[3]) for row in expected}


@pytest.mark.parametrize("limit", [1500, 10**9])
def test_edge_case_documents(spark, limit):
    _assert_matches_reference(documents(spark, EDGE_CASE_DOCUMENTS), limit)


def test_recursively_splits_only_oversized_buckets(spark, no_broadcasts):
    rows = [(doc_id, "x" * (doc_id % 10)) for doc_id in range(3000)] + [
        (5, "hot")
    ] * 1500
    rows += [(-i, "x" * 20) for i in range(1, 300)]
    depths = _assert_matches_reference(documents(spark, rows), 20)
    assert min(depths) < 12 < max(depths)


def test_corpus_growth_only_splits_shards(spark):
    def get_prefixes(n_docs):
        docs = documents(spark, [(doc_id, "x" * 10) for doc_id in range(n_docs)])
        return dict(assign_shards(docs, 200).select("doc_id", "prefix").collect())

    before = get_prefixes(300)
    after = get_prefixes(330)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert sum(after[doc_id] == prefix for doc_id, prefix in before.items()) > 150


def test_round_trip_with_one_file_per_shard(spark, sample_dir, tmp_path):
    rows = jobs.extendible_shards(spark, sample_dir, 40_000, str(tmp_path)).collect()
    assert max(row.shard_bytes for row in rows) <= 40_000
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("shards/[!_]*/*.parquet")
    )
    assert file_counts == {f"shard_id={row.shard_id}": 1 for row in rows}
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(stored_df.select("doc_id", "text"), read_sample_rows(sample_dir))


@pytest.mark.parametrize("count", [0, 30])
def test_stored_shard_directory_resolves_any_key(spark, tmp_path, count):
    path = f"{tmp_path}/shards"
    docs = documents(spark, [(doc_id, "x" * 10) for doc_id in range(500)])
    stored_df = write_shards(docs.filter(f"doc_id < {count}"), path, max_bytes=15)
    located = (
        locate_shards(docs, path).select("doc_id", "shard_id", key_hash()).collect()
    )
    assert sorted(doc_id for doc_id, _, _ in located) == list(range(500))
    assert_rows(
        stored_df.select("doc_id", "shard_id"),
        [row[:2] for row in located if row[0] < count],
    )
    buckets = {f"{shard_id:b}" for _, shard_id, _ in located}
    for _, shard_id, bits in located:
        matches = [
            bucket for bucket in buckets if f"1{bits:0{HASH_BITS}b}".startswith(bucket)
        ]
        assert matches == [f"{shard_id:b}"]


def test_conflicting_columns_and_empty_input(spark):
    assert_only_adds_columns(spark, assign_shards, ADDED_COLUMNS)
