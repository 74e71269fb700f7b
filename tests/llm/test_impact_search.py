"""Tests that impact-ordered search matches brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmill.llm import jobs, jobs_sql
from starmill.llm.impact_search import IndexShard, build_index, quantise, search
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows


def _create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _brute_force_top_k(rows, k):
    vectors = {}
    for vec_id, vector in rows:
        if None not in (vec_id, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            vectors[vec_id] = max(
                vectors.get(vec_id, []), [math.floor(64 * x) for x in vector]
            )
    hits = []
    for query_id in vectors:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


def _assert_matches_brute_force(spark, rows, k, shard_rows, block_rows=100):
    vectors_df = quantise(
        with_conflicting_columns(
            _create_embeddings_df(spark, rows), "vector", "score", "rank", "block"
        )
    )
    hits_df = search(build_index(vectors_df, shard_rows), vectors_df, k, block_rows)
    assert hits_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert_rows(hits_df, _brute_force_top_k(rows, k))


@pytest.mark.parametrize("block_rows", [100, 1000])
def test_sharded_search_handles_duplicate_vectors(spark, block_rows):
    vectors = np.random.default_rng(1).normal(0, 0.15, (600, 16))
    vectors[::3] = vectors[0]
    _assert_matches_brute_force(
        spark, list(enumerate(vectors.tolist())), 5, 200, block_rows
    )


@pytest.mark.parametrize(("k", "shard_rows"), [(2, 100), (50, 1)])
def test_handles_edge_case_vectors(spark, k, shard_rows):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [-0.001, -1.0],
    ]
    edge_cases += [[0.5], [0.5, 0.0, 0.0, 2.0], [1e9, -1e9], [1e3, 1.0], [-0.0, 1 / 64]]
    rows = [
        *enumerate(edge_cases),
        (None, [1.0, 1.0]),
        (7, [0.5]),
        (7, [0.25]),
        (-(2**63), [1.0, 2.0]),
    ]
    _assert_matches_brute_force(spark, rows, k, shard_rows)


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = quantise(
        _create_embeddings_df(spark, [(1, [3e38]), (2, [1e30]), (3, [-1e30])])
    )
    hits_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"))
    assert_rows(hits_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))])


def test_score_saturation_preserves_ranking(spark):
    rows = [(1, [1e16]), (2, [1e10]), (3, [1e12]), (4, [-1e12]), (5, [-1e10])]
    vectors_df = quantise(_create_embeddings_df(spark, rows))
    hits_df = search(
        build_index(vectors_df, shard_rows=2), vectors_df.filter("vec_id = 1")
    )
    assert_rows(hits_df.select("rank", "vec_id"), enumerate([3, 2, 5, 4], 1))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_hits(spark, rows):
    _assert_matches_brute_force(spark, rows, 3, shard_rows=10)


def test_search_terminates_before_lowest_impact_segments(spark):
    vectors = np.random.default_rng(2).normal(0, 0.125, (2000, 32))
    index_df = build_index(
        quantise(_create_embeddings_df(spark, list(enumerate(vectors.tolist()))))
    )
    shard = IndexShard(index_df.toArrow())
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    matrix = np.floor(64 * vectors).astype(int)
    for query_index, ids, _, segments_read in shard.search(matrix[:50], 10):
        assert list(ids) == list(
            np.argsort(-matrix @ matrix[query_index], kind="stable")[:10]
        )
        assert segments_read < len(shard.impacts)


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.impact_top_k(spark, sample_dir), sample_dir, jobs_sql.IMPACT_TOP_K
    )


def test_job_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    hits = _brute_force_top_k(zip(table["vec_id"], table["embedding"]), 20)
    assert_rows(
        jobs.impact_top_k(spark, sample_dir), [hit for hit in hits if hit[0] % 20 == 0]
    )
