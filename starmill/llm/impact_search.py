"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Vectors are quantised to integers, and each component is the *impact* of its dimension. A posting
segment lists the vectors in a shard that have the same impact in a given dimension. Segments are
read in descending order of magnitude, each updating the scores of hundreds of queries at once.

Unread postings can change a score by at most the query norm times the norm of the vector's unread
components (its residual). A query terminates early only when this bound excludes all but a few
candidates from its top k. The candidates are rescored exactly, and Spark merges the per-shard
results. See Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numeric import is_finite
from starmill.llm.batches import flatten_list_array
from starmill.llm.corpus import store
from starmill.llm.hashing import run_start_mask
from starmill.operators.ranking import top_k_per_group
from starmill.session import shuffle_partitions

_INDEX_SCHEMA = (
    "shard long, ids array<long>, dimensions array<long>, impacts array<long>,"
    " bounds array<long>, postings array<int>"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long, exact binary"
# Try early termination when the unread postings hold these fractions of the sum of squared impacts.
_EARLY_TERMINATION_CHECKPOINTS = (1 / 64, 1 / 256, 1 / 1024)
# A query terminates once at most this many candidates remain per requested hit.
_MAX_CANDIDATES_PER_HIT = 8
_QUERY_BATCH_SIZE = 512
_ROUNDING_MARGIN = 1e-9


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantise each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    Rows are deduplicated by id, keeping the greatest vector. Other columns are dropped.
    """
    all_finite = F.forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_embeddings.groupBy(F.col("vec_id").cast("long")).agg(
        F.max(vector).alias("vector")
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    values, offsets = flatten_list_array(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows["vector"])
    postings, dimensions = np.nonzero(matrix)
    impacts = matrix[postings, dimensions]
    order = np.lexsort((impacts, dimensions, -np.abs(impacts.astype(float))))
    postings = postings[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    segment_starts = np.flatnonzero(
        run_start_mask(dimensions) | run_start_mask(impacts)
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "dimensions": [dimensions[segment_starts]],
            "impacts": [impacts[segment_starts]],
            "bounds": [np.append(segment_starts, len(postings))],
            "postings": [postings.astype(np.int32)],
        }
    )


class IndexShard:
    """A shard loaded from one index row. Consecutive ``bounds`` delimit each segment's postings."""

    def __init__(self, row: pa.Table) -> None:
        self.ids, self.dimensions, self.impacts, self.bounds, self.postings = (
            row[name][0].values.to_numpy()
            for name in ("ids", "dimensions", "impacts", "bounds", "postings")
        )
        self.width = self.dimensions.max(initial=-1) + 1
        segment_sizes = np.diff(self.bounds)
        impacts = np.repeat(self.impacts, segment_sizes)
        self._squares = impacts.astype(float) ** 2
        self._vectors = np.zeros((len(self.ids), self.width), np.int64)
        self._vectors[self.postings, np.repeat(self.dimensions, segment_sizes)] = (
            impacts
        )

    def _unread_norms(self, segment: int) -> np.ndarray:
        unread = slice(self.bounds[segment], None)
        return np.sqrt(
            np.bincount(self.postings[unread], self._squares[unread], len(self.ids))
        )

    def _pauses(self) -> list[int]:
        prefix_sums = np.concatenate([[0], np.cumsum(self._squares)])[self.bounds]
        checkpoints = np.searchsorted(
            prefix_sums,
            prefix_sums[-1] * (1 - np.array(_EARLY_TERMINATION_CHECKPOINTS)),
        )
        return sorted({*checkpoints, len(self.impacts)})

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """Yield each query's index, its top ``k`` ids and scores, and the count of segments read."""
        k = min(k, len(self.ids))
        query_norms = np.linalg.norm(queries.astype(float), axis=1)
        score_bound = (1 + query_norms.max()) * (1 + self._unread_norms(0).max())
        # Use the narrowest integer type that no partial score can overflow.
        score_dtype = np.min_scalar_type(-2 * math.ceil(score_bound))
        vectors = self._vectors.astype(score_dtype)
        queries = queries.astype(score_dtype)
        query_indices = np.arange(len(queries))
        scores = np.zeros((len(vectors), len(queries)), score_dtype)
        segments_read = 0
        for checkpoint in self._pauses():
            weights = np.ascontiguousarray(queries.T)
            for segment in range(segments_read, checkpoint):
                postings = self.postings[
                    self.bounds[segment] : self.bounds[segment + 1]
                ]
                scores[postings] += (
                    int(self.impacts[segment]) * weights[self.dimensions[segment]]
                )
            segments_read = checkpoint

            # The lowest exact score in the current top k is a lower bound for the final top k.
            partial_scores = np.ascontiguousarray(scores.T)
            residual_norms = self._unread_norms(checkpoint)
            is_active = np.ones(len(queries), bool)
            for i, (query, query_index) in enumerate(zip(queries, query_indices)):
                threshold = (
                    vectors[np.argpartition(partial_scores[i], -k)[-k:]] @ query
                ).min()
                upper_bounds = (
                    partial_scores[i] + residual_norms * query_norms[query_index]
                )
                candidates = np.flatnonzero(
                    upper_bounds >= threshold - _ROUNDING_MARGIN * score_bound
                )
                if len(candidates) <= _MAX_CANDIDATES_PER_HIT * k or checkpoint == len(
                    self.impacts
                ):
                    exact_scores = vectors[candidates] @ query
                    top_k = np.argsort(-exact_scores, kind="stable")[:k]
                    is_active[i] = False
                    yield query_index, self.ids[candidates[top_k]], exact_scores[
                        top_k
                    ], checkpoint
            if not is_active.any():
                return
            queries = queries[is_active]
            query_indices = query_indices[is_active]
            scores = np.ascontiguousarray(partial_scores[is_active].T)


def _part(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))


def _encode_overflow_score(score: int) -> bytes | None:
    """Encode a score at or beyond the int64 limits as order-preserving bytes, else return None."""
    return None if -(2**63) < score < 2**63 - 1 else (score + 2**191).to_bytes(24)


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """Build and materialize an index over the output of ``quantise``.

    Each index row is a shard of about ``shard_rows`` vectors.
    """
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded = vectors.select("vec_id", "vector", _part(n_shards).alias("shard"))
    return store(
        sharded.groupBy("shard").applyInArrow(_index_shard, _INDEX_SCHEMA),
        "impact-index",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` is the output of ``quantise``. Ties are broken by ascending id, and self-matches are
    excluded. A query returns fewer rows, possibly none, if there are fewer than ``k`` other vectors.
    Shorter vectors are zero-padded. Scores that overflow 64 bits are ranked exactly but clamped to
    the int64 range in the output.

    Each task holds one shard and one block of about ``block_rows`` queries at a time, and emits at
    most ``k`` hits for each query it processes.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def search_block(index_row: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        overflow_scores = []
        if index_row.num_rows and block.num_rows:
            shard = IndexShard(index_row)
            query_ids = block["vec_id"].to_numpy()
            matrix = _to_matrix(block["vector"], shard.width)[:, : shard.width]
            for batch_start in range(0, len(matrix), _QUERY_BATCH_SIZE):
                batch = matrix[batch_start : batch_start + _QUERY_BATCH_SIZE]
                for query_index, ids, scores, _ in shard.search(batch, k + 1):
                    query_id = query_ids[batch_start + query_index]
                    ids, scores = ids[ids != query_id], scores[ids != query_id]
                    overflow_scores += map(_encode_overflow_score, scores.tolist())
                    scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
                    hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        columns = [
            *np.ascontiguousarray(np.hstack(hits)),
            pa.array(overflow_scores, pa.binary()),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "exact"])

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    blocks = queries.select("vec_id", "vector", _part(n_blocks).alias("block"))
    # This stage is CPU-bound, so set the partition count explicitly rather than by data size.
    n_partitions = min(n_shards * n_blocks, shuffle_partitions(index.sparkSession))
    shards, blocks = (
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in (
            index.withColumn("block", _explode_partition_ids(n_blocks)),
            blocks.withColumn("shard", _explode_partition_ids(n_shards)),
        )
    )
    hits = shards.cogroup(blocks).applyInArrow(search_block, _HITS_SCHEMA)
    order_by = [F.desc("score"), F.desc("exact"), "vec_id"]
    ranked = top_k_per_group(hits, ["query_id"], order_by, k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
