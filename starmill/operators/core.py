"""The k-core of a rating log: the largest subset in which every user and item has enough support.

Removing a low-support user can push an item below its threshold, and so on (Seidman, "Network
structure and minimum degree", 1983). Each iteration recomputes support and prunes users and items
below the threshold. It also cascades removals as far as possible within bounded partitions of the
at-risk pairs. A partition may overestimate support from other partitions but never underestimates
it, so no pair is removed incorrectly. This saves most of the iterations a long cascade would need.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmill.kernels.peeling import compute_surviving_edge_mask
from starmill.operators.blocks import (
    BLOCK,
    block_count,
    block_keys,
    sum_by_key_range,
    store_blocks,
)
from starmill.operators.joins import lookup
from starmill.session import run_concurrently
from starmill.storage.scratch import materialize, release

MIN_SUPPORT = 5
# Support count column for each key.
_SUPPORT = {"user_id": "n_items", "item_id": "n_users"}
# A user or item is at risk if its support is below this multiple of the minimum.
_SAFETY = 3
_PAIRS_PER_PIECE = 500_000


def _compute_support(
    pairs: DataFrame, key: str, needed: int
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the pair count ``n`` per key and return it with the observed metrics.

    ``thin`` counts keys below the minimum support, and ``at_risk`` counts pairs of at-risk keys.
    """
    observation = Observation()
    counts = pairs.groupBy(key).agg(F.count("*").alias("n"))
    at_risk = F.expr(f"coalesce(sum(IF(n < {_SAFETY * needed}, n, 0)), 0) AS at_risk")
    observed = counts.observe(
        observation, F.count_if(F.col("n") < needed).alias("thin"), at_risk
    )
    return materialize(observed, "support"), observation.get


def _with_support(
    rows: DataFrame, counts: Mapping[str, DataFrame], are_pairs: bool
) -> DataFrame:
    lookup_tables = {key: df.toDF(key, _SUPPORT[key]) for key, df in counts.items()}
    return lookup(rows, lookup_tables, counts if are_pairs else None)


def _prune_low_support(
    pairs: DataFrame, needed: Mapping[str, int], n_partitions: int
) -> DataFrame:
    support_cols = dict(_SUPPORT)
    output_cols = block_keys(pairs, *_SUPPORT)

    def prune_partition(partition: pa.Table) -> pa.Table:
        endpoints, slack = [], []
        for key, support_col in support_cols.items():
            _, first_idx, nodes = np.unique(
                partition[key], return_index=True, return_inverse=True
            )
            endpoints.append(nodes + sum(map(len, slack)))
            slack.append(partition[support_col].to_numpy()[first_idx] - needed[key])
        keep_mask = compute_surviving_edge_mask(
            np.array(endpoints), np.concatenate(slack)
        )
        return partition.select(output_cols).filter(keep_mask)

    # Partition pairs by their at-risk endpoint. Those keys have few pairs, which avoids skew.
    hashes = (
        F.when(F.col(_SUPPORT[key]) < _SAFETY * needed[key], F.xxhash64(key))
        for key in needed
    )
    assigned = pairs.withColumn(
        "piece", F.pmod(F.coalesce(*hashes), F.lit(n_partitions))
    )
    safe = assigned.filter(F.isnull("piece")).select(output_cols)
    retained = (
        assigned.dropna(subset="piece")
        .groupBy("piece")
        .applyInArrow(prune_partition, safe.schema)
    )
    n_blocks = block_count(pairs)
    return safe.union(retained.repartition(n_blocks, BLOCK) if n_blocks else retained)


def dense_core(
    ratings: DataFrame, min_items: int = MIN_SUPPORT, min_users: int = MIN_SUPPORT
) -> DataFrame:
    """Return the k-core ratings, with each user's ``n_items`` and item's ``n_users`` in the core.

    Every user in the core has at least ``min_items`` distinct items, and every item has at least
    ``min_users`` distinct users. Repeat ratings of an item by the same user are kept but add no
    support. The result is exact and may be empty. Each iteration is materialized, so losing an
    executor costs at most one iteration. If the ratings come from ``in_blocks``, each iteration
    shuffles only the at-risk pairs.
    """
    needed = {"user_id": min_items, "item_id": min_users}
    pairs = store_blocks(sum_by_key_range(ratings, list(needed)), "pairs")
    while True:
        jobs = {
            key: partial(_compute_support, pairs, key, minimum)
            for key, minimum in needed.items()
        }
        tables, metrics = zip(*run_concurrently(ratings.sparkSession, jobs).values())
        counts = dict(zip(needed, tables))
        if not any(stats["thin"] for stats in metrics):
            break
        n_partitions = math.ceil(
            sum(stats["at_risk"] for stats in metrics) / _PAIRS_PER_PIECE
        )
        retained = _prune_low_support(
            _with_support(pairs, counts, are_pairs=True), needed, n_partitions
        )
        previous_pairs, pairs = pairs, store_blocks(retained, "pairs")
        release(previous_pairs, *tables)
    release(pairs)
    joined = _with_support(ratings, counts, are_pairs=False).drop(BLOCK)
    return joined.dropna(subset=list(_SUPPORT.values()))
