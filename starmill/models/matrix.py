"""A block-partitioned rating matrix for algorithms that alternate between users and films."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.kernels.user_blocks import RatingBlock
from starmill.operators.blocks import (
    BLOCK,
    block_count,
    choose_block_count,
    store_blocks,
    with_blocks,
)
from starmill.operators.joins import SALT, Salting
from starmill.storage.scratch import release

BlockFunction = Callable[[RatingBlock], pa.Table]
# Each task processes up to this many blocks and pre-aggregates their results before the shuffle.
_BLOCKS_PER_TASK = 10


class RatingMatrix:
    """Ratings range-partitioned by user in a single shuffle and stored in bounded-size blocks.

    Each pass sends every block the values of its films. Users are fitted and ratings are summed by
    film within the block, so ratings and user values are never shuffled again. Hot users are salted
    across blocks, and their totals are computed in a preliminary pass. There are at most a few hot
    users per block. Use as a context manager to release the files and cached data.
    """

    def __init__(self, rows: DataFrame) -> None:
        n_blocks = choose_block_count(rows.sparkSession, rows.count())
        salting = Salting.measure(rows, ["user_id"], n_blocks)
        partitioned = (
            salting.scatter(rows)
            .repartitionByRange(n_blocks, *salting.join_keys)
            .drop(SALT)
        )
        self._rows = store_blocks(
            with_blocks(partitioned, F.spark_partition_id(), n_blocks), "matrix"
        )
        self._hot: dict[int, list[int]] = {}
        if salting.hot is not None:
            by_hot_user = self._rows.join(F.broadcast(salting.hot), "user_id").groupBy(
                "user_id"
            )
            self._hot = dict(by_hot_user.agg(F.collect_set(BLOCK)).collect())
        routes = (
            self._rows.select(BLOCK, "item_id")
            .distinct()
            .repartition(n_blocks, "item_id")
        )
        self._routes = routes.sortWithinPartitions("item_id").persist()

    def __enter__(self) -> RatingMatrix:
        return self

    def __exit__(self, *_: object) -> None:
        self._routes.unpersist()
        release(self._rows)

    def by(self, key: str) -> DataFrame:
        """Return the ratings sorted by ``key`` within each block."""
        return self._rows.sortWithinPartitions(BLOCK, key)

    def _with_films(
        self,
        films: DataFrame | None,
        predicate: Column,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        values = self._routes.filter(predicate)
        if films is not None:
            values = values.join(films, "item_id", "left")
        values = values.repartition(block_count(self._rows), BLOCK).toDF(
            *values.columns
        )
        blocks = self.by("user_id").filter(predicate).groupBy(BLOCK)
        return blocks.cogroup(values.groupBy(BLOCK)).applyInArrow(func, schema)

    def _hot_totals(self, films: DataFrame | None, kernel: BlockFunction) -> np.ndarray:
        """Total the kernel's per-user sums across blocks: a row per sum, a column per hot user."""
        hot_users = list(self._hot)

        def compute_partial_sums(ratings: pa.Table, values: pa.Table) -> pa.Table:
            block = RatingBlock(ratings, values, hot_users, None)
            kernel(block)
            sums = pa.array(
                np.array(block.hot_parts, float).T.tolist(), pa.list_(pa.float64())
            )
            return pa.table({"place": block.hot_here, "sums": sums})

        has_hot_user = F.col(BLOCK).isin(set().union(*self._hot.values()))
        partials = self._with_films(
            films,
            has_hot_user,
            compute_partial_sums,
            "place bigint, sums array<double>",
        ).collect()
        totals = np.zeros((len(partials[0].sums), len(hot_users)))
        for user_index, sums in partials:
            totals[:, user_index] += sums
        return totals

    def map_blocks(
        self, films: DataFrame | None, kernel: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block, cogrouped with the materialized values in ``films``."""
        hot_users = list(self._hot)
        totals = self._hot_totals(films, kernel) if self._hot else None

        def apply_kernel(ratings: pa.Table, values: pa.Table) -> pa.Table:
            return kernel(RatingBlock(ratings, values, hot_users, totals))

        cores = self._rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = cores * math.ceil(
            block_count(self._rows) / (cores * _BLOCKS_PER_TASK)
        )
        return self._with_films(films, F.lit(True), apply_kernel, schema).coalesce(
            n_tasks
        )

    def map_users(
        self, films: DataFrame, kernel: BlockFunction, schema: str
    ) -> DataFrame:
        """Run ``map_blocks`` with a kernel that emits one row per user, deduplicating hot users."""
        primary_blocks = {user: min(blocks) for user, blocks in self._hot.items()}

        def apply_and_deduplicate(block: RatingBlock) -> pa.Table:
            block_id = block.ratings[BLOCK][0].as_py()
            users = kernel(block)
            duplicates = [
                user for user, primary in primary_blocks.items() if primary != block_id
            ]
            return users.filter(~np.isin(users["user_id"], duplicates))

        return self.map_blocks(films, apply_and_deduplicate, schema)
