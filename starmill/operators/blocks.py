"""Store rows in bounded-size blocks that can be joined and aggregated without shuffling them.

A rating log has many rows per item and user. Instead of shuffling those rows by join key,
``lookup`` sends each block one copy of the lookup values it needs. That is at most one value per
row, and far fewer when keys repeat within a block. A hot key costs one value per block, like any
other key. Results do not depend on how rows are assigned to blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.session import default_settings, is_moderate, shuffle_partitions
from starmill.storage.buckets import read_bucketed, write_bucketed
from starmill.storage.scratch import materialize, release, materialize_with

BLOCK = "_block"
BLOCK_ROWS = 1_000_000
_BLOCKS_PER_CORE = 3
_ALL_KEYS_PARTITION = "spark.sql.requireAllClusterKeysForCoPartition"
# Allow a join on block and key to use inputs that are partitioned by block only.
_JOIN_IN_PLACE = {_ALL_KEYS_PARTITION: "false"}
# Concurrent writers let a task write its few blocks without sorting them first.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def choose_block_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of blocks needed to hold ``n_rows`` and keep the cores busy."""
    target_parallelism = _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        min(target_parallelism, shuffle_partitions(spark)),
        math.ceil(n_rows / BLOCK_ROWS),
    )


def block_count(rows: DataFrame) -> int:
    """Return the number of blocks in ``rows``, or 0 if it is not block-partitioned."""
    return rows.schema[BLOCK].metadata.get("blocks", 0) if BLOCK in rows.columns else 0


def block_keys(rows: DataFrame, *keys: str) -> list[str]:
    """Prefix ``keys`` with the block column, if any, so grouping does not shuffle the blocks."""
    return [BLOCK, *keys] if block_count(rows) else list(keys)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def with_blocks(rows: DataFrame, number: Column, n_blocks: int) -> DataFrame:
    """Add a block ID derived from ``number``, using IDs that hash to distinct buckets."""
    candidates = rows.sparkSession.range(0, 32 * n_blocks, 1, 1)
    min_ids = (
        candidates.groupBy(F.pmod(F.hash("id"), F.lit(n_blocks)))
        .agg(F.min("id"))
        .collect()
    )
    block_ids = sorted(block_id for _, block_id in min_ids)
    block_id = _long_array_literal(block_ids)[(number % len(block_ids)).cast("int")]
    return rows.select("*", block_id.alias(BLOCK, metadata={"blocks": n_blocks}))


def store_blocks(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows``, preserving any block partitioning."""
    spark = rows.sparkSession
    n_blocks = block_count(rows)
    if not n_blocks:
        return materialize(rows, label)

    def write_and_reload(path: str) -> DataFrame:
        with default_settings(spark, _WRITE_UNSORTED):
            write_bucketed(
                rows, path, [BLOCK], n_blocks, sort=False, compression="zstd"
            )
        stored = read_bucketed(spark, path, [BLOCK], n_blocks, rows.schema.toNullable())
        return stored.withMetadata(BLOCK, {"blocks": n_blocks})

    return materialize_with(spark, label, write_and_reload)


def _split_into_ordered_blocks(rows: DataFrame) -> DataFrame:
    partition_ids = rows.select(F.spark_partition_id().alias("part"))
    sizes = dict(partition_ids.groupBy("part").count().collect())
    ordered_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)
    )
    *offsets, n_rows = accumulate(ordered_sizes, initial=0)
    n_blocks = choose_block_count(rows.sparkSession, n_rows)
    offset = F.coalesce(
        F.get(_long_array_literal(offsets), F.spark_partition_id()), F.lit(0)
    )
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = offset + F.monotonically_increasing_id() % (1 << 33)
    return with_blocks(rows, F.floor(row_index / (n_rows // n_blocks + 1)), n_blocks)


@contextmanager
def in_blocks(rows: DataFrame, needed: bool = True) -> Iterator[DataFrame]:
    """Split ``rows`` into blocks without a shuffle and materialize them until the context exits.

    Input that is already block-partitioned, or too small to benefit, is yielded unchanged.
    """
    if not needed or (not block_count(rows) and is_moderate(rows)):
        yield rows
        return
    stored = (
        rows
        if block_count(rows)
        else store_blocks(_split_into_ordered_blocks(rows), "blocks")
    )
    try:
        with default_settings(rows.sparkSession, _JOIN_IN_PLACE):
            yield stored
    finally:
        if stored is not rows:
            release(stored)


def detach_from_blocks(rows: DataFrame, result: DataFrame, label: str) -> DataFrame:
    """Materialize ``result`` if needed to keep it readable once ``in_blocks`` releases ``rows``."""
    return materialize(result, label) if block_count(rows) else result


def allows_subset_key_joins(spark: SparkSession) -> bool:
    """Return whether Spark currently accepts join inputs partitioned by a subset of the keys."""
    return spark.conf.get(_ALL_KEYS_PARTITION).lower() == "false"


def sum_by_key_range(
    rows: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct value of ``keys``, summing the ``sums`` columns.

    Block-partitioned input yields the same number of new blocks, range-partitioned by ``keys`` and
    ready for ``store_blocks``.
    """

    def aggregate(df: DataFrame, by: Sequence[str]) -> DataFrame:
        aggs = [F.sum(name).alias(name) for name in sums]
        return df.groupBy(*by).agg(*aggs) if aggs else df.select(*by).distinct()

    n_blocks = block_count(rows)
    aggregated = aggregate(rows, block_keys(rows, *keys))
    if not n_blocks:
        return aggregated
    ranges = aggregate(aggregated.drop(BLOCK).repartitionByRange(n_blocks, *keys), keys)
    return with_blocks(ranges, F.spark_partition_id(), n_blocks)
