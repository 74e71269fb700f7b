"""Top-k selection and row numbering that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.stacking import union_with_label
from starmill.session import is_tiny
from starmill.storage.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k_rows(
    df: DataFrame, order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(
        rank_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def top_and_bottom_k(df: DataFrame, orders: dict[str, SortOrder], k: int) -> DataFrame:
    """Return the first ``k`` rows in each of two sort orders, with the order's name as ``side``."""
    top_by_side = {side: top_k_rows(df, order, k) for side, order in orders.items()}
    return union_with_label(top_by_side, "side").select("side", "place", *df.columns)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so large groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_with_ties(df: DataFrame, weight_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``weight_col``, including ties, with their SQL rank as ``place``.

    A row's rank is the first position of its weight among the ``k`` largest, so tied rows never
    have to be shuffled to a single task.
    """
    top_weights_df = df.select(weight_col).orderBy(F.desc(weight_col)).limit(k)
    sorted_weights = top_weights_df.agg(
        F.sort_array(F.collect_list(weight_col), asc=False)
    ).scalar()
    rank = F.array_position(sorted_weights, F.col(weight_col)).cast("int")
    return df.withColumn("place", rank).filter(F.col("place") > 0)


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Assign consecutive 1-based row numbers in ``order``, using a distributed sort.

    Each range partition is sorted and numbered, then offset by the row count of earlier ones.
    The input partition id breaks ties, so heavily duplicated rows also spread across tasks.
    A table that is known to be tiny is numbered in a single task.
    """
    if is_tiny(df):
        sorted_df = df.coalesce(1).sortWithinPartitions(*order)
        return sorted_df.withColumn(output_col, F.monotonically_increasing_id() + 1)
    order = [*order, "_origin"]
    partitioned_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            # The lower 33 bits of this id hold the row's index within its partition.
            (F.monotonically_increasing_id() % (1 << 33)).alias("_position"),
        ),
        "sorted",
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned_df.select(
        *df.columns,
        F.expr(f"array({offsets_sql})[_range] + _position").alias(output_col),
    )


def running_totals(
    df: DataFrame, order: SortOrder, weight_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with the exclusive prefix sum of ``weight_col``, and the grand total.

    ``order`` must be unique. Each range partition is summed separately, then offset by the totals
    of earlier ones.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "sorted")
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight_col)).collect())
    ordered_totals = (
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    )
    *offsets, grand_total = accumulate(ordered_totals, initial=0)
    local_sum = F.sum(weight_col).over(
        Window.partitionBy("_range").orderBy(*order)
    ) - F.col(weight_col)
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return (
        partitioned_df.select(*df.columns, (offset + local_sum).alias(output_col)),
        grand_total,
    )
